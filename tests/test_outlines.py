"""Tests that outline-based profiling gives the same results as fully parsing every line."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from doclake.functions.contents import has_bad_tag, count_fields
from doclake.functions.outlines import outline_documents
from doclake.functions.walk import parse, literals_by_form, walk
from doclake.jobs.refresh import refresh_collection
from tests.helpers import assert_rows_equal, write_jsonl_source
from tests.odd_data import MALFORMED_LINES
from tests.test_decoding import VALUES

_FIELD_NAMES = st.sampled_from(
    ["a", "b7", "b8", "", 'x":1,"', "\\", "$oid", "$date", "é"]
)
_SCALARS = (
    st.sampled_from(VALUES) | st.integers() | st.floats() | st.text('a1\\",:{}\n')
)
_JSON_VALUES = st.recursive(
    _SCALARS, lambda v: st.lists(v) | st.dictionaries(_FIELD_NAMES, v), max_leaves=5
)


@st.composite
def _json_lines(draw) -> str:
    """Generate a JSON line with varied formatting, randomly corrupted about half the time."""
    separators = draw(st.sampled_from([(",", ":"), (", ", ": "), (" , ", " : ")]))
    document = draw(st.dictionaries(_FIELD_NAMES, _JSON_VALUES, max_size=4))
    text = json.dumps(document, separators=separators, ensure_ascii=draw(st.booleans()))
    if draw(st.booleans()):
        return text
    offset = draw(st.integers(0, len(text)))
    length = draw(st.integers(0, 2))
    return (
        text[:offset]
        + draw(st.text('0.-e\\",:[]{} \t', max_size=2))
        + text[offset + length :]
    )


def _count_field_occurrences(documents: list[dict | None]) -> Counter:
    counts = Counter(damaged=documents.count(None))
    for value_group in walk(documents):
        for form, literals in literals_by_form(value_group).items():
            counts[value_group.steps, value_group.kind, form] += len(literals)
    return counts


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(_json_lines() | st.sampled_from(MALFORMED_LINES), max_size=6))
def test_outlines_preserve_types_encodings_and_counts(lines):
    encoded = [line.encode(errors="replace") for line in lines * 2]
    outlines_by_count, fallback_lines = outline_documents(
        pa.array(encoded, pa.binary())
    )
    expanded_outlines = [
        outline
        for count, outlines in outlines_by_count.items()
        for outline in outlines * count
    ]
    actual = _count_field_occurrences(
        [
            *expanded_outlines,
            *(parse(line.decode()) for line in fallback_lines.to_pylist()),
        ]
    )
    assert actual == _count_field_occurrences(
        [parse(line.decode()) for line in encoded]
    )


def test_documents_with_same_structure_share_outlines():
    lines = [json.dumps({"a1": f'"{n}\\', "b": [n, {"c": n / 8}]}) for n in range(100)]
    outlines_by_count, fallback_lines = outline_documents(pa.array(lines, pa.binary()))
    assert (
        outlines_by_count == {100: [{"a1": ""}, {"b": [1, {"c": 1.1}]}]}
        and len(fallback_lines) == 0
    )


def test_precision_sensitive_values_fall_back_to_full_parse():
    values = [2**63, {"$numberDecimal": "1E-20"}, {"$numberDecimal": "1" * 21}]
    lines = [json.dumps({"a": value}) for value in values]
    lines.append(lines[1].replace("D", "\\u0044"))
    outlines_by_count, fallback_lines = outline_documents(pa.array(lines, pa.binary()))
    assert not outlines_by_count and len(fallback_lines) == len(lines)


def test_refresh_tolerates_invalid_utf8(spark, table, tmp_path):
    source = write_jsonl_source(tmp_path)
    # Synthetic input: one line truncated mid-character and one containing a Latin-1 byte.
    invalid_utf8 = b'{"_id": 1, "a": "caf\xc3\n{"_id": 2, "a": "caf\xe9"}\n'
    (tmp_path / "shop/orders/part-0.jsonl").write_bytes(invalid_utf8)
    report = refresh_collection(source, "shop", "orders", table.warehouse)
    assert (report.table_rows, report.damaged_lines) == (1, 1)
    assert_rows_equal(table.read(), [("2", "caf�")])

    lines = source.lines(spark, "shop", "orders")
    line_counts_df = (
        count_fields(lines).filter("path IS NULL").select("kind", "n_documents")
    )
    assert_rows_equal(line_counts_df, [("document", 1), ("damaged", 1)])
    assert_rows_equal(lines.select(has_bad_tag("doc")), [(False,)] * 2)
