"""Tests for strictly typed document decoding with a declared or inferred schema."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doclake.functions.contents import has_bad_tag
from doclake.functions.fields import MixedField
from doclake.operators.documents import (
    deduplicate_documents,
    deduplicate_lines,
    read_documents,
    read_lines,
)
from doclake.operators.inference import evolve_schema, infer_schema, profile_collection
from doclake.operators.reconciliation import reconcile_fields
from doclake.operators.rows import normalize_id
from doclake.operators.schemas import DocumentSchema
from doclake.storage.scratch import materialize
from tests.brute_force import documents as plain
from tests.helpers import assert_rows_equal, make_lines_df, get_physical_plan
from tests.odd_data import MALFORMED_LINES, IDS, MIXED_TYPE_VALUES, TEXTS

KINDS = ("id", "string", "boolean", "integer", "double", "decimal", "date", "binary")

# Synthetic boundary cases covering valid and invalid Extended JSON type tags.
EDGE_CASE_VALUES = [
    2**63 - 1,
    -(2**63),
    {"$numberLong": "9223372036854775807"},
    {"$numberLong": "-9223372036854775809"},
    {"$numberInt": 7},
    {"$numberInt": None},
    {"$numberDouble": "-Infinity"},
    {"$numberDecimal": "1E+3"},
    {"$numberDecimal": "-0.0000000000000000005"},
    {"$numberDecimal": "1E+20"},
    {"$date": "2024-02-29T23:59:59.123456-08:00"},
    {"$date": "2025-03-01T08:05Z"},
    {"$date": "2025-03-01T08:05-03:30"},
    {"$date": "2025-02-29T00:00:00Z"},
    {"$date": "2025-04-31T00:00:00Z"},
    {"$date": "2025-13-01T00:00:00Z"},
    {"$date": "2025-01-01T00:61:00Z"},
    {"$date": {"$numberLong": 5}},
    {"$date": 5},
    {"$binary": "AQI="},
    {"$binary": {"subType": "04", "base64": "AQI="}},
    {"$oid": "ABCDEF" * 4},
]
VALUES = [*MIXED_TYPE_VALUES, *IDS[38:], *TEXTS, *EDGE_CASE_VALUES]


def _expected(values):
    for line_id, value in enumerate(values):
        yield line_id, *(plain.read(value, "", kind) for kind in KINDS)


def test_declared_fields_accept_only_matching_types(spark):
    lines_df = make_lines_df(spark, *(dict.fromkeys(KINDS, value) for value in VALUES))
    assert_rows_equal(
        read_documents(lines_df, dict(zip(KINDS, KINDS)), ["line_id"]),
        _expected(VALUES),
    )


def test_mixed_type_column_preserves_all_values(spark):
    lines_df = make_lines_df(
        spark, *({"n": n, **dict.fromkeys(KINDS, v)} for n, v in enumerate(VALUES))
    )
    schema = infer_schema(lines_df)
    assert isinstance(schema.fields["date"], MixedField)
    result_df = schema.read(schema.decode(lines_df), dict(zip(KINDS, KINDS)), ["n"])
    assert_rows_equal(result_df, _expected(VALUES))


def test_path_map_preserves_all_values(spark):
    field_names = [
        "a",
        "A",
        "a.b",
        "",
        "[0]",
        "back\\slash",
        "line\nbreak",
        'it\'s "x"',
    ]
    declared_fields = {
        name: [dict(zip(KINDS[1:], KINDS[1:]))] for name in field_names[2:4]
    }
    nested_arrays = (
        [dict.fromkeys(KINDS, value), [], {}, [[None]]] for value in VALUES
    )
    lines_df = make_lines_df(
        spark, *({"open": dict.fromkeys(field_names, array)} for array in nested_arrays)
    )
    schema = evolve_schema(DocumentSchema(pinned={"open": "object"}), lines_df)
    decoded_df = materialize(schema.decode(lines_df))
    assert (
        not reconcile_fields(lines_df, decoded_df, schema)
        .filter("NOT matches")
        .collect()
    )
    expected = read_documents(lines_df, {"open": declared_fields}).collect()
    assert_rows_equal(schema.read(decoded_df, {"open": declared_fields}), expected)


def test_compound_keys_preserve_decimal_points(spark):
    keys = [
        {"a": 1.0},
        {"a": 1},
        {"a b": -2.0, "c": {"d": 3.0, "e": 3}, "f": '"a b":4}'},
        5.0,
    ]
    result_df = read_documents(
        make_lines_df(spark, *({"_id": key} for key in keys)), {"_id": "id"}
    )
    assert_rows_equal(result_df, [[plain.read(key, "", "id")] for key in keys])


def test_both_parsers_enforce_same_limits(spark):
    def generate_boundary_lines(excess):
        yield '{"number": 0.%s}' % ("1" * (999 + 2 * excess))
        yield '{"number": -%s}' % ("1" * (1000 + excess))
        yield '{"open": {"deep": %s}}' % ("[" * (996 + excess) + "]" * (996 + excess))
        yield '{"open": {"%s": 1}}' % ("n" * (50_000 + excess))

    lines_df = make_lines_df(
        spark, *generate_boundary_lines(0), *generate_boundary_lines(1)
    )
    flags = [
        row.is_document for row in read_lines(lines_df, {"number": "double"}).collect()
    ]
    assert flags == [True] * 4 + [False] * 4
    profile = profile_collection(lines_df)
    assert (profile.documents, profile.damaged_lines) == (4, 4)


def test_single_representation_fields_decode_to_expected_values(spark):
    scalars = [value for value in VALUES if plain.kind(value) in KINDS]
    document = {f"field{n}": value for n, value in enumerate(scalars)}
    kinds = {name: plain.kind(value) for name, value in document.items()}
    lines_df = make_lines_df(spark, document)
    schema = infer_schema(lines_df)
    assert_rows_equal(
        schema.read(schema.decode(lines_df), kinds), [plain.fields(document, **kinds)]
    )


def test_type_mismatch_does_not_affect_other_values(spark):
    document = {
        "list": [{"n": 1}, "text", None, [2], {"n": "3"}, {"n": 4}],
        "after": True,
    }
    fields = {"list": [{"n": "integer"}], "after": "boolean"}
    result_df = read_documents(make_lines_df(spark, document), fields)
    assert_rows_equal(
        result_df.select("list.n", "after"), [([1, None, None, None, None, 4], True)]
    )


def test_parser_and_profiler_agree_on_malformed_lines(spark):
    lines_df = make_lines_df(spark, *MALFORMED_LINES, None, " {} ", {"_id": "NaN"})
    flags = [row.is_document for row in read_lines(lines_df, {"_id": "id"}).collect()]
    assert flags == [False] * (len(MALFORMED_LINES) + 1) + [True, True]
    profile = profile_collection(lines_df)
    assert (profile.documents, profile.damaged_lines) == (2, len(MALFORMED_LINES))


@pytest.mark.parametrize(
    "spell",
    [
        lambda document: json.dumps(document, separators=(",", ":")),
        lambda document: json.dumps(document, separators=(" , ", " : ")),
        lambda document: json.dumps(document).replace("$", "\\u0024"),
    ],
    ids=["compact", "spaced", "escaped"],
)
def test_detects_invalid_tags_regardless_of_json_formatting(spark, spell):
    lines_df = make_lines_df(
        spark, *(spell({"deep": [{"down": value}]}) for value in VALUES)
    )
    assert_rows_equal(
        lines_df.select("line_id", has_bad_tag("doc")),
        enumerate(map(plain.is_bad, VALUES)),
    )


def test_deduplicate_documents_does_not_merge_fields(spark):
    lines_df = make_lines_df(spark, {"_id": 7, "a": 1}, {"_id": "7", "b": 2}, {"a": 3})
    documents_df = read_documents(
        lines_df, {"_id": "id", "a": "integer", "b": "integer"}, ["line_id"]
    )
    assert_rows_equal(deduplicate_documents(documents_df, "n"), [("7", 1, None, 2, 2)])


def test_deduplicate_lines_keeps_last_line_without_sorting(spark):
    lines_df = make_lines_df(
        spark, {"_id": 7}, {"_id": "7"}, {"_id": 8}, {"_id": 9}, {}, "damaged"
    )
    deduplicated_df = deduplicate_lines(
        lines_df.union(lines_df.filter("line_id IN (0, 2)"))
    )
    assert "Sort" not in get_physical_plan(deduplicated_df)
    assert_rows_equal(deduplicated_df.drop("doc"), [(1, 3), (2, 2), (3, 1)])


@pytest.mark.parametrize(
    ("key", "text"),
    [
        ("9007199254740993L", "9007199254740993"),
        (f"named_struct('$oid', '{'ab' * 12}')", "ab" * 12),
        ("named_struct('b', 'x', 'a', 1)", '{"a":1,"b":"x"}'),
        ("X'0102'", "AQI="),
        ("CAST(NULL AS INT)", None),
    ],
)
def test_normalize_id_converts_typed_keys_to_strings(spark, key, text):
    assert_rows_equal(
        normalize_id(spark.sql(f"SELECT 1 AS n, {key} AS _id")), [(1, text)]
    )


def test_normalize_id_is_noop_without_id_column(spark):
    df = spark.sql("SELECT 1 AS _ID, timestamp_seconds(0) AS at")
    assert_rows_equal(normalize_id(df), [(1, datetime(1970, 1, 1, tzinfo=UTC))])


def test_reconciliation_detects_missing_rows_and_fields(spark):
    loaded_df = make_lines_df(spark, {"a": [1, 2], "b": 1})
    schema = infer_schema(loaded_df)
    source_df = make_lines_df(spark, {"a": [1, 2], "b": 1}, {"a": [3], "c": {"d": 4}})
    result_df = reconcile_fields(source_df, schema.decode(loaded_df), schema).select(
        "path", "matches"
    )
    assert_rows_equal(
        result_df,
        [("a", False), ("a[]", False), ("b", True), ("c", False), ("c.d", False)],
    )


_FIELD_NAMES = st.sampled_from(["a", "A", "b", "_id", "a.b", "", "$ref", "it's `x`"])
_JSON_VALUES = st.recursive(
    st.sampled_from(VALUES),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_FIELD_NAMES, children, max_size=3),
    max_leaves=6,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(_FIELD_NAMES, _JSON_VALUES, min_size=4), min_size=1, max_size=3
    )
)
def test_decoding_arbitrary_documents_preserves_all_values(spark, documents):
    lines_df = make_lines_df(spark, *documents)
    schema = infer_schema(lines_df)
    assert (
        not reconcile_fields(lines_df, schema.decode(lines_df), schema)
        .filter("NOT matches")
        .collect()
    )
