"""Arrow functions that profile and validate document values at any nesting depth.

They return counts and check results, never documents. Spark handles the final aggregation, and
documents are parsed into columns in the JVM; see :mod:`doclake.functions.fields`.
"""

from __future__ import annotations

import gc
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import MAX_PREC, Context, Decimal
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from doclake.functions.outlines import outline_documents
from doclake.functions.values import NUMBER_KINDS, TAG_KINDS, may_contain_bad_tag
from doclake.functions.walk import (
    ValueGroup,
    decode,
    kind_of,
    parse,
    format_path,
    literals_by_form,
    walk,
)

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[walk.__module__])
cloudpickle.register_pickle_by_value(sys.modules[outline_documents.__module__])

# Small enough for a batch of parsed documents to fit in the CPU cache.
_DOCUMENT_BATCH_SIZE = 400

# Larger batches deduplicate more document outlines but use more memory.
_OUTLINE_BATCH_BYTES = 2**20

_TYPE_COUNT_SCHEMA = pa.struct(
    {
        "steps": pa.list_(pa.string()),
        **dict.fromkeys(["kind", "form", "needs"], pa.string()),
        "n": pa.int64(),
    }
)
_FIELD_COUNT_SCHEMA = pa.struct(
    {
        "steps": pa.list_(pa.string()),
        **dict.fromkeys(["path", "kind"], pa.string()),
        **dict.fromkeys(["n_values", "n_documents", "n_holders"], pa.int64()),
        **dict.fromkeys(["lowest", "highest"], pa.list_(pa.int64())),
    }
)
_VALUE_COUNT_SCHEMA = pa.struct(
    {"steps": pa.list_(pa.string()), "n": pa.int64(), "n_bad": pa.int64()}
)
_SCALAR_COUNT_SCHEMA = pa.struct(
    {
        "path": pa.string(),
        "kind": pa.string(),
        "n": pa.int64(),
        "texts": pa.list_(pa.string()),
    }
)

# Number of integer and fractional digits that a decimal column can store.
_WHOLE_DIGITS, _PLACES = 20, 18


def count_observed_types(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute partial counts ``n`` of observed types per ``group_cols``, for schema inference.

    Counts are keyed by ``steps``, ``kind``, ``form`` and ``needs``, the type an oversized decimal
    requires. Line-level counts have empty ``steps`` and the kind ``document`` or ``damaged``.
    """
    selected = lines.where("doc IS NOT NULL").selectExpr(
        *group_cols, "binary(doc) AS doc"
    )
    output_type = pa.struct(
        [
            *list(to_arrow_schema(selected.schema))[: len(group_cols)],
            *_TYPE_COUNT_SCHEMA,
        ]
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with _gc_disabled():
                counts = [
                    (*group_key, *type_key, n)
                    for group_key, texts in _iter_groups(*batch.columns)
                    for type_key, n in _count_types_in_batch(texts).items()
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(counts, output_type))

    return selected.mapInArrow(count_partition, from_arrow_type(output_type))


def count_fields(
    lines: DataFrame,
    group_cols: Sequence[str] = (),
    ranges: Sequence[str] = (),
    check_tags: bool = False,
) -> DataFrame:
    """Compute partial counts by ``group_cols``, ``steps``, ``path`` and ``kind`` for Spark to sum.

    ``n_values`` counts values and ``n_documents`` the documents containing them. ``n_holders``
    counts a document once per path, even if it has several kinds there. The arrays ``lowest`` and
    ``highest`` hold the min and max over those documents of the non-null BIGINT expressions in
    ``ranges``.

    Line-level counts have empty ``steps``, a null ``path`` and the kind ``document`` or
    ``damaged``. With ``check_tags``, documents with an invalid tag also count under ``bad_tag``.
    """

    def count_batch(
        texts: Sequence[str], *range_cols: Sequence[int]
    ) -> Iterator[tuple]:
        return _count_fields_in_batch(texts, range_cols, check_tags)

    return _map_groups(
        lines, group_cols, ["doc", *ranges], count_batch, _FIELD_COUNT_SCHEMA
    )


def count_values(lines: DataFrame) -> DataFrame:
    """Compute partial counts by ``steps``: ``n`` non-null values, ``n_bad`` with invalid tags."""

    def count_batch(texts: Sequence[str]) -> Iterator[tuple]:
        for steps, kind, values, _ in walk(map(parse, texts)):
            if kind != "null":
                yield steps, len(values), sum(
                    decode(kind, value) is None for value in values
                )

    return _map_groups(lines, (), ["doc"], count_batch, _VALUE_COUNT_SCHEMA)


def count_scalars(lines: DataFrame) -> DataFrame:
    """Compute partial counts ``n`` of valid scalars, with their distinct values in ``texts``.

    Rows are keyed by ``path`` and ``kind``. Equal values share one string regardless of tag form.
    """

    def count_batch(texts: Sequence[str]) -> Iterator[tuple]:
        for steps, kind, values, _ in walk(map(parse, texts)):
            if kind not in ("null", "array", "object"):
                counts = Counter([decode(kind, value) for value in values])
                counts.pop(None, None)
                yield format_path(steps), kind, counts.total(), list(
                    map(_canonical_text, counts)
                )

    return _map_groups(lines, (), ["doc"], count_batch, _SCALAR_COUNT_SCHEMA)


def has_bad_tag(text: str) -> Column:
    """Flag documents with an invalid tag at any depth. Only candidate lines are sent to Python."""

    def check_batch(texts: list) -> list[bool]:
        invalid_indices = _find_docs_with_bad_tags(walk(map(parse, texts)))
        return [doc_index in invalid_indices for doc_index in range(len(texts))]

    return _map_values(
        check_batch, pa.bool_(), F.when(F.expr(may_contain_bad_tag(text)), F.col(text))
    )


def max_value_lengths(text: Column | str) -> Column:
    """Return a per-document struct: ``longest_array`` (elements), ``longest_string`` (chars)."""
    field_names = ("longest_array", "longest_string")

    def measure_batch(texts: list) -> list[dict]:
        max_lengths = [dict.fromkeys(field_names, 0) for _ in texts]
        for _, kind, values, doc_indices in walk(map(parse, texts)):
            if (name := f"longest_{kind}") in field_names:
                for value, doc_index in zip(values, doc_indices):
                    max_lengths[doc_index][name] = max(
                        max_lengths[doc_index][name], len(value)
                    )
        return max_lengths

    return _map_values(
        measure_batch, pa.struct(dict.fromkeys(field_names, pa.int64())), text
    )


def changed_fields(before: Column | str, after: Column | str) -> Column:
    """Return the sorted top-level field names whose decoded values differ between two documents.

    Key order and tag form are ignored, and numbers are compared by value regardless of kind. Null
    fields, invalid tags and missing fields are treated as equal.
    """

    def diff_documents(old: dict, new: dict) -> list[str]:
        names = sorted(old.keys() | new.keys())
        return [
            name
            for name in names
            if _canonicalize(old.get(name)) != _canonicalize(new.get(name))
        ]

    def diff_batch(*texts: list) -> list[list[str]]:
        return [
            diff_documents(parse(old) or {}, parse(new) or {})
            for old, new in zip(*texts)
        ]

    return _map_values(diff_batch, pa.list_(pa.string()), before, after)


def _map_groups(
    lines: DataFrame,
    group_cols: Sequence[str],
    inputs: Sequence[str],
    func: Callable,
    schema: pa.StructType,
) -> DataFrame:
    """Apply ``func`` to the ``inputs`` of non-null lines, in small batches per ``group_cols``."""
    selected = lines.where("doc IS NOT NULL").selectExpr(*group_cols, *inputs)
    output_type = pa.struct(
        [*list(to_arrow_schema(selected.schema))[: len(group_cols)], *schema]
    )

    def apply_per_group(*columns: list) -> Iterator[tuple]:
        groups = defaultdict(list)
        for row in zip(*columns):
            groups[row[: len(group_cols)]].append(row[len(group_cols) :])
        for group_key, group_rows in groups.items():
            yield from ((*group_key, *counts) for counts in func(*zip(*group_rows)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _apply_in_slices(
                apply_per_group if group_cols else func, batch.columns, output_type
            )
            yield pa.RecordBatch.from_struct_array(counts)

    return selected.mapInArrow(map_partition, from_arrow_type(output_type))


def _map_values(
    func: Callable, output_type: pa.DataType, *texts: Column | str
) -> Column:
    def apply(*columns: pa.Array) -> pa.Array:
        return _apply_in_slices(func, columns, output_type)

    return F.arrow_udf(apply, from_arrow_type(output_type))(*texts)


def _apply_in_slices(
    func: Callable, columns: Sequence[pa.Array], output_type: pa.DataType
) -> pa.Array:
    """Apply ``func`` to small column slices, passed as lists, and concatenate the results."""
    results = []
    with _gc_disabled():
        for start in range(0, len(columns[0]), _DOCUMENT_BATCH_SIZE):
            results += func(
                *(_as_list(c.slice(start, _DOCUMENT_BATCH_SIZE)) for c in columns)
            )
    return pa.array(results, output_type)


def _as_list(column: pa.Array) -> list:
    """Convert to a list. Invalid UTF-8, e.g. in a truncated line, becomes U+FFFD as in Spark."""
    try:
        return column.to_pylist()
    except UnicodeDecodeError:
        return _decode_utf8(column.cast(pa.large_binary()))


def _decode_utf8(lines: pa.Array) -> list[str | None]:
    return [
        None if line is None else line.decode(errors="replace")
        for line in lines.to_pylist()
    ]


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Pause GC, which would take a third of the runtime. Parsed documents have no cycles."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def _iter_groups(*columns: pa.Array) -> Iterator[tuple[tuple, pa.Array]]:
    """Yield ``(key, values)`` pairs, grouping the last column by the preceding columns."""
    *key_cols, values = columns
    if not key_cols:
        yield (), values
    indices_by_key = defaultdict(list)
    for row_index, group_key in enumerate(zip(*map(_as_list, key_cols))):
        indices_by_key[group_key].append(row_index)
    yield from (
        (group_key, values.take(indices))
        for group_key, indices in indices_by_key.items()
    )


def _count_types_in_batch(lines: pa.Array) -> Counter[tuple]:
    counts, n_malformed = Counter(), 0

    def update_counts(documents: Iterable[dict | None], weight: int) -> None:
        for group in walk(documents):
            for form, literals in literals_by_form(group).items():
                is_oversized = form == "$numberDecimal" and not all(
                    map(_fits_decimal_column, set(literals))
                )
                required_type = "digits" if is_oversized else None
                counts[group.steps, group.kind, form, required_type] += weight * len(
                    literals
                )

    batch_size = max(len(lines) * _OUTLINE_BATCH_BYTES // max(lines.nbytes, 1), 1)
    for start in range(0, len(lines), batch_size):
        outlines_by_count, remaining_lines = outline_documents(
            lines.slice(start, batch_size)
        )
        for weight, outlines in outlines_by_count.items():
            update_counts(outlines, weight)
        for documents in batched(
            map(parse, _decode_utf8(remaining_lines)), _DOCUMENT_BATCH_SIZE
        ):
            n_malformed += documents.count(None)
            update_counts(documents, 1)
    counts[(), "damaged", None, None] = n_malformed
    counts[(), "document", None, None] = len(lines) - n_malformed
    return counts


def _count_fields_in_batch(
    texts: Sequence[str], range_cols: Sequence[Sequence[int]], check_tags: bool
) -> Iterator[tuple]:
    documents = list(map(parse, texts))
    value_groups = list(walk(documents))
    indices_by_kind = {
        "document": [
            doc_index for doc_index, doc in enumerate(documents) if doc is not None
        ],
        "damaged": [
            doc_index for doc_index, doc in enumerate(documents) if doc is None
        ],
        "bad_tag": list(_find_docs_with_bad_tags(value_groups)) if check_tags else [],
    }
    value_groups += [
        ValueGroup((), kind, [], doc_indices)
        for kind, doc_indices in indices_by_kind.items()
        if doc_indices
    ]

    seen = defaultdict(set)

    def count_new_docs(key: object, doc_indices: set[int]) -> int:
        previous_count = len(seen[key])
        seen[key] |= doc_indices
        return len(seen[key]) - previous_count

    for group in value_groups:
        path, doc_indices = format_path(group.steps) if group.steps else None, set(
            group.owners
        )
        counts = (
            len(group.owners),
            count_new_docs((path, group.kind), doc_indices),
            count_new_docs(path, doc_indices),
        )
        range_values = [
            [column[doc_index] for doc_index in doc_indices] for column in range_cols
        ]
        bounds = list(map(min, range_values)), list(map(max, range_values))
        yield group.steps, path, group.kind, *counts, *bounds


def _fits_decimal_column(digits: str) -> bool:
    """Return whether a ``$numberDecimal`` literal fits a decimal column without rounding."""
    if len(digits) <= _PLACES and "e" not in digits.lower():
        return True
    number = Context(MAX_PREC).normalize(
        decode("decimal", {"$numberDecimal": digits}) or 0
    )
    return number.adjusted() < _WHOLE_DIGITS and number.as_tuple().exponent >= -_PLACES


def _find_docs_with_bad_tags(value_groups: Iterable[ValueGroup]) -> set[int]:
    return {
        doc_index
        for _, kind, values, doc_indices in value_groups
        if kind in TAG_KINDS.values()
        for value, doc_index in zip(values, doc_indices)
        if decode(kind, value) is None
    }


def _canonical_text(value: Any) -> str:
    if isinstance(value, Decimal):
        return str(value.normalize(Context(MAX_PREC)) or 0)
    return str(value + 0.0 if isinstance(value, float) else value)


def _canonicalize(value: Any) -> Any:
    """Return a canonical form that compares equal exactly when values are semantically equal."""
    kind = kind_of(value)
    if kind == "object":
        return {
            name: child
            for name in value
            if (child := _canonicalize(value[name])) is not None
        }
    if kind == "array":
        return list(map(_canonicalize, value))
    decoded = decode(kind, value)
    if decoded is None:
        return None
    if kind in NUMBER_KINDS:
        return Decimal(str(decoded)) if decoded == decoded else "NaN"
    return kind, decoded
