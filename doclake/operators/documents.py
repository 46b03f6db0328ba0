"""Parse JSON lines into typed rows.

A *document* is a line that is exactly one JSON object. Any other non-null text is a *malformed
line*. Each line is parsed once, in the JVM, and only its declared fields are extracted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions.fields import (
    Fields,
    InferredField,
    column_names,
    decode,
    parsed_type,
    read_value,
    with_column_names,
)
from doclake.functions.sql_text import (
    evaluate_once,
    named_struct,
    quote_name,
    quote_text,
)
from doclake.functions.values import PLAIN
from doclake.storage.scratch import materialize

# Spark's JSON parser ignores trailing content after the first value. To detect it, each line is
# parsed as the first element of an array and is valid only if this sentinel is the second.
_END_MARKER = "end_of_line_5d1c9a7e40b3"

_EMPTY_OBJECT_PATTERN = r"\A\s*\{\s*\}"

_ANY_TEXT = InferredField("string", (PLAIN,))

_DOCUMENT_SQL = (
    f"IF(_parsed.unparsed IS NULL AND get(_parsed.items, 1).{_END_MARKER} IS NOT NULL, "
    "get(_parsed.items, 0), NULL)"
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    f"'maxStringLen', '{2**31 - 1}', 'columnNameOfCorruptRecord', 'unparsed')"
)


def get_metadata_columns(lines: DataFrame) -> list[str]:
    """Return all column names except ``doc``, such as ``line_id`` and ``tenant_id``."""
    return [name for name in lines.columns if name != "doc"]


def read_lines(
    lines: DataFrame,
    fields: Fields,
    keep: Sequence[str] = (),
    *,
    text: str = "doc",
    inferred: bool = False,
    flag: str = "is_document",
) -> DataFrame:
    """Parse ``fields`` from every line, retaining malformed and null lines.

    The result has the ``keep`` columns of ``lines``, a boolean ``flag`` column that marks valid
    documents, and one column per field. Missing values, nulls, invalid type tags and type
    mismatches all read as null. If the fields were ``inferred`` from these same lines, all values
    are known to match the schema, and the parser builds nested fields directly.
    """
    top_level = fields if inferred else dict.fromkeys(fields, "value")
    envelope = {"items": [{**top_level, _END_MARKER: _ANY_TEXT}], "unparsed": _ANY_TEXT}
    parsed = with_column_names(_parse_json_sql(text, parsed_type(envelope)), envelope)

    if inferred:
        decoded = decode("_document", fields)
    else:
        decoded = named_struct(
            {
                column: read_value(f"_document.{quote_name(column)}", fields[name])
                for name, column in column_names(fields).items()
            }
        )

    passthrough = [quote_name(name) for name in keep]
    renames = zip(
        column_names(fields).values(), column_names(fields, [*keep, flag]).values()
    )
    field_exprs = (
        f"_decoded.{quote_name(old)} AS {quote_name(new)}" for old, new in renames
    )
    return (
        lines.selectExpr(*passthrough, evaluate_once(parsed, "_parsed"))
        .selectExpr(*passthrough, f"{_DOCUMENT_SQL} AS _document")
        .selectExpr(
            *passthrough,
            f"_document IS NOT NULL AS {flag}",
            evaluate_once(decoded, "_decoded"),
        )
        .selectExpr(*passthrough, flag, *field_exprs)
    )


def read_documents(
    lines: DataFrame,
    fields: Fields,
    keep: Sequence[str] = (),
    *,
    text: str = "doc",
    inferred: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and ``fields`` of each valid document; see :func:`read_lines`."""
    parsed = read_lines(
        lines, fields, keep, text=text, inferred=inferred, flag=_END_MARKER
    )
    return parsed.filter(_END_MARKER).drop(_END_MARKER)


def read_members(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per document, with all its top-level ``members`` as a map of raw VARIANTs."""
    parsed = _parse_json_sql(
        "doc", "STRUCT<items: ARRAY<MAP<STRING, VARIANT>>, unparsed: STRING>"
    )
    return (
        lines.selectExpr(*keep, evaluate_once(parsed, "_parsed"))
        .selectExpr(*keep, f"{_DOCUMENT_SQL} AS members")
        .filter("members IS NOT NULL")
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """Count valid ``documents`` and malformed lines (``damaged_lines``), returning a single row.

    ``has_fields`` is true if at least one document is non-empty.
    """
    has_fields_expr = f"NOT doc RLIKE {quote_text(_EMPTY_OBJECT_PATTERN)} AS has_fields"
    flagged_lines = lines.filter("doc IS NOT NULL").selectExpr("doc", has_fields_expr)
    return read_lines(flagged_lines, {}, ["has_fields"]).selectExpr(
        "count_if(is_document) AS documents",
        "count_if(NOT is_document) AS damaged_lines",
        "count_if(is_document AND has_fields) > 0 AS has_fields",
    )


def deduplicate_documents(
    documents: DataFrame, count_column: str | None = None
) -> DataFrame:
    """Keep the entire row with the highest ``line_id`` for each non-null ``_id``.

    Partial aggregation means that even a hot key shuffles only one row per task. If set,
    ``count_column`` names an output column holding the number of input rows per id.
    """
    other_columns = ", ".join(
        quote_name(name) for name in documents.columns if name != "_id"
    )
    count_columns = [count_column] if count_column else []
    return (
        documents.filter("_id IS NOT NULL")
        .groupBy("_id")
        .agg(
            F.expr(f"max_by(struct({other_columns}), line_id) AS _last"),
            *(F.count("*").alias(name) for name in count_columns),
        )
        .select("_id", "_last.*", *count_columns)
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the latest line for each id, with the id's occurrence count in ``n_copies``.

    This is :func:`deduplicate_documents` for raw lines. Duplicates are resolved using only ``_id``
    and ``line_id``, and only the results for duplicate or null ids are joined back. If there are
    few of those, no document text is shuffled.
    """
    ids = materialize(
        read_lines(lines, {"_id": "id"}, ["line_id"]).select("line_id", "_id")
    )
    stats = ids.groupBy("_id").agg(
        F.max("line_id").alias("last"), F.count("*").alias("n_copies")
    )
    duplicates = ids.join(materialize(stats.filter("n_copies > 1")), "_id")
    line_counts = (
        duplicates.selectExpr("line_id", "IF(line_id = last, n_copies, 0) AS n_copies")
        .union(ids.filter("_id IS NULL").selectExpr("line_id", "0"))
        .groupBy("line_id", "n_copies")
        .agg(F.count("*").alias("_deliveries"))
    )
    line_counts = materialize(line_counts)
    joined = lines.join(line_counts, "line_id", "left").fillna(
        {"n_copies": 1, "_deliveries": 1}
    )
    redelivered = lines.join(
        line_counts.filter("n_copies > 0 AND _deliveries > 1"), "line_id"
    )
    deduplicated = joined.filter("n_copies > 0 AND _deliveries = 1").union(
        redelivered.distinct()
    )
    return deduplicated.select(*lines.columns, "n_copies")


def read_latest_documents(
    lines: DataFrame, fields: Fields, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the latest document per id, with ``_id``, ``line_id``, ``keep`` and ``fields``."""
    return deduplicate_documents(
        read_documents(lines, {"_id": "id", **fields}, ["line_id", *keep])
    )


def _parse_json_sql(text: str, envelope_type: str) -> str:
    wrapped = (
        f"""concat('{{"items":[', {quote_name(text)}, ',{{"{_END_MARKER}":""}}]}}')"""
    )
    return f"from_json({wrapped}, {quote_text(envelope_type)}, {_STRICT_JSON_OPTIONS})"
