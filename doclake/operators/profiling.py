"""Exact profiles of collections and tables: fields, types, shapes, sizes and column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    TimestampType,
    VariantType,
)

from doclake.functions.contents import max_value_lengths, count_fields
from doclake.functions.sql_text import named_struct, quote_name, quote_text
from doclake.functions.text import lower_ascii, join_sorted_names
from doclake.operators.documents import read_documents
from doclake.operators.rows import top_rows
from doclake.storage.scratch import materialize_with_metrics


def profile_field_kinds(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each type at each path and report the first line with that type.

    A low ``share`` of documents indicates a rare field; multiple types at a path indicate a conflict.
    """
    totals = (
        count_fields(lines, ranges=["line_id"])
        .groupBy("path", "kind")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_documents").alias("n_documents"),
            F.expr("min(lowest[0]) AS first_line_id"),
        )
    )
    document_count_sql = "max(IF(kind = 'document', n_documents, NULL))"
    materialized_totals, metrics = materialize_with_metrics(
        totals, documents=document_count_sql
    )
    share = F.col("n_documents") / F.lit(metrics["documents"])
    return materialized_totals.filter("path IS NOT NULL").select(
        "path", "kind", "n_values", "n_documents", share.alias("share"), "first_line_id"
    )


def detect_schema_drift(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Classify each path as added, removed, retyped or unchanged between two sets of lines."""
    combined_lines = old_lines.selectExpr("'old' AS side", "doc").union(
        new_lines.selectExpr("'new' AS side", "doc")
    )
    agg_exprs = []
    for side in ("old", "new"):
        document_count_sql = f"sum(IF(side = '{side}', n_holders, 0))"
        kinds_sql = join_sorted_names(
            f"collect_set(IF(side = '{side}' AND kind != 'null', kind, NULL))"
        )
        agg_exprs += [
            F.expr(f"{document_count_sql} AS {side}_documents"),
            F.expr(f"IF({document_count_sql} > 0, {kinds_sql}, NULL) AS {side}_kinds"),
        ]
    change_sql = """
        CASE WHEN old_documents = 0 THEN 'added'
             WHEN new_documents = 0 THEN 'removed'
             WHEN old_kinds != new_kinds THEN 'retyped'
             ELSE 'same' END AS change"""
    return (
        count_fields(combined_lines, ["side"])
        .filter("path IS NOT NULL")
        .groupBy("path")
        .agg(*agg_exprs)
        .selectExpr(
            "path",
            change_sql,
            "old_kinds",
            "new_kinds",
            "old_documents",
            "new_documents",
        )
    )


def profile_document_shapes(lines: DataFrame) -> DataFrame:
    """Count documents and tenants for each distinct set of top-level field names."""
    return (
        read_documents(lines, {}, ["line_id", "tenant_id", "doc"])
        .groupBy(F.expr(f"{join_sorted_names('json_object_keys(doc)')} AS shape"))
        .agg(
            F.count("*").alias("n_documents"),
            F.count_distinct("tenant_id").alias("n_tenants"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def find_field_name_collisions(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find paths in each ``by`` group that differ only in ASCII case, and flag the most common."""
    partition_clause = f"PARTITION BY {', '.join([*by, 'folded_path'])}"
    return (
        count_fields(lines, by)
        .filter("path IS NOT NULL")
        .groupBy(*by, "path")
        .agg(F.sum("n_holders").alias("n_documents"))
        .selectExpr(*by, "path", f"{lower_ascii('path')} AS folded_path", "n_documents")
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY n_documents DESC, path) = 1 AS commonest",
            f"count(*) OVER ({partition_clause}) AS n_spellings",
        )
        .filter("n_spellings > 1")
        .drop("n_spellings")
    )


def find_largest_documents(lines: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` largest documents in bytes, with their maximum array and string lengths.

    Lines are ranked by size alone, so no text is shuffled and only the top candidates are parsed.
    If too many of those are malformed, all lines are parsed and ranked again.
    """
    lines_with_size = lines.selectExpr(
        "line_id", "CAST(octet_length(doc) AS BIGINT) AS n_bytes", "doc"
    )

    def get_largest_line_ids(df: DataFrame, limit: int) -> list[int]:
        ranked_df = df.select("line_id", "n_bytes").orderBy(
            F.desc("n_bytes"), "line_id"
        )
        return [row.line_id for row in ranked_df.take(limit)]

    def parse_lines(line_ids: list[int]) -> DataFrame:
        selected_lines = lines_with_size.filter(
            f"line_id IN ({', '.join(map(str, line_ids)) or 'NULL'})"
        )
        return read_documents(selected_lines, {"_id": "id"}, lines_with_size.columns)

    largest_line_ids = get_largest_line_ids(lines_with_size, 2 * n)
    candidates, metrics = materialize_with_metrics(
        parse_lines(largest_line_ids), found="count(*)"
    )
    if metrics["found"] < n and len(largest_line_ids) == 2 * n:
        candidates = parse_lines(
            get_largest_line_ids(
                read_documents(lines_with_size, {}, ["line_id", "n_bytes"]), n
            )
        )

    return (
        top_rows(candidates, n, "n_bytes DESC, line_id")
        .withColumn("longest", max_value_lengths("doc"))
        .select("position", "line_id", "_id", "n_bytes", "longest.*")
    )


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and a min/max for each column of a typed table.

    The min/max uses the value for numbers, epoch seconds for dates and timestamps, 0 or 1 for
    booleans, and the length for strings, binary, arrays and maps. One scan covers all columns.
    """
    stats_structs = []
    for field in df.schema:
        column = quote_name(field.name)
        measure = f"CAST({_measure_sql(column, field.dataType)} AS DOUBLE)"
        stats_exprs = {
            "column_name": quote_text(field.name),
            "n_rows": "count(*)",
            "n_null": f"count_if({column} IS NULL)",
            "n_distinct": f"count(DISTINCT {_comparable_value_sql(column, field.dataType)})",
            "low": f"min({measure})",
            "high": f"max({measure})",
        }
        stats_structs.append(named_struct(stats_exprs))
    stats_df = df.selectExpr(f"array({', '.join(stats_structs)}) AS columns")
    return stats_df.select(F.inline("columns"))


def _measure_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, (NumericType, BooleanType)):
        return column
    if isinstance(data_type, TimestampType):
        return f"unix_micros({column}) / 1e6"
    if isinstance(data_type, DateType):
        return f"unix_date({column}) * 86400L"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"length({column})"
    if isinstance(data_type, (ArrayType, MapType)):
        return f"IF({column} IS NULL, NULL, size({column}))"
    return "NULL"


def _comparable_value_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, MapType):
        return f"sort_array(map_entries({column}))"
    return f"to_json({column})" if isinstance(data_type, VariantType) else column
