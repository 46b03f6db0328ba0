"""Auxiliary file outputs: staging copies, markers, previews and JSON Lines exports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from doclake.functions.rendering import to_csv_cell, to_extended_json
from doclake.functions.sql_text import quote_name
from doclake.operators.rows import head_rows, create_report_df, to_json_rows

PREVIEW_ROWS = 100

# Status written to the marker file when a run has nothing to publish.
MARKER_STATUS = "job_ran"

# Standard CSV: quotes are escaped by doubling and whitespace is preserved. Nulls are written as
# unquoted empty fields and empty strings as quoted ones.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def stage_parquet(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Write a Parquet staging copy of ``df``, overwriting ``path``."""
    df.write.parquet(path, mode="overwrite", compression=compression)


def write_empty_marker(spark: SparkSession, path: str) -> None:
    """Overwrite the one-row CSV marker that records that a job ran but published nothing."""
    marker_df = create_report_df(spark, [(MARKER_STATUS,)], "status string")
    marker_df.write.csv(path, mode="overwrite", header=True)


def read_marker(spark: SparkSession, path: str) -> DataFrame:
    """Read a marker file as a DataFrame with a single ``status`` column."""
    return spark.read.csv(
        path, schema="status string", header=True, enforceSchema=False
    )


def write_csv_preview(
    df: DataFrame, path: str, limit: int = PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> None:
    """Overwrite a single CSV file with a header and up to ``limit`` rows, nested values as JSON.

    The rows are collected before writing: a collect stops scanning once it has enough rows,
    whereas a write with a limit would launch a task for every file in the table.
    """
    cell_exprs = (
        to_csv_cell(quote_name(field.name), field.dataType) for field in df.schema
    )
    preview_rows = head_rows(df, limit, order_by).selectExpr(*cell_exprs).collect()
    preview_df = create_report_df(
        df.sparkSession, preview_rows, _build_string_schema(df.columns)
    )
    preview_df.coalesce(1).write.csv(path, mode="overwrite", **_CSV_OPTIONS)


def read_csv_preview(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a CSV preview as strings. Passing ``columns`` avoids an extra read of the header."""
    schema = None if columns is None else _build_string_schema(columns)
    # Spark also reads empty strings as null unless nullValue is a sentinel absent from the data.
    return spark.read.csv(
        path, schema, multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one plain JSON object per row, overwriting ``path``."""
    to_json_rows(df, n=None).write.mode("overwrite").text(path)


def write_tagged_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one Extended JSON document per row, the full refresh input format."""
    df.selectExpr(to_extended_json(df.schema)).write.mode("overwrite").text(path)


def _build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
