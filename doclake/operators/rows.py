"""Helpers for typed DataFrames: key normalization, row counts, top-N rows and JSON samples."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType
from pyspark.sql.pandas.types import to_arrow_schema

from doclake.functions.rendering import MILLISECOND_FORMAT, to_csv_cell, to_plain_json
from doclake.functions.sql_text import let
from doclake.functions.values import id_text

Result = TypeVar("Result")


def normalize_id(df: DataFrame) -> DataFrame:
    """Convert the ``_id`` column (case-sensitive) to a string, if present, keeping its position.

    Intended for rows that a connector has already typed. Tagged and composite keys get the same id
    string as in an export, binary keys are base64-encoded, and no rows are dropped.
    """
    if "_id" not in df.columns:
        return df
    data_type = df.schema["_id"].dataType
    if isinstance(data_type, VariantType):
        id_sql = id_text("_id")
    elif isinstance(data_type, (StructType, ArrayType, MapType)):
        id_sql = let("_key", f"parse_json({to_plain_json('_id')})", id_text("_key"))
    else:
        id_sql = to_csv_cell("_id", data_type)
    return df.withColumn("_id", F.expr(id_sql))


def is_empty(df: DataFrame) -> bool:
    """Return whether ``df`` has no rows or no columns, and so has nothing to publish."""
    return not df.columns or df.isEmpty()


def count_rows(df: DataFrame) -> DataFrame:
    """Return the exact number of rows as ``row_count``."""
    return df.agg(F.count("*").alias("row_count"))


def write_and_count(
    df: DataFrame, write_fn: Callable[[DataFrame], Result]
) -> tuple[Result, int]:
    """Call ``write_fn`` and return its result and the written row count, without an extra scan."""
    observation = Observation()
    result = write_fn(df.observe(observation, F.expr("count(*) AS n_rows")))
    return result, observation.get["n_rows"]


def head_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by``, without a full sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_rows(
    df: DataFrame, n: int, order_sql: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by ``order_sql``, overall or ``per`` group, with a ``position``.

    Spark applies the limit in every task before the shuffle, so skewed groups add no extra cost.
    """
    partition_clause = f"PARTITION BY {', '.join(per)}" if per else ""
    ranked_df = df.selectExpr(
        f"row_number() OVER ({partition_clause} ORDER BY {order_sql}) AS position", "*"
    )
    return ranked_df.where(f"position <= {n:d}")


def to_json_rows(
    df: DataFrame,
    n: int | None = 10,
    order_by: Sequence[str] = (),
    timestamp_format: str = MILLISECOND_FORMAT,
) -> DataFrame:
    """Serialize ``n`` rows (all if None) to one ``json`` object each, omitting null fields."""
    selected_df = df if n is None else head_rows(df, n, order_by)
    return selected_df.selectExpr(
        f"{to_plain_json('struct(*)', timestamp_format)} AS json"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_report_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from a job's report rows, using Arrow to avoid any Spark tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = pa.array(
        [tuple(row) for row in rows], pa.struct(to_arrow_schema(struct_type))
    )
    table = pa.Table.from_batches([pa.RecordBatch.from_struct_array(values)])
    return spark.createDataFrame(table, struct_type)
