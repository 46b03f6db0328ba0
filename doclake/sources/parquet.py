"""Path-based Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Passing ``schema`` skips the schema inference job."""
    return spark.read.load(path, "parquet", schema)
