"""SparkSession setup for the CLI. Library code uses the session supplied by the caller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Standard Parquet type: other engines can read it, and its statistics enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Document schemas produce large query plans, so cache generated code and shorten explain output.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get the active session or create one. Master, storage and catalogs come from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SPARK_CONFIG, **(config_overrides or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
