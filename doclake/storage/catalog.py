"""Catalog helpers for creating and listing namespaces, listing tables and counting rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from doclake.functions.sql_text import quote_name, quote_text

SESSION_CATALOG = "spark_catalog"


def ensure_namespace(
    spark: SparkSession,
    namespace: str,
    catalog: str = SESSION_CATALOG,
    location: str | None = None,
) -> None:
    """Create a namespace if it does not exist."""
    location_clause = f" LOCATION {quote_text(location)}" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_name(catalog, namespace)}{location_clause}"
    )


def namespaces_statement(catalog: str = SESSION_CATALOG, prefix: str = "") -> str:
    """Build a ``SHOW NAMESPACES`` statement for a catalog, optionally filtered by ``prefix``."""
    like_clause = f" LIKE {quote_text(prefix + '*')}" if prefix else ""
    return f"SHOW NAMESPACES IN {quote_name(catalog)}{like_clause}"


def tables_statement(namespace: str, catalog: str = SESSION_CATALOG) -> str:
    """Build a ``SHOW TABLES`` statement for a namespace."""
    return f"SHOW TABLES IN {quote_name(catalog, namespace)}"


def count_statement(table: str, alias: str = "row_count") -> str:
    """Build a row count query. ``table`` must be a valid SQL identifier."""
    return (
        f"SELECT count(*) AS {quote_name(alias)} FROM IDENTIFIER({quote_text(table)})"
    )


def list_namespaces(
    spark: SparkSession, catalog: str = SESSION_CATALOG, prefix: str = ""
) -> DataFrame:
    """Return one row for each ``namespace`` in the catalog that starts with ``prefix``."""
    return spark.sql(namespaces_statement(catalog, prefix)).toDF("namespace")


def list_namespace_names(spark: SparkSession, catalog: str, prefix: str) -> list[str]:
    """Collect the result of :func:`list_namespaces` as a list of unquoted names."""
    return [
        row.namespace.strip("`")
        for row in list_namespaces(spark, catalog, prefix).collect()
    ]


def list_tables(
    spark: SparkSession,
    namespaces: Sequence[str] | None = None,
    catalog: str = SESSION_CATALOG,
    prefix: str = "",
) -> DataFrame:
    """List ``namespace`` and ``table_name`` for each table in ``namespaces`` or the whole catalog.

    Spark has no catalog-wide ``SHOW TABLES``, so each namespace that starts with ``prefix`` is
    queried separately. Temporary views are excluded.
    """
    if namespaces is None:
        namespaces = list_namespace_names(spark, catalog, prefix)
    listing_dfs = [
        spark.sql(tables_statement(namespace, catalog)) for namespace in namespaces
    ]
    if not listing_dfs:
        return spark.sql("SELECT '' AS namespace, '' AS table_name LIMIT 0")
    tables_df = reduce(DataFrame.union, listing_dfs).filter("NOT isTemporary")
    return tables_df.selectExpr("namespace", "tableName AS table_name")


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a published table by name. Supports predicate pushdown and column pruning."""
    return spark.table(table)


def count_table(spark: SparkSession, table: str, alias: str = "row_count") -> DataFrame:
    """Count a published table's rows using SQL, as a downstream reader would."""
    return spark.sql(count_statement(table, alias))
