"""Helpers for the chat service's data directory, which contains one ``<name>.parquet`` per table.

``conversation_export``, ``user_export_old``, ``user_export_new``
    raw JSON exports of the ``conversations`` and ``users`` collections
``conversation_changes``, ``call_feed``
    the change feed for ``conversations`` and the streaming feed for ``calls``
``server_dump``
    raw JSON lines from the server's other collections
``staged_tickets``, ``tenants``
    typed tables
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from doclake.sources.collections import JsonLinesSource, land_collection, land_dump
from doclake.sources.parquet import scan_parquet
from doclake.storage import files
from doclake.storage.scratch import scratch_path
from doclake.storage.warehouse import FolderTable, Warehouse
from doclake.streaming.arrivals import CHANGE_FEED_SCHEMA, LINE_FEED_SCHEMA
from doclake.threads import map_in_parallel

DATABASE = "chat"
USER_EXPORTS = ("user_export_old", "user_export_new")

# Schemas of the tables that store raw JSON strings.
_LINE_SCHEMAS = {
    "conversation_export": "line_id bigint, tenant_id bigint, doc string",
    "conversation_changes": CHANGE_FEED_SCHEMA,
    "call_feed": LINE_FEED_SCHEMA,
    "user_export_old": "line_id bigint, doc string",
    "user_export_new": "line_id bigint, doc string",
    "server_dump": "line_id bigint, db_name string, collection_name string, doc string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return files.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from the data directory using its stored schema."""
    return scan_parquet(spark, table_path(data_dir, name))


def load_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an export or feed from the data directory using its predefined schema."""
    return scan_parquet(spark, table_path(data_dir, name), _LINE_SCHEMAS[name])


def land_export(
    spark: SparkSession, data_dir: str, name: str, collection: str
) -> JsonLinesSource:
    """Write an export to a landing directory as a JSON Lines collection."""
    root = scratch_path(spark, "landing")
    return land_collection(
        load_lines(spark, data_dir, name), root, DATABASE, collection
    )


def land_users(spark: SparkSession, data_dir: str) -> list[JsonLinesSource]:
    """Write the old and new ``users`` exports as separate JSON Lines sources."""
    return map_in_parallel(
        spark, lambda name: land_export(spark, data_dir, name, "users"), USER_EXPORTS
    )


def land_server(spark: SparkSession, data_dir: str) -> JsonLinesSource:
    """Write the server dump as one JSON Lines directory per collection."""
    return land_dump(
        load_table(spark, data_dir, "server_dump"), scratch_path(spark, "landing")
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse with a unique prefix to avoid collisions between runs."""
    return Warehouse(spark, scratch_path(spark, "warehouse"), _generate_run_prefix())


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen a warehouse as a new reader, with the same root and no registered tables."""
    return Warehouse(warehouse.spark, warehouse.root, _generate_run_prefix())


def create_scratch_table(spark: SparkSession, name: str) -> FolderTable:
    """Return a table handle for the service's database in a new scratch warehouse."""
    return FolderTable(create_scratch_warehouse(spark), DATABASE, name)


def publish_scratch_table(df: DataFrame, name: str) -> FolderTable:
    """Publish a DataFrame as a table in a new scratch warehouse."""
    table = create_scratch_table(df.sparkSession, name)
    table.replace(df)
    return table


def _generate_run_prefix() -> str:
    return f"run_{uuid.uuid4().hex[:10]}_"
