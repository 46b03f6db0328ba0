"""Data profiling plans for the service's collections: fields, sizes, keys and references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doclake.operators import diff, estimates, integrity, profiling
from doclake.operators.documents import read_documents, read_latest_documents
from doclake.operators.inference import describe_schemas
from doclake.operators.rows import union_all
from doclake.plans.dataset import USER_EXPORTS, load_lines, load_table
from doclake.sources.collections import COLLECTION_COLUMNS
from doclake.storage.scratch import materialize

# SQL expression for each row's collection name, keyed by source table.
_COLLECTION_NAME_SQL = {
    "server_dump": "concat(db_name, '.', collection_name)",
    "conversation_export": "'conversations'",
    "user_export_new": "'users'",
    "call_feed": "'calls'",
}


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every field path in each collection of the server dump."""
    return describe_schemas(
        load_lines(spark, data_dir, "server_dump"), COLLECTION_COLUMNS
    )


def infer_schema_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer conversation fields from a 10% sample of the export."""
    return estimates.estimate_field_counts(
        load_table(spark, data_dir, "conversation_export")
    )


def profile_field_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value type per conversation field."""
    return profiling.profile_field_kinds(
        load_lines(spark, data_dir, "conversation_export")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the added fields, removed fields and type changes a ``users`` refresh would cause."""
    return profiling.detect_schema_drift(*_load_user_exports(spark, data_dir))


def diff_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users a refresh would add, remove or update, along with the changed fields."""
    return diff.diff_exports(*_load_user_exports(spark, data_dir))


def document_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile conversation schema variants, grouped by their set of top-level fields."""
    return profiling.profile_document_shapes(
        load_lines(spark, data_dir, "conversation_export")
    )


def field_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field names in the server dump that would collide in a case-insensitive table."""
    dump_df = load_lines(spark, data_dir, "server_dump")
    return profiling.find_field_name_collisions(dump_df, COLLECTION_COLUMNS)


def largest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest conversations and the main contributors to their size."""
    return profiling.find_largest_documents(
        load_table(spark, data_dir, "conversation_export")
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct value count of each field in the call feed."""
    return estimates.estimate_field_cardinality(
        load_lines(spark, data_dir, "call_feed")
    )


def approx_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate conversation size percentiles per tenant."""
    export_df = load_lines(spark, data_dir, "conversation_export")
    return estimates.profile_document_sizes(export_df, ["tenant_id"])


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find top-level values that occur in at least 1% of conversations."""
    return estimates.find_frequent_values(
        load_lines(spark, data_dir, "conversation_export")
    )


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each collection and report the cause."""
    lines_df = _load_collections(
        spark, data_dir, "server_dump", "conversation_export", "user_export_new"
    )
    return integrity.find_id_collisions(lines_df, ["collection"])


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely foreign keys: fields whose values mostly match a collection's IDs."""
    return integrity.discover_references(
        _load_collections(spark, data_dir, *_COLLECTION_NAME_SQL)
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in conversations, calls and tickets that have no matching document."""
    export_df = load_lines(spark, data_dir, "conversation_export")
    conversations_df = materialize(
        read_latest_documents(export_df, {"user_id": "id", "parent_id": "id"})
    )
    users_df = read_documents(
        load_lines(spark, data_dir, "user_export_new"), {"_id": "id"}
    )
    calls_df = read_latest_documents(
        load_lines(spark, data_dir, "call_feed"), {"conversation_id": "id"}
    )
    tickets_df = load_table(spark, data_dir, "staged_tickets")
    relationships = {
        "conversation_user": (conversations_df, "user_id", users_df),
        "conversation_parent": (conversations_df, "parent_id", conversations_df),
        "call_conversation": (calls_df, "conversation_id", conversations_df),
        "ticket_conversation": (tickets_df, "conversation_id", conversations_df),
    }
    violation_dfs = (
        integrity.find_dangling_references(*relationship).selectExpr(
            f"'{name}' AS link", "*"
        )
        for name, relationship in relationships.items()
    )
    return union_all(violation_dfs)


def _load_user_exports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [load_lines(spark, data_dir, name) for name in USER_EXPORTS]


def _load_collections(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    return union_all(
        load_lines(spark, data_dir, table_name).selectExpr(
            f"{_COLLECTION_NAME_SQL[table_name]} AS collection", "line_id", "doc"
        )
        for table_name in table_names
    )
