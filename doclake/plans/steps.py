"""Plans that run individual refresh steps, for testing a source before publishing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doclake.analytics.calls import flatten_calls
from doclake.analytics.fields import CALL_FIELDS, USER_FIELDS, select_fields
from doclake.jobs.refresh import refresh_all
from doclake.operators import integrity, rows
from doclake.operators.declared import scan_with_schema_violations
from doclake.operators.documents import read_documents
from doclake.operators.inference import evolve_schema
from doclake.operators.schemas import DocumentSchema
from doclake.plans.dataset import (
    DATABASE,
    USER_EXPORTS,
    land_export,
    land_server,
    load_lines,
    load_table,
    create_scratch_table,
    create_scratch_warehouse,
)
from doclake.sources import collections
from doclake.sources.parquet import scan_parquet
from doclake.storage import outputs
from doclake.storage.warehouse import Warehouse, is_valid_name
from doclake.threads import map_in_parallel

_USER_SCALARS = select_fields(
    USER_FIELDS, "_id", "name", "email", "signup_at", "verified", "credit"
)


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all users from the new export's JSON Lines files using an inferred schema."""
    collection = land_export(spark, data_dir, "user_export_new", "users").scan(
        spark, DATABASE, "users"
    )
    return collection.schema.read(collection.rows, _USER_SCALARS)


def scan_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the new user export with a declared schema, reporting mismatches and unknown fields."""
    fields = select_fields(
        USER_FIELDS, "_id", "email", "level", "credit", "born_at", "address.city"
    )
    users_df = scan_with_schema_violations(
        load_lines(spark, data_dir, "user_export_new"), fields, ["line_id"]
    )
    return users_df.select(
        *("address.city" if name == "address" else name for name in users_df.columns)
    )


def decode_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each call's type tags using an inferred schema and select one field of each type."""
    decoded = collections.decode_types(load_lines(spark, data_dir, "call_feed"))
    fields = select_fields(
        CALL_FIELDS,
        "_id",
        "started_at",
        "score",
        "cost",
        "streamed",
        "usage.output_tokens",
    )
    return decoded.schema.read(decoded.rows, fields).selectExpr(
        "* EXCEPT (usage)", "usage.*"
    )


def decode_tagged_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivered call using a declared schema, including nested objects and arrays."""
    return flatten_calls(load_lines(spark, data_dir, "call_feed"))


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and normalized string value of each document ID in the server dump."""
    return integrity.normalize_ids(load_lines(spark, data_dir, "server_dump"))


def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each user's ``_id`` from its original type to a string."""
    export_df = load_lines(spark, data_dir, "user_export_new")
    return rows.normalize_id(read_documents(export_df, {"_id": "value"}, ["line_id"]))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in the call feed."""
    return rows.count_rows(read_documents(load_lines(spark, data_dir, "call_feed"), {}))


def is_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each collection in the server dump is empty (no rows or no columns)."""
    collections_by_name = _scan_server(spark, data_dir)
    return rows.create_report_df(
        spark,
        [
            (*name_parts, collection.documents, collection.is_empty())
            for name_parts, collection in collections_by_name.items()
        ],
        "db_name string, collection_name string, source_rows bigint, is_empty boolean",
    )


def write_empty_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a marker for each empty collection in the server dump and read the markers back."""
    warehouse = create_scratch_warehouse(spark)
    markers = []
    for name_parts, collection in _scan_server(spark, data_dir).items():
        if collection.is_empty() and all(map(is_valid_name, name_parts)):
            path = warehouse.table(*name_parts).marker_path
            outputs.write_empty_marker(spark, path)
            markers.append(
                (*name_parts, outputs.read_marker(spark, path).first().status)
            )
    return rows.create_report_df(
        spark, markers, "db_name string, collection_name string, status string"
    )


def stage_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the full old user export, overwrite it with the new one and read selected fields."""
    path = create_scratch_table(spark, "users").staging_path
    for export_name in USER_EXPORTS:
        lines_df = load_lines(spark, data_dir, export_name)
        schema = evolve_schema(DocumentSchema.keyed(), lines_df)
        outputs.stage_parquet(schema.decode(lines_df), path)
    return schema.read(scan_parquet(spark, path), _USER_SCALARS)


def ensure_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create namespaces for collections with valid names and count collections per namespace."""
    warehouse = create_scratch_warehouse(spark)
    dump_df = load_table(spark, data_dir, "server_dump")
    collection_names = (
        dump_df.select(*collections.COLLECTION_COLUMNS).distinct().collect()
    )
    valid_names = [
        name_parts
        for name_parts in collection_names
        if all(map(is_valid_name, name_parts))
    ]
    for name_parts in valid_names:
        warehouse.table(*name_parts).ensure_namespace()
    collections_df = rows.create_report_df(
        spark, valid_names, "namespace string, collection_name string"
    )
    counts_df = (
        collections_df.groupBy("namespace")
        .count()
        .withColumnRenamed("count", "n_collections")
    )
    return warehouse.list_namespaces().join(counts_df, "namespace", "left")


def list_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the server's collections and list the catalog's namespaces."""
    return _publish_server(spark, data_dir).list_namespaces()


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the server's collections and list all tables in the catalog."""
    return _publish_server(spark, data_dir).list_tables()


def _scan_server(
    spark: SparkSession, data_dir: str
) -> dict[tuple[str, str], collections.Collection]:
    source = land_server(spark, data_dir)
    collection_names = source.list_collections(spark)
    return dict(
        zip(
            collection_names,
            map_in_parallel(
                spark,
                lambda name_parts: source.scan(spark, *name_parts),
                collection_names,
            ),
        )
    )


def _publish_server(spark: SparkSession, data_dir: str) -> Warehouse:
    """Publish each non-empty collection with a valid name to a new scratch warehouse."""
    warehouse = create_scratch_warehouse(spark)
    refresh_all(land_server(spark, data_dir), warehouse)
    return warehouse
