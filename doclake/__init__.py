"""Load schemaless document collections into tables, keep them up to date, and report on them."""

from doclake.jobs.checks import reconcile_counts, run_table_checks
from doclake.jobs.refresh import parquet_to_table, refresh_all, refresh_collection
from doclake.jobs.scheduled import refresh_attach_check
from doclake.jobs.sql import run_sql
from doclake.operators.documents import read_documents
from doclake.operators.inference import infer_schema
from doclake.sources.collections import (
    ConnectorSource,
    JsonLinesSource,
    scan_collection,
)
from doclake.storage.documents import read_fields
from doclake.storage.warehouse import Warehouse

__all__ = [
    "ConnectorSource",
    "JsonLinesSource",
    "Warehouse",
    "infer_schema",
    "parquet_to_table",
    "read_documents",
    "read_fields",
    "refresh_all",
    "refresh_collection",
    "run_sql",
    "run_table_checks",
    "scan_collection",
]
