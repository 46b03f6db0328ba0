"""Plans that publish, validate, query and export the service's typed tickets table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclake.jobs import checks, refresh, sql
from doclake.operators import rows
from doclake.operators.profiling import compute_column_stats
from doclake.plans.dataset import (
    DATABASE,
    load_table,
    reopen_warehouse,
    create_scratch_table,
    publish_scratch_table,
    table_path,
)
from doclake.storage import catalog, outputs
from doclake.storage.scratch import scratch_path
from doclake.threads import run_in_parallel

TICKETS_BY_PLAN_AND_TEAM = """
    SELECT tenant.plan_name,
           ticket.assignee.team AS team,
           count(*) AS n_tickets,
           count_if(ticket.priority >= :min_priority) AS n_high,
           sum(ticket.refund) AS refund
    FROM IDENTIFIER(:tickets) AS ticket
    LEFT JOIN IDENTIFIER(:tenants) AS tenant USING (tenant_id)
    GROUP BY ALL
"""

# Flat projection to check that string, timestamp, decimal, nested and binary values round-trip.
_TICKET_SUMMARY = (
    "_id",
    "subject",
    "opened_at",
    "refund",
    "assignee.team",
    "CAST(array_size(history) AS BIGINT) AS n_history",
    "lower(hex(digest)) AS digest_hex",
)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged tickets by path and return their summary columns."""
    return _tickets(spark, data_dir).selectExpr(*_TICKET_SUMMARY)


def parquet_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged Parquet data as ``tickets`` and return its summary columns."""
    table = create_scratch_table(spark, "tickets")
    refresh.parquet_to_table(table_path(data_dir, "staged_tickets"), table)
    return table.read().selectExpr(*_TICKET_SUMMARY)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``tickets``, then overwrite its data and schema with a query on the same table."""
    table = publish_scratch_table(_tickets(spark, data_dir), "tickets")
    table.replace(table.read().selectExpr(*_TICKET_SUMMARY))
    return table.read()


def attach_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``tickets``, register it as a new reader would and return its summary columns."""
    table = publish_scratch_table(_tickets(spark, data_dir), "tickets")
    table.detach()
    reopened_table = reopen_warehouse(table.warehouse).table(DATABASE, table.name)
    reopened_table.attach()
    return reopened_table.read().selectExpr(*_TICKET_SUMMARY)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``tickets``, read it by name and explode history into one row per state change."""
    table = publish_scratch_table(_tickets(spark, data_dir), "tickets")
    changes_df = catalog.scan_table(spark, table.identifier).selectExpr(
        "_id", "posexplode(history) AS (position, change)"
    )
    return changes_df.select("_id", "position", "change.*")


def count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``tickets`` and count its rows using SQL."""
    return catalog.count_table(
        spark, publish_scratch_table(_tickets(spark, data_dir), "tickets").identifier
    )


def run_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the published ``tickets`` and a nonexistent table; return results and totals."""
    tickets_table = publish_scratch_table(_tickets(spark, data_dir), "tickets")
    results = []
    for target in (tickets_table, tickets_table.warehouse.table(DATABASE, "missing")):
        report = checks.run_table_checks(target)
        for check in report.results:
            outcome = (check.position, check.success, check.row_count, check.error)
            results.append((target.name, *outcome, report.successful, report.failed))
    return rows.create_report_df(
        spark,
        results,
        "target string, position int, success boolean, row_count bigint, error string, "
        "successful bigint, failed bigint",
    )


def run_sql(spark: SparkSession, data_dir: str, min_priority: int = 3) -> DataFrame:
    """Publish tickets and tenants, then aggregate tickets by plan and team in one SQL query."""
    tickets_table = create_scratch_table(spark, "tickets")
    tenants_table = tickets_table.warehouse.table(DATABASE, "tenants")
    run_in_parallel(
        spark,
        lambda: tickets_table.replace(_tickets(spark, data_dir)),
        lambda: tenants_table.replace(load_table(spark, data_dir, "tenants")),
    )
    identifiers = {
        "tickets": tickets_table.identifier,
        "tenants": tenants_table.identifier,
    }
    return sql.run_sql(
        spark, TICKETS_BY_PLAN_AND_TEAM, {**identifiers, "min_priority": min_priority}
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five tickets ordered by ID."""
    tickets_df = _tickets(spark, data_dir).select(
        "_id", "tenant_id", "subject", "opened_at"
    )
    return rows.top_rows(tickets_df, refresh.SAMPLE_ROWS, "_id")


def to_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten tickets ordered by ID, serialized as JSON."""
    return rows.to_json_rows(
        _tickets(spark, data_dir), refresh.JSON_SAMPLE_ROWS, ["_id"]
    )


def write_csv_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 100 tickets ordered by ID to CSV, then read and parse the file."""
    path = create_scratch_table(spark, "tickets").preview_path
    outputs.write_csv_preview(_tickets(spark, data_dir), path, order_by=["_id"])
    return outputs.read_csv_preview(spark, path).selectExpr(
        "_id",
        "subject",
        "CAST(refund AS DECIMAL(18,2)) AS refund",
        "from_json(assignee, 'team string').team AS team",
        "json_array_length(tags) AS n_tags",
        "digest",
    )


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all tickets as plain JSON Lines, then read them back and extract selected fields."""
    path = scratch_path(spark, "export")
    outputs.write_json_lines(_tickets(spark, data_dir), path)
    parse_expr = "from_json(value, '_id string, subject string, opened_at string, digest string')"
    return (
        spark.read.text(path)
        .selectExpr("value AS json", f"{parse_expr} AS line")
        .selectExpr(
            "line._id",
            "json",
            "size(json_object_keys(json)) AS n_members",
            "line.subject",
            "line.opened_at",
            "line.digest",
        )
    )


def export_tagged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all tickets as type-tagged JSON and read them back with selected raw tag values."""
    path = scratch_path(spark, "export")
    outputs.write_tagged_json(_tickets(spark, data_dir), path)
    json_paths = {
        "tenant_text": "$.tenant_id.$numberLong",
        "opened_text": "$.opened_at.$date.$numberLong",
        "refund_text": "$.refund.$numberDecimal",
        "digest_text": "$.digest.$binary.base64",
        "first_change_text": "$.history[0].changed_at.$date.$numberLong",
    }
    value_columns = (
        F.variant_get("line", json_path, "string").alias(name)
        for name, json_path in json_paths.items()
    )
    lines_df = spark.read.text(path).selectExpr(
        "value AS doc", "parse_json(value) AS line"
    )
    return lines_df.select(
        F.variant_get("line", "$._id", "string").alias("_id"), "doc", *value_columns
    )


def table_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and min/max of each ticket column."""
    return compute_column_stats(_tickets(spark, data_dir))


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "staged_tickets")
