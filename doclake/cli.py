"""Command-line interface. Commands print one JSON report per line and exit with 1 on any failure."""

from __future__ import annotations

import dataclasses
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from doclake.jobs import change_feed, incremental
from doclake.jobs.checks import CHECK_TIMEOUT_SECONDS, CheckReport, run_table_checks
from doclake.jobs.compaction import TARGET_FILE_BYTES, compact_table
from doclake.jobs.journal import refresh_with_journal
from doclake.jobs.refresh import (
    RefreshReport,
    parquet_to_table,
    refresh_all,
    refresh_collection,
)
from doclake.jobs.scheduled import refresh_attach_check
from doclake.jobs.sql import SQL_TIMEOUT_SECONDS, run_sql
from doclake.plans.index import discover_plans
from doclake.session import create_session
from doclake.sources.collections import ConnectorSource, JsonLinesSource, Source
from doclake.sources.parquet import scan_parquet
from doclake.storage import files
from doclake.storage.catalog import SESSION_CATALOG
from doclake.storage.warehouse import FolderTable, Table, Warehouse

_LOAD_MODES = {
    "last-copies": incremental.publish_last_copies,
    "upsert": incremental.upsert_changed_documents,
    "append": incremental.append_documents,
    "starting-table": change_feed.publish_starting_table,
    "changes": change_feed.apply_changes,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    return options.command(create_session("doclake"), options) or 0


def _cmd_refresh(spark: SparkSession, options: Namespace) -> None:
    """replace a table by the current documents of its collection"""
    name_parts = (options.database, options.collection)
    report = refresh_collection(
        _create_source(options), *name_parts, _open_warehouse(spark, options)
    )
    _print_refresh(report, options.samples)


def _cmd_refresh_all(spark: SparkSession, options: Namespace) -> int:
    """refresh every collection below a folder of exports"""
    reports = refresh_all(
        JsonLinesSource(options.source), _open_warehouse(spark, options)
    )
    for report in reports:
        _print_refresh(report)
    return int(any(report.route == "failed" for report in reports))


def _run(spark: SparkSession, options: Namespace) -> int:
    """refresh a collection, register its table and smoke-check it, with one retry each"""
    name_parts = (options.database, options.collection)
    warehouse = _open_warehouse(spark, options)
    result = refresh_attach_check(
        _create_source(options), *name_parts, warehouse, timeout=options.timeout
    )
    _print_refresh(result.refresh, options.samples)
    return _print_checks(result.checks)


def _cmd_journal(spark: SparkSession, options: Namespace) -> int:
    """refresh and smoke-check a table once, and record each step in <table>_journal"""
    result = refresh_with_journal(
        _create_source(options),
        _table(spark, options),
        show=lambda event: _print_json(**event._asdict()),
        show_sample=_print_sample if options.samples else None,
    )
    return _print_checks(result.checks)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """publish a copy of a Parquet folder as a table"""
    _print_json(table_rows=parquet_to_table(options.input, _table(spark, options)))


def _cmd_load(spark: SparkSession, options: Namespace) -> None:
    """keep a table up in steps, from a Parquet folder of numbered lines or of changes"""
    table = _table(spark, options)
    _LOAD_MODES[options.mode](scan_parquet(spark, options.input), table)
    table.attach()
    _print_json(table_rows=table.count())


def _cmd_compact(spark: SparkSession, options: Namespace) -> None:
    """merge the small files of a table that is kept up in steps"""
    for compaction in compact_table(_table(spark, options), options.file_bytes):
        _print_json(**dataclasses.asdict(compaction))


def _cmd_check(spark: SparkSession, options: Namespace) -> int:
    """smoke-check a published table"""
    table = _table(spark, options)
    table.attach()
    return _print_checks(run_table_checks(table, timeout=options.timeout))


def _cmd_tables(spark: SparkSession, options: Namespace) -> None:
    """list the published tables, with the data folders that they no longer use"""
    for table in _open_warehouse(spark, options).attach_all():
        unused = table.unused_folders() if isinstance(table, FolderTable) else []
        _print_json(namespace=table.namespace, table=table.name, unused_folders=unused)


def _cmd_sql(spark: SparkSession, options: Namespace) -> None:
    """run a SQL statement over the published tables"""
    _open_warehouse(spark, options).attach_all()
    _write_or_show(
        run_sql(spark, options.statement, options.parameters, options.timeout), options
    )


def _cmd_plan(spark: SparkSession, options: Namespace) -> None:
    """run one of the ready-made plans over a chat service's data folder"""
    _write_or_show(discover_plans()[options.name](spark, options.data), options)


def _build_parser() -> ArgumentParser:
    warehouse, table, source, output = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the root folder of the tables"
    )
    warehouse.add_argument(
        "--catalog", default=SESSION_CATALOG, help="a configured table catalog"
    )
    warehouse.add_argument(
        "--branch", help="work on this branch of a versioned catalog"
    )
    table.add_argument("--database", required=True, help="also the table's namespace")
    table.add_argument("--collection", required=True, help="also the table's name")
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="JSON Lines exports, laid out as <database>/<collection>"
    )
    source_group.add_argument(
        "--connector", help="a Spark data source, such as a database's connector"
    )
    source.add_argument(
        "--options", type=json.loads, default={}, help="the connector's, as JSON"
    )
    source.add_argument(
        "--samples", action="store_true", help="also print some published rows"
    )
    output.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )

    parser = ArgumentParser(
        prog="doclake", description="Turn document collections into tables."
    )
    parser.add_argument("--quiet", action="store_true", help="log no progress")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("refresh", _cmd_refresh, source, table, warehouse)
    add_command("refresh-all", _cmd_refresh_all, warehouse).add_argument(
        "--source", required=True
    )
    run = add_command("run", _run, source, table, warehouse)
    run.add_argument(
        "--timeout", type=float, default=CHECK_TIMEOUT_SECONDS, help="per check"
    )
    add_command("journal", _cmd_journal, source, table, warehouse)
    add_command("publish", _publish, table, warehouse).add_argument(
        "--input", required=True
    )
    load = add_command("load", _cmd_load, table, warehouse)
    load.add_argument("mode", choices=_LOAD_MODES)
    load.add_argument("--input", required=True)
    compact = add_command("compact", _cmd_compact, table, warehouse)
    compact.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="target size"
    )
    check = add_command("check", _cmd_check, table, warehouse)
    check.add_argument(
        "--timeout", type=float, default=CHECK_TIMEOUT_SECONDS, help="per check"
    )
    add_command("tables", _cmd_tables, warehouse)
    sql = add_command("sql", _cmd_sql, warehouse, output)
    sql.add_argument("statement")
    sql.add_argument(
        "--parameters", type=json.loads, help="a JSON object for :name, a list for ?"
    )
    sql.add_argument(
        "--timeout", type=float, default=SQL_TIMEOUT_SECONDS, help="in seconds"
    )
    plan = add_command("plan", _cmd_plan, output)
    plan.add_argument(
        "name", choices=discover_plans(), metavar="name", help="one of: %(choices)s"
    )
    plan.add_argument("--data", required=True, help="the data folder")
    return parser


def _create_source(options: Namespace) -> Source:
    if options.connector:
        return ConnectorSource(options.connector, options.options)
    return JsonLinesSource(options.source)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = Warehouse(
        spark, files.qualify_path(spark, options.warehouse), catalog=options.catalog
    )
    return warehouse.branch(options.branch) if options.branch else warehouse


def _table(spark: SparkSession, options: Namespace) -> Table:
    return _open_warehouse(spark, options).table(options.database, options.collection)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)


def _print_refresh(report: RefreshReport, show_samples: bool = False) -> None:
    field_names = (field.name for field in dataclasses.fields(report) if field.repr)
    _print_json(**{name: getattr(report, name) for name in field_names})
    if show_samples:
        for row in (*report.sample_rows, *report.sample_json):
            _print_sample(row)


def _print_sample(row: Row | str) -> None:
    if isinstance(row, Row):
        _print_json(sample=row.asDict(recursive=True))
    else:
        _print_json(json_sample=row)


def _print_checks(report: CheckReport) -> int:
    for check in report.results:
        _print_json(**check.summary)
    _print_json(
        status=report.status, successful=report.successful, failed=report.failed
    )
    return int(report.failed > 0)


def _print_json(**report: object) -> None:
    print(json.dumps(report, default=str), flush=True)
