"""Validation of published tables: SQL smoke checks and row count reconciliation."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Row

from doclake.jobs.refresh import SAMPLE_ROWS, describe_error
from doclake.jobs.sql import within
from doclake.sources.parquet import scan_parquet
from doclake.storage import catalog, files
from doclake.storage.warehouse import Table

logger = logging.getLogger(__name__)

CHECK_TIMEOUT_SECONDS = 30.0


@dataclass(frozen=True)
class Check:
    """A smoke query, or a function that generates several queries whose results are concatenated.

    A ``conclusive`` check proves that the table is readable, so its success ends the run.
    """

    name: str
    statement: str | Callable[[], Sequence[str]]
    conclusive: bool = False


@dataclass(frozen=True)
class CheckResult:
    """A check's statement and its ``rows`` or ``error`` (``Timeout`` if it timed out)."""

    position: int
    name: str
    statement: str
    rows: list[Row] | None = dataclasses.field(default=None, repr=False)
    error: str | None = None

    @property
    def success(self) -> bool:
        return self.error is None

    @property
    def row_count(self) -> int | None:
        """The result of a successful ``count_rows`` check, otherwise None."""
        return (
            self.rows[0].row_count
            if self.name == "count_rows" and self.success
            else None
        )

    @property
    def summary(self) -> dict[str, object]:
        """The statement and its result or error. Sampled rows are reported only as a count."""
        result = self.row_count
        if self.success and result is None:
            result = (
                len(self.rows)
                if self.name == "first_rows"
                else list(map(list, self.rows))
            )
        return dict(
            check=self.name, statement=self.statement, answer=result, error=self.error
        )


@dataclass(frozen=True)
class CheckReport:
    """Check results in execution order, with summary counts."""

    results: list[CheckResult]

    @property
    def successful(self) -> int:
        return sum(result.success for result in self.results)

    @property
    def failed(self) -> int:
        return len(self.results) - self.successful

    @property
    def row_count(self) -> int | None:
        """The result of the ``count_rows`` check, if it succeeded."""
        return next(
            (
                result.row_count
                for result in self.results
                if result.row_count is not None
            ),
            None,
        )

    @property
    def status(self) -> str:
        return "partial_success" if self.failed else "success"


@dataclass(frozen=True)
class Reconciliation:
    """Source, staging and table row counts; None for a missing staging copy or table."""

    source_rows: int
    staged_rows: int | None
    table_rows: int | None

    @property
    def matches(self) -> bool:
        return self.source_rows == self.staged_rows == self.table_rows


def default_checks(table: Table) -> list[Check]:
    """Return checks that list namespaces and tables, count the table's rows and read five rows."""
    spark = table.spark
    catalog_name = table.warehouse.catalog
    prefix = table.warehouse.prefix

    def build_list_tables_statements() -> list[str]:
        namespaces = catalog.list_namespace_names(spark, catalog_name, prefix)
        return [
            catalog.tables_statement(namespace, catalog_name)
            for namespace in namespaces
        ]

    return [
        Check("list_namespaces", catalog.namespaces_statement(catalog_name, prefix)),
        Check("list_all_tables", build_list_tables_statements),
        Check(
            "list_namespace_tables",
            catalog.tables_statement(table.catalog_namespace, catalog_name),
        ),
        Check("count_rows", catalog.count_statement(table.identifier), conclusive=True),
        Check("first_rows", f"SELECT * FROM {table.identifier} LIMIT {SAMPLE_ROWS}"),
    ]


def run_table_checks(
    table: Table,
    checks: Sequence[Check] | None = None,
    timeout: float = CHECK_TIMEOUT_SECONDS,
    run_all: bool = False,
    max_rows: int | None = None,
) -> CheckReport:
    """Run smoke checks in order, each limited to ``timeout`` seconds, and record every result.

    A failure never stops later checks. A successful conclusive check does, unless ``run_all`` is
    set. All result rows are collected for the report; a check that exceeds ``max_rows`` fails.
    """
    results = []
    for position, check in enumerate(
        default_checks(table) if checks is None else checks, start=1
    ):
        results.append(_run_check(table, position, check, timeout, max_rows))
        logger.info(
            "Checked %s: %s", results[-1].statement, results[-1].error or "succeeded"
        )
        if check.conclusive and results[-1].success and not run_all:
            break
    return CheckReport(results)


def reconcile_counts(source_rows: int, table: Table) -> Reconciliation:
    """Compare the source row count with fresh counts of the staging copy and the table."""
    is_staged = files.exists(table.spark, table.staging_path)
    staged_rows = (
        scan_parquet(table.spark, table.staging_path).count() if is_staged else None
    )
    return Reconciliation(source_rows, staged_rows, table.count())


def _run_check(
    table: Table, position: int, check: Check, timeout: float, max_rows: int | None
) -> CheckResult:
    statements = [] if callable(check.statement) else [check.statement]

    def fetch_rows() -> list[Row]:
        if callable(check.statement):
            statements.extend(check.statement())
        rows = []
        for result_df in map(table.spark.sql, statements):
            rows += (
                result_df.collect()
                if max_rows is None
                else result_df.take(max_rows + 1)
            )
        if max_rows is not None and len(rows) > max_rows:
            raise ValueError(
                f"more than {max_rows} rows; use run_sql for large results"
            )
        return rows

    try:
        outcome = {"rows": within(table.spark, timeout, fetch_rows)}
    except TimeoutError:
        outcome = {"error": "Timeout"}
    except Exception as error:
        outcome = {"error": describe_error(error)}
    return CheckResult(position, check.name, "; ".join(statements), **outcome)
