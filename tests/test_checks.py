"""Tests for table smoke checks and SQL execution with timeouts."""

from __future__ import annotations

import time

import pytest
from pyspark.errors import PySparkException

from doclake.jobs.checks import Check, run_table_checks
from doclake.jobs.sql import run_sql
from doclake.plans import tables
from tests.helpers import assert_rows_equal

LONG_RUNNING_QUERY = "SELECT max(hash(id)) FROM range(100000000000000)"


@pytest.fixture
def table(spark, table):
    table.replace(spark.range(7))
    return table


def test_checks_stop_after_successful_count(table):
    report = run_table_checks(table)
    assert [check.row_count for check in report.results] == [None, None, None, 7]
    assert report.status == "success"
    assert len(run_table_checks(table, run_all=True).results[4].rows) == 5


def test_records_executed_statements(table):
    result = run_table_checks(table).results[1]
    assert table.spark.sql(result.statement).collect() == result.rows


def test_result_size_is_unlimited_unless_max_rows_is_set(table):
    checks = [Check("large", "SELECT id FROM range(100001)")]
    assert len(run_table_checks(table, checks).results[0].rows) == 100_001
    assert (
        "more than 10 rows"
        in run_table_checks(table, checks, max_rows=10).results[0].error
    )


def test_checks_continue_after_failures_and_timeouts(table):
    statements = ["SELECT nothing", LONG_RUNNING_QUERY, "SELECT 1"]
    report = run_table_checks(
        table, [Check("own", sql) for sql in statements], timeout=3
    )
    assert [check.statement for check in report.results] == statements
    assert "UNRESOLVED_COLUMN" in report.results[0].error
    assert [check.error for check in report.results[1:]] == ["Timeout", None]
    assert (report.status, report.successful, report.failed) == (
        "partial_success",
        1,
        2,
    )


def test_reports_checks_for_existing_and_missing_tables(spark, odd_dir):
    result = tables.run_table_checks(spark, odd_dir)
    expected_existing = [
        ("tickets", n, True, 110 if n == 4 else None, 4, 0) for n in range(1, 5)
    ]
    expected_missing = [("missing", n, n < 4, None, 3, 2) for n in range(1, 6)]
    assert_rows_equal(result.drop("error"), expected_existing + expected_missing)
    assert all(bool(row.error) != row.success for row in result.collect())


def test_run_sql_binds_parameters_and_preserves_row_order(spark, table):
    statement = (
        "SELECT id, :note FROM IDENTIFIER(:table) WHERE id > :low ORDER BY id DESC"
    )
    result = run_sql(
        spark, statement, {"table": table.identifier, "low": 3, "note": "' OR '"}
    )
    assert result.collect() == [(n, "' OR '") for n in (6, 5, 4)]


def test_run_sql_raises_errors_eagerly(spark, table):
    with pytest.raises(PySparkException, match="no such order"):
        run_sql(spark, f"SELECT raise_error('no such order') FROM {table.identifier}")


def test_run_sql_cancels_query_on_timeout(spark):
    with pytest.raises(TimeoutError):
        run_sql(spark, LONG_RUNNING_QUERY, timeout=1)
    deadline = time.monotonic() + 30
    while spark.sparkContext.statusTracker().getActiveJobsIds():
        assert time.monotonic() < deadline
        time.sleep(0.1)
