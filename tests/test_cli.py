"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import json
from unittest.mock import ANY

import pytest

from doclake.cli import main
from tests.helpers import assert_rows_equal, write_jsonl_source, make_lines_df


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Run a command against an isolated warehouse and return its exit status and JSON reports."""

    def run_command(*args):
        status = main([*map(str, args), "--warehouse", str(tmp_path / "warehouse")])
        return status, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_refresh_check_and_query(spark, run, tmp_path):
    source = write_jsonl_source(
        tmp_path / "in", {"_id": 1, "n": 5}, {"_id": 2}, folder="sales/orders"
    )
    table_args = ("--database", "sales", "--collection", "orders")
    status, reports = run("check", *table_args)
    assert (status, reports[-1]["status"]) == (1, "partial_success")

    status, reports = run("run", "--source", source.root, *table_args)
    assert (status, reports[0]["table_rows"], reports[-1]["status"]) == (
        0,
        2,
        "success",
    )
    assert [
        report["answer"] for report in reports if report.get("check") == "count_rows"
    ] == [2]
    expected = [reports[0] | {"seconds": ANY}]
    assert run("refresh", "--source", source.root, *table_args) == (0, expected)
    assert run("refresh-all", "--source", source.root) == (0, expected)

    _, (table_info,) = run("tables")
    assert (table_info["table"], len(table_info["unused_folders"])) == ("orders", 2)
    statement = "SELECT _id FROM sales.orders WHERE n = :n"
    run("sql", statement, "--parameters", '{"n": 5}', "--output", tmp_path / "result")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), [("1",)])


@pytest.mark.parametrize("command", ["refresh", "journal"])
def test_logs_progress_and_prints_samples_only_on_request(
    run, caplog, tmp_path, command
):
    # The note is synthetic test data.
    source = write_jsonl_source(
        tmp_path / "in", {"note": "private"}, folder=f"notes/{command}"
    )
    args = (
        command,
        "--source",
        source.root,
        "--database",
        "notes",
        "--collection",
        command,
    )
    assert "private" not in repr(run(*args))
    assert all(
        line in caplog.text
        for line in ("refresh started", "read 1 rows", "refresh ended")
    )
    _, reports = run(*args, "--samples")
    assert {"sample": {"note": "private"}} in reports
    assert {
        "json_sample": '{"note":"private"}'
    } in reports and "private" not in caplog.text


def test_load_and_publish_parquet(spark, run, tmp_path):
    make_lines_df(spark, {"_id": 1}, {"_id": 1}, {"_id": 2}).write.parquet(
        str(tmp_path / "lines")
    )
    common_args = ("--input", tmp_path / "lines", "--database", "loads", "--collection")
    assert run("load", "last-copies", *common_args, "users") == (0, [{"table_rows": 2}])
    status, (compaction_report,) = run("compact", *common_args[2:], "users")
    assert (status, compaction_report["files_after"]) == (0, 1)
    assert run("publish", *common_args, "lines") == (0, [{"table_rows": 3}])


def test_plan_command_prints_result(spark, capsys, odd_dir):
    assert main(["plan", "count_table", "--data", odd_dir]) == 0
    assert "110" in capsys.readouterr().out
