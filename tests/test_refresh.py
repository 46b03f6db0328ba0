"""Tests for the full refresh: write routes, auxiliary outputs, and state after failures."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from doclake.jobs import refresh
from doclake.jobs.journal import get_journal_table, refresh_with_journal
from doclake.jobs.refresh import CountMismatchError, refresh_all, refresh_collection
from doclake.jobs.scheduled import refresh_attach_check
from doclake.jobs.validation import ingest_strict, ingest_with_quarantine
from doclake.operators.rows import create_report_df
from doclake.operators.schemas import DocumentSchema
from doclake.plans.dataset import reopen_warehouse
from doclake.sources.collections import ConnectorSource, JsonLinesSource
from doclake.storage import files
from doclake.storage.documents import read_fields
from doclake.storage.outputs import read_marker
from doclake.storage.warehouse import FolderTable, InvalidNameError, Warehouse
from tests.helpers import (
    assert_rows_equal,
    write_jsonl_source,
    inject_publish_failures,
    make_lines_df,
)

# Synthetic malformed JSON line.
TRUNCATED_LINE = '{"_id": 9, "no'


@pytest.fixture
def warehouse(spark, warehouse, tmp_path):
    """Return a warehouse at a plain local path so tests can inspect its files."""
    return Warehouse(spark, f"{tmp_path}/warehouse/", warehouse.prefix)


@pytest.fixture
def exports(tmp_path):
    return tmp_path / "exports"


@pytest.fixture
def refresh_from(exports, warehouse):
    def run_refresh(*documents):
        return refresh_collection(
            write_jsonl_source(exports, *documents), "shop", "orders", warehouse
        )

    return run_refresh


def _read_preview(table):
    (file,) = Path(table.preview_path).glob("*.csv")
    return list(csv.reader(file.read_text().splitlines()))


def test_refresh_publishes_table_with_counts_samples_and_preview(refresh_from, table):
    report = refresh_from(
        *({"_id": n, "items": [{"n": n}]} for n in range(101)), TRUNCATED_LINE
    )
    assert (report.route, report.problems, report.damaged_lines) == ("direct", {}, 1)
    assert report.source_rows == report.table_rows == 101
    assert table.read().dtypes == [
        ("_id", "string"),
        ("items", "array<struct<n:bigint>>"),
    ]
    assert len(report.sample_rows) == 5
    assert [list(json.loads(text)) for text in report.sample_json] == [
        ["_id", "items"]
    ] * 10
    header, *records = _read_preview(table)
    assert header == ["_id", "items"] and len(records) == 100
    assert all(json.loads(items) == [{"n": int(key)}] for key, items in records)


def test_repr_omits_report_data_and_source_options(refresh_from):
    # The note and password are dummy values.
    assert "private" not in repr(refresh_from({"note": "private"}))
    assert "private" not in repr(ConnectorSource("database", {"password": "private"}))


def test_refresh_replaces_rows_and_schema(refresh_from, table):
    refresh_from({"a": 1, "b": 2})
    refresh_from({"b": "x", "c": True})
    assert [row.asDict() for row in table.read().collect()] == [{"b": "x", "c": True}]


@pytest.mark.parametrize("documents", [[], [{}, {}], [TRUNCATED_LINE]])
def test_empty_source_writes_marker_and_preserves_table(
    spark, refresh_from, table, documents
):
    refresh_from({"a": 1})
    report = refresh_from(*documents)
    assert (report.route, report.table_rows) == ("empty", 1)
    assert report.source_rows == documents.count({})
    assert_rows_equal(read_marker(spark, table.marker_path), [("job_ran",)])
    assert_rows_equal(table.read(), [(1,)])


def test_empty_source_creates_no_namespace(exports, warehouse, table):
    source = JsonLinesSource(
        write_jsonl_source(exports).root, fields={"_id": "id", "a": "integer"}
    )
    assert refresh_collection(source, "shop", "orders", warehouse).table_rows is None
    assert warehouse.list_namespaces().isEmpty()
    assert _read_preview(table) == [["_id", "a"]]


def test_missing_source_raises_instead_of_being_treated_as_empty(
    spark, exports, warehouse, table
):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh_collection(JsonLinesSource(str(exports)), "shop", "orders", warehouse)
    assert not files.exists(spark, table.path())


def test_failed_direct_write_falls_back_to_staging(monkeypatch, refresh_from, table):
    inject_publish_failures(monkeypatch, table)
    report = refresh_from({"_id": 1}, {"_id": 2})
    assert (report.route, report.staged_rows, report.table_rows) == ("staged", 2, 2)
    assert list(Path(table.staging_path).glob("*.snappy.parquet"))
    assert not any("/parquet/" in file for file in table.read().inputFiles())


def test_two_failed_writes_preserve_existing_table(monkeypatch, refresh_from, table):
    refresh_from({"a": 1})
    inject_publish_failures(monkeypatch, table, times=2)
    with pytest.raises(OSError, match="made-up"):
        refresh_from({"b": 2})
    table.detach()
    assert table.attach()
    assert_rows_equal(table.read(), [(1,)])


def test_preview_failure_is_reported_but_not_fatal(monkeypatch, refresh_from):
    monkeypatch.setattr(refresh, "write_csv_preview", lambda *_: 1 / 0)
    report = refresh_from({"a": 1})
    assert (report.route, list(report.problems)) == ("direct", ["preview"])


def test_row_count_mismatch_fails_refresh(monkeypatch, refresh_from):
    monkeypatch.setattr(FolderTable, "count", lambda _: 0)
    with pytest.raises(CountMismatchError):
        refresh_from({"a": 1})


def test_invalid_name_is_rejected_before_any_write(spark, exports, warehouse):
    with pytest.raises(InvalidNameError):
        refresh_collection(
            write_jsonl_source(exports, {"a": 1}), "shop", "../orders", warehouse
        )
    assert not files.exists(spark, warehouse.root)


def test_refresh_all_isolates_collection_failures(
    monkeypatch, exports, warehouse, table
):
    for collection in ("orders", "price-tests", "users"):
        source = write_jsonl_source(exports, {"a": 1}, folder=f"shop/{collection}")
    inject_publish_failures(monkeypatch, table, times=2)
    routes = {
        report.collection: report.route for report in refresh_all(source, warehouse)
    }
    assert routes == {"orders": "failed", "price-tests": "rejected", "users": "direct"}


def test_connector_loads_table_and_folder_warehouse_rejects_branching(
    exports, warehouse, table
):
    write_jsonl_source(exports, {"_id": 7, "total": 1.5})
    source = ConnectorSource("json", {"path": f"{exports}/{{database}}/{{collection}}"})
    assert refresh_collection(source, "shop", "orders", warehouse).table_rows == 1
    assert_rows_equal(table.read(), [("7", 1.5)])
    with pytest.raises(ValueError, match="versioned catalog"):
        warehouse.branch("trial")


def test_incomplete_output_does_not_replace_existing_table(
    monkeypatch, refresh_from, table
):
    refresh_from({"a": 1})
    original_decode = DocumentSchema.decode
    monkeypatch.setattr(
        DocumentSchema, "decode", lambda *args: original_decode(*args).limit(1)
    )
    with pytest.raises(CountMismatchError, match="1 rows, not 2"):
        refresh_from({"a": 2}, {"a": 3})
    assert table.attach()
    assert_rows_equal(table.read(), [(1,)])


def test_line_spark_cannot_parse_is_counted_as_malformed(refresh_from):
    report = refresh_from({"a": 1}, {"a": 10**1200})
    assert (report.source_rows, report.damaged_lines, report.table_rows) == (1, 1, 1)


def test_refresh_with_declared_schema_handles_empty_and_malformed_input(
    exports, warehouse, table
):
    def refresh_with_declared_schema(*documents):
        source = JsonLinesSource(
            write_jsonl_source(exports, *documents).root, fields={"a": "integer"}
        )
        report = refresh_collection(source, "shop", "orders", warehouse)
        return report.route, report.source_rows, report.damaged_lines

    assert refresh_with_declared_schema() == ("empty", 0, 0)
    assert_rows_equal(read_fields(table, {"a": "double"}), [])
    assert refresh_with_declared_schema({"a": 1, "b": 2}, TRUNCATED_LINE) == (
        "direct",
        1,
        1,
    )
    assert refresh_with_declared_schema({}, " { } ", TRUNCATED_LINE) == ("empty", 2, 1)
    assert_rows_equal(table.read(), [(1,)])
    assert_rows_equal(read_fields(table, {"a": "double"}), [(1.0,)])


def test_journal_records_progress_events_without_sample_data(exports, table):
    # The note is a dummy value.
    events = []
    samples = []
    source = write_jsonl_source(exports, {"note": "private"})
    refresh_with_journal(source, table, events.append, samples.append)
    refresh_with_journal(
        write_jsonl_source(exports), table, events.append, samples.append
    )
    assert [event[1:3] for event in events if event.run == 2] == [
        ("start", None),
        ("read", 0),
        ("empty", None),
        ("checked", 1),
        ("end", None),
    ]
    assert_rows_equal(get_journal_table(table).read(), events)
    assert samples == [("private",), '{"note":"private"}'] and "private" not in repr(
        events
    )


def test_scan_result_is_unaffected_by_later_source_changes(spark, exports):
    write_jsonl_source(exports, {"n": 1})
    source = ConnectorSource(
        "text", {"path": f"{exports}/shop/orders"}, text_column="value"
    )
    scan_result = source.scan(spark, "shop", "orders")
    write_jsonl_source(exports, {"n": [2]})
    assert_rows_equal(scan_result.rows, [(1,)])


def test_scheduled_run_retries_task_once(monkeypatch, exports, warehouse, table):
    source = write_jsonl_source(exports, {"a": 1})
    reader = reopen_warehouse(warehouse)
    inject_publish_failures(monkeypatch, table, times=4)
    with pytest.raises(OSError, match="made-up"):
        refresh_attach_check(source, "shop", "orders", warehouse, reader)
    assert reader.list_namespaces().isEmpty()

    inject_publish_failures(monkeypatch, table, times=2)
    run = refresh_attach_check(source, "shop", "orders", warehouse, reader)
    assert (run.refresh.route, run.attached, run.checks.status) == (
        "direct",
        True,
        "success",
    )


def test_strict_ingest_rejection_preserves_table_and_writes_no_marker(
    spark, refresh_from, table
):
    refresh_from({"a": 1})
    lines = [(1, "shop", "orders", '{"a": 2}'), (2, "shop", "orders", TRUNCATED_LINE)]
    schema = "line_id bigint, db_name string, collection_name string, doc string"
    (result,) = ingest_strict(create_report_df(spark, lines, schema), table.warehouse)
    assert (result.verdict, result.first_bad_line) == ("damaged_line", 2)
    assert_rows_equal(table.read(), [(1,)])
    assert not files.exists(spark, table.marker_path)


def test_quarantine_preserves_raw_text_and_is_idempotent(spark, table):
    lines_df = make_lines_df(spark, {"n": 1}, ' {"n":-1}', TRUNCATED_LINE, None)
    for _ in range(2):
        quarantine = ingest_with_quarantine(
            lines_df, table, {"n": "integer"}, {"negative": "n < 0"}
        )
    assert_rows_equal(table.read().select("line_id", "n"), [(0, 1)])
    expected_rejected = [
        (1, ' {"n":-1}', "negative"),
        (2, TRUNCATED_LINE, "damaged"),
        (3, None, "lost"),
    ]
    assert_rows_equal(quarantine.read(), expected_rejected)
