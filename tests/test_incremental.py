"""Tests for incremental loads: rewrite scope, idempotency and failure recovery."""

from __future__ import annotations

import random
from datetime import UTC, datetime

import pytest

from doclake.jobs import change_feed, incremental, retention
from doclake.jobs.compaction import compact_table
from doclake.operators.rows import create_report_df
from doclake.storage.documents import read_fields
from doclake.storage.updates import PartitionSpec, IncrementalTable, OffsetRanges
from doclake.storage.warehouse import FolderTable
from doclake.streaming.arrivals import CHANGE_FEED_SCHEMA
from tests.helpers import (
    assert_rows_equal,
    inject_publish_failures,
    make_lines_df,
    get_physical_plan,
    text_of,
)

NOW = datetime(2025, 1, 20, tzinfo=UTC)


def make_date_tag(day):
    return {"$date": f"2025-01-{day:02d}T23:30:00Z"}


def get_data_files(table):
    return {file for (file,) in table.read().selectExpr("input_file_name()").collect()}


def make_change_feed(spark, *changes):
    """Build a change feed DataFrame from (change_id, op, doc_id, body) tuples."""
    rows = (
        (change_id, None, op, NOW, NOW, doc_id, text_of(body), text_of(body), None)
        for change_id, op, doc_id, body in changes
    )
    return create_report_df(spark, rows, CHANGE_FEED_SCHEMA)


def test_merge_rewrites_only_affected_buckets(spark, table):
    rng = random.Random(0)
    expected = dict.fromkeys(range(60), -1)
    schema = "id int, step int"
    initial_df = create_report_df(spark, expected.items(), schema)
    IncrementalTable(table).rewrite(initial_df, division=PartitionSpec("id", 12))
    for step in range(5):
        deleted_key, upserted_key = keys = rng.sample(range(70), 2)
        files_before = get_data_files(table)

        def merge_fn(existing_df):
            assert {row.id for row in existing_df.collect()} == expected.keys() & keys
            return create_report_df(spark, [(upserted_key, step)], schema)

        IncrementalTable(table).merge(
            create_report_df(spark, zip(keys), "id int"), merge_fn
        )
        assert len(files_before - get_data_files(table)) <= 2
        expected[upserted_key] = step
        expected.pop(deleted_key, None)
    assert_rows_equal(table.read(), expected.items())
    assert "Join" not in get_physical_plan(table.read())
    assert get_physical_plan(IncrementalTable(table).read([3])).count("FileScan") == 1


def test_redelivered_old_offset_does_not_widen_lookup_range(spark):
    batch = spark.range(1_000_000, 1_000_010).union(spark.range(5, 6))
    assert OffsetRanges.of(batch, "id").ranges == [(5, 5), (1_000_000, 1_000_009)]


def test_only_compaction_merges_files_and_is_atomic(spark, monkeypatch, table):
    def make_day_df(day, start_id):
        return spark.range(start_id, start_id + 50, 1, 1).selectExpr(
            "id", f"DATE '{day}' AS day"
        )

    IncrementalTable(table).rewrite(
        make_day_df("1970-01-01", 0), division=PartitionSpec("day")
    )
    initial_files = get_data_files(table)
    for start_id in range(50, 250, 50):
        IncrementalTable(table).append(make_day_df("1970-01-02", start_id))
    rows = table.read().collect()
    files_before = get_data_files(table)
    inject_publish_failures(monkeypatch, table)
    with pytest.raises(OSError, match="made-up"):
        compact_table(table)
    assert get_data_files(table) == files_before

    file_counts = {
        stats.partition: (stats.files_before, stats.files_after)
        for stats in compact_table(table)
    }
    assert file_counts == {0: (1, 1), 1: (4, 1)} and initial_files < get_data_files(
        table
    )
    assert_rows_equal(table.read(), rows)
    assert not any(stats.rewritten for stats in compact_table(table))


def test_unpartitioned_table_is_fully_compacted(spark, table):
    for n in range(3):
        IncrementalTable(table).append(spark.range(n, n + 1, numPartitions=1))
    assert [
        (stats.files_before, stats.files_after) for stats in compact_table(table)
    ] == [(3, 1)]
    assert_rows_equal(table.read(), zip(range(3)))


def test_append_rejects_full_refresh_table(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="refreshed whole"):
        incremental.append_documents(make_lines_df(spark, {"a": 1}), table)


def test_appends_evolve_schema_without_rewriting_files(spark, table):
    first_batch = make_lines_df(spark, {"n": 1, "usage": {"old": 1}, "gone": True})
    second_batch = make_lines_df(
        spark, {"n": "two", "usage": {"new": [2]}}, first_line=1
    )
    incremental.append_documents(first_batch, table)
    initial_files = get_data_files(table)
    for lines in (second_batch, first_batch, second_batch):
        incremental.append_documents(lines, table)
    expected = [(0, True, (None, 1), (1, None)), (1, None, ("two", None), (None, [2]))]
    assert_rows_equal(table.read(), expected)
    assert initial_files < get_data_files(table)


def test_appends_with_same_schema_share_single_scan(spark, table):
    for n, document in enumerate(
        [{"a": 1}, {"a": {"$numberInt": "2"}}, {"b": 3}, {"b": 4}]
    ):
        incremental.append_documents(
            make_lines_df(spark, document, first_line=n), table
        )
        assert table.definition().count("UNION ALL") == (n > 1)
    assert_rows_equal(
        table.read().selectExpr("coalesce(a, b)"), [(1,), (2,), (3,), (4,)]
    )


def test_partition_files_are_retained_across_many_loads(spark, monkeypatch, table):
    def make_day_df(epoch_day):
        return spark.sql(f"SELECT 1 AS id, date_from_unix_date({epoch_day}) AS day")

    incremental_table = IncrementalTable(table)
    incremental_table.rewrite(make_day_df(0), division=PartitionSpec("day"))
    initial_files = get_data_files(table)
    with monkeypatch.context() as patch:
        patch.setattr(FolderTable, "_register", lambda *_: None)
        for epoch_day in range(1, 71):
            incremental_table.replace_partitions(
                make_day_df(epoch_day), [epoch_day], rebalance=False
            )
    table.attach()
    assert initial_files < get_data_files(table) and table.count() == 71


def test_load_by_day_rewrites_only_changed_partitions(spark, table):
    def load(lines):
        incremental.load_by_day(lines, table, "at", "day")
        return get_data_files(table)

    files_before = load(
        make_lines_df(
            spark,
            {"_id": 1, "at": make_date_tag(1)},
            {"_id": 2, "at": make_date_tag(2)},
            {"_id": 3},
        )
    )
    late_batch = make_lines_df(
        spark, {"_id": 2, "at": make_date_tag(3), "new": 1}, first_line=3
    )
    files_after = load(late_batch)
    assert [file.split("/")[-2] for file in files_after - files_before] == [
        "day=2025-01-03"
    ]
    result_df = table.read().selectExpr("_id", "day(day)", "new")
    assert_rows_equal(result_df, [("1", 1, None), ("2", 3, 1), ("3", None, None)])
    assert load(late_batch) == files_after


def test_watermark_advances_only_after_successful_merge(spark, monkeypatch, table):
    old_export = make_lines_df(
        spark, *({"_id": n, "updated_at": make_date_tag(5), "level": n} for n in (1, 2))
    )
    new_export = make_lines_df(
        spark,
        {"_id": 1, "updated_at": make_date_tag(6), "level": "gold"},
        {"_id": 2, "updated_at": make_date_tag(5), "level": "unseen"},
    )
    assert incremental.upsert_changed_documents(old_export, table) == 2
    inject_publish_failures(monkeypatch, table)
    with pytest.raises(OSError, match="made-up"):
        incremental.upsert_changed_documents(new_export, table)
    assert [
        incremental.upsert_changed_documents(new_export, table) for _ in range(2)
    ] == [1, 0]
    assert_rows_equal(
        table.read().select("_id", "level.*"), [("1", "gold", None), ("2", None, 2)]
    )


def test_change_feed_handles_failed_late_and_replayed_batches(
    spark, monkeypatch, table
):
    def read_state():
        return read_fields(table, {"_id": "id", "a": "integer", "b": "string"})

    change_feed.publish_starting_table(
        make_lines_df(spark, {"_id": "x", "a": 1}, {"_id": "y"}), table
    )
    later_batch = make_change_feed(
        spark,
        (5, "update", "x", {"b": "5"}),
        (6, "delete", "y", None),
        (7, "update", "z", {"a": 7}),
    )
    earlier_batch = make_change_feed(
        spark,
        (1, "update", "x", {"a": None, "b": "1"}),
        (2, "replace", "y", {"a": 2}),
        (3, "insert", "z", {"b": "3"}),
        (4, "noop", None, None),
    )
    inject_publish_failures(monkeypatch, table)
    with pytest.raises(OSError, match="made-up"):
        change_feed.apply_changes(later_batch, table)
    assert_rows_equal(read_state(), [("x", 1, None), ("y", None, None)])

    for batch in (later_batch, earlier_batch, earlier_batch):
        change_feed.apply_changes(batch, table)
    assert_rows_equal(read_state(), [("x", None, "5"), ("z", 7, "3")])
    assert_rows_equal(
        table.sibling("unusable_changes").read().select("change_id"), [(4,)]
    )


def test_purge_can_be_retried_after_failure_between_tables(spark, monkeypatch, table):
    calls_table = table.sibling("calls")
    tenants_df = create_report_df(
        spark, [(1, 10)], "tenant_id bigint, retention_days int"
    )
    exports = {
        table: [
            {"_id": "old", "updated_at": make_date_tag(1)},
            {"_id": "new", "updated_at": make_date_tag(15)},
        ],
        calls_table: [
            {"_id": key, "conversation_id": key} for key in ("old", "new", "nothing")
        ],
    }
    for target, documents in exports.items():
        lines = make_lines_df(spark, *documents).selectExpr("*", "1L AS tenant_id")
        incremental.publish_last_copies(lines, target)

    files_before = get_data_files(table) | get_data_files(calls_table)
    inject_publish_failures(monkeypatch, table)
    with pytest.raises(OSError, match="made-up"):
        retention.purge_expired(table, calls_table, tenants_df, NOW)
    first_report, second_report = (
        retention.purge_expired(table, calls_table, tenants_df, NOW) for _ in range(2)
    )
    assert (first_report.n_conversations, second_report.n_conversations) == (1, 0)
    superseded = {
        folder.rpartition("/")[2] for folder in first_report.superseded_folders
    }
    assert {file.split("/")[-2] for file in files_before} <= superseded
    assert_rows_equal(table.read().select("_id"), [("new",)])
    assert_rows_equal(calls_table.read().select("_id"), [("new",), ("nothing",)])
