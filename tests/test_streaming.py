"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from doclake.analytics.fields import CALL_FIELDS, select_fields
from doclake.jobs.change_feed import publish_starting_table
from doclake.plans.dataset import load_table
from doclake.streaming import calls, documents
from doclake.streaming.arrivals import read_file_stream
from tests.brute_force import loads as expected
from tests.brute_force.documents import is_damaged, deduplicate_lines, rows
from tests.helpers import assert_rows_equal, inject_publish_failures


@pytest.fixture
def deliver_badly(spark, monkeypatch, tmp_path, odd_dir, table):
    """Stream a feed in three overlapping, out-of-order batches, failing once in the second batch."""

    def stream_feed(feed_name, job):
        feed_df = load_table(spark, odd_dir, feed_name)
        input_dir = str(tmp_path / "inbox")

        def process_available_files():
            job(
                read_file_stream(spark, input_dir, feed_df.schema), table
            ).awaitTermination()

        for batch_id in range(3):
            batch_df = feed_df.filter(
                f"pmod(hash({feed_df.columns[0]}), 4) IN ({batch_id}, {batch_id + 1})"
            )
            batch_df.write.parquet(input_dir, mode="append")
            if batch_id == 1:
                inject_publish_failures(monkeypatch, table)
                with pytest.raises(StreamingQueryException, match="made-up"):
                    process_available_files()
            process_available_files()

    return stream_feed


def test_ingests_each_line_exactly_once(deliver_badly, odd_dir, table):
    fields = select_fields(CALL_FIELDS, "_id", "started_at", "model", "cost")
    deliver_badly("call_feed", partial(documents.ingest_stream, fields=fields))
    assert_rows_equal(table.read(), expected.stream_ingest_calls(odd_dir))
    malformed_lines = filter(is_damaged, deduplicate_lines(rows(odd_dir, "call_feed")))
    quarantined_df = table.sibling("damaged").read().select("line_id", "doc")
    assert_rows_equal(
        quarantined_df, [(row.line_id, row.doc) for row in malformed_lines]
    )


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (calls.hourly_usage, expected.stream_hourly_usage),
        (calls.call_sessions, expected.stream_call_sessions),
        (documents.watch_fields, expected.stream_field_watch),
    ],
)
def test_aggregations_count_each_record_exactly_once(
    deliver_badly, odd_dir, table, job, result
):
    deliver_badly("call_feed", job)
    assert_rows_equal(table.read(), result(odd_dir))
