"""Plans that backfill the streaming jobs from recorded feeds, restarting halfway through."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doclake.analytics.fields import CALL_FIELDS
from doclake.jobs.change_feed import publish_starting_table
from doclake.plans.dataset import load_lines, create_scratch_table
from doclake.plans.loads import CONVERSATION_STATE
from doclake.storage.documents import read_fields
from doclake.storage.warehouse import Table
from doclake.streaming import calls, documents
from doclake.streaming.arrivals import CHANGE_FEED_SCHEMA, LINE_FEED_SCHEMA, replay_feed


def stream_ingest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming call to ``calls`` exactly once and read the table back."""
    calls_df = _replay_calls(
        spark, data_dir, "calls", partial(documents.ingest_stream, fields=CALL_FIELDS)
    )
    return calls_df.select(
        "line_id", "tenant_id", "received_at", "_id", "started_at", "model", "cost"
    )


def stream_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the call stream into hourly totals per model and read them back."""
    return _replay_calls(spark, data_dir, "hourly_usage", calls.hourly_usage)


def stream_field_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the fields and value types observed in the call stream and read them back."""
    return _replay_calls(spark, data_dir, "call_fields", documents.watch_fields)


def stream_call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the call stream by conversation and read the sessions back."""
    return _replay_calls(spark, data_dir, "call_sessions", calls.call_sessions)


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC stream to ``conversations`` and return the final table state."""
    table = create_scratch_table(spark, "conversations")
    export_df = load_lines(spark, data_dir, "conversation_export")
    publish_starting_table(export_df, table)
    feed_df = load_lines(spark, data_dir, "conversation_changes")
    replay_feed(
        feed_df,
        CHANGE_FEED_SCHEMA,
        lambda stream_df: documents.apply_change_stream(stream_df, table),
    )
    conversations_df = read_fields(table, CONVERSATION_STATE, ["_id", "last_change_id"])
    return conversations_df.select("_id", *CONVERSATION_STATE, "last_change_id")


def _replay_calls(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start_query: Callable[[DataFrame, Table], StreamingQuery],
) -> DataFrame:
    table = create_scratch_table(spark, name)
    feed_df = load_lines(spark, data_dir, "call_feed")
    replay_feed(
        feed_df, LINE_FEED_SCHEMA, lambda stream_df: start_query(stream_df, table)
    )
    return table.read()
