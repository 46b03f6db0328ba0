"""Streaming aggregations over the model call feed: hourly totals and sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doclake.analytics.fields import CALL_FIELDS, select_fields
from doclake.functions.times import utc_hour
from doclake.operators.documents import read_documents
from doclake.operators.sessions import aggregate_events_to_spans, merge_spans
from doclake.storage.updates import (
    PartitionSpec,
    IncrementalTable,
    ProgressMetadata,
    OffsetRanges,
)
from doclake.storage.warehouse import Table
from doclake.streaming.arrivals import start_foreach_batch

SESSION_GAP = timedelta(minutes=30)


def hourly_usage(
    stream_df: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain record, failure and output token counts per UTC hour and model.

    Records are assigned to an hour by event time (``started_at``), however late they arrive.
    """

    def process_batch(batch_df: DataFrame) -> None:
        target = IncrementalTable(table)
        pending_df, progress = _get_pending_records(
            batch_df, target, "model", "status", "usage.output_tokens"
        )
        usage_df = pending_df.selectExpr(
            f"{utc_hour('started_at')} AS hour_start",
            "model",
            "1L AS n_records",
            "IF(status IN ('error', 'timeout'), 1L, 0L) AS n_failed",
            "coalesce(usage.output_tokens, 0) AS output_tokens",
        )
        if target.exists():
            usage_df = usage_df.unionByName(target.read())
        sums = (
            F.sum(name).alias(name)
            for name in ("n_records", "n_failed", "output_tokens")
        )
        target.rewrite(
            usage_df.groupBy("hour_start", "model").agg(*sums), notes=progress
        )

    return start_foreach_batch(stream_df, table, process_batch, interval)


def call_sessions(
    stream_df: DataFrame,
    table: Table,
    gap: timedelta = SESSION_GAP,
    interval: str | None = None,
    n_buckets: int | None = None,
) -> StreamingQuery:
    """Sessionize each conversation's calls, ending a session when inactivity exceeds ``gap``.

    A late-arriving call may merge two sessions. The table is hash-partitioned by conversation into
    ``n_buckets`` buckets, and each micro-batch rewrites only the affected ones.
    """

    def sessionize(spans_df: DataFrame) -> DataFrame:
        return merge_spans(spans_df, "conversation_id", gap, ["n_records"]).drop(
            "session"
        )

    def process_batch(batch_df: DataFrame) -> None:
        target = IncrementalTable(table)
        pending_df, progress = _get_pending_records(batch_df, target, "conversation_id")
        pending_df = pending_df.filter("conversation_id IS NOT NULL")
        spans_df = aggregate_events_to_spans(
            pending_df, "conversation_id", "started_at", gap, "n_records"
        )
        if target.exists():
            keys_df = pending_df.select("conversation_id")
            target.merge(
                keys_df,
                lambda existing_df: sessionize(spans_df.unionByName(existing_df)),
                notes=progress,
            )
        else:
            partition_spec = PartitionSpec.by_key(table, "conversation_id", n_buckets)
            target.rewrite(
                sessionize(spans_df), division=partition_spec, notes=progress
            )

    return start_foreach_batch(stream_df, table, process_batch, interval)


def _get_pending_records(
    batch_df: DataFrame, target: IncrementalTable, *field_paths: str
) -> tuple[DataFrame, ProgressMetadata]:
    """Return the timestamped calls not yet applied to ``target`` and the progress to commit.

    Each new ``line_id`` is appended to the ledger ``<table>_records`` with a load ID. The target
    commits its latest load ID atomically with its data, so each line is counted exactly once,
    regardless of redeliveries or where an earlier run stopped.
    """
    ledger = IncrementalTable(target.table.sibling("records"))
    load_id = ledger.notes.get("loads", 0) + 1
    records_df = read_documents(
        batch_df, select_fields(CALL_FIELDS, "started_at", *field_paths), ["line_id"]
    )
    load_df = records_df.filter("started_at IS NOT NULL").withColumn(
        "load", F.lit(load_id)
    )
    ledger.append_unseen(
        load_df, OffsetRanges.of(batch_df, "line_id"), notes={"loads": load_id}
    )
    return (
        ledger.read().filter(F.col("load") > target.notes.get("loads", 0)),
        ledger.notes,
    )
