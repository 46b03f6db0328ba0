"""Streaming jobs for any collection: feed ingestion, change feed merges and field tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doclake.functions.contents import count_fields
from doclake.functions.fields import Fields
from doclake.jobs.change_feed import apply_changes
from doclake.operators.documents import get_metadata_columns, read_lines
from doclake.storage.scratch import materialized
from doclake.storage.updates import IncrementalTable, OffsetRanges
from doclake.storage.warehouse import Table
from doclake.streaming.arrivals import start_foreach_batch
from doclake.threads import run_in_parallel


def ingest_stream(
    stream_df: DataFrame, table: Table, fields: Fields, interval: str | None = None
) -> StreamingQuery:
    """Decode documents using the declared ``fields`` and append them exactly once per ``line_id``.

    Malformed lines are quarantined in ``<table>_damaged`` with their raw text. Both tables remain
    readable during ingestion. Each line is parsed once.
    """

    def process_batch(batch_df: DataFrame) -> None:
        lines_df = read_lines(
            batch_df.filter("doc IS NOT NULL"), fields, batch_df.columns
        )
        with materialized(
            lines_df.withColumn("doc", F.expr("IF(is_document, NULL, doc)"))
        ) as parsed_df:
            valid_df = parsed_df.filter("is_document").drop("is_document", "doc")
            malformed_df = parsed_df.filter("NOT is_document").select(
                *get_metadata_columns(batch_df), "doc"
            )
            offsets = OffsetRanges.of(parsed_df, "line_id")
            quarantine_table = table.sibling("damaged")
            run_in_parallel(
                table.spark,
                lambda: IncrementalTable(table).append_unseen(valid_df, offsets),
                lambda: IncrementalTable(quarantine_table).append_unseen(
                    malformed_df, offsets
                ),
            )

    return start_foreach_batch(stream_df, table, process_batch, interval)


def apply_change_stream(
    stream_df: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Merge a streaming change feed into its base table; see :func:`apply_changes`."""
    return start_foreach_batch(
        stream_df, table, lambda batch_df: apply_changes(batch_df, table), interval
    )


def watch_fields(
    stream_df: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain a registry of a feed's field paths and types, with first and last seen timestamps.

    The registry stores only min and max aggregates, so reprocessing a line is idempotent.
    """

    def process_batch(batch_df: DataFrame) -> None:
        registry = IncrementalTable(table)
        field_stats_df = count_fields(
            batch_df, ranges=["unix_micros(received_at)", "line_id"]
        )
        observed_df = field_stats_df.filter("path IS NOT NULL").selectExpr(
            "path",
            "kind",
            "timestamp_micros(lowest[0]) AS first_seen",
            "timestamp_micros(highest[0]) AS last_seen",
            "lowest[1] AS first_line_id",
        )
        if registry.exists():
            observed_df = observed_df.unionByName(registry.read())
        registry.rewrite(
            observed_df.groupBy("path", "kind").agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.min("first_line_id").alias("first_line_id"),
            )
        )

    return start_foreach_batch(stream_df, table, process_batch, interval)
