"""Read incoming files as a stream and apply each micro-batch to a table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doclake.storage.scratch import scratch_path
from doclake.storage.warehouse import Table

LINE_FEED_SCHEMA = (
    "line_id bigint, tenant_id bigint, received_at timestamp_ltz, doc string"
)
CHANGE_FEED_SCHEMA = (
    "change_id bigint, tenant_id bigint, op string, op_time timestamp_ltz, "
    "received_at timestamp_ltz, doc_id string, doc string, set_fields string, "
    "unset_fields array<string>"
)

# Approximate micro-batch size per core when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_file_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream with an explicit schema."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint in the table's folder.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it
    stops after processing all available data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", table.path("progress"))
        .trigger(**trigger)
        .start()
    )


def replay_feed(
    feed_df: DataFrame,
    schema: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_chunks: int = 2,
) -> None:
    """Backfill a streaming job by replaying a recorded feed.

    The feed is written as files in ``n_chunks`` equal ranges of ``received_at``. After each chunk,
    the query resumes from its checkpoint and runs until it has processed all available data.
    """
    spark = feed_df.sparkSession
    received_at = F.col("received_at")
    landing_path = scratch_path(spark, "inbox")
    micros = F.unix_micros(received_at)
    first, last = (
        bound or 0 for bound in feed_df.agg(F.min(micros), F.max(micros)).first()
    )
    step = (last - first) // n_chunks + 1
    boundaries = [
        F.timestamp_micros(F.lit(first + i * step)) for i in range(n_chunks + 1)
    ]
    for start, end in pairwise(boundaries):
        feed_df.filter((received_at >= start) & (received_at < end)).write.parquet(
            landing_path, mode="append"
        )
        start_query(read_file_stream(spark, landing_path, schema)).awaitTermination()
