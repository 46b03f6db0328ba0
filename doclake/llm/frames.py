"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doclake.operators.graphs import EDGES_AT_ONCE, connected_components
from doclake.storage.scratch import materialize, materialized

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already has an explicit limit.

    A task holds several off-heap copies of a batch. With full texts and Spark's 64 MB default, this
    exceeds the typical executor memory overhead.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its shuffle files.

    The table survives executor loss, so the shuffle files are never needed again. Peak disk usage
    is then that of the largest step rather than the sum of all steps. Both sides of a join between
    materialized tables are plain shuffles, which lets adaptive query execution split skewed keys.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`store` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def store_temp(df: DataFrame) -> DataFrame:
            with _shuffle_cleanup_enabled(df.sparkSession):
                return stack.enter_context(materialized(df))

        yield store_temp


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def row_key() -> Column:
    """Return a join key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def long_array(values: Iterable[int]) -> Column:
    """Build a bigint array from a single literal, keeping the query plan small at any length."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<bigint>"
    )


def components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list.

    Returns ``node`` and ``component``, the smallest reachable node, which has no row of its own.
    Edges are coalesced into full-size partitions, since merging more in memory per task saves
    distributed iterations.
    """
    edges = store(edges.toDF("node", "other").filter("node != other"))
    return connected_components(edges.coalesce(edges.count() // EDGES_AT_ONCE + 1))
