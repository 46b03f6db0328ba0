"""Cluster documents by the Jaccard similarity of their shingle sets, with no false negatives.

Matches are found with a signature tree; see :mod:`doclake.llm.jaccard.tree`. Its OR-combined
bitmaps only prune well if the input is small and similar sets are adjacent, so three lossless
preprocessing steps run first:

1. Filter out documents with too many unique shingles to reach the threshold.
2. Deduplicate identical sets.
3. Sort the remaining sets by *family*. Two similar sets always share one of their rarest shingles
   (prefix filtering), and a family is a connected component of sets linked by such shingles.

Shingles use twice the disk space of their text in a table, and at least ten times as much when
exploded for a join. They are therefore stored once, counted in passes by hash range, then deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doclake.llm.batches import make_batch_udf, sanitize_text, expand_struct
from doclake.llm.frames import components, row_key, store, temporary_tables
from doclake.llm.jaccard.shingles import shingle_sets
from doclake.llm.jaccard.tree import link_sets

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Ratio of shingles sampled to the minimum needed to prune a document.
_SHINGLE_OVERSAMPLING = 1.6

# Each pass counts the equivalent of one hash range of the full corpus, or this many shingles if larger.
MIN_PASS_SHINGLES = 4_000_000
_HASH_RANGES = 16
_RANGE_STARTS = np.array(range(-(2**63), 2**63, 2**64 // _HASH_RANGES), np.int64)

_SAMPLED_SHINGLES_SCHEMA = pa.struct({"shingles": pa.list_(pa.int64())})
_SHINGLE_SET_SCHEMA = pa.struct(
    {
        "size": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int32()),
    }
)


def link_similar_documents(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``min_percent``. Shingles are compared by 64-bit hash. Text that is null or has no words
    never matches. Rows with the same id belong to the same component, and rows with a null id have
    no component.
    """
    sizes, groups = _find_groups(docs, width, min_percent)
    return sizes.join(groups, F.col("doc_id") == F.col("node"), "left").selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component, doc_id) AS component_id"
    )


def drop_similar_documents(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep only the smallest ``doc_id`` in each component from :func:`link_similar_documents`.

    Rows with identical id and text are deduplicated. Rows with a null id are not compared further.
    """
    _, groups = _find_groups(docs, width, min_percent)
    canonical_docs = docs.join(
        groups.select(F.col("node").alias("doc_id")), "doc_id", "left_anti"
    )
    return canonical_docs.dropDuplicates(["doc_id", "text"]).to(docs.schema)


def _find_groups(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id and set size, and the component of each id linked to a smaller one."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and min_percent from 1 to 100")
    docs = docs.select(
        F.col("doc_id").cast("long"), row_key(), sanitize_text().alias("text")
    )
    describe_udf = make_batch_udf(
        partial(_describe_sets, width=width, percent=percent), _SHINGLE_SET_SCHEMA
    )
    with temporary_tables() as store_temp:
        with temporary_tables() as store_staging:
            unique_counts = store_staging(_count_unique_shingles(docs, width, percent))
            docs_with_counts = docs.join(unique_counts, "row_key", "left")
            shingled = expand_struct(
                docs_with_counts.withColumn("n_bytes", F.octet_length("text")),
                describe_udf("text", F.expr("coalesce(n_unique, 0)")),
            ).select("doc_id", "row_key", "n_bytes", *_SHINGLE_SET_SCHEMA.names)
            sets = store_staging(
                shingled.withColumn("number", F.monotonically_increasing_id())
            )
            doc_digests = store(sets.select("doc_id", "size", "digest"))

            is_candidate = "digest IS NOT NULL AND doc_id IS NOT NULL"
            distinct_sets = store_temp(
                sets.filter(is_candidate)
                .groupBy("digest", "size")
                .agg(
                    F.expr(
                        "min(struct(doc_id AS id, row_key, n_bytes, number)) AS first"
                    )
                )
                .select("digest", "size", "first.*")
            )
            candidates, shared_counts = _count_shared_shingles(
                sets, distinct_sets, percent, store_temp
            )

        duplicate_edges = (
            doc_digests.filter(is_candidate)
            .join(distinct_sets, "digest")
            .select("doc_id", "id")
        )
        families = store_temp(_assign_families(candidates, shared_counts, percent))
        similarity_edges = link_sets(
            families, docs.withColumnRenamed("doc_id", "id"), width, percent
        )
        return doc_digests.select("doc_id", "size"), components(
            duplicate_edges.union(similarity_edges)
        )


def _count_unique_shingles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute ``n_unique``, a lower bound on the number of shingles unique to each document.

    Only one hash range is sampled, but across all documents, so counts within it are exact. An
    underestimate costs time but never drops a match. Shingles are pre-aggregated map-side.
    """
    sample_fraction = min(_SHINGLE_OVERSAMPLING * (101 - percent) / 100, 1)
    max_hash = min(int((sample_fraction - 0.5) * 2**64), 2**63 - 1)

    def sample_shingles(texts: pa.Array) -> list[list[np.ndarray]]:
        return [
            [shingles[shingles <= max_hash] for shingles in shingle_sets(texts, width)]
        ]

    return (
        expand_struct(
            docs, make_batch_udf(sample_shingles, _SAMPLED_SHINGLES_SCHEMA)("text")
        )
        .select("row_key", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("row_key").alias("row_key"))
        .filter("holders = 1")
        .groupBy("row_key")
        .agg(F.count("*").alias("n_unique"))
    )


def _describe_sets(
    texts: pa.Array, n_unique: pa.Array, width: int, percent: int
) -> list[tuple]:
    """Return each set's size, plus its digest, shingles and offsets if it can reach the threshold.

    The offsets are the start index of each hash range in the shingle array, followed by its length.
    """
    records = []
    for shingles, unique_count in zip(shingle_sets(texts, width), n_unique.to_pylist()):
        size = len(shingles)
        if size and 100 * (size - unique_count) >= percent * size:
            offsets = [*shingles.searchsorted(_RANGE_STARTS).tolist(), size]
            records.append((size, xxhash.xxh3_128_digest(shingles), shingles, offsets))
        else:
            records.append((size, None, None, None))
    return list(zip(*records))


def _count_shared_shingles(
    sets: DataFrame,
    distinct_sets: DataFrame,
    percent: int,
    store_temp: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the ``distinct_sets`` that can still match, and the shared shingle counts.

    The first result adds the indices of each set's ``unshared`` shingles. The second gives, per
    set, the ``count`` of shingles that occur in ``n`` sets, the lowest-numbered being ``holder``.
    Both read from tables written by ``store_temp``. Sets pruned in one pass skip later passes.
    """
    total_size, distinct_size = (
        df.agg(F.sum("size")).first()[0] or 1 for df in (sets, distinct_sets)
    )
    ranges_per_pass = max(total_size, MIN_PASS_SHINGLES * _HASH_RANGES) // distinct_size

    candidates, shared_counts = distinct_sets, []
    unshared = distinct_sets.selectExpr(
        "number", "CAST(array() AS array<int>) AS places"
    )
    for low in range(0, _HASH_RANGES, ranges_per_pass):
        start = F.col("offsets")[low]
        end = F.col("offsets")[min(low + ranges_per_pass, _HASH_RANGES)]
        shingle_slice = F.slice("shingles", start + 1, end - start).alias("shingles")
        pass_sets = sets.filter("digest IS NOT NULL").select(
            "number", start.alias("start"), shingle_slice
        )
        with temporary_tables() as store_staging:
            pass_sets = store_staging(pass_sets.join(candidates, "number", "left_semi"))
            exploded = pass_sets.selectExpr(
                "number", "start", "posexplode(shingles) AS (place, shingle)"
            )
            counts = store_staging(
                exploded.groupBy("shingle").agg(
                    F.expr("count(*) AS n"),
                    F.expr("min(number) AS holder"),
                    F.expr("min(start + place) AS place"),
                )
            )
            unique_by_set = counts.filter("n = 1").groupBy("holder")
            unshared = unshared.union(
                store_temp(unique_by_set.agg(F.collect_list("place").alias("places")))
            )
            shared_shingles = exploded.join(counts.filter("n > 1"), "shingle")
            shared_counts.append(
                store_temp(shared_shingles.groupBy("number", "n", "holder").count())
            )
        unshared_indices = unshared.groupBy("number").agg(
            F.expr("flatten(collect_list(places)) AS unshared")
        )
        candidates = distinct_sets.join(unshared_indices, "number").filter(
            f"100 * (size - size(unshared)) >= {percent} * size"
        )
    return candidates, reduce(DataFrame.union, shared_counts)


def _assign_families(
    candidates: DataFrame, shared_counts: DataFrame, percent: int
) -> DataFrame:
    """Assign a ``family`` to each candidate set using prefix filtering.

    A set that needs an overlap of ``k`` shingles must share one outside its ``k - 1`` most
    frequent. Each of these rarer shingles adds an edge to the first set containing it, rather than
    to every such set.
    """
    frequency_window = Window.partitionBy("number").orderBy(
        F.desc("n"), F.desc("holder")
    )
    prefix_edges = (
        shared_counts.join(candidates.select("number", "size"), "number")
        .withColumn("so_far", F.sum("count").over(frequency_window))
        .filter(f"100 * so_far >= {percent} * size")
    )
    families = components(prefix_edges.select("number", "holder").distinct())
    return candidates.join(
        families, F.col("number") == F.col("node"), "left"
    ).selectExpr(
        "id",
        "row_key",
        "size",
        "n_bytes",
        "unshared",
        "coalesce(component, number) AS family",
    )
