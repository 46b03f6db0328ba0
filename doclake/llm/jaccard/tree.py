"""Upper levels of the signature tree, built and traversed as DataFrames.

Sets are sorted and partitioned into *blocks* of bounded weight. A node summarizes consecutive
blocks with the OR of their shingle bitmaps and their min/max set size, family and group. The
dual-tree traversal starts by pairing the root with itself and keeps only child pairs whose overlap
upper bound meets the threshold. Each remaining block pair is sent to a task, which continues the
traversal down to individual sets; see :mod:`doclake.llm.jaccard.blocks`.

A *group* contains sets already known to be connected. Node pairs within one group are pruned,
since an edge between them would not change any component. A million near-duplicates therefore need
about a million comparisons rather than a quadratic number.

Each set is shuffled as its text, which is half the size of its shingles, and the text is joined
only after block assignment. The task that compares the sets recomputes their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.llm.batches import lengths_to_offsets, iter_slices
from doclake.llm.frames import components, long_array, store, temporary_tables
from doclake.llm.jaccard.blocks import link_blocks
from doclake.llm.jaccard.shingles import shingle_sets
from doclake.operators.joins import lookup

# Target block size in shingles. A fixed per-set overhead limits the number of small sets in a
# block, and long texts with few shingles are weighted by byte size.
BLOCK_WEIGHT = 250_000
_SET_WEIGHT = 100
_BYTES_PER_SHINGLE = 8

# Both blocks are replicated for every pair. Each pass replicates half the total text bytes of all
# sets, or this many bytes if larger.
MIN_PASS_BYTES = 200_000_000

FAN_OUT = 16
_BITMAP_BITS = 2**16

_RANGE_COLUMNS = ("size", "family", "group")


def link_sets(sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return id edges with the same connected components as the full ``percent`` similarity graph.

    ``sets`` contains ``id`` and ``row_key`` (the join keys into ``texts``), ``n_bytes`` (the length
    of its ``text``), ``size``, ``family`` and ``unshared`` (indices of shingles unique to the set).
    A first pass compares adjacent blocks. This resolves every family spanning at most two blocks,
    and produces the groups used to prune the full traversal of larger families.
    """
    with temporary_tables() as store_temp:
        blocks, _ = _partition_into_blocks(
            sets.withColumn("group", F.col("id")), store_temp
        )
        spans = blocks.groupBy("family").agg(
            F.expr("min(block) AS first_block"),
            F.expr("max(block) - min(block) AS span"),
        )
        spans = store_temp(spans.filter("span > 0"))
        neighbours = _with_texts(
            blocks.join(spans, "family", "left"), texts
        ).withColumn(
            "left",
            F.expr(
                "explode(sequence(IF(first_block < block, block - 1, block), block))"
            ),
        )
        edges = store(
            _link_block_pairs(
                neighbours.withColumn("right", F.col("left")), width, percent
            )
        )

        large_families = spans.filter("span > 1")
        if large_families.isEmpty():
            return edges
        grouped = (
            blocks.join(large_families, "family", "left_semi")
            .join(components(edges), F.col("id") == F.col("node"), "left")
            .selectExpr(*sets.columns, "coalesce(component, id) AS `group`")
        )
        blocks, n_blocks = _partition_into_blocks(grouped, store_temp)
        blocks = store_temp(_with_texts(blocks, texts))
        pairs = _find_candidate_block_pairs(
            _build_levels(blocks, n_blocks, width), percent
        )
        pass_bytes = max(sets.agg(F.sum("n_bytes")).first()[0] // 2, MIN_PASS_BYTES)
        for replicated in _replicate_blocks(pairs, blocks, pass_bytes):
            edges = edges.union(store(_link_block_pairs(replicated, width, percent)))
        return edges


def _replicate_blocks(
    pairs: DataFrame, blocks: DataFrame, pass_bytes: int
) -> Iterator[DataFrame]:
    """Yield the sets of both blocks in each pair, in batches of about ``pass_bytes`` of text."""
    pair_blocks = pairs.selectExpr(
        "*",
        "explode(array_distinct(array(left, right))) AS block",
        "left + right AS spread",
    )
    block_sizes = blocks.groupBy("block").agg(F.sum("n_bytes").alias("n_bytes"))
    n_bytes = (
        pair_blocks.join(block_sizes, "block").agg(F.sum("n_bytes")).first()[0] or 0
    )
    n_passes = math.ceil(n_bytes / pass_bytes)
    for pass_index in range(n_passes):
        batch = pair_blocks.filter(
            F.pmod(F.xxhash64("left", "right"), F.lit(n_passes)) == pass_index
        )
        yield lookup(batch, blocks, "block", "spread")


def _with_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each set to its ``text`` and deduplicate on the join keys."""
    return sets.join(texts, ["id", "row_key"]).dropDuplicates(["id", "row_key"])


def _with_shingles(sets: pa.Table, width: int) -> pa.Table:
    """Add a ``shingles`` column computed from each set's text, excluding ``unshared`` shingles."""
    texts = sets["text"].combine_chunks()
    full_sets = (
        shingles
        for rows in iter_slices(texts)
        for shingles in shingle_sets(texts[rows], width)
    )
    shared = list(map(np.delete, full_sets, sets["unshared"].to_numpy()))
    return sets.append_column("shingles", pa.array(shared, pa.list_(pa.int64())))


def _partition_into_blocks(
    sets: DataFrame, store_temp: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Sort the sets, assign each a ``block`` id, and return them with the block count."""
    sort_cols = ["family", "group", "size", "id"]
    sorted_sets = sets.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    schema = sorted_sets.selectExpr("*", "0L AS block").schema
    blocks = sorted_sets.mapInArrow(
        partial(_assign_block_ids, limit=BLOCK_WEIGHT), schema
    )
    blocks = store_temp(blocks.withColumn("partition", F.spark_partition_id()))

    # Add a per-partition offset to convert local block ids to global ids.
    max_ids = dict(blocks.groupBy("partition").max("block").collect())
    offsets = lengths_to_offsets(
        [max_ids.get(i, -1) + 1 for i in range(max(max_ids, default=0) + 1)]
    )
    global_id = F.col("block") + F.get(long_array(offsets), F.col("partition"))
    return blocks.withColumn("block", global_id).drop("partition"), int(offsets[-1])


def _assign_block_ids(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    cumulative_weight = 0
    for batch in batches:
        byte_weights = batch["n_bytes"].to_numpy() // _BYTES_PER_SHINGLE
        weights = np.maximum(batch["size"].to_numpy(), byte_weights) + _SET_WEIGHT
        offsets = cumulative_weight + lengths_to_offsets(weights.clip(max=limit))
        cumulative_weight = offsets[-1]
        yield batch.append_column("block", pa.array(offsets[:-1] // limit))


def _build_levels(blocks: DataFrame, n_blocks: int, width: int) -> list[DataFrame]:
    """Build one DataFrame of nodes per tree level, from the root's children down to the blocks."""
    bounds = [
        (agg, f"{agg}_{name}") for name in _RANGE_COLUMNS for agg in ("min", "max")
    ]
    bounds_ddl = ", ".join(f"{name} bigint" for _, name in bounds)
    schema = f"node bigint, {bounds_ddl}, hidden bigint, bitmap array<bigint>"

    def build_node(sets: pa.Table) -> pa.Table:
        return _build_block_node(_with_shingles(sets, width))

    levels = [store(blocks.groupBy("block").applyInArrow(build_node, schema))]
    merged_bitmap = F.reduce(
        F.collect_list("bitmap"),
        F.array_repeat(F.lit(0).cast("long"), _BITMAP_BITS // 64),
        lambda acc, bitmap: F.zip_with(acc, bitmap, lambda a, b: a.bitwiseOR(b)),
    )
    while FAN_OUT ** len(levels) < n_blocks:
        parents = levels[0].groupBy(F.expr(f"node DIV {FAN_OUT} AS node"))
        agg_exprs = (
            F.expr(f"{agg}({name}) AS {name}")
            for agg, name in [*bounds, ("max", "hidden")]
        )
        levels.insert(0, store(parents.agg(*agg_exprs, merged_bitmap.alias("bitmap"))))
    return levels


def _build_block_node(sets: pa.Table) -> pa.Table:
    """Build a block's node. ``hidden`` is the maximum number of bit collisions within one set."""
    bitmap = np.zeros(_BITMAP_BITS, bool)
    max_collisions = 0
    for shingles in sets["shingles"]:
        bits = np.sort(shingles.values.to_numpy() % _BITMAP_BITS)
        bitmap[bits] = True
        max_collisions = max(max_collisions, np.count_nonzero(bits[1:] == bits[:-1]))
    ranges = {
        f"{agg}_{name}": bound
        for name in _RANGE_COLUMNS
        for agg, bound in pc.min_max(sets[name]).as_py().items()
    }
    node = {"node": sets["block"][0].as_py(), **ranges, "hidden": int(max_collisions)}
    return pa.Table.from_pylist([node | {"bitmap": np.packbits(bitmap).view(np.int64)}])


def _find_candidate_block_pairs(levels: list[DataFrame], percent: int) -> DataFrame:
    """Return the (``left``, ``right``) block pairs that may contain a match between two groups."""
    # Sets of sizes a and b with intersection size i match if (100 + percent) i >= percent (a + b).
    meets_threshold = f"* {100 + percent} >= {percent} * (a.min_size + b.min_size)"
    common_bits = "zip_with(a.bitmap, b.bitmap, (x, y) -> bit_count(x & y))"
    is_candidate = F.expr(
        "a.node <= b.node AND a.max_family >= b.min_family"
        " AND least(a.min_group, b.min_group) < greatest(a.max_group, b.max_group)"
        f" AND least(a.max_size, b.max_size) {meets_threshold}"
        f" AND reduce({common_bits}, least(a.hidden, b.hidden), (sum, n) -> sum + n) {meets_threshold}"
    )
    pairs = levels[0].sparkSession.range(1).selectExpr("id AS left", "id AS right")
    for nodes in levels:
        pairs = store(
            pairs.join(nodes.alias("a"), F.expr(f"a.node DIV {FAN_OUT} = left"))
            .join(
                nodes.alias("b"), F.expr(f"b.node DIV {FAN_OUT} = right") & is_candidate
            )
            .selectExpr("a.node AS left", "b.node AS right")
        )
    return pairs


def _link_block_pairs(sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the sets of each block pair in one task. ``left == right`` denotes a self-join."""

    def link_pair(pair: pa.Table) -> pa.Table:
        left, right = pair["left"][0], pair["right"][0]
        is_right = None if left == right else pc.equal(pair["block"], right).to_numpy()
        return link_blocks(_with_shingles(pair, width), is_right, percent)

    pairs = sets.select("left", "right", "block", *_RANGE_COLUMNS, "text", "unshared")
    return pairs.groupBy("left", "right").applyInArrow(
        link_pair, "node bigint, other bigint"
    )
