"""Find near-duplicate embeddings with a forest of random-projection spill trees.

Each tree node splits its vectors by its own random hyperplane, and vectors close to the plane spill
into both children. Only vectors that share a leaf are compared. The planes are derived from a seed,
so each task can traverse the whole forest without a broadcast model. They pass through the origin,
so the probability of missing a pair depends only on its angle, and the number of trees can be
derived from the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
    iter_slices,
)
from doclake.llm.frames import components, store

# Size of the hyperplane pool shared by the nodes of each tree level.
_PLANES_PER_LEVEL = 16

# Number of trees whose leaves are shuffled per pass, which bounds disk usage for large forests.
TREES_PER_PASS = 8

_SEARCH_SPACE_KEYS = ["label", "width"]
_LINK_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["number", "n_links", "id", "leader"], pa.int64())
)


@dataclass(frozen=True)
class ForestConfig:
    """Parameters for the near-duplicate search.

    A pair at exactly ``min_cosine`` is found with probability ``recall``, and more similar pairs
    with higher probability. Trees grow until each leaf holds about ``leaf_size`` vectors. ``spill``
    is the half-width of the overlap, in standard deviations of a projection. A leaf that splitting
    cannot shrink, such as a dense cluster of near duplicates, is divided into blocks of about
    ``block_size`` vectors, and each pair of blocks is compared separately.
    """

    min_cosine: float = 0.93
    recall: float = 0.999
    leaf_size: int = 512
    spill: float = 0.1
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1 and 0 < self.recall < 1 and 0 <= self.spill <= 1
        ):
            raise ValueError(f"not a possible forest: {self}")

    @property
    def child_share(self) -> float:
        """Expected fraction of a node's vectors assigned to each child."""
        return NormalDist().cdf(self.spill)

    def n_trees(self, depth: int) -> int:
        """Return the number of trees of this depth needed to reach the target recall."""
        normal = NormalDist()
        distance = math.sqrt(2 - 2 * self.min_cosine)
        overlap = 2 * self.spill / distance
        # A plane separates a pair if the gap between their projections spans the whole overlap.
        excess = 2 * distance * (normal.pdf(overlap) - overlap * normal.cdf(-overlap))
        split_prob = excess * normal.pdf(0) / math.sqrt((1 + self.min_cosine) / 2)
        miss_prob = 1 - (1 - split_prob) ** depth
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob > 0 else 1


def link_near_embeddings(
    embeddings: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` similarity is at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (smallest id
    in the connected component) and ``kept`` for each row. Cosine similarity is computed in double
    precision, and pairs below the threshold are never linked.

    A row has no links if its id, label or vector is null, or the vector is zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Rows with the same id
    count as separate vectors in one component. A row with a null id is kept and has no component.

    Identical vectors are deduplicated and counted before the search. Each leaf emits a count and
    one edge per vector rather than every pair.
    """
    is_valid = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    digest_parts = (F.xxhash64(F.lit(salt), "label", "embedding") for salt in range(2))
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, F.array(*digest_parts)).alias("digest"),
        "label",
        "embedding",
    )
    unique_vectors = store(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "label", "embedding")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumns(
            {"number": F.monotonically_increasing_id(), "width": F.size("embedding")}
        )
    )
    matches = _search_forest(unique_vectors, forest)
    match_counts = matches.groupBy("number").agg(F.sum("n_links").alias("found"))
    link_counts = unique_vectors.join(match_counts, "number", "left").selectExpr(
        "digest", "id AS leader", "copies - 1 + coalesce(found, 0) AS n_links"
    )
    rows_with_counts = store(
        rows.join(store(link_counts), "digest", "left").select(
            "id", "leader", "n_links"
        )
    )
    node_components = components(
        matches.select("id", "leader").union(rows_with_counts.select("id", "leader"))
    )
    return rows_with_counts.join(
        node_components, F.col("id") == F.col("node"), "left"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "component IS NULL AS kept",
    )


def _search_forest(vectors: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return, per vector and leaf, the number of new links and the smallest id they connect it to."""
    levels = F.log(forest.leaf_size / F.count("*")) / math.log(forest.child_share)
    depth = F.greatest(F.ceil(levels), F.lit(0))
    depths = store(vectors.groupBy(*_SEARCH_SPACE_KEYS).agg(depth.alias("depth")))
    n_trees = forest.n_trees(depths.agg(F.max("depth")).first()[0] or 0)
    vectors_with_depth = vectors.drop("digest").join(depths, _SEARCH_SPACE_KEYS)
    pass_results = (
        store(
            _search_trees(
                vectors_with_depth,
                forest,
                range(n_trees)[start : start + TREES_PER_PASS],
            )
        )
        for start in range(0, n_trees, TREES_PER_PASS)
    )
    return reduce(DataFrame.union, pass_results)


def _search_trees(vectors: DataFrame, forest: ForestConfig, trees: range) -> DataFrame:
    assignment_schema = vectors.selectExpr(
        "*", "0L AS leaf", "array(bigint(NULL)) AS earlier"
    ).schema
    assignments = vectors.mapInArrow(
        partial(_assign_leaves, forest=forest, trees=trees), assignment_schema
    )
    leaf_keys = [*_SEARCH_SPACE_KEYS, "leaf"]
    block_counts = assignments.groupBy(*leaf_keys).agg(
        F.ceil(F.count("*") / forest.block_size).alias("n_blocks")
    )
    tiles = (
        assignments.join(store(block_counts.filter("n_blocks > 1")), leaf_keys, "left")
        .withColumn("block", F.expr("pmod(xxhash64(number), coalesce(n_blocks, 1))"))
        .withColumn(
            "partner", F.expr("explode(sequence(0L, coalesce(n_blocks, 1) - 1))")
        )
        .withColumn("tile", F.expr("sort_array(array(block, partner))"))
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile, forest.min_cosine)

    result_schema = ", ".join(f"{name} bigint" for name in _LINK_RESULT_SCHEMA.names)
    return tiles.groupBy(*leaf_keys, "tile").applyInArrow(verify_tile, result_schema)


def _assign_leaves(
    batches: Iterator[pa.RecordBatch], forest: ForestConfig, trees: range
) -> Iterator[pa.RecordBatch]:
    """Emit one row per vector and ``leaf`` reached in ``trees``, with its ``earlier`` leaves."""
    for batch in batches:
        for width in batch["width"].unique():
            width_group = batch.filter(pc.equal(batch["width"], width))
            for row_slice in iter_slices(width_group["embedding"]):
                yield _assign_group_leaves(width_group[row_slice], forest, trees)


def _assign_group_leaves(
    vectors: pa.RecordBatch, forest: ForestConfig, trees: range
) -> pa.RecordBatch:
    unit_vectors = _normalize_vectors(vectors)
    depths = vectors["depth"].to_numpy()
    n_trees = np.array([forest.n_trees(depth) for depth in range(depths.max() + 1)])[
        depths
    ]
    traversals = [
        _traverse_tree(
            unit_vectors, depths, np.flatnonzero(n_trees > tree), forest, tree
        )
        for tree in range(trees.stop)
    ]
    tree_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(rows) for rows, _ in traversals])
    )
    rows, leaves = map(np.concatenate, zip(*traversals))
    order = np.lexsort((leaves, tree_indices, rows))
    rows, leaves = rows[order], leaves[order].view(np.int64)

    output_indices = np.flatnonzero(tree_indices[order] >= trees.start)
    row_starts = rows.searchsorted(rows[output_indices])
    offsets = lengths_to_offsets(output_indices - row_starts)
    earlier_leaves = leaves[
        np.arange(offsets[-1])
        + (row_starts - offsets[:-1])[offsets_to_parent_indices(offsets)]
    ]
    assignments = vectors.take(rows[output_indices]).append_column(
        "leaf", pa.array(leaves[output_indices])
    )
    return assignments.append_column(
        "earlier", pa.ListArray.from_arrays(offsets, earlier_leaves)
    )


def _traverse_tree(
    unit_vectors: np.ndarray,
    depths: np.ndarray,
    rows: np.ndarray,
    forest: ForestConfig,
    tree: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Route ``rows`` through one tree and return a row index and leaf id for each leaf reached."""
    nodes = np.full(len(rows), tree + 1, np.uint64) << np.uint64(32)
    for level in range(depths[rows].max(initial=0)):
        rng = np.random.default_rng([forest.seed, tree, level])
        planes = rng.standard_normal((_PLANES_PER_LEVEL, unit_vectors.shape[1]))
        projections = np.einsum(
            "ij,ij->i", unit_vectors[rows], planes[nodes % np.uint64(_PLANES_PER_LEVEL)]
        )
        should_split = depths[rows] > level
        left = should_split & (projections < forest.spill)
        right = should_split & (projections >= -forest.spill)
        rows = np.concatenate([rows[~should_split], rows[left], rows[right]])
        children = splitmix64(nodes[left] + np.uint64(1)), splitmix64(
            nodes[right] + np.uint64(2)
        )
        nodes = np.concatenate([nodes[~should_split], *children])
    return rows, nodes


def _normalize_vectors(vectors: pa.RecordBatch | pa.Table) -> np.ndarray:
    matrix = pc.list_flatten(vectors["embedding"]).to_numpy().astype(np.float64)
    matrix = matrix.reshape(len(vectors), -1)
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _verify_candidate_pairs(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Verify the candidate pairs within one block of a leaf, or between two of its blocks."""
    unit_vectors = _normalize_vectors(tile)
    blocks = tile["block"].to_numpy()
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
    if blocks[0] != tile["partner"][0].as_py():
        adjacency &= blocks[:, None] != blocks
    adjacency |= adjacency.T

    linked_rows = np.flatnonzero(adjacency.any(axis=1))
    tile = tile.take(linked_rows)
    adjacency = adjacency[np.ix_(linked_rows, linked_rows)] & ~_shares_earlier_leaf(
        tile["earlier"]
    )
    ids = tile["id"].to_numpy()
    n_links = adjacency @ tile["copies"].to_numpy()
    columns = [
        tile["number"].to_numpy(),
        n_links,
        ids,
        _find_component_min_ids(adjacency, ids),
    ]
    return pa.table(columns, schema=_LINK_RESULT_SCHEMA).filter(n_links > 0)


def _shares_earlier_leaf(earlier_leaves: pa.ChunkedArray) -> np.ndarray:
    """Return a mask of the pairs that share an earlier leaf, where any link was already counted."""
    rows = offsets_to_parent_indices(
        lengths_to_offsets(pc.list_value_length(earlier_leaves).to_numpy())
    )
    leaf_ids, leaf_indices = np.unique(
        pc.list_flatten(earlier_leaves).to_numpy(), return_inverse=True
    )
    leaf_bitmaps = np.zeros((len(leaf_ids), len(earlier_leaves) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        leaf_bitmaps, (leaf_indices, rows // 8), (0x80 >> rows % 8).astype(np.uint8)
    )
    shared_bitmaps = np.zeros((len(earlier_leaves), leaf_bitmaps.shape[1]), np.uint8)
    unique_rows, row_starts = np.unique(rows, return_index=True)
    shared_bitmaps[unique_rows] = np.bitwise_or.reduceat(
        leaf_bitmaps[leaf_indices], row_starts
    )
    return np.unpackbits(shared_bitmaps, axis=1, count=len(earlier_leaves)).view(bool)


def _find_component_min_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_ids[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_ids
