"""Graph algorithms for traversing references between documents to any depth."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.operators.joins import lookup
from doclake.storage.scratch import materialize, materialize_with_metrics

# Joins per iteration over unresolved nodes. Three joins quadruple the distance covered each time.
_HOPS = 3

# Maximum number of edges that a task contracts in memory at a time.
EDGES_AT_ONCE = 500_000


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each unique ``id`` by following its ``parent`` chain.

    A node whose parent is null or unknown is a root. Both results are null for nodes in a cycle
    and their descendants. Pointer jumping makes the number of iterations logarithmic in the depth,
    and an iteration that resolves nothing proves that all remaining nodes lead to a cycle.
    Ancestors are looked up in materialized tables, which lets adaptive query execution split a
    skewed join on a hot ancestor.
    """
    nodes = materialize(nodes.select("id", "parent"))
    # Use the node's own id as the join key when parent is null, to avoid skew from null keys.
    keyed_nodes = nodes.withColumn("asked", F.coalesce("parent", "id"))
    known_ids = nodes.selectExpr("id AS asked", "true AS is_known")
    state, n_unresolved = _materialize_and_count_unresolved(
        keyed_nodes.join(known_ids, "asked", "left")
        .withColumn("is_root", F.expr("parent IS NULL OR is_known IS NULL"))
        .selectExpr(
            "id",
            "IF(is_root, id, parent) AS ancestor",
            "IF(is_root, 0L, 1L) AS depth",
            "is_root AS resolved",
        )
    )
    resolved = state.filter("resolved")
    unresolved = state.filter("NOT resolved")
    while n_unresolved:
        ancestors = resolved.union(unresolved).toDF(
            "ancestor", "further", "distance", "at_root"
        )
        for _ in range(_HOPS):
            unresolved = unresolved.join(ancestors, "ancestor").selectExpr(
                "id",
                "further AS ancestor",
                "depth + distance AS depth",
                "at_root AS resolved",
            )
        state, n_remaining = _materialize_and_count_unresolved(unresolved)
        resolved = resolved.union(state.filter("resolved"))
        unresolved = state.filter("NOT resolved")
        if n_remaining == n_unresolved:
            break
        n_unresolved = n_remaining
    return resolved.union(unresolved).selectExpr(
        "id",
        "IF(resolved, ancestor, NULL) AS root",
        "IF(resolved, depth, NULL) AS depth",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (``node``, ``other``) to the smallest node in its component.

    The result has ``node`` and ``component``, and no row for a component's smallest node. The
    algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which never increase the edge count. Each task also
    contracts its local edges before they are materialized, which eliminates most iterations.
    """
    edges = materialize(_contract_local_edges(edges.select("node", "other")))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("other", "node"))
        large_star = _with_min_neighbour(symmetric_edges).filter("other > node")
        edges = materialize(
            large_star.selectExpr("other AS node", "smallest AS other").distinct()
        )
        small_star = _with_min_neighbour(edges).selectExpr(
            "IF(other = smallest, node, other) AS node", "smallest AS other"
        )
        edges = materialize(_contract_local_edges(small_star.distinct()))
    return edges.toDF("node", "component")


def link_by_shared_values(records: DataFrame) -> DataFrame:
    """Group unique ``id``s that are transitively linked by shared ``values`` (an array column).

    The result has ``id``, ``group_id`` (the group's smallest id) and ``group_size``. Ids that share
    a value are linked to the smallest of them rather than pairwise, so the edge count stays linear
    even for a value shared by millions of ids.
    """
    records = materialize(records.select("id", "values"))
    exploded = records.selectExpr(
        "id AS node", "explode(array_distinct(values)) AS value"
    )
    stats = exploded.groupBy("value").agg(
        F.min("node").alias("other"), F.count("*").alias("holders")
    )
    edges = lookup(exploded, stats.filter("holders > 1"), "value", "node").filter(
        "node != other"
    )
    components = connected_components(edges).toDF("id", "group_id")

    grouped = records.join(components, "id", "left").selectExpr(
        "id", "coalesce(group_id, id) AS group_id"
    )
    non_root_counts = components.groupBy("group_id").agg(
        F.count("*").alias("followers")
    )
    return lookup(grouped, non_root_counts, "group_id", "id").selectExpr(
        "id", "group_id", "coalesce(followers, 0) + 1 AS group_size"
    )


def _materialize_and_count_unresolved(nodes: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(
        nodes, n_open="count_if(NOT resolved)"
    )
    return materialized, metrics["n_open"]


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.expr("least(node, min(other)) AS smallest")
    )
    return lookup(edges, min_neighbours, "node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr("posexplode(array(other, node)) AS (is_larger, id)")
    degrees = endpoints.groupBy("id").agg(
        F.max("is_larger").alias("follows"), F.count("*").alias("n")
    )
    return degrees.filter("follows = 1 AND n > 1").isEmpty()


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Link nodes to their component's smallest node, using union-find per chunk of a partition."""
    chunk_size = EDGES_AT_ONCE

    def union_find(pairs: tuple[tuple, ...]) -> list[tuple]:
        parent = {}

        def find(node):
            while node in parent:
                parent[node] = parent.get(parent[node], parent[node])
                node = parent[node]
            return node

        for pair in pairs:
            smaller, larger = sorted(map(find, pair))
            if smaller != larger:
                parent[larger] = smaller
        return [(node, find(node)) for node in parent]

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for schema, batch_group in itertools.groupby(
            batches, key=lambda batch: batch.schema
        ):
            pairs = (
                pair
                for batch in batch_group
                for pair in zip(*batch.to_pydict().values())
            )
            while chunk := tuple(itertools.islice(pairs, chunk_size)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(union_find(chunk), pa.struct(schema))
                )

    return edges.mapInArrow(contract_partition, edges.schema)
