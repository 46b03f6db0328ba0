"""Tests for near-duplicate embedding detection against a brute-force pairwise baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest

from doclake.llm.projection_forest import (
    TREES_PER_PASS,
    ForestConfig,
    link_near_embeddings,
)
from doclake.operators.rows import create_report_df
from tests.helpers import assert_rows_equal
from tests.llm.corpus import find_connected_components, add_conflicting_columns


def _make_embeddings_df(spark, rows):
    return create_report_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )


def _rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray | float, rng
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the unit ``vectors``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = _normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines + orthogonal * np.sqrt(1 - np.square(cosines))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = _normalize_vectors(rng.standard_normal((500, 32)))
    neighbors = _rotate_vectors(
        base_vectors[:300], rng.uniform(0.9, 0.97, (300, 1)), rng
    )
    second_hop = _rotate_vectors(neighbors[:100], 0.94, rng)
    cluster = _rotate_vectors(base_vectors[[0] * 450], 0.97, rng)
    vectors = np.concatenate(
        [base_vectors, neighbors, second_hop, cluster, base_vectors[[1] * 50]]
    )
    labels = rng.choice(2, len(vectors), p=[0.9, 0.1])
    ids = rng.permutation(len(vectors))
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )

    config = ForestConfig(leaf_size=16, block_size=100, recall=1 - 1e-6)
    assert config.n_trees(7) > TREES_PER_PASS
    scaled = vectors * rng.choice([0.5, 1, 4], (len(vectors), 1))
    embeddings = _make_embeddings_df(
        spark, zip(ids.tolist(), scaled.tolist(), labels.tolist())
    )
    degrees = zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist())
    expected = [
        (vec_id, n, roots[vec_id], vec_id == roots[vec_id]) for vec_id, n in degrees
    ]
    assert_rows_equal(link_near_embeddings(embeddings, config), expected)


def test_recall_at_similarity_threshold_meets_target(spark):
    rng = np.random.default_rng(1)
    base_vectors = _normalize_vectors(rng.standard_normal((4000, 64)))
    vectors = np.concatenate(
        [base_vectors, _rotate_vectors(base_vectors, 0.930001, rng)]
    )
    embeddings = _make_embeddings_df(
        spark, ((n, vector, 0) for n, vector in enumerate(vectors.tolist()))
    )
    n_duplicates = (
        link_near_embeddings(embeddings, ForestConfig(leaf_size=128, recall=0.9))
        .filter("NOT kept")
        .count()
    )
    assert 0.9 <= n_duplicates / 4000 < 1


def test_invalid_or_incompatible_vectors_are_not_linked(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    singletons = [
        *((vector, 0) for vector in invalid * 2),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
    ]
    rows = [
        (n, *row)
        for n, row in enumerate([*singletons, ([1.0, 2.0], 1), ([1.0, 2.0, 0.0], 0)])
    ]
    expected = [(n, 0, n, True) for n, _, _ in rows]
    rows += [(50, [1.0, 2.0], 0)] * 2 + [(51, [1e300, 2e300], 0), (None, [1.0, 2.0], 0)]
    expected += [(50, 2, 50, True)] * 2 + [(51, 2, 50, False), (None, 0, None, True)]
    embeddings = add_conflicting_columns(
        _make_embeddings_df(spark, rows), "id", "digest", "leaf", "n_links"
    )
    assert_rows_equal(link_near_embeddings(embeddings), expected)


def test_accepts_empty_input_and_rejects_invalid_config(spark):
    assert link_near_embeddings(_make_embeddings_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        ForestConfig(recall=1)
