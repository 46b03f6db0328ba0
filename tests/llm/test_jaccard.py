"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doclake.llm import plans
from doclake.llm.jaccard import join, tree
from doclake.llm.jaccard.blocks import link_blocks
from doclake.llm.jaccard.join import drop_similar_documents, link_similar_documents
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    documents,
    generate_prose,
    find_connected_components,
    add_conflicting_columns,
)


def _get_shingles(text: str | None, width: int) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return {
        words[n : n + width] for n in range(max(len(words) - width + 1, 1)) if words
    }


def _find_similar_pairs(
    shingle_sets: dict[int, set], percent: int
) -> list[tuple[int, int]]:
    def is_similar(a: set, b: set) -> bool:
        if not 0 < percent * max(len(a), len(b)) <= 100 * min(len(a), len(b)):
            return False
        return (100 + percent) * len(a & b) >= percent * (len(a) + len(b))

    return [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]


def _cluster_brute_force(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = {
        doc_id: _get_shingles(text, width) for doc_id, text in texts.items()
    }
    component_ids = find_connected_components(
        shingle_sets, _find_similar_pairs(shingle_sets, percent)
    )
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def _make_near_duplicate_corpus() -> dict[int, str]:
    """Build a shuffled corpus of near-duplicates, chained edits, boilerplate and exact duplicates."""
    rng = random.Random(0)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = generate_prose(rng.random(), 1)
        return " ".join(words)

    texts = [
        replace_random_words(generate_prose("crowd", 100), rng.randint(0, 3))
        for _ in range(200)
    ]
    texts += itertools.accumulate(
        [1] * 60, replace_random_words, initial=generate_prose("chain", 60)
    )
    texts += (
        f"{generate_prose('boilerplate', 50)} {generate_prose(n, n % 20)}"
        for n in range(80)
    )
    texts += (
        " ".join(generate_prose("growing", 200).split()[:n]) for n in range(1, 200, 7)
    )
    texts += [generate_prose(n % 20, 40) for n in range(50)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_corpus_clusters_match_brute_force(spark, corpus_dir, texts):
    assert_rows_equal(
        plans.jaccard_groups(spark, corpus_dir), _cluster_brute_force(texts)
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 95)])
def test_multi_level_tree_matches_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(tree, "BLOCK_WEIGHT", 2500)
    monkeypatch.setattr(tree, "FAN_OUT", 3)
    texts = _make_near_duplicate_corpus()
    components_df = link_similar_documents(
        documents(spark, texts.items()), width, percent
    )
    assert_rows_equal(components_df, _cluster_brute_force(texts, width, percent))


def test_multiple_shingle_and_pair_passes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(join, "MIN_PASS_SHINGLES", 7000)
    monkeypatch.setattr(tree, "MIN_PASS_BYTES", 500_000)
    monkeypatch.setattr(tree, "BLOCK_WEIGHT", 4000)
    texts = _make_near_duplicate_corpus()
    assert_rows_equal(
        link_similar_documents(documents(spark, texts.items())),
        _cluster_brute_force(texts),
    )


def test_cleans_up_intermediate_shingle_tables(spark, scratch_bytes):
    texts = {n: f"{generate_prose(n // 2, 4000)} {n}" for n in range(100)}
    result = link_similar_documents(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.component_id for row in result} == {
        n: n - n % 2 for n in texts
    }
    shingle_bytes = 8 * sum(row.n_shingles for row in result)
    assert scratch_bytes() < 0.05 * shingle_bytes


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1),
    st.integers(1, 100),
    st.booleans(),
)
def test_linking_within_and_between_blocks_matches_brute_force(
    shingle_sets, percent, is_bipartite
):
    sets_by_id = dict(enumerate(shingle_sets))
    is_right = np.arange(len(shingle_sets)) % 2 == 1
    columns = {
        "size": list(map(len, shingle_sets)),
        "shingles": list(map(list, shingle_sets)),
    }
    table = pa.table(
        {**columns, "group": list(sets_by_id), "family": [0] * len(shingle_sets)}
    )
    edges = link_blocks(table, is_right if is_bipartite else None, percent)
    similar_pairs = [
        (a, b)
        for a, b in _find_similar_pairs(sets_by_id, percent)
        if not is_bipartite or (a + b) % 2
    ]
    components = find_connected_components(sets_by_id, zip(*edges.to_pydict().values()))
    assert components == find_connected_components(sets_by_id, similar_pairs) and len(
        edges
    ) < len(sets_by_id)


def test_threshold_is_inclusive_and_short_texts_require_identical_words(spark):
    words = generate_prose(0, 9).split()
    texts = [" ".join(words), " ".join(words[:8]), " ".join(words[:7])]
    texts += ["Two Words", " two\twords\n", "words two", "É", "é", "", " ", None, None]
    expected_component_ids = [0, 0, 2, 3, 3, *range(5, 12)]
    components_df = link_similar_documents(documents(spark, enumerate(texts)))
    assert_rows_equal(
        components_df.select("doc_id", "component_id"),
        enumerate(expected_component_ids),
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text_a = generate_prose(1, 50)
    text_b = generate_prose(2, 50)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (None, text_a),
        (4, None),
        (4, None),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "row_key", "size", "node", "component_id"
    )
    expected = [*((doc_id, 1) for doc_id, _ in rows[:5]), (None, None), (4, 4), (4, 4)]
    assert_rows_equal(link_similar_documents(docs_df).drop("n_shingles"), expected)
    deduplicated_df = drop_similar_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, text_a), (None, text_a), (4, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert link_similar_documents(documents(spark, [])).collect() == []
