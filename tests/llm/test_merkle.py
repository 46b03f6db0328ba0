"""Tests for Merkle fingerprints: equality by root hash and locating edits by tree diff."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from doclake.llm.merkle import (
    compare_texts,
    compare_trees,
    fingerprint_documents,
    build_merkle_tree,
)
from doclake.operators.rows import create_report_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)

_SHORT_TEXTS = st.text("a. \n\r。", max_size=6)


def _count_sentences(text: str) -> Counter:
    offsets = build_merkle_tree(text)[-1].offsets
    return Counter(text[start:end] for start, end in zip(offsets, offsets[1:]))


def _compare_text_pairs(spark, pairs):
    pairs_df = create_report_df(spark, pairs, "old string, new string")
    return [row[0] for row in pairs_df.select(compare_texts("old", "new")).collect()]


@given(_SHORT_TEXTS, _SHORT_TEXTS)
def test_root_hashes_match_iff_texts_match(text_a, text_b):
    assert (
        build_merkle_tree(text_a)[0].digests == build_merkle_tree(text_b)[0].digests
    ) == (text_a == text_b)


@given(st.text() | _SHORT_TEXTS)
def test_level_offsets_span_the_child_level(text):
    tree = build_merkle_tree(text)
    sizes = [*(len(level.digests) for level in tree[1:]), len(text)]
    assert [(level.offsets[0], level.offsets[-1]) for level in tree] == [
        (0, n) for n in sizes
    ]


def test_inserted_paragraph_changes_only_its_section_hash():
    text = generate_prose(1, 8000)
    before, after = (
        set(build_merkle_tree(version)[1].digests)
        for version in (text, f"A new line.\n{text}")
    )
    assert len(before) > 20 and len(before - after) <= 1


def test_edits_are_located_by_sentence(spark):
    old = "Première phrase. Second one.\nNext line.\n\nLast section."
    (diff,) = _compare_text_pairs(
        spark, [(old, old.replace("Second", "Changed second") + "\nMore")]
    )
    assert [old[start:end] for start, end in diff.removed] == [
        "Second one.\n",
        "Last section.",
    ]
    assert [tuple(span) for span in diff.added] == [(17, 37), (49, 67)]


def test_similarity_matches_brute_force_sentence_comparison(spark):
    rng, pairs, expected = random.Random(0), [], []
    for i in range(60):
        lines = (generate_prose(i, 400) + "\n").splitlines(keepends=True)
        sampled_lines = rng.choices([*lines, "New words. ", "\n"], k=i // 3)
        old = "".join(lines)
        new = "".join(lines[: i // 5] + sampled_lines)
        n_shared_chars = sum(
            map(len, (_count_sentences(old) & _count_sentences(new)).elements())
        )
        pairs.append((old, new))
        expected.append(2 * n_shared_chars / len(old + new))
    assert [
        diff.likeness for diff in _compare_text_pairs(spark, pairs)
    ] == pytest.approx(expected)


def test_stored_tree_diff_matches_text_diff_for_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (3, "a")]
    trees_df = fingerprint_documents(
        add_conflicting_columns(documents(spark, rows), "tree", "fingerprint")
    )
    pairs_df = trees_df.selectExpr(
        "*", "IF(false, tree, NULL) AS no_tree", "'' AS no_text"
    )
    comparisons = compare_trees("tree", "no_tree"), compare_texts("text", "no_text")
    result = pairs_df.select("text", "fingerprint", *comparisons).collect()
    assert len(result) == len(rows)
    assert len({row.fingerprint for row in result}) == len(EDGE_CASE_TEXTS) - 1
    for text, fingerprint, tree_diff, text_diff in result:
        assert tree_diff == text_diff
        assert (tree_diff.old_fingerprint, tree_diff.likeness) == (
            fingerprint,
            0 if text else 1,
        )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
