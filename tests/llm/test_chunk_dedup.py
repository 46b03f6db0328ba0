"""Tests for substring deduplication: cut point stability and exact duplicate removal."""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from doclake.llm import plans
from doclake.llm.chunk_dedup import (
    GEAR,
    MIN_CHUNK_BYTES,
    find_cut_points,
    compute_gear_hashes,
    deduplicate_chunks,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, generate_prose, add_conflicting_columns


def _get_cut_points(text: str) -> list[int]:
    return find_cut_points(np.frombuffer(text.encode(), np.uint8)).tolist()


def _get_chunk_spans(data: bytes) -> list[tuple[int, int]]:
    cut_points = _get_cut_points(data.decode())
    spans = []
    for i, start in enumerate(cut_points):
        candidate_ends = (cut_points[j] for j in range(i, len(cut_points)))
        if end := next(
            (end for end in candidate_ends if end - start >= MIN_CHUNK_BYTES), None
        ):
            spans.append((start, end))
    spans.append((spans[-1][0] if spans else 0, len(data)))

    word_spans = [match.span() for match in re.finditer(rb"[^\x00- ]+", data)]
    hashes = compute_gear_hashes(np.frombuffer(data, np.uint8))
    fallback_spans = []
    for window_start in range(len(word_spans) - 50):
        span_index = bisect_left(spans, (word_spans[window_start][0] + 32, 0))
        if (
            span_index == len(spans)
            or spans[span_index][1] + 16 >= word_spans[window_start + 50][1]
        ):
            anchor = min(
                range(window_start + 8, window_start + 28),
                key=lambda n: hashes[word_spans[n][0] - 1],
            )
            fallback_spans.append((word_spans[anchor][0], word_spans[anchor + 23][1]))
    return sorted({*spans, *fallback_spans})


@given(st.binary(max_size=80))
def test_vectorized_gear_hashes_match_rolling_hash(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR[byte])) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.text())
def test_cut_points_fall_on_utf8_boundaries(text):
    for cut in _get_cut_points(text):
        text.encode()[:cut].decode()


def test_insertion_affects_only_nearby_cut_points():
    text = generate_prose(1, 500, "abcdefgh")
    before = _get_cut_points(text)
    after = _get_cut_points(text[:1000] + "INSERTED " + text[1000:])
    assert [cut for cut in before if cut < 950] == [cut for cut in after if cut < 950]
    assert [cut + 9 for cut in before if cut > 1050] == [
        cut for cut in after if cut > 1059
    ]


def test_removes_exactly_the_duplicate_chunks_from_corpus(spark, corpus_dir, texts):
    seen, expected = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        keep_mask = np.ones(len(data), bool)
        for start, end in _get_chunk_spans(data):
            keep_mask[start:end] &= data[start:end] not in seen
            seen.add(data[start:end])
        deduplicated_text = np.frombuffer(data, np.uint8)[keep_mask].tobytes().decode()
        expected.append(
            (doc_id, deduplicated_text, len(text or "") - len(deduplicated_text))
        )
    result = plans.substring_dedup(spark, corpus_dir).collect()
    assert_rows_equal([row[:3] for row in result], expected)
    for row in result:
        assert sum(end - start for start, end in row.removed) == row.n_removed_chars


def test_detects_duplicate_fifty_word_passages_at_any_offset(spark):
    def make_text(seed: int, variant: int) -> str:
        prefix = generate_prose((seed, variant), 20 + variant)
        suffix = generate_prose((seed, variant, "after"), 9)
        return f"{prefix} {generate_prose(seed, 51)} {suffix}"

    rows = [
        (1000 * variant + n, make_text(n, variant))
        for n in range(200)
        for variant in (0, 1)
    ]
    result = deduplicate_chunks(documents(spark, rows)).collect()
    assert {row.doc_id for row in result if row.removed} == set(range(1000, 1200))


@pytest.mark.parametrize("lengths", [[1], [2], [3], [1, 2, 3], [1, 1, 9]])
def test_detects_duplicate_passages_of_short_words(spark, lengths):
    def make_text(seed: int, variant: int) -> str:
        rng = random.Random(seed)
        word_lengths = rng.choices(lengths, k=51)
        words = (
            "".join(rng.choices(string.ascii_lowercase, k=length))
            for length in word_lengths
        )
        return " ".join(
            [
                generate_prose((seed, variant), 20),
                *words,
                generate_prose((seed, variant, "after"), 9),
            ]
        )

    rows = [
        (1000 * variant + n, make_text(n, variant))
        for n in range(200)
        for variant in (0, 1)
    ]
    result = deduplicate_chunks(documents(spark, rows)).collect()
    assert {row.doc_id for row in result if row.removed} == set(range(1000, 1200))


def test_deduplicates_identical_short_documents(spark):
    docs_df = documents(
        spark, enumerate(["a short café", "a short café", "a short café stop"])
    )
    expected = [(0, "a short café"), (1, ""), (2, "a short café stop")]
    assert_rows_equal(deduplicate_chunks(docs_df).select("doc_id", "text"), expected)


def test_deduplicates_runs_of_a_repeated_word(spark):
    rows = [
        (n, f"{generate_prose(n, 30)} {'again ' * (60 + n)}{generate_prose(-n, 30)}")
        for n in (1, 2)
    ]
    first, second = sorted(deduplicate_chunks(documents(spark, rows)).collect())
    assert (
        0 < first.n_removed_chars < second.n_removed_chars
        and second.text.count("again") < 15
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = generate_prose(2, 100)
    docs_df = documents(
        spark, [(5, text), (5, text), (None, text), (7, text), (None, None)]
    )
    result_df = deduplicate_chunks(
        add_conflicting_columns(docs_df, "row_key", "spans", "removed", "row")
    )
    assert result_df.columns[-4:] == ["a.b", "text", "n_removed_chars", "removed"]
    expected = [(5, text), (5, text), (None, ""), (7, ""), (None, "")]
    assert_rows_equal(
        result_df.filter("row_key = 'extra'").select("doc_id", "text"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_chunks(documents(spark, [])).collect() == []
