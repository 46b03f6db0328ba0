"""Tests for language identification, evaluated on held-out documents."""

from __future__ import annotations

import re
import zlib
from statistics import fmean

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from doclake.llm import language, plans
from doclake.llm.language import (
    identify_languages,
    iter_ngram_hashes,
    train_language_filters,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_documents,
    add_conflicting_columns,
)


def test_accuracy_on_held_out_documents(spark, data_root):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_documents(data_root, "sf0.1")
    }
    result = plans.language_id(spark, str(data_root / "sf0.1")).collect()
    assert len(result) == len(true_labels) and all(
        0 <= row.score <= 1 for row in result
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert (
        fmean(
            row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out
        )
        >= 0.99
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, generate_prose(n, 30), "xx" if zlib.crc32(b"%d" % n) % 3 == 1 else "en")
        for n in range(30)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in plans.language_id(spark, str(tmp_path)).collect()
    } == {"en"}


@given(st.lists(st.text("abÉ 1.", max_size=12), min_size=1, max_size=4))
def test_hashes_match_iff_ngrams_match(texts):
    words_by_doc = [re.findall("[abé]+", text.lower()) for text in texts]
    for length, (hashes, doc_indices) in enumerate(
        iter_ngram_hashes(pa.array(texts)), start=2
    ):
        expected = [
            (doc_index, f" {word} "[start : start + length])
            for doc_index, words in enumerate(words_by_doc)
            for word in words
            for start in range(len(word) + 3 - length)
        ]
        assert doc_indices.tolist() == [doc_index for doc_index, _ in expected]
        ngrams = [ngram for _, ngram in expected]
        assert len(set(zip(hashes, ngrams))) == len(set(hashes)) == len(set(ngrams))


@given(
    st.lists(st.text("abÉ 1.", max_size=12), min_size=1, max_size=4), st.integers(1, 9)
)
def test_windowing_does_not_drop_or_duplicate_ngrams(texts, window_size):
    def collect_hashes(*args):
        return sorted(
            pair
            for batch in iter_ngram_hashes(pa.array(texts), *args)
            for pair in zip(*batch)
        )

    assert collect_hashes(window_size) == collect_hashes()


def test_handles_more_than_eight_languages_and_an_unknown_language(spark):
    alphabets = {
        f"l{n}": "".join(chr(0x4E00 + 5 * n + k) for k in range(7)) for n in range(11)
    }
    train_rows = [
        (n, generate_prose(n, 3000, alphabet), lang)
        for n, (lang, alphabet) in enumerate(alphabets.items())
    ]
    filters = train_language_filters(
        documents(spark, [*train_rows, (99, None, "xx"), (98, "a", None)])
    )
    assert (
        sorted(filters.languages) == sorted(alphabets)
        and filters.false_rates.min() > 0.003
    )

    test_rows = [
        (0, generate_prose("unseen", 50, alphabet), lang)
        for lang, alphabet in alphabets.items()
    ]
    test_rows.append((1, generate_prose("foreign", 20_000), None))
    for row in identify_languages(documents(spark, test_rows), filters).collect():
        assert (
            (row.lang_pred == row.lang and row.score > 0.7)
            if row.lang
            else row.score < 0.02
        )


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (3, "a")]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "score", "language", "count"
    )
    result = identify_languages(docs_df, train_language_filters(docs_df)).collect()
    assert len(result) == len(rows)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred == ("en" if has_letter else "und")
            and 0 <= row.score <= has_letter
        )


def test_breaks_ties_by_most_frequent_language(spark):
    docs_df = documents(
        spark, [(n, "same words", lang) for n, lang in enumerate("bba")]
    )
    result_df = identify_languages(docs_df, train_language_filters(docs_df))
    assert_rows_equal(result_df.select("lang_pred", "score"), [("b", 1.0)] * 3)


def test_handles_empty_training_set_and_rejects_too_many_languages(spark, monkeypatch):
    filters = train_language_filters(documents(spark, []))
    assert identify_languages(documents(spark, []), filters).collect() == []
    docs_df = documents(spark, [(1, "one", "a"), (2, "two", "b")])
    assert_rows_equal(
        identify_languages(docs_df, filters).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        train_language_filters(docs_df)
