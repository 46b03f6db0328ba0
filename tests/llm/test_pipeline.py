"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from doclake.llm.frames import store
from doclake.llm.pii.patterns import pattern_spans
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_documents,
    add_conflicting_columns,
)


def test_each_stage_produces_expected_output(spark, data_root, tokenizer):
    sample = read_sample_documents(data_root, "sf0.001")
    rows = [
        (n, row["text"], row["lang"], "hot" if n % 4 else None)
        for n, row in enumerate(sample)
    ]
    longest = max(rows, key=lambda row: len(row[1]))
    prefix = longest[1][:900]
    # The foreign-language text and the email address are synthetic.
    rows += [
        (1000, generate_prose("foreign", 200, "бгджзклмн"), None),
        (1001, f"{longest[1]} and", None),
        (1002, f"{prefix} write to someone@example.org", None),
        (None, longest[1][-900:]),
        longest,
        *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS, 2000)),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "score", "row", "epoch", "ids"
    )
    outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, "unused"))
        outputs[name] = docs.collect()
    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert ids["language_id"].keys() >= {*range(len(sample)), 1001, 1002, None}
    assert not ids["language_id"].keys() & {1000, 2000, 2001, 2002, 2004}
    assert (
        1001 not in ids["near_duplicates"] and max(ids["near_duplicates"].values()) == 1
    )
    assert ids["personal_data"] == ids["near_duplicates"]
    masked = next(row for row in outputs["personal_data"] if row.doc_id == 1002)
    assert masked.text.endswith(" write to [EMAIL]")
    assert (masked.lang, masked.n_chars, masked.score) == (
        longest[2],
        len(masked.text),
        "extra",
    )
    assert not any(pattern_spans(row.text) for row in outputs["personal_data"])
    counts_before = Counter(row.source for row in outputs["personal_data"])
    counts_after = Counter(row.source for row in outputs["source_mix"])
    assert (
        counts_after["hot"] < counts_before["hot"]
        and counts_after[None] > counts_before[None]
    )
    expected = [
        (row.doc_id, tokenizer.encode(row.text).ids, True)
        for row in outputs["source_mix"]
    ]
    assert_rows_equal(
        [(row.doc_id, row.ids, row.round_trips) for row in outputs["bpe"]], expected
    )


def test_language_filter_keeps_all_rows_without_labels(spark):
    docs = documents(spark, [(1, "some words", None), (2, None, None)])
    assert_rows_equal(
        corpus_pipeline.keep_known_languages(spark, docs, "unused"), docs.collect()
    )


def test_intermediate_outputs_are_cleaned_up(
    spark, tmp_path, monkeypatch, scratch_bytes
):
    rows = [(n, generate_prose(n, 500)) for n in range(50)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    disk_usage = []

    def record_disk_usage(spark, docs, data_dir):
        disk_usage.append(scratch_bytes())
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("measure", record_disk_usage)] * 5)
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text"), rows
    )
    assert max(*disk_usage, scratch_bytes()) < 1.5 * disk_usage[1]


def test_drop_near_duplicates_frees_scratch_space(spark, scratch_bytes):
    rows = [(n, f"{generate_prose(n // 2, 4000)} {n}") for n in range(100)]
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, documents(spark, rows), "unused"
    )
    assert_rows_equal(deduped_df.select("doc_id", "text"), rows[::2])
    assert scratch_bytes() < 0.05 * sum(len(text) for _, text in rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
