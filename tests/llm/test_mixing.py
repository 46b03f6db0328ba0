"""Tests for temperature mixing: solving for the exponent and sampling by source weight."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from doclake.llm import plans
from doclake.llm.mixing import (
    MixTarget,
    mix_sources,
    compute_source_weights,
    word_count,
)
from doclake.operators.rows import create_report_df
from tests.brute_force.documents import group_by
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns

TOKEN_COUNTS = np.array([700_000, 200_000, 90_000, 10_000])


def _compute_mixing_weights(spark, target: MixTarget) -> tuple[float, np.ndarray]:
    sources_df = create_report_df(
        spark, enumerate(TOKEN_COUNTS.tolist()), "source int, tokens bigint"
    )
    rows = sorted(compute_source_weights(sources_df, target).collect())
    weights = np.array([row.weight for row in rows])
    unnormalized_weights = TOKEN_COUNTS ** rows[0].exponent
    assert weights == pytest.approx(unnormalized_weights / unnormalized_weights.sum())
    return rows[0].exponent, weights


def test_exponent_achieves_target_entropy(spark):
    _, weights = _compute_mixing_weights(spark, MixTarget(entropy=0.9, max_repeats=100))
    assert -(weights @ np.log(weights)) / np.log(4) == pytest.approx(0.9, abs=1e-6)


def test_max_repeats_takes_precedence_over_target_entropy(spark):
    _, weights = _compute_mixing_weights(
        spark, MixTarget(entropy=0.9, max_repeats=2, token_budget=500_000)
    )
    assert 2 - 1e-5 < (500_000 * weights / TOKEN_COUNTS).max() <= 2


def test_extreme_and_out_of_range_entropy_targets(spark):
    assert _compute_mixing_weights(spark, MixTarget(entropy=0.1))[0] == 1
    assert _compute_mixing_weights(spark, MixTarget(entropy=1, max_repeats=100))[
        1
    ] == pytest.approx([0.25] * 4)
    with pytest.raises(ValueError):
        MixTarget(entropy=2)


def test_samples_each_source_in_full_epochs_up_to_its_quota(spark):
    sources = ["hot"] * 1500 + ["middle"] * 300 + [None] * 60
    docs_df = documents(
        spark, ((n, "w " * (1 + n % 9), "en", name) for n, name in enumerate(sources))
    )
    word_counts_df = docs_df.withColumn("n", word_count())
    target = MixTarget(0.95, 3.5, token_budget=8000)
    sampled_rows = mix_sources(
        word_counts_df, F.col("n"), target, block_size=16
    ).collect()
    assert len(group_by(sampled_rows, lambda row: row.source)) == 3
    for source, rows in group_by(sampled_rows, lambda row: row.source).items():
        rows.sort(key=lambda row: row.position)
        *offsets, total_tokens = np.cumsum([0, *(row.n for row in rows)])
        assert [row.token_offset for row in rows] == offsets
        assert 0 <= total_tokens - round(8000 * rows[0].weight) < 9
        rows_by_epoch = group_by(rows, lambda row: row.epoch)
        epochs = [
            [row.doc_id for row in epoch_rows] for epoch_rows in rows_by_epoch.values()
        ]
        assert all(len(set(ids)) == len(ids) for ids in epochs)
        assert all(len(ids) == sources.count(source) for ids in epochs[:-1])
        assert len({tuple(ids[:10]) for ids in epochs}) == len(epochs)
    assert max(Counter(row.doc_id for row in sampled_rows).values()) == 4
    assert_rows_equal(
        mix_sources(word_counts_df.repartition(3), F.col("n"), target, block_size=16),
        sampled_rows,
    )


def test_physical_plan_has_no_python_udfs(spark, data_root):
    mixed_df = plans.temperature_mix(spark, str(data_root / "sf0.01"))
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    weights = mixed_df.select("source", "weight").distinct().collect()
    assert len(weights) == 20 and sum(weight for _, weight in weights) == pytest.approx(
        1
    )


def test_single_source_samples_each_non_blank_edge_case_row_once(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "a"), (3, "same id")]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "tokens", "block", "epoch", "row"
    )
    mixed_df = mix_sources(docs_df, word_count()).where(
        "tokens = 'extra' AND epoch = 0"
    )
    assert_rows_equal(
        mixed_df.select("doc_id", "text"),
        [row for row in rows if (row[1] or "").strip()],
    )


@pytest.mark.parametrize(
    ("rows", "budget"), [([], None), ([(1, None)], None), ([(1, "a")], 0)]
)
def test_no_tokens_or_zero_budget_returns_no_rows(spark, rows, budget):
    mixed_df = mix_sources(
        documents(spark, rows), word_count(), MixTarget(token_budget=budget)
    )
    assert mixed_df.collect() == []
