"""Tests for the ML models on held-out data and degenerate training input."""

from __future__ import annotations

from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from doclake.learning import classifiers, clusters, topics
from doclake.plans import reports
from tests.brute_force.documents import group_by, read_latest_by_id, read
from tests.brute_force.reports import user_habits
from tests.helpers import assert_rows_equal, make_lines_df


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def _make_conversation(conversation_id, text, month=3, **fields):
    """Build a synthetic conversation with a single user message."""
    messages = [{"role": "user", "text": text}]
    created_at = {"$date": f"2025-{month:02d}-01T00:00:00Z"}
    return {
        "_id": conversation_id,
        "created_at": created_at,
        "messages": messages,
        **fields,
    }


def _make_export_df(spark, *conversations):
    return make_lines_df(spark, *conversations).selectExpr("*", "1L AS tenant_id")


def test_segment_accuracy_on_held_out_conversations(spark, large_dir):
    test_df = reports.classify_conversation_segments(spark, large_dir).where(
        "split = 'test'"
    )
    assert fmean(row.predicted == row.segment for row in test_df.collect()) >= 0.7


def test_escalation_auc_on_held_out_conversations(spark, large_dir):
    test_pdf = (
        reports.predict_escalation(spark, large_dir).where("split = 'test'").toPandas()
    )
    escalated = test_pdf.escalated.astype(bool)
    margins = (
        test_pdf.risk[escalated].to_numpy()[:, None]
        - test_pdf.risk[~escalated].to_numpy()
    )
    roc_auc = (np.sign(margins).mean() + 1) / 2
    assert roc_auc >= 0.7


def test_user_clusters_have_low_within_cluster_variance(spark, large_dir):
    users = reports.cluster_users(spark, large_dir).collect()
    assert_rows_equal([row[:4] for row in users], user_habits(large_dir))
    features, labels = np.log1p([row[1:4] for row in users]), np.array(
        [row.cluster for row in users]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = [features[labels == cluster].mean(axis=0) for cluster in range(4)]
    distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert distances[range(len(users)), labels].sum() <= 0.5 * np.square(features).sum()


def test_unsupervised_topics_align_with_manual_labels(spark, large_dir):
    conversations = read_latest_by_id(large_dir, "conversation_export")
    result = reports.discover_conversation_topics(spark, large_dir).collect()
    topic_distributions = group_by(result, lambda row: row["_id"])
    assert topic_distributions.keys() == conversations.keys()
    assert np.allclose(
        [sum(row.share for row in rows) for rows in topic_distributions.values()], 1
    )

    segments = {
        key: read(row.document, "segment", "string")
        for key, row in conversations.items()
    }
    dominant_topics = {
        key: max(rows, key=lambda row: row.share).topic
        for key, rows in topic_distributions.items()
    }
    topic_groups = group_by(
        filter(segments.get, segments), dominant_topics.get
    ).values()
    majority_label_count = sum(
        max(Counter(map(segments.get, keys)).values()) for keys in topic_groups
    )
    assert majority_label_count >= 0.7 * sum(map(len, topic_groups))


def test_held_out_labels_do_not_leak_into_training(spark):
    train = [
        _make_conversation(n, "refund please", segment="billing", status="resolved")
        for n in range(6)
    ]
    test = [
        _make_conversation(n, "it broke", 6, segment="bugs", status="escalated")
        for n in range(6, 40)
    ]
    lines = _make_export_df(spark, *train, *test, {"_id": "no text"})
    predictions_df = classifiers.classify_segments(lines, reports.TRAIN_BEFORE)
    expected = [
        ("train", "billing", 6),
        ("test", "billing", 34),
        ("unlabelled", "billing", 1),
    ]
    assert_rows_equal(predictions_df.groupBy("split", "predicted").count(), expected)
    risks_df = classifiers.predict_escalation(lines, reports.TRAIN_BEFORE)
    assert_rows_equal(risks_df.select("risk").distinct(), [(0.0,)])


def test_models_return_defaults_without_training_data(spark):
    lines = _make_export_df(spark, _make_conversation("a", "hello", user_id=1))
    cutoff = reports.TRAIN_BEFORE
    assert_rows_equal(
        classifiers.classify_segments(lines, cutoff), [("a", None, "unlabelled", None)]
    )
    assert_rows_equal(
        classifiers.predict_escalation(lines, cutoff), [("a", None, "unlabelled", 0.5)]
    )
    assert_rows_equal(clusters.cluster_users(lines), [("1", 1, 1.0, 5.0, 0)])
    uniform_distribution = [
        ("a", topic, 1 / 6, "" if topic else "hello") for topic in range(6)
    ]
    assert_rows_equal(topics.discover_topics(lines), uniform_distribution)


def test_classifier_uses_terms_seen_in_only_one_conversation(spark):
    common_text = " ".join(f"common{n}" for n in range(70_000))
    rare_texts = [f"rare{n} seldom{n} once{n}" for n in range(4)]
    train = [
        _make_conversation(n, f"{common_text} {rare_texts[n]}", segment="ab"[n % 2])
        for n in range(4)
    ]
    lines = _make_export_df(
        spark,
        *train,
        _make_conversation("even", rare_texts[2], 6),
        _make_conversation("odd", rare_texts[3], 6),
    )
    predictions_df = classifiers.classify_segments(lines, reports.TRAIN_BEFORE).where(
        "segment IS NULL"
    )
    assert_rows_equal(
        predictions_df.select("_id", "predicted"), [("even", "a"), ("odd", "b")]
    )
    with pytest.raises(ValueError, match="max_labels"):
        classifiers.classify_segments(lines, reports.TRAIN_BEFORE, max_labels=1)


def test_discovers_topics_across_many_languages(spark):
    def make_localized_conversation(n):
        stop_words = " ".join(f"lang{n // 4}word{i}" for i in range(12))
        return _make_conversation(
            n,
            f"{stop_words} {('refund invoice', 'crash error')[n % 2]}",
            lang=str(n // 4),
        )

    topics_df = topics.discover_topics(
        _make_export_df(spark, *map(make_localized_conversation, range(240))), k=2
    ).where("share > 0.9")
    expected = [(0, "invoice refund", 120), (1, "crash error", 120)]
    top_words_df = topics_df.selectExpr(
        "int(_id) % 2 AS n", "substring_index(top_words, ' ', 2) AS words"
    )
    assert_rows_equal(top_words_df.groupBy("n", "words").count(), expected)


@pytest.mark.parametrize(
    ("plan", "is_sound"),
    [
        (reports.classify_conversation_segments, "predicted IS NOT NULL"),
        (reports.predict_escalation, "risk BETWEEN 0 AND 1"),
        (reports.discover_conversation_topics, "share BETWEEN 0 AND 1"),
    ],
)
def test_predictions_are_valid_for_edge_case_conversations(
    spark, odd_dir, plan, is_sound
):
    validity_df = plan(spark, odd_dir).selectExpr("_id", is_sound).distinct()
    assert_rows_equal(
        validity_df,
        [(key, True) for key in read_latest_by_id(odd_dir, "conversation_export")],
    )


def test_user_features_on_edge_case_data(spark, odd_dir):
    assert_rows_equal(
        reports.cluster_users(spark, odd_dir).drop("cluster"), user_habits(odd_dir)
    )
