"""Classifiers for conversation segment and escalation risk.

Both are trained on labelled conversations created before a cutoff (the ``train`` split). Later
labelled conversations are held out (``test``) to evaluate the model on unseen data.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclake.analytics.conversations import read_conversations
from doclake.functions.text import normalize_label
from doclake.learning.words import (
    ALL_TEXT,
    fit_vocabulary,
    partition_per_core,
    words_to_terms,
    tokenize,
)
from doclake.storage.scratch import materialize_with_metrics

# The segment model needs up to 2 MB per label and is collected to the driver in full.
MAX_LABELS = 200

_ESCALATED = """
    CASE WHEN status = 'escalated' THEN true
         WHEN status IN ('resolved', 'abandoned') THEN false END AS escalated"""


def classify_segments(
    lines: DataFrame, train_before: datetime, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Predict each conversation's segment from all its message text, in column ``predicted``.

    Uses complement naive Bayes, which trains in a single pass and handles class imbalance.
    Raises ``ValueError`` if the training set has more than ``max_labels`` distinct labels.
    """
    paths = ["segment", "created_at", "messages.text"]
    terms = words_to_terms(tokenize(ALL_TEXT))
    conversations = read_conversations(
        lines, paths, "segment", "created_at", f"{terms} AS terms"
    )
    conversations, n_train = _train_test_split(conversations, "segment", train_before)
    if n_train == 0:
        return conversations.selectExpr(
            "_id", "segment", "split", "string(NULL) AS predicted"
        )

    features_df, train_df = _with_features(conversations)
    indexer = StringIndexer(inputCol="segment", outputCol="label").fit(train_df)
    if len(indexer.labels) > max_labels:
        raise ValueError(
            f"{len(indexer.labels)} segments are more than max_labels allows"
        )
    model = NaiveBayes(modelType="complement").fit(indexer.transform(train_df))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    predictions = decoder.transform(model.transform(features_df))
    return predictions.select("_id", "segment", "split", "predicted")


def predict_escalation(lines: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the ``risk`` of escalation to a human using only the start of each conversation.

    Fits a logistic regression on channel, language and the words of the first user message. Few
    words are predictive, so the elastic net penalty is half L1 to zero out the other coefficients.
    """
    paths = [
        "status",
        "created_at",
        "channel",
        "lang",
        "messages.role",
        "messages.text",
    ]
    first_message_words = tokenize(
        "get(filter(messages, m -> m.role = 'user'), 0).text"
    )
    context = ", ".join(
        f"concat('{name}=', {normalize_label(name)})" for name in ("channel", "lang")
    )
    terms = words_to_terms(
        f"concat({first_message_words}, array_compact(array({context})))"
    )
    conversations = read_conversations(
        lines, paths, _ESCALATED, "created_at", f"{terms} AS terms"
    )
    conversations, n_train = _train_test_split(conversations, "escalated", train_before)
    if n_train == 0:
        return conversations.select(
            "_id", "escalated", "split", F.lit(0.5).alias("risk")
        )

    features_df, train_df = _with_features(conversations)
    # Standardisation would leave words that occur in only one conversation almost unregularised.
    estimator = LogisticRegression(
        family="binomial",
        regParam=0.004,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=25,
    )
    model = estimator.fit(
        train_df.withColumn("label", F.col("escalated").cast("double"))
    )
    return features_df.select(
        "_id", "escalated", "split", _logistic_probability(model).alias("risk")
    )


def _logistic_probability(model: LogisticRegressionModel) -> Column:
    """Compute the probability for binary ``features`` from a constant array of model coefficients.

    ``model.transform`` cannot be used: the training summary references the session, which Spark
    4.1 fails to serialise once the session has had an ``Observation``.
    """
    weights_json = json.dumps(
        [weight or 0 for weight in model.coefficients.toArray().tolist()]
    )
    weights = F.from_json(F.lit(weights_json), "array<double>")
    feature_indices = F.unwrap_udt("features")["indices"]
    intercept = F.lit(model.intercept)
    logit = F.reduce(
        feature_indices, intercept, lambda acc, index: acc + F.get(weights, index)
    )
    return 1 / (1 + F.exp(-logit))


def _train_test_split(
    conversations: DataFrame, label_col: str, train_before: datetime
) -> tuple[DataFrame, int]:
    """Materialise the conversations with a ``split`` column and count the training rows."""
    split = (
        F.when(F.col(label_col).isNull(), "unlabelled")
        .when(F.col("created_at") < train_before, "train")
        .otherwise("test")
    )
    split_df, metrics = materialize_with_metrics(
        conversations.withColumn("split", split), n_train="count_if(split = 'train')"
    )
    return split_df, metrics["n_train"]


def _with_features(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the full and training sets with binary ``features`` from the training vocabulary."""
    train_df = partition_per_core(conversations.filter("split = 'train'"))
    vectorizer = fit_vocabulary(train_df, binary=True)
    return vectorizer.transform(conversations), vectorizer.transform(train_df)
