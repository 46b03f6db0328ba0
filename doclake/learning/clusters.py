"""User segmentation based on conversation activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.analytics.conversations import N_CHARS, N_MESSAGES, read_conversations
from doclake.storage.scratch import materialize_with_metrics

_USER_FEATURES = ("n_conversations", "mean_messages", "mean_chars")


def compute_user_features(lines: DataFrame) -> DataFrame:
    """Compute each user's conversation count, mean conversation length and mean message length.

    Conversation length is measured in messages and message length in code points.
    """
    return (
        read_conversations(
            lines, ["user_id", "messages.text"], "user_id", N_MESSAGES, N_CHARS
        )
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_conversations"),
            F.expr("sum(n_messages) / count(*) AS mean_messages"),
            F.expr(
                "coalesce(try_divide(sum(n_chars), sum(n_messages)), 0) AS mean_chars"
            ),
        )
    )


def cluster_users(lines: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Add a k-means ``cluster`` (0 to ``k`` - 1) to the output of :func:`compute_user_features`.

    The features are heavy-tailed, so they are log-transformed and standardised before clustering.
    """
    moments = {
        name: f"array(avg(log1p({name})), stddev_pop(log1p({name})))"
        for name in _USER_FEATURES
    }
    users, metrics = materialize_with_metrics(compute_user_features(lines), **moments)
    scaled_features = [
        (F.log1p(name) - mean) / stddev
        for name, (mean, stddev) in metrics.items()
        if stddev
    ]
    if not scaled_features:
        return users.withColumn("cluster", F.lit(0))
    features_df = users.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=k, seed=seed, maxIter=30, tol=0.01, predictionCol="cluster").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
