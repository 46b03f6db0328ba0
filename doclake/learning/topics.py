"""Unsupervised topic modelling of conversations using latent semantic analysis.

Language is the largest source of variance, so an unadjusted model returns languages as its topics.
To prevent this, each language's mean term vector is subtracted first, for any number of languages.
The residuals capture word co-occurrence in conversations of any language.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclake.analytics.conversations import read_conversations
from doclake.learning.spectral import (
    compute_principal_components,
    project_onto_components,
)
from doclake.learning.words import (
    ALL_TEXT,
    fit_vocabulary,
    partition_per_core,
    words_to_terms,
    tokenize,
)
from doclake.operators.joins import lookup
from doclake.operators.rows import top_rows
from doclake.storage.scratch import materialize, materialize_with_metrics

_TOP_WORDS = 8


def discover_topics(
    lines: DataFrame, k: int = 6, n_iter: int = 5, seed: int = 0
) -> DataFrame:
    """Return one row per conversation and ``topic``, with the topic's ``share`` and ``top_words``.

    There are always ``k`` topics; a topic that is not dominant in any conversation has no top
    words. A conversation's shares sum to 1 and are uniform if it has no informative words.
    """
    conversations = read_conversations(
        lines, ["lang", "messages.text"], "lang", f"{ALL_TEXT} AS text"
    )
    # Wrap the language in a struct to make it a null-safe join key.
    columns = "_id", "struct(lang) AS language", f"{tokenize('text')} AS words"
    docs, metrics = materialize_with_metrics(
        conversations.selectExpr(*columns), n="count(*)"
    )
    points, centroids = docs.withColumn("place", F.lit([0.0] * k)), []
    if metrics["n"] and k > 1:
        embeddings = _embed_conversations(docs, k, n_iter, seed)
        points, metrics = materialize_with_metrics(
            embeddings, differ="min(place) != max(place)"
        )
        if metrics["differ"]:
            features_df = points.select(array_to_vector("place").alias("features"))
            centroids = (
                KMeans(k=k, tol=0.02, seed=seed).fit(features_df).clusterCenters()
            )

    affinities = [
        _topic_affinity(centroid)
        for centroid in [*centroids, *[np.zeros(1)] * (k - len(centroids))]
    ]
    affinities_df = points.select(
        "_id", "words", F.array(*affinities).alias("affinities")
    )
    top_words = _get_top_words(affinities_df)
    return (
        affinities_df.selectExpr(
            "_id", "affinities", "posexplode(affinities) AS (topic, affinity)"
        )
        .selectExpr(
            "_id",
            "topic",
            "affinity / reduce(affinities, 0D, (a, b) -> a + b) AS share",
        )
        .withColumn(
            "top_words",
            F.lit([top_words.get(topic, "") for topic in range(k)])[F.col("topic")],
        )
    )


def _embed_conversations(docs: DataFrame, k: int, n_iter: int, seed: int) -> DataFrame:
    """Compute each conversation's language-centred, L2-normalised embedding in column ``place``."""
    terms_df = docs.withColumn("terms", F.expr(words_to_terms("words")))
    vectorizer = fit_vocabulary(terms_df)
    tf_idf = materialize(_compute_tf_idf(vectorizer.transform(terms_df)))
    means = materialize(_fit_language_means(tf_idf.filter("mass > 0")))
    vectors = tf_idf.selectExpr("indices", "values", "1D AS weight")
    centred = partition_per_core(
        vectors.union(means.selectExpr("indices", "values", "-weight"))
    )
    # k - 1 components are enough to separate k topics.
    components = compute_principal_components(
        centred, len(vectorizer.vocabulary), k - 1, n_iter, seed
    )

    projection = project_onto_components(docs.sparkSession, components)
    projected = materialize(
        tf_idf.select(*docs.columns, "mass", projection.alias("own"))
    )
    residual_sql = "zip_with(own, coalesce(usual, own), (a, b) -> a - mass * b)"
    embedding_sql = "transform(offset, x -> IF(length > 1e-9, x / length, 0))"
    return (
        lookup(
            projected,
            means.select("language", projection.alias("usual")),
            "language",
            "_id",
        )
        .withColumn("offset", F.expr(residual_sql))
        .withColumn(
            "length", F.expr("sqrt(reduce(offset, 0D, (sum, x) -> sum + x * x))")
        )
        .selectExpr("_id", "words", f"{embedding_sql} AS place")
    )


def _compute_tf_idf(term_counts: DataFrame) -> DataFrame:
    """Convert term counts to sparse, L2-normalised TF-IDF rows, with each row's sum as ``mass``."""
    tf_idf = (
        IDF(inputCol="features", outputCol="weights")
        .fit(term_counts)
        .transform(term_counts)
    )
    normalized = Normalizer(inputCol="weights", outputCol="row").transform(tf_idf)
    sparse_cols = (
        F.unwrap_udt("row")[name].alias(name) for name in ("indices", "values")
    )
    vectors = normalized.select("_id", "language", "words", *sparse_cols)
    return vectors.withColumn("mass", F.expr("reduce(values, 0D, (sum, x) -> sum + x)"))


def _fit_language_means(tf_idf: DataFrame) -> DataFrame:
    """Return each language's least-squares mean vector per unit ``mass``, and the fit's weight.

    Longer texts contain more of their language's common words. Subtracting a simple mean would
    leave this length effect as the strongest topic.
    """
    weights = tf_idf.groupBy("language").agg(F.expr("sum(mass * mass) AS weight"))
    return (
        tf_idf.select("language", "mass", F.inline(F.arrays_zip("indices", "values")))
        .groupBy("language", "indices")
        .agg(F.expr("sum(mass * values) AS total"))
        .groupBy("language")
        .agg(F.expr("collect_list(struct(indices, total)) AS sums"))
        .join(weights, "language")
        .withColumn("values", F.expr("transform(sums.total, total -> total / weight)"))
        .select("language", "weight", "sums.indices", "values")
    )


def _topic_affinity(centroid: np.ndarray) -> Column:
    """Return the embedding's dot product with ``centroid``, clamped above zero and then squared."""
    dot_product = sum(
        F.col("place")[i] * weight for i, weight in enumerate(centroid.tolist())
    )
    return F.greatest(dot_product, F.lit(0.01)) ** 2


def _get_top_words(affinities_df: DataFrame) -> dict[int, str]:
    """Return each topic's top words: those frequent where it is dominant and rare elsewhere."""
    dominant_topic = (
        "int(array_position(affinities, array_max(affinities))) - 1 AS topic"
    )
    word_scores = (
        affinities_df.selectExpr(
            dominant_topic, "explode(array_distinct(words)) AS word"
        )
        .groupBy("topic", "word")
        .agg(F.count("*").alias("n"))
        .withColumn("score", F.expr("n * pow(n / sum(n) OVER (PARTITION BY word), 4)"))
    )
    top_words = sorted(
        top_rows(word_scores, _TOP_WORDS, "score DESC, word", per=["topic"]).collect()
    )
    topics = {row.topic for row in top_words}
    return {
        topic: " ".join(row.word for row in top_words if row.topic == topic)
        for topic in topics
    }
