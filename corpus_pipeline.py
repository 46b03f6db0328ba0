"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's full output. All but
the last preserve their input columns. To run the pipeline and save the result::

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclake.llm.bpe import encode_documents
from doclake.llm.frames import store, temporary_tables, use_small_batches
from doclake.llm.jaccard.join import drop_similar_documents
from doclake.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_filters,
)
from doclake.llm.mixing import mix_sources, word_count
from doclake.llm.pieces import default_tokenizer_path
from doclake.llm.pii.detection import mask_personal_data, train_on_corpus
from doclake.plans.dataset import load_table
from doclake.session import create_session

# Minimum fraction of a text's n-grams that must be typical of a single known language.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in ``lang``.

    A null ``lang`` is filled with the predicted language. If no row is labeled, there is no
    training data and the input is returned unchanged.
    """
    use_small_batches(spark)
    filters = train_language_filters(docs)
    if not filters.languages:
        return docs
    scored = identify_languages(
        docs.select("text", F.struct("*").alias("row")), filters
    )
    known = scored.filter(
        (scored.lang_pred != UNDETERMINED) & (scored.score >= MIN_LANGUAGE_SCORE)
    )
    labeled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return known.select(labeled_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest ``doc_id`` in each near-duplicate cluster."""
    use_small_batches(spark)
    return drop_similar_documents(docs)


def mask_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask PII with placeholders like ``[EMAIL]`` and update ``n_chars``. No rows are dropped."""
    use_small_batches(spark)
    masked = mask_personal_data(docs, train_on_corpus(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Texts with no words are dropped."""
    sources = docs.select("doc_id", "source", F.struct("*").alias("row"))
    return mix_sources(sources, word_count("row.text")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each text into ``ids`` and flag whether it round-trips. Null text has no tokens."""
    use_small_batches(spark)
    encoded = encode_documents(docs, default_tokenizer_path(), decoded=True)
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal),
    ("source_mix", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Each output is about as large as the corpus, so it is deleted once the next one is written.
    """
    docs = load_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as cleanup_stack:
        for stage in upstream_stages:
            with cleanup_stack.pop_all():
                materialize = cleanup_stack.enter_context(temporary_tables())
                docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("data", help="a folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args()
    run(create_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
