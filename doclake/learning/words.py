"""Tokenization and bag-of-words feature extraction."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame

from doclake.functions.sql_text import quote_text

# Number of hash buckets. Feature hashing bounds the model size without dropping any words.
N_TERMS = 2**18

# SQL expression that concatenates the text of all messages in a conversation.
ALL_TEXT = "array_join(messages.text, ' ')"

_WORD = r"[\p{L}\p{M}\p{N}]+|[!?]"


def tokenize(text: str) -> str:
    """Build SQL that extracts lowercase words in any script, plus ``!`` and ``?``; never null."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), {quote_text(_WORD)}, 0)"


def partition_per_core(df: DataFrame) -> DataFrame:
    """Coalesce to the default parallelism, as each training task sends a model-sized aggregate."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def words_to_terms(words: str) -> str:
    """Build SQL that hashes words to terms and appends ``''`` so the vocabulary is never empty."""
    return f"array_append(transform({words}, word -> string(pmod(hash(word), {N_TERMS}))), '')"


def fit_vocabulary(df: DataFrame, binary: bool = False) -> CountVectorizerModel:
    """Fit a ``CountVectorizer`` from ``terms`` to ``features`` that covers every term in ``df``."""
    column_params = {"inputCol": "terms", "outputCol": "features"}
    return CountVectorizer(**column_params, vocabSize=N_TERMS + 1, binary=binary).fit(
        df
    )
