"""Small test corpora. All texts, names, numbers and keys in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclake.operators.rows import create_report_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_prose(
    seed: object, n_words: int, alphabet: str = "abcdefghilmnoprstué"
) -> str:
    """Generate random words in sentences and lines. Different seeds share no word sequences."""
    rng = random.Random(repr(seed))
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ". ", ".\n"], [27, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "a",
    "12 + 34 ...",
    "It's  TWO spaces ,\r\n\r\n\tthen\xa0 a no-break one   and a NUL\0. ",
    "日本語の文章です。句点で終わる。🙂🙂 İstanbul STRASSE ǅ é",
    "before <|endoftext|> after<|endoftext|><|endoftext",
    "x" * 20_000,
    "la " * 5_000,
    generate_prose("very long", 60_000),
]

# Generates lists of texts with many tokenizer word boundaries.
_FRAGMENTS = st.sampled_from(
    [*" \n\t.,'aZ7é\xa0\u3000\x1c", "  ", "'ll", " the", "<|endoftext|>"]
)
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(_FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    rows_with_defaults = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    rows_with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return create_report_df(spark, rows_with_lengths, DOCUMENTS_SCHEMA)


def add_conflicting_columns(rows: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names conflict with an operator's, plus one that needs quoting."""
    return rows.withColumns({name: F.lit("extra") for name in (*column_names, "a.b")})


def read_sample_documents(data_root: Path, scale_factor: str = "sf0.01") -> list[dict]:
    """Read the sample corpus at the given scale factor as a list of dicts."""
    return pq.read_table(data_root / scale_factor / "documents.parquet").to_pylist()


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
