"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are packed with one bit per language in each cell, so ANDing an n-gram's cells tests membership
for all languages at once. A text is assigned the language with the most hits, after correcting for
each filter's expected false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclake.llm.batches import (
    make_batch_udf,
    to_code_points,
    map_characters,
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
    iter_slices,
    sanitize_text,
    expand_struct,
)
from doclake.llm.frames import long_array, store

UNDETERMINED = "und"
LONGEST_NGRAM = 5
DOCS_PER_LANGUAGE = 10_000

# These limits cap the model at 128 MB, since it is collected to the driver and broadcast.
MAX_LANGUAGES = 512
_MAX_CELLS = 2**21

# Each of an n-gram's cell indices uses a separate 21-bit slice of the same hash.
_HASH_SHIFTS = (0, 21, 42)
_CELLS_PER_NGRAM = 8

_NGRAM_HASH_BASE = np.uint64(0x110001)
_TRAINING_SLICE_BYTES = 2**20
_WINDOW_CHARS = 2**20
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_PREDICTION_SCHEMA = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


class LanguageFilters(NamedTuple):
    """Bloom filters for ``languages``, which are ordered by descending training row count.

    Bit ``b`` of ``planes[p, cell]`` belongs to language ``8 * p + b``. ``false_rates`` holds each
    filter's false positive rate.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_rates: np.ndarray


def train_language_filters(
    labelled: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    min_frequency: float = 2e-6,
    min_ratio: float = 0.3,
) -> LanguageFilters:
    """Train language filters on ``text`` and ``lang``, skipping rows where either is null.

    Each language is downsampled to about ``docs_per_language`` rows by text hash. Its filter holds
    the n-grams whose relative frequency is at least ``min_frequency`` and at least ``min_ratio``
    times their highest frequency in any language. This excludes quotations and foreign-language
    boilerplate. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled = labelled.select(F.col("lang").cast("string"), "text").dropna()
    ranked_languages = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = ranked_languages.head(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(name for name, _ in doc_counts)

    language_index = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    )
    sample_bucket = F.pmod(
        F.xxhash64("text"), _lookup_by_language([n_docs for _, n_docs in doc_counts])
    )
    ngram_counts = store(
        labelled.select(
            language_index.cast("int").alias("language"), sanitize_text().alias("text")
        )
        .filter(sample_bucket < docs_per_language)
        .mapInArrow(_count_ngrams, "language int, ngram bigint, n bigint")
        .groupBy("language", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    totals = dict(ngram_counts.groupBy("language").sum("n").collect())
    frequency = F.col("n") / _lookup_by_language(
        [totals.get(i, 1) for i in range(len(languages))]
    )
    selected_ngrams = (
        ngram_counts.withColumn("frequency", frequency)
        .filter(F.col("frequency") >= min_frequency)
        .withColumn("highest", F.max("frequency").over(Window.partitionBy("ngram")))
        .filter(F.col("frequency") >= min_ratio * F.col("highest"))
    )
    return _build_filters(store(selected_ngrams.select("language", "ngram")), languages)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams matching that language.

    Each row is classified from its full ``text`` alone, without a shuffle. The result is ``und``
    with score 0 if the text is null or has no letters, or if the model has no languages. Ties go
    to the language with more training rows.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(tuple(filters))

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _predict(texts, LanguageFilters(*broadcast_filters.value))

    return expand_struct(
        docs, make_batch_udf(predict, _PREDICTION_SCHEMA)(sanitize_text())
    )


def iter_ngram_hashes(
    texts: pa.Array, window: int = _WINDOW_CHARS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their source text indices, for n from 2 to ``LONGEST_NGRAM``.

    N-grams are taken within lowercased alphabetic words, padded with a space on each side. They are
    batched by start position, ``window`` characters at a time, to limit memory use on long texts.
    """
    strings = texts.to_pylist()
    joined = " ".join(["", *strings, ""])
    offsets = lengths_to_offsets([len(text) + 1 for text in strings])
    for start in range(0, offsets[-1], window):
        code_points = to_code_points(joined[start : start + window + LONGEST_NGRAM - 1])
        letters = map_characters(code_points, _normalize_letter, np.uint64)
        text_indices = offsets_to_parent_indices((offsets - start).clip(0, window))
        is_letter = letters > 0
        hashes = letters
        in_word = is_letter[:-1] | is_letter[1:]
        for shift in range(1, LONGEST_NGRAM):
            hashes = splitmix64(
                (hashes[:-1] + np.uint64(1)) * _NGRAM_HASH_BASE + letters[shift:]
            )
            positions = np.flatnonzero(in_word[:window])
            yield hashes.take(positions), text_indices.take(positions)
            in_word = in_word[:-1] & is_letter[shift:-1]


def _normalize_letter(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _lookup_by_language(values: list[int]) -> Column:
    return F.get(long_array(values), F.col("language"))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for rows in iter_slices(texts, _TRAINING_SLICE_BYTES):
                for hashes, _ in iter_ngram_hashes(texts[rows]):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, names=["language", "ngram", "n"])


def _build_filters(ngrams: DataFrame, languages: tuple[str, ...]) -> LanguageFilters:
    max_ngrams = ngrams.groupBy("language").count().agg(F.max("count")).first()[0] or 1
    n_cells = min(1 << (max_ngrams * _CELLS_PER_NGRAM).bit_length(), _MAX_CELLS)
    cells_sql = ", ".join(
        f"shiftrightunsigned(ngram, {shift}) & {n_cells - 1}" for shift in _HASH_SHIFTS
    )
    # Pack eight cells of a plane into one little-endian 64-bit word for transfer.
    words = (
        ngrams.selectExpr("language", f"explode(array({cells_sql})) AS cell")
        .groupBy(F.expr(f"(language DIV 8 * {n_cells} + cell) DIV 8 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(cell % 8 * 8 + language % 8))) AS bits"))
        .toArrow()
    )
    planes = np.zeros((-(-len(languages) // 8), n_cells), np.uint8)
    planes.reshape(-1).view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()
    n_set_bits = np.array(
        [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in planes]
    )
    false_positive_rates = (n_set_bits.ravel()[: len(languages)] / n_cells) ** len(
        _HASH_SHIFTS
    )
    return LanguageFilters(languages, planes, false_positive_rates)


def _predict(
    texts: pa.Array, filters: LanguageFilters
) -> tuple[np.ndarray, np.ndarray]:
    n_texts, (n_planes, n_cells) = len(texts), filters.planes.shape
    if not filters.languages:
        return np.full(n_texts, UNDETERMINED), np.zeros(n_texts)

    n_ngrams = np.zeros(n_texts)
    hits = np.zeros((n_texts, n_planes, 8))
    for hashes, text_indices in iter_ngram_hashes(texts):
        n_ngrams += np.diff(text_indices.searchsorted(np.arange(n_texts + 1)))
        cells = [
            (hashes.view(np.int64) >> shift) & (n_cells - 1) for shift in _HASH_SHIFTS
        ]
        for plane_index, plane in enumerate(filters.planes):
            masks = np.bitwise_and.reduce([plane.take(cell) for cell in cells])
            mask_counts = np.bincount(
                text_indices * 256 + masks, minlength=n_texts * 256
            )
            hits[:, plane_index] += (
                mask_counts.reshape(n_texts, 256).astype(float) @ _BITS_OF_BYTE
            )

    hit_rates = (
        hits.reshape(n_texts, -1)[:, : len(filters.languages)]
        / n_ngrams.clip(1)[:, None]
    )
    scores = ((hit_rates - filters.false_rates) / (1 - filters.false_rates)).clip(0, 1)
    predictions = np.array(filters.languages, object)[scores.argmax(axis=1)]
    return np.where(n_ngrams > 0, predictions, UNDETERMINED), scores.max(axis=1)
