"""Substring deduplication using content-defined chunking with a gear rolling hash.

A cut point depends only on the surrounding few dozen bytes, so an insertion affects only nearby
cuts and a passage is chunked the same way at any offset. Chunks are compared by 128-bit digest.
Short phrases repeat by chance in any large corpus, so a chunk extends past further cut points until
it reaches a minimum size. A chunk starts at every cut point, which avoids the usual delay before
the chunk boundaries of two texts resynchronize.

A passage of short words may contain no such chunk. Any 51-word window without one gets a 24-word
fallback chunk, selected by content alone, so duplicates longer than 50 words are always detected.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.llm.batches import (
    SPACE,
    make_batch_udf,
    lengths_to_offsets,
    splitmix64,
    sanitize_text,
    expand_struct,
)
from doclake.llm.frames import row_key, store

MIN_CHUNK_BYTES = 144
CUT_RADIUS = 16
PASSAGE_WORDS = 51
CHUNK_WORDS = 24

# One random value per byte value. A 16-bit hash gives a rolling window of 16 bytes.
GEAR = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_HASH_BYTES = 16

# Both exceed any hash value: mid-word cuts are a fallback, and mid-character cuts are never chosen.
_MID_WORD_PENALTY = np.uint32(1 << 16)
_MID_CHARACTER_PENALTY = np.uint32(1 << 17)

_CHUNK_SCHEMA = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "digest_high": pa.int64(),
        "digest_low": pa.int64(),
        "seen_above": pa.bool_(),
    }
)
_CHUNK_LIST_SCHEMA = pa.struct({"chunks": pa.list_(_CHUNK_SCHEMA)})
_DEDUPED_TEXT_SCHEMA = pa.struct(
    {
        "text": pa.string(),
        "n_removed_chars": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def deduplicate_chunks(
    docs: DataFrame, min_bytes: int = MIN_CHUNK_BYTES, radius: int = CUT_RADIUS
) -> DataFrame:
    """Remove chunks that occur earlier in the same document or in one with a smaller ``doc_id``.

    Returns every row with its remaining ``text``, ``n_removed_chars`` and the ``removed`` spans as
    code point offsets into the original. Null text becomes empty, and text shorter than
    ``min_bytes`` is a single chunk. Rows with the same id are not deduplicated against each other,
    and null ids sort last.

    Duplicate detection shuffles only digests and offsets, with map-side aggregation to the minimum
    id per digest. The texts are shuffled once, for the join with their duplicate spans.
    """
    chunks = store(chunk_documents(docs, min_bytes, radius))
    digest_cols = ["digest_high", "digest_low"]
    digest_stats = chunks.groupBy(*digest_cols).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    repeated_digests = store(digest_stats.filter("n > 1").drop("n"))
    duplicates = chunks.join(repeated_digests, digest_cols).filter(
        "seen_above OR NOT doc_id <=> first"
    )
    spans = store(
        duplicates.groupBy("row_key").agg(
            F.expr("collect_set(struct(start, end)) AS spans")
        )
    )

    joined = docs.select(row_key(), F.struct("*").alias("row")).join(
        spans, "row_key", "left"
    )
    bounds = (F.expr(f"coalesce(spans.{field}, array())") for field in ("start", "end"))
    deduped = make_batch_udf(_remove_spans, _DEDUPED_TEXT_SCHEMA)(
        sanitize_text("row.text"), *bounds
    )
    other_cols = (
        F.col("row")[name].alias(name)
        for name in docs.drop(*_DEDUPED_TEXT_SCHEMA.names).columns
    )
    return expand_struct(joined, deduped).select(
        *other_cols, *_DEDUPED_TEXT_SCHEMA.names
    )


def chunk_documents(
    docs: DataFrame, min_bytes: int = MIN_CHUNK_BYTES, radius: int = CUT_RADIUS
) -> DataFrame:
    """Return one row per chunk with its document keys, code point span and digest.

    ``seen_above`` flags chunks that occur earlier in the same text. Consecutive flagged chunks are
    merged into one row, which keeps the digest of the first.
    """
    if min_bytes < 1 or radius < 1:
        raise ValueError("min_bytes and radius must be positive")
    chunk_udf = make_batch_udf(
        partial(_chunk_texts, min_bytes=min_bytes, radius=radius), _CHUNK_LIST_SCHEMA
    )
    chunked = docs.select(
        "doc_id", row_key(), chunk_udf(sanitize_text()).alias("found")
    )
    return chunked.select("doc_id", "row_key", F.inline("found.chunks"))


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, using recursive doubling."""
    hashes = GEAR.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_cut_points(data: np.ndarray, radius: int = CUT_RADIUS) -> np.ndarray:
    """Return both ends of UTF-8 ``data`` and offsets whose hash is minimal within ``radius`` bytes.

    Word starts take priority, and multi-byte characters are never split. Local minima are spaced
    more evenly than bit mask matches, so a duplicate passage almost always contains cut points.
    """
    ranks = compute_gear_hashes(data)[:-1] + _MID_WORD_PENALTY * (
        (data[:-1] > SPACE) | (data[1:] <= SPACE)
    )
    ranks[_is_continuation_byte(data[1:])] = _MID_CHARACTER_PENALTY
    padding = np.full(radius, _MID_CHARACTER_PENALTY)
    minima = _window_minima(np.concatenate([padding, ranks, padding]), radius)
    # Word starts also win ties; otherwise a continuously repeated phrase would have no cut points.
    left_bounds = minima[: len(ranks)] + (ranks < _MID_WORD_PENALTY)
    is_cut = (ranks < left_bounds) & (ranks <= minima[radius + 1 :])
    return np.concatenate([[0], np.flatnonzero(is_cut) + 1, [len(data)]])


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _chunk_texts(texts: pa.Array, min_bytes: int, radius: int) -> tuple[pa.Array]:
    chunks = [
        _chunk_text(text, min_bytes, radius)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    columns = [
        pa.array(np.concatenate(arrays), field.type)
        for arrays, field in zip(zip(*chunks), _CHUNK_SCHEMA)
    ]
    offsets = lengths_to_offsets([len(starts) for starts, *_ in chunks])
    return (
        pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, type=_CHUNK_SCHEMA)
        ),
    )


def _chunk_spans(
    data: np.ndarray, min_bytes: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of a text's chunks, as sorted, distinct spans."""
    cuts = find_cut_points(data, radius)
    starts = cuts[cuts + min_bytes <= len(data)]
    ends = cuts[cuts.searchsorted(starts + min_bytes)]
    if ends.max(initial=0) < len(data):
        starts = np.append(starts, starts.max(initial=0))
        ends = np.append(ends, len(data))

    word_boundaries = np.flatnonzero(np.diff(data > SPACE, prepend=False, append=False))
    word_starts = word_boundaries[::2]
    word_ends = word_boundaries[1::2]
    # Ignore cut points near the ends of a passage, since they depend on the surrounding text.
    first_stable = starts.searchsorted(
        word_starts[: 1 - PASSAGE_WORDS] + _HASH_BYTES + radius
    )
    context_ends = np.append(ends, len(data))[first_stable] + radius
    uncovered = np.flatnonzero(context_ends >= word_ends[PASSAGE_WORDS - 1 :])
    if not len(uncovered):
        return starts, ends

    # A word plus its separator is at least two bytes, so skipping this many words keeps the hash
    # window inside the passage.
    n_skipped = _HASH_BYTES // 2
    n_candidates = PASSAGE_WORDS - CHUNK_WORDS - n_skipped + 1
    hashes = compute_gear_hashes(data)[word_starts[n_skipped:] - 1]
    first_words = (
        uncovered
        + n_skipped
        + sliding_window_view(hashes, n_candidates)[uncovered].argmin(axis=1)
    )
    fallback_spans = (
        word_starts[first_words] << 32 | word_ends[first_words + CHUNK_WORDS - 1]
    )
    return np.divmod(np.union1d(starts << 32 | ends, fallback_spans), 1 << 32)


def _chunk_text(text: bytes, min_bytes: int, radius: int) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(text, np.uint8)
    starts, ends = _chunk_spans(data, min_bytes, radius)
    digests = [
        xxhash.xxh3_128_digest(text[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    first_index = {}
    is_duplicate = np.bool_(
        [first_index.setdefault(digest, i) < i for i, digest in enumerate(digests)]
    )
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    continuation_offsets = np.flatnonzero(_is_continuation_byte(data))
    starts, ends = (
        offsets - continuation_offsets.searchsorted(offsets)
        for offsets in (starts, ends)
    )

    is_run_boundary = np.ones(len(digests) + 1, bool)
    extends_previous = (starts[1:] <= ends[:-1]) & (ends[:-1] <= ends[1:])
    is_run_boundary[1:-1] = ~(is_duplicate[:-1] & is_duplicate[1:] & extends_previous)
    is_first = is_run_boundary[:-1]
    is_last = is_run_boundary[1:]
    return (
        starts[is_first],
        ends[is_last],
        high[is_first],
        low[is_first],
        is_duplicate[is_first],
    )


def _remove_spans(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> tuple[list, list, list]:
    deduped_texts = []
    n_removed = []
    removed_spans = []
    for text, span_starts, span_ends in zip(texts.to_pylist(), starts, ends):
        spans = _merge_spans(span_starts.values.to_numpy(), span_ends.values.to_numpy())
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        deduped_texts.append(
            "".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        )
        n_removed.append(len(text) - len(deduped_texts[-1]))
        removed_spans.append(spans)
    return deduped_texts, n_removed, removed_spans


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    if not len(starts):
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )
