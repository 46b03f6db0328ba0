"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from doclake.llm.batches import offsets_to_parent_indices, splitmix64, split_words


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words produces one shingle, and a text with no words produces none.
    """
    words, offsets = split_words(texts)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    positions = np.arange(len(words)) + width * offsets_to_parent_indices(offsets)
    padded[positions] = word_hashes[encoded.indices.to_numpy()]
    hashes = splitmix64(padded)
    for shift in range(1, width):
        hashes = splitmix64(hashes[:-1] + padded[shift:])

    starts = offsets[:-1] + width * np.arange(len(texts))
    for start, n_words in zip(starts.tolist(), np.diff(offsets).tolist()):
        shingles = np.sort(
            hashes[start:][: max(n_words - width + 1, min(n_words, 1))].view(np.int64)
        )
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        yield shingles[is_first]
