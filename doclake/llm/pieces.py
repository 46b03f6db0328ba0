"""Shared helpers for byte-level BPE encoders: tokenizer loading and splitting texts into pieces.

Tokens never cross a word boundary, so a batch of texts can be split at those boundaries and each
distinct piece encoded only once. Deduplication leaves about a seventh of the pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from doclake.llm.batches import from_utf8_buffer, to_utf8_buffer
from doclake.storage import files

TOKENIZER_FILE = "byte_bpe_50k.json"

# Larger slices deduplicate better but use more memory.
ENCODING_SLICE_BYTES = 8 * 2**20

# The characters with the Unicode property White_Space.
_ASCII_WHITESPACE = "\t\n\v\f\r "
_NON_ASCII_WHITESPACE = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def default_tokenizer_path() -> str:
    """Return the path of the byte-level tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(spark: SparkSession, path: str) -> dict:
    """Parse a byte-level BPE file in ``tokenizers`` format. Other types raise ``ValueError``.

    A path without a scheme is local to the submitting machine. Executors never open the file.
    """
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    tokenizer = json.loads(files.read_text(spark, uri))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (tokenizer["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported))
        and all(map(_is_split_safe_token, tokenizer["added_tokens"]))
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return {**tokenizer, "truncation": None, "padding": None}


def encode_by_pieces(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of each text, calling ``encode`` on the deduplicated pieces."""
    data, offsets = to_utf8_buffer(texts)
    is_boundary = find_word_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = from_utf8_buffer(data, boundaries).dictionary_encode()
    ids = encode(pieces.dictionary).take(pieces.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(boundaries.searchsorted(offsets)), ids.values
    )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where UTF-8 ``data`` can be split without changing token ids.

    The mask covers every byte offset, including both ends. Splitting is safe where ASCII whitespace
    follows a non-whitespace character, and where a full stop or comma follows an ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(_build_byte_mask(_ASCII_WHITESPACE)[data[1:]]) + 1
    prev_two_bytes = data[space_idx - 2].astype(np.uint16) << 8 | data[space_idx - 1]
    space_suffixes = [
        int.from_bytes(chr(space).encode()[-2:]) for space in _NON_ASCII_WHITESPACE
    ]
    is_boundary[space_idx] = ~(
        _build_byte_mask(_ASCII_WHITESPACE)[data[space_idx - 1]]
        | np.isin(prev_two_bytes, space_suffixes)
    )

    punct_idx = np.flatnonzero(_build_byte_mask(".,")[data[1:]]) + 1
    prev_lowercase = data[punct_idx - 1] | 0x20
    is_boundary[punct_idx] = (prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))
    return is_boundary


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _is_split_safe_token(added: dict) -> bool:
    is_context_dependent = added["lstrip"] or added["rstrip"] or added["single_word"]
    return not is_context_dependent and not re.search(r"[\s.,]", added["content"])
