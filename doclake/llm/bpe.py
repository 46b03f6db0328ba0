"""Byte-pair encoding (BPE) using longest-match backtracking, and decoding using an offset table.

A token sequence is the byte-pair encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding their concatenation yields the same two tokens. The encoder therefore never
replays merges. An Aho-Corasick automaton finds the longest token at each position. The encoder
accepts it if it is compatible with the previous token, and otherwise tries a shorter one or
backtracks. Dead-end positions are never revisited, so encoding runs in linear time. See van
Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

from __future__ import annotations

import array
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from doclake.llm.batches import (
    make_batch_udf,
    iter_slices,
    to_utf8_buffer,
    sanitize_text,
    expand_struct,
)
from doclake.llm.pieces import ENCODING_SLICE_BYTES, encode_by_pieces, read_tokenizer

# Byte-level pre-tokenization pattern. Merges never cross these word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_N_BYTES = 256
_NO_TOKEN = -1

# Maximum number of entries in the pair-compatibility cache before it is cleared.
_TABLE_SIZE = 1_000_000


class MergeTables(NamedTuple):
    """Encoder lookup tables. Tokens are identified by rank: bytes first, then one token per merge.

    ``matcher`` finds tokens in bytes decoded as Latin-1. ``shorter`` maps a token to the longest
    token that is a proper prefix of it, ``parts`` maps it to the pair it was merged from, and
    ``merged`` is the inverse of ``parts``.
    """

    matcher: ahocorasick.Automaton
    lengths: list[int]
    shorter: list[int]
    parts: list[tuple[int, int]]
    merged: dict[tuple[int, int], int]
    special: dict[str, int]
    ids: np.ndarray


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decoded: bool = False
) -> DataFrame:
    """Add the token ``ids`` of each full ``text``, matching the ``tokenizers`` library's output.

    No tokens are prepended or appended, but special tokens in the text are encoded as their IDs.
    Null text yields an empty array. If ``decoded`` is set, a column of that name holds the decoded
    text, saving a second round trip to Python. Rows are encoded independently, without a shuffle.
    """
    spark = docs.sparkSession
    tokenizer = read_tokenizer(spark, tokenizer_path)
    tables_bc = spark.sparkContext.broadcast(
        (tuple(build_merge_tables(tokenizer)), build_offset_table(tokenizer))
    )

    def encode_batch(texts: pa.Array) -> list:
        merge_tables, offset_table = tables_bc.value
        ids = encode_by_pieces(texts, Encoder(MergeTables(*merge_tables)).encode)
        return [ids, decode(ids, offset_table)] if decoded else [ids]

    fields = {"ids": pa.list_(pa.int32())} | (
        {"decoded": pa.string()} if decoded else {}
    )
    encode_udf = make_batch_udf(encode_batch, pa.struct(fields), ENCODING_SLICE_BYTES)
    return expand_struct(docs, encode_udf(sanitize_text()))


def decode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each array of token ``ids`` into a ``decoded`` text column.

    Null and unknown IDs are skipped, a null array is treated as empty, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    spark = docs.sparkSession
    offset_table_bc = spark.sparkContext.broadcast(
        build_offset_table(read_tokenizer(spark, tokenizer_path))
    )
    return_type = pa.struct({"decoded": pa.string()})
    decode_udf = make_batch_udf(
        lambda ids: [decode(ids, offset_table_bc.value)], return_type
    )
    return expand_struct(docs, decode_udf(F.expr("coalesce(ids, array())")))


def build_merge_tables(tokenizer: dict) -> MergeTables:
    """Build the encoder's lookup tables from a parsed tokenizer file."""
    model = tokenizer["model"]
    alphabet = _byte_alphabet()
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    tokens = [*map(chr, alphabet), *(left + right for left, right in pairs)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    parts = [(byte, byte) for byte in range(_N_BYTES)] + [
        (ranks[a], ranks[b]) for a, b in pairs
    ]
    merge_ranks = {parts[rank]: rank for rank in range(_N_BYTES, len(parts))}
    if len(ranks) < len(tokens) or any(
        max(pair) >= rank for pair, rank in merge_ranks.items()
    ):
        raise ValueError(
            "every token must come from one merge, which follows those of its parts"
        )

    # A vocabulary can contain tokens that the merges never produce. Exclude them from the matcher.
    reachable = set(range(_N_BYTES))
    for pair, rank in merge_ranks.items():
        if reachable.issuperset(pair) and _is_compatible_pair(
            *pair, parts, merge_ranks, rank
        ):
            reachable.add(rank)
    patterns = [token.translate(alphabet) for token in tokens]
    matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for rank in reachable:
        matcher.add_word(patterns[rank], rank)
    matcher.make_automaton()

    def find_longest_prefix(pattern: str) -> int:
        prefixes = (pattern[:length] for length in range(len(pattern) - 1, 0, -1))
        return next(
            (matcher.get(prefix) for prefix in prefixes if prefix in matcher), _NO_TOKEN
        )

    added_tokens = tokenizer["added_tokens"]
    return MergeTables(
        matcher=matcher,
        lengths=list(map(len, patterns)),
        shorter=list(map(find_longest_prefix, patterns)),
        parts=parts,
        merged=merge_ranks,
        special={
            token["content"]: rank
            for rank, token in enumerate(added_tokens, len(tokens))
        },
        ids=np.int32(
            [*map(model["vocab"].get, tokens), *(token["id"] for token in added_tokens)]
        ),
    )


def build_offset_table(tokenizer: dict) -> pa.Array:
    """Build a contiguous array of token bytes indexed by ID, with a trailing empty entry."""
    alphabet = _byte_alphabet()
    added_tokens = {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    token_bytes = added_tokens | {
        token_id: token.translate(alphabet).encode("latin-1")
        for token, token_id in tokenizer["model"]["vocab"].items()
        if token_id not in added_tokens
    }
    return pa.array(
        [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 2)]
    )


def decode(ids: pa.ListArray, offset_table: pa.Array) -> list[str]:
    """Decode each list of token IDs to text using a table from :func:`build_offset_table`."""
    unknown_id, texts = len(offset_table) - 1, []
    for row_slice in iter_slices(ids):
        flat_ids = ids[row_slice].flatten().fill_null(unknown_id).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
        )
        data, offsets = to_utf8_buffer(offset_table.take(lookup_ids))
        end_offsets = offsets[
            np.cumsum(pc.list_value_length(ids[row_slice]).to_numpy())
        ]
        texts += (
            str(text, "utf-8", "replace") for text in np.split(data, end_offsets[:-1])
        )
    return texts


class Encoder:
    """Backtracking BPE encoder with a lazily populated pair-compatibility cache."""

    def __init__(self, merge_tables: MergeTables) -> None:
        self._merges = merge_tables
        self._table: dict[int, bool] = {}
        self._splitter = pre_tokenizers.Split(Regex(WORD_PATTERN), "isolated")
        longest_first = sorted(merge_tables.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        ranks = array.array("i")
        offsets = array.array("i", [0])
        for row_slice in iter_slices(texts):
            for text in texts[row_slice].to_pylist():
                is_word = text.removeprefix(" ").isalpha()
                ranks.extend(
                    self._word_ranks(text) if is_word else self._text_ranks(text)
                )
                offsets.append(len(ranks))
        return pa.ListArray.from_arrays(
            np.array(offsets), self._merges.ids[np.array(ranks)]
        )

    def _text_ranks(self, text: str) -> Iterator[int]:
        for part in self._special.split(text):
            if part in self._merges.special:
                yield self._merges.special[part]
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    yield from self._word_ranks(word)

    def _word_ranks(self, word: str) -> list[int]:
        matcher, lengths, longest_prefix = self._merges[:3]
        latin1_word = word.encode().decode("latin-1")
        size, cache = len(latin1_word), self._table
        longest_match = [0] * (size + 1)
        for last_index, token in matcher.iter(latin1_word):
            longest_match[last_index + 1 - lengths[token]] = token

        tokens, position, token = [], 0, longest_match[0]
        while position < size:
            end = position + lengths[token]
            is_valid = longest_match[end] != _NO_TOKEN
            if is_valid and tokens:
                is_valid = cache.get(tokens[-1] << 32 | token)
                if is_valid is None:
                    is_valid = self._enter_pair(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                position, token = end, longest_match[end]
            elif token >= _N_BYTES:
                token = longest_prefix[token]
            else:
                longest_match[position] = _NO_TOKEN
                token = tokens.pop()
                position -= lengths[token]
        return tokens

    def _enter_pair(self, left: int, right: int) -> bool:
        if len(self._table) >= _TABLE_SIZE:
            self._table.clear()
        is_compatible = _is_compatible_pair(
            left, right, self._merges.parts, self._merges.merged
        )
        self._table[left << 32 | right] = is_compatible
        return is_compatible


def _is_compatible_pair(
    left: int, right: int, parts: list, merge_ranks: dict, limit: float = math.inf
) -> bool:
    """Return whether no merge ranked below ``limit`` crosses the boundary between two tokens.

    Undoes the merges next to the boundary in reverse order. At each step, a merge across the
    boundary takes precedence if its rank is lower than that of the merge just undone, or if the
    ranks are equal and it is further left.
    """
    while merge_ranks.get((left, right), limit) >= limit:
        if left < _N_BYTES and right < _N_BYTES:
            return True
        if left > right:
            limit, left = left, parts[left][1]
        else:
            limit, right = right + 1, parts[right][0]
    return False


def _byte_alphabet() -> dict[int, int]:
    """Map each code point of the byte-level alphabet to the byte it represents, in byte order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_codes = iter(range(_N_BYTES, 2 * _N_BYTES))
    return {
        byte if byte in printable else next(unused_codes): byte
        for byte in range(_N_BYTES)
    }
