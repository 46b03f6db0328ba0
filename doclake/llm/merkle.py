"""Fingerprint documents with Merkle trees over their sections, paragraphs and sentences.

Equal root hashes mean equal texts. When roots differ, the diff descends only into subtrees missing
from the other tree, down to the edited sentences. A paragraph is one line. A section ends at a
blank line or at a content-defined boundary based on the paragraph's digest, so texts without blank
lines still have sections and inserting a paragraph does not shift later boundaries.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from doclake.llm.batches import make_batch_udf, sanitize_text, expand_struct

PARAGRAPHS_PER_SECTION = 8
_DIGEST_BYTES = 16

# Every character belongs to exactly one sentence, including terminal punctuation and line breaks.
_SENTENCE_PATTERN = re.compile(
    r"(?!\Z)[^.!?。！？\n]*+[.!?。！？]*+[ \t\r]*+(?:\n[\r\n]*+)?"
)

_LEVEL_TYPE = pa.struct(
    {"digests": pa.list_(pa.binary()), "offsets": pa.list_(pa.int32())}
)
_FINGERPRINT_TYPE = pa.struct(
    {"fingerprint": pa.string(), "tree": pa.list_(_LEVEL_TYPE)}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON_TYPE = pa.struct(
    {
        "old_fingerprint": pa.string(),
        "new_fingerprint": pa.string(),
        "likeness": pa.float64(),
        "removed": _SPANS_TYPE,
        "added": _SPANS_TYPE,
    }
)


class MerkleLevel(NamedTuple):
    """One tree level. Node ``i`` covers ``offsets[i]:offsets[i + 1]`` of the child level.

    At the sentence level, the offsets index the text's code points.
    """

    digests: list[bytes]
    offsets: list[int]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of each full ``text`` and its hex root hash as ``fingerprint``.

    A null text is treated as empty. Rows are hashed independently, without a shuffle.
    """

    def fingerprint_batch(texts: pa.Array) -> tuple[list, list]:
        trees = [build_merkle_tree(text) for text in texts.to_pylist()]
        return [_get_root_hash(tree) for tree in trees], trees

    return expand_struct(
        docs, make_batch_udf(fingerprint_batch, _FINGERPRINT_TYPE)(sanitize_text())
    )


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Compare two stored trees without their texts. Null is treated as the tree of an empty text.

    Returns a struct with both fingerprints, the code point spans ``removed`` from the old text and
    ``added`` in the new one, and ``likeness``: the fraction of both texts outside those spans (1
    for two empty texts). Moving a sentence changes the root hash but does not count as an edit.
    """

    def load_tree(levels: list[dict] | None) -> list[MerkleLevel]:
        return (
            [MerkleLevel(**level) for level in levels]
            if levels
            else build_merkle_tree("")
        )

    def compare_batch(old_trees: pa.Array, new_trees: pa.Array) -> list[tuple]:
        trees = map(load_tree, old_trees.to_pylist()), map(
            load_tree, new_trees.to_pylist()
        )
        return list(zip(*map(_diff_trees, *trees)))

    return make_batch_udf(compare_batch, _COMPARISON_TYPE, slice_bytes=2**10)(old, new)


def compare_texts(old: Column | str, new: Column | str) -> Column:
    """Compare two texts as in :func:`compare_trees`, keeping their trees local to the task."""

    def compare_batch(old_texts: pa.Array, new_texts: pa.Array) -> list[tuple]:
        trees = (
            (build_merkle_tree(text.as_py()) for text in texts)
            for texts in (old_texts, new_texts)
        )
        return list(zip(*map(_diff_trees, *trees)))

    return make_batch_udf(compare_batch, _COMPARISON_TYPE)(
        sanitize_text(old), sanitize_text(new)
    )


def build_merkle_tree(text: str) -> list[MerkleLevel]:
    """Build a text's tree as a list of levels: root, sections, paragraphs and sentences."""
    parts = _SENTENCE_PATTERN.findall(text)
    sentences = MerkleLevel(
        [blake2b(part.encode(), digest_size=_DIGEST_BYTES).digest() for part in parts],
        list(itertools.accumulate(map(len, parts), initial=0)),
    )
    paragraphs = _build_parent_level(
        sentences, [part[-1] == "\n" for part in parts], b"paragraph"
    )
    ends_section = [
        digest[0] % PARAGRAPHS_PER_SECTION == 0 or parts[end - 1].count("\n") > 1
        for digest, end in zip(paragraphs.digests, paragraphs.offsets[1:])
    ]
    sections = _build_parent_level(paragraphs, ends_section, b"section")
    root = MerkleLevel(
        [_combine_digests(sections.digests, b"document")], [0, len(sections.digests)]
    )
    return [root, sections, paragraphs, sentences]


def _build_parent_level(
    children: MerkleLevel, is_last: list[bool], level_name: bytes
) -> MerkleLevel:
    if not is_last:
        return MerkleLevel([], [0])
    offsets = [0, *itertools.compress(range(1, len(is_last)), is_last), len(is_last)]
    return MerkleLevel(
        [
            _combine_digests(children.digests[a:b], level_name)
            for a, b in itertools.pairwise(offsets)
        ],
        offsets,
    )


def _combine_digests(digests: list[bytes], level_name: bytes) -> bytes:
    return blake2b(
        b"".join(digests), digest_size=_DIGEST_BYTES, person=level_name
    ).digest()


def _get_root_hash(tree: list[MerkleLevel]) -> str:
    return tree[0].digests[0].hex()


def _diff_trees(old: list[MerkleLevel], new: list[MerkleLevel]) -> tuple:
    removed = added = [(0, 1)]
    for old_level, new_level in zip(old, new):
        removed, added = (
            _find_unmatched_child_ranges(
                old_level, removed, _count_digests(new_level, added)
            ),
            _find_unmatched_child_ranges(
                new_level, added, _count_digests(old_level, removed)
            ),
        )
    n_chars = old[-1].offsets[-1] + new[-1].offsets[-1]
    n_edited = sum(end - start for start, end in removed + added)
    return (
        _get_root_hash(old),
        _get_root_hash(new),
        1 - n_edited / max(n_chars, 1),
        removed,
        added,
    )


def _count_digests(level: MerkleLevel, ranges: list[tuple[int, int]]) -> Counter:
    return Counter(itertools.chain.from_iterable(level.digests[a:b] for a, b in ranges))


def _find_unmatched_child_ranges(
    level: MerkleLevel, ranges: list[tuple[int, int]], other_counts: Counter
) -> list[tuple[int, int]]:
    """Return the child ranges of nodes in ``ranges`` with no matching digest in ``other_counts``."""
    child_ranges = []
    for node in itertools.chain.from_iterable(itertools.starmap(range, ranges)):
        digest = level.digests[node]
        start = level.offsets[node]
        if other_counts.get(digest):
            other_counts[digest] -= 1
            continue
        if child_ranges and child_ranges[-1][1] == start:
            start, _ = child_ranges.pop()
        child_ranges.append((start, level.offsets[node + 1]))
    return child_ranges
