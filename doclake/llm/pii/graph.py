"""Build the graph of a skip-chain conditional random field (CRF) from texts.

A token is a run of letters and digits. The CRF variables are the tokens that contain an uppercase
letter or a digit or follow a cue, plus their other mentions in the same document unless those are
common lowercase words, like "will" after "Mr. Will". All other tokens are fixed as non-PII and only
provide context. *Chain* edges connect adjacent tokens on a line. *Skip* edges connect variables for
the same word within a document, ignoring case and a trailing "s".
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache, lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doclake.llm.batches import (
    to_code_points,
    map_characters,
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
)
from doclake.llm.pii.examples import get_cue_prefixes
from doclake.llm.pii.patterns import PATTERN_KINDS, Span

_LOWER, _UPPER, _DIGIT = 1, 2, 4

# Maximum number of characters between two tokens that count as adjacent.
_MAX_GAP_LENGTH = 2

# Shorter tokens repeat by chance, so get no skip edges. East Asian characters are whole syllables.
_SHORTEST_WORD = 3
_SHORTEST_NUMBER = 4
_SHORTEST_EAST_ASIAN = 2
_FIRST_EAST_ASIAN_CODE_POINT = 0x2E80

# Coarse length bins are enough for words, but the exact length of a number is a strong signal.
_WORD_LENGTH_BINS = (2, 3, 6, 20)
_NUMBER_LENGTH_BINS = tuple(range(2, 21))

# Shorter lowercase words, like the unit "ms", do not count as cues on their own.
_MIN_UNCASED_CUE_LENGTH = 4

# Maximum number of words in the value after a cue, e.g. a first, middle and last name.
_VALUE_WORDS = 3

# Feature context in runs on each side of a token: enough for a value and two words of its cue.
_CONTEXT_RUNS = 2 * (_VALUE_WORDS + 1)

# Number of characters, and later runs, processed at a time.
_WINDOW_SIZE = 2**19

_POSITION_WEIGHTS = splitmix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)

NO_WORDS = np.empty(0, np.uint64)


class Graph(NamedTuple):
    """CRF variables and edges for a batch of texts, with offsets into the concatenated texts.

    ``features`` holds hashes, with one row per feature template and one column per variable.
    ``chain`` and ``skip`` hold each edge's earlier endpoint in one row and its later endpoint in
    the other. Skip edges are grouped by word and connect its first mention to each of the others;
    inference moves that hub to the mention with the strongest evidence. ``known`` flags variables
    matched by a pattern, and ``echoes`` flags those included only as repeats of another variable.
    """

    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    known: np.ndarray
    echoes: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


class _Runs(NamedTuple):
    """Alternating tokens and gaps. ``makeup`` is a character class bitmask, 0 for a gap."""

    owners: np.ndarray
    makeup: np.ndarray
    lengths: np.ndarray
    shapes: np.ndarray
    hashes: np.ndarray
    stems: np.ndarray


class _Variables(NamedTuple):
    """Candidate PII tokens. ``numbers`` holds their global run indices."""

    numbers: np.ndarray
    echoes: np.ndarray
    owners: np.ndarray
    makeup: np.ndarray
    stems: np.ndarray
    ends_line: np.ndarray
    features: np.ndarray


def build_graph(
    texts: Sequence[str],
    pattern_matches: Sequence[Sequence[Span]],
    window_size: int = _WINDOW_SIZE,
    ordinary: np.ndarray = NO_WORDS,
) -> Graph:
    """Build the CRF graph for ``texts``, given the pattern-matched spans of each text.

    Only the variables of each window are retained, so memory use stays low even for book-length
    texts. Edges are built afterwards and can cross window boundaries. ``ordinary`` holds the word
    hashes from :func:`find_common_words`.
    """
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    char_codes, run_offsets = _split_runs("".join(texts), text_offsets, window_size)
    kinds = get_span_kinds_at(
        run_offsets[:-1], text_offsets, pattern_matches, ("", *PATTERN_KINDS)
    )
    window_starts = range(0, len(run_offsets), window_size)

    @lru_cache(1)
    def analyze_window(
        start: int,
    ) -> tuple[int, _Runs, np.ndarray, np.ndarray, np.ndarray]:
        low = max(start - _CONTEXT_RUNS, 0)
        high = start + window_size + _CONTEXT_RUNS
        runs = _compute_run_attributes(
            char_codes, run_offsets[low : high + 1], text_offsets
        )
        tokens = start - low + np.flatnonzero(runs.makeup[start - low :][:window_size])
        cue_context = _encode_cue_context(runs)
        is_candidate = (runs.makeup[tokens] != _LOWER) | (cue_context[tokens] > 0)
        return low, runs, cue_context, tokens, is_candidate

    def meets_min_length(
        run_indices: np.ndarray, class_masks: np.ndarray
    ) -> np.ndarray:
        min_lengths = np.where(class_masks == _DIGIT, _SHORTEST_NUMBER, _SHORTEST_WORD)
        is_east_asian = (
            char_codes[run_offsets[run_indices]] >> 3 >= _FIRST_EAST_ASIAN_CODE_POINT
        ) & (class_masks == _LOWER)
        min_lengths[is_east_asian] = _SHORTEST_EAST_ASIAN
        return run_offsets[run_indices + 1] - run_offsets[run_indices] >= min_lengths

    candidate_keys, window_results = [], []
    for low, runs, _, tokens, is_candidate in map(analyze_window, window_starts):
        nodes = tokens[is_candidate]
        candidate_keys.append(
            _compute_mention_keys(
                runs, nodes[meets_min_length(low + nodes, runs.makeup[nodes])]
            )
        )
    candidate_keys = np.unique(np.concatenate(candidate_keys))
    for low, runs, cue_context, tokens, is_candidate in map(
        analyze_window, window_starts
    ):
        is_repeat = ~is_candidate & _is_in(
            _compute_mention_keys(runs, tokens), candidate_keys
        )
        is_repeat[is_repeat] = ~_is_in(runs.hashes[tokens[is_repeat]], ordinary)
        nodes, repeat_flags = (
            values[is_candidate | is_repeat] for values in (tokens, is_repeat)
        )
        fields = _extract_features(
            runs,
            kinds[low : low + len(cue_context)],
            nodes,
            cue_context[nodes],
            ordinary,
        )
        window_results.append((low + nodes, repeat_flags, *fields))
    variables = _Variables(*map(np.hstack, zip(*window_results)))

    starts = run_offsets[variables.numbers]
    ends = run_offsets[variables.numbers + 1]
    is_adjacent = (
        (np.diff(variables.numbers) == 2)
        & (np.diff(variables.owners) == 0)
        & ~variables.ends_line[:-1]
    )
    left = np.flatnonzero(is_adjacent & (starts[1:] - ends[:-1] <= _MAX_GAP_LENGTH))
    is_skip_eligible = meets_min_length(variables.numbers, variables.makeup)
    skip_edges = _build_skip_edges(
        np.flatnonzero(is_skip_eligible), variables.owners, variables.stems
    )
    chain_edges = np.array([left, left + 1])
    is_pattern_match = kinds[variables.numbers] > 0
    return Graph(
        text_offsets,
        starts,
        ends,
        is_pattern_match,
        variables.echoes,
        variables.features,
        chain_edges,
        skip_edges,
    )


def find_common_words(
    texts: Sequence[str], pii_spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return hashes of the uncased words that occur outside ``pii_spans`` in at least two texts."""
    runs, run_offsets, text_offsets = _tokenize_texts(texts)
    kinds = ("", *{span.kind for spans in pii_spans for span in spans})
    is_non_pii_word = (runs.makeup == _LOWER) & (
        get_span_kinds_at(run_offsets[:-1], text_offsets, pii_spans, kinds) == 0
    )
    words = runs.hashes[is_non_pii_word]
    doc_indices = runs.owners[is_non_pii_word]
    _, first_indices, inverse = np.unique(words, return_index=True, return_inverse=True)
    return np.unique(words[doc_indices != doc_indices[first_indices][inverse]])


def get_span_kinds_at(
    positions: np.ndarray,
    text_offsets: np.ndarray,
    spans: Sequence[Sequence[Span]],
    kinds: Sequence[str],
) -> np.ndarray:
    """Map sorted ``positions`` to the index in ``kinds`` of their enclosing span, or 0 if none."""
    kind_indices = np.zeros(len(positions), np.uint8)
    for offset, text_spans in zip(text_offsets, spans):
        for span in text_spans:
            if span.kind in kinds:
                start, stop = positions.searchsorted(
                    [offset + span.start, offset + span.end]
                )
                kind_indices[start:stop] = kinds.index(span.kind)
    return kind_indices


@cache
def _build_cue_group_index() -> dict[int, int]:
    """Map the hash of each cue's last two words, or its only word, to the cue's group id."""
    groups = {}
    for group_id, prefixes in enumerate(get_cue_prefixes()):
        runs, *_ = _tokenize_texts(prefixes)
        tokens = np.flatnonzero(runs.makeup)
        cue_hashes = _hash_bigrams(runs, tokens)[
            np.diff(runs.owners[tokens], append=-1) != 0
        ]
        groups |= dict.fromkeys(cue_hashes.tolist(), group_id)
    return groups


def _hash_bigrams(runs: _Runs, tokens: np.ndarray) -> np.ndarray:
    bigrams = runs.hashes[tokens]
    bigrams[1:] += splitmix64(bigrams[:-1]) * (np.diff(runs.owners[tokens]) == 0)
    return bigrams


def _encode_cue_context(runs: _Runs) -> np.ndarray:
    """Encode the group and distance of each run's nearest preceding cue, or 0 if none is in range."""
    tokens = np.flatnonzero(runs.makeup)
    groups = _build_cue_group_index()
    words = runs.hashes[tokens]
    bigrams = _hash_bigrams(runs, tokens)
    cue_hashes = np.uint64(list(groups))
    is_bigram_cue = (np.diff(runs.owners[tokens], prepend=-1) == 0) & _is_in(
        bigrams, cue_hashes
    )
    is_unambiguous = (runs.makeup[tokens] != _LOWER) | (
        runs.lengths[tokens] >= _MIN_UNCASED_CUE_LENGTH
    )
    is_cue = is_bigram_cue | is_unambiguous & _is_in(words, cue_hashes)
    group_ids = np.uint8(
        [
            groups[key]
            for key in np.where(is_bigram_cue, bigrams, words)[is_cue].tolist()
        ]
    )
    cue_indices = tokens[is_cue]
    codes = np.zeros(len(runs.makeup), np.uint8)
    for distance in range(_VALUE_WORDS, 0, -1):
        value_indices = cue_indices + 2 * distance
        in_same_doc = (value_indices < len(codes)) & (
            runs.owners.take(value_indices, mode="clip") == runs.owners[cue_indices]
        )
        codes[value_indices[in_same_doc]] = (
            group_ids[in_same_doc] * _VALUE_WORDS + distance
        )
    return codes


def _compute_mention_keys(runs: _Runs, nodes: np.ndarray) -> np.ndarray:
    return splitmix64(runs.stems[nodes]) + runs.owners[nodes].astype(np.uint64)


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(hashes, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _extract_features(
    runs: _Runs,
    kinds: np.ndarray,
    nodes: np.ndarray,
    cue_context: np.ndarray,
    ordinary: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compute the :class:`_Variables` fields after ``echoes`` for the runs indexed by ``nodes``."""
    doc_indices = runs.owners[nodes]

    def get_context(values: np.ndarray, offset: int) -> np.ndarray:
        indices = (nodes + offset).clip(0, len(values) - 1)
        return values[indices] * (
            (indices == nodes + offset) & (runs.owners[indices] == doc_indices)
        )

    word = runs.hashes[nodes]
    shape = runs.shapes[nodes]
    class_masks = runs.makeup[nodes]
    gap_before = get_context(runs.hashes, -1)
    gap_after = get_context(runs.hashes, 1)
    word_before = get_context(runs.hashes, -2)
    shape_before = get_context(runs.shapes, -2)
    shape_after = get_context(runs.shapes, 2)
    is_common = _is_in(word, ordinary)
    follows_common = _is_in(word_before, ordinary)
    observations = [
        [shape],
        [class_masks, word],
        [class_masks, kinds[nodes]],
        [class_masks, gap_before, word_before],
        [class_masks, gap_before, word_before, get_context(runs.hashes, -4)],
        [
            class_masks,
            gap_before,
            get_context(runs.makeup, -2),
            get_context(runs.hashes, -3),
            get_context(runs.hashes, -4),
        ],
        [class_masks, gap_after, get_context(runs.hashes, 2)],
        [class_masks, gap_after, get_context(kinds, 2)],
        [shape, gap_before, shape_before],
        [shape, gap_after, shape_after],
        [class_masks, cue_context, is_common],
        [
            class_masks,
            cue_context,
            gap_before,
            get_context(runs.makeup, -2),
            follows_common,
            is_common,
        ],
    ]
    features = np.array(
        [_hash_feature(i, parts) for i, parts in enumerate(observations)]
    )
    newline_hash = _POSITION_WEIGHTS[:1] * np.uint64(ord("\n"))
    return (
        doc_indices,
        class_masks,
        runs.stems[nodes],
        gap_after == newline_hash,
        features,
    )


def _tokenize_texts(texts: Sequence[str]) -> tuple[_Runs, np.ndarray, np.ndarray]:
    """Tokenize short texts and return their runs, run offsets and text offsets."""
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    char_codes, run_offsets = _split_runs("".join(texts), text_offsets, _WINDOW_SIZE)
    return (
        _compute_run_attributes(char_codes, run_offsets, text_offsets),
        run_offsets,
        text_offsets,
    )


def _split_runs(
    text: str, text_offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's :func:`_encode_character` code and all token and gap boundaries."""
    char_codes = np.empty(len(text), np.uint32)
    for start in range(0, len(text), window_size):
        window = slice(start, start + window_size)
        char_codes[window] = map_characters(
            to_code_points(text[window]), _encode_character, np.uint32
        )
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[1:-1] = np.diff(char_codes.astype(np.uint8) & 7 > 0)
    is_boundary[text_offsets] = True
    return char_codes, np.flatnonzero(is_boundary)


def _compute_run_attributes(
    char_codes: np.ndarray, run_offsets: np.ndarray, text_offsets: np.ndarray
) -> _Runs:
    char_codes = char_codes[run_offsets[0] : run_offsets[-1]]
    classes = char_codes.astype(np.uint8) & 7
    lowercased = char_codes >> 3
    starts = run_offsets[:-1] - run_offsets[0]
    ends = run_offsets[1:] - run_offsets[0]
    lengths = np.diff(run_offsets)

    positions = np.arange(len(char_codes)) - np.repeat(starts, lengths)
    terms = lowercased * _POSITION_WEIGHTS.take(
        positions & (len(_POSITION_WEIGHTS) - 1)
    )
    hashes = np.add.reduceat(terms, starts)
    stems = hashes - terms[ends - 1] * (lowercased[ends - 1] == ord("s"))

    class_masks = np.bitwise_or.reduceat(classes, starts)
    length_bins = np.digitize(lengths, _WORD_LENGTH_BINS)
    length_bins[class_masks == _DIGIT] = np.digitize(
        lengths[class_masks == _DIGIT], _NUMBER_LENGTH_BINS
    )
    shapes = (length_bins * 8 + classes[starts]) * 8 + class_masks
    doc_indices = offsets_to_parent_indices(run_offsets[:-1].searchsorted(text_offsets))
    return _Runs(doc_indices, class_masks, lengths, shapes, hashes, stems)


def _encode_character(character: str) -> int:
    """Pack the lowercase code point and the character class (low three bits) into an integer."""
    if character.isalpha():
        char_class = _UPPER if character.isupper() else _LOWER
    elif (
        unicodedata.category(character) in ("Mn", "Mc")
        and ord(character) < _FIRST_EAST_ASIAN_CODE_POINT
    ):
        # Treat combining accents and vowel signs as part of the word.
        char_class = _LOWER
    else:
        char_class = _DIGIT if character.isdecimal() else 0
    return ord(character.lower()[0]) << 3 | char_class


def _hash_feature(template_index: int, parts: list[np.ndarray]) -> np.ndarray:
    seed = _POSITION_WEIGHTS[template_index]
    return reduce(
        lambda acc, part: splitmix64(acc + part.astype(np.uint64)), parts, seed
    )


def _build_skip_edges(
    nodes: np.ndarray, doc_indices: np.ndarray, stems: np.ndarray
) -> np.ndarray:
    nodes = nodes[np.argsort(stems[nodes], kind="stable")]
    is_first = np.ones(len(nodes), bool)
    is_first[1:] = (np.diff(stems[nodes]) != 0) | (np.diff(doc_indices[nodes]) != 0)
    return np.array([nodes[is_first][np.cumsum(is_first) - 1], nodes])[:, ~is_first]
