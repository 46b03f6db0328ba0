"""Detect licence texts and notices by compiling their templates into a word-level automaton.

A template is a licence's text with two kinds of markup, based on the SPDX matching guidelines:

``<<beginOptional>> ... <<endOptional>>``
    an optional region; these can be nested
``<<var;name=holder;words=12>>``
    a wildcard region of up to that many words

All other words are mandatory and must match exactly. Matching ignores ASCII case, punctuation and
whitespace, so notices inside code comments are also detected.
"""

from __future__ import annotations

import re
import tomllib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doclake.llm.batches import (
    make_batch_udf,
    split_words,
    sanitize_text,
    expand_struct,
)

# Phrases that only name a licence family.
LICENSE_NAMES = {
    "gpl": ["GNU General Public License"],
    "apache": ["Apache License"],
    "cc-by": ["CC BY"],
    "mit": ["MIT License"],
}

# A match with this many fixed (non-wildcard) words scores 0.5.
_HALF_SCORE_WORDS = 4

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MARKUP = re.compile(r"<<(.*?)>>")
_VARIABLE = re.compile(r"var;name=\w+;words=(\d+)")

_MATCH_SCHEMA = pa.struct(
    {"label": pa.string(), **dict.fromkeys(["start", "end", "n_fixed"], pa.int64())}
)
_SCAN_SCHEMA = pa.struct(
    {"n_words": pa.int64(), "licenses": pa.list_(_MATCH_SCHEMA), "score": pa.float64()}
)


class LicenseMatch(NamedTuple):
    """A template match: its ``label``, word range and number of fixed (non-wildcard) words."""

    label: str
    start: int
    end: int
    n_fixed: int


def default_templates() -> dict[str, list[str]]:
    """Return the licence family names plus the texts and notices bundled with the package."""
    toml_text = (
        files(__package__)
        .joinpath("license_templates.toml")
        .read_text(encoding="utf-8")
    )
    return LICENSE_NAMES | tomllib.loads(toml_text)


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Scan each full ``text`` and add ``n_words``, the matched ``licenses`` and a ``score``.

    ``templates`` maps a label to its templates. Each match has the fields of :class:`LicenseMatch`,
    with zero-based word offsets and an exclusive end. Only the longest match per label and start is
    kept. The score rises from 0 towards 1 with the number of fixed words in the best match. A null
    or empty text has no words, no matches and score 0. Rows are scanned independently, without a
    shuffle.
    """
    automaton = TemplateAutomaton(
        default_templates() if templates is None else templates
    )
    scan_udf = make_batch_udf(
        partial(_match_licenses, automaton=automaton), _SCAN_SCHEMA
    )
    return expand_struct(docs, scan_udf(sanitize_text()))


class TemplateAutomaton:
    """A single nondeterministic finite automaton (NFA) over word ids that matches all templates.

    A state expects a specific word, expects any word (None), or is a template's accepting state.
    Optional and wildcard regions compile to epsilon transitions.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        self._numbers: dict[str, int] = {}
        self._expected: list[int | None] = []
        self._labels: dict[int, str] = {}
        epsilon_edges: dict[int, list[int]] = defaultdict(list)
        start_states = [
            self._compile(label, template, epsilon_edges)
            for label, label_templates in templates.items()
            for template in label_templates
        ]
        self._reach: dict[int, set[int]] = {}
        for state in reversed(range(len(self._expected))):
            self._reach[state] = {state}.union(
                *(self._reach[dst] for dst in epsilon_edges[state])
            )

        self._openers: dict[int, list[int]] = defaultdict(list)
        for state in set().union(*map(self._reach.get, start_states)):
            if state in self._labels:
                raise ValueError(
                    f"a template of {self._labels[state]} has no mandatory word"
                )
            if self._expected[state] is not None:
                self._openers[self._expected[state]].append(state)
        prefixes = [
            (word_id, self._expected[next_state])
            for word_id, states in self._openers.items()
            for state in states
            for next_state in self._reach[state + 1]
        ]
        self._lone_openers = [first for first, second in prefixes if second is None]
        self._opening_pairs = [a << 32 | b for a, b in prefixes if b is not None]
        self._vocabulary = pa.array(list(self._numbers), pa.large_string())

    def matches(
        self, words: pa.Array, offsets: np.ndarray
    ) -> Iterator[list[LicenseMatch]]:
        """Yield the matches for each text. Consecutive ``offsets`` delimit each text's ``words``.

        The automaton only starts at positions that match the first two words of a template.
        """
        oov_id = len(self._numbers)
        word_ids = np.array(
            pc.index_in(words, self._vocabulary).fill_null(oov_id), np.int64
        )
        known = np.flatnonzero(word_ids != oov_id)
        bigrams = word_ids[known] << 32 | np.append(word_ids, oov_id)[known + 1]
        is_start = np.isin(bigrams, self._opening_pairs) | np.isin(
            word_ids[known], self._lone_openers
        )
        candidates = known[is_start]
        candidates_by_text = np.split(
            candidates, candidates.searchsorted(offsets[1:-1])
        )
        for start, end, text_candidates in zip(
            offsets, offsets[1:], candidates_by_text
        ):
            yield self._run(word_ids[start:end], (text_candidates - start).tolist())

    def _run(
        self, word_ids: np.ndarray, candidate_starts: list[int]
    ) -> list[LicenseMatch]:
        longest: dict[tuple[int, str], LicenseMatch] = {}
        pos = 0
        for candidate_start in candidate_starts:
            # Maps each active state to the start and fixed word count of its earliest partial match.
            active: dict[int, tuple[int, int]] = {}
            pos = max(pos, candidate_start)
            while pos < len(word_ids) and (active or pos == candidate_start):
                active = self._step(active, int(word_ids[pos]), pos)
                pos += 1
                for state in active.keys() & self._labels.keys():
                    (start, n_fixed), label = active.pop(state), self._labels[state]
                    longest[start, label] = LicenseMatch(label, start, pos, n_fixed)
        return [longest[key] for key in sorted(longest)]

    def _step(self, active: dict, word_id: int, pos: int) -> dict[int, tuple[int, int]]:
        next_active: dict[int, tuple[int, int]] = {}
        initial = ((state, (pos, 0)) for state in self._openers.get(word_id, ()))
        for state, (start, n_fixed) in [*active.items(), *initial]:
            if self._expected[state] in (word_id, None):
                partial_match = start, n_fixed + (self._expected[state] is not None)
                for next_state in self._reach[state + 1]:
                    next_active.setdefault(next_state, partial_match)
        return next_active

    def _compile(
        self, label: str, template: str, epsilon_edges: dict[int, list[int]]
    ) -> int:
        """Append the states for one template and return its start state."""
        expected = self._expected
        start_state = len(self._expected)
        open_regions = []
        parts = _MARKUP.split(template)
        for text, tag in zip(parts[::2], [*parts[1::2], None]):
            words = split_words(pa.array([text]), _SEPARATORS)[0].to_pylist()
            expected += (
                self._numbers.setdefault(word, len(self._numbers)) for word in words
            )
            next_state = len(expected)
            if tag == "beginOptional":
                open_regions.append(next_state)
            elif (
                tag == "endOptional" and open_regions and open_regions[-1] < next_state
            ):
                epsilon_edges[open_regions.pop()].append(next_state)
            elif variable := _VARIABLE.fullmatch(tag or ""):
                expected += [None] * int(variable[1])
                for state in range(next_state, len(expected)):
                    epsilon_edges[state].append(len(expected))
            elif tag is not None or open_regions:
                raise ValueError(
                    f"a template of {label} has unknown, empty or unbalanced markup"
                )
        self._labels[len(expected)] = label
        expected.append(None)
        return start_state


def _match_licenses(
    texts: pa.Array, automaton: TemplateAutomaton
) -> tuple[np.ndarray, list, np.ndarray]:
    words, offsets = split_words(texts, _SEPARATORS)
    matches_by_text = list(automaton.matches(words, offsets))
    max_fixed = np.array(
        [max((m.n_fixed for m in matches), default=0) for matches in matches_by_text]
    )
    return (
        np.diff(offsets),
        matches_by_text,
        max_fixed / (max_fixed + _HALF_SCORE_WORDS),
    )
