"""Detect and mask PII using patterns and a skip-chain conditional random field (CRF).

The patterns match email and IP addresses, card numbers and international phone numbers. The CRF
adds context-dependent PII: names, local phone numbers, account numbers and secrets.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.llm.batches import make_batch_udf, sanitize_text, expand_struct
from doclake.llm.pii import crf
from doclake.llm.pii.examples import generate_synthetic_examples
from doclake.llm.pii.graph import (
    Graph,
    build_graph,
    get_span_kinds_at,
    find_common_words,
)
from doclake.llm.pii.patterns import Span, pattern_spans

N_EXAMPLES = 1500
MIN_PROBABILITY = 0.7

_EXCERPT_CHARS = 500
_EXAMPLES_PER_BATCH = 100
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


def train_on_examples(examples: Sequence[tuple[str, Sequence[Span]]]) -> crf.Weights:
    """Train the CRF on in-memory texts and their spans, labelled with kinds from ``crf.LABELS``."""
    batches = []
    common_words = find_common_words(*zip(*examples))
    for batch in itertools.batched(examples, _EXAMPLES_PER_BATCH):
        texts, spans = zip(*batch)
        graph = build_graph(
            texts, [pattern_spans(text) for text in texts], ordinary=common_words
        )
        batches.append(
            (
                graph,
                get_span_kinds_at(graph.starts, graph.text_offsets, spans, crf.LABELS),
            )
        )
    return crf.fit(batches)._replace(ordinary=common_words)


def train_on_corpus(docs: DataFrame, n_examples: int = N_EXAMPLES) -> crf.Weights:
    """Train the CRF without labelled data by injecting synthetic PII into excerpts of ``docs``.

    Collects at most ``n_examples`` excerpts of 500 characters, sampled by a hash of the text.
    """
    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(max(docs.count(), 1)))
    n_starts = F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1))
    start = 1 + F.pmod(F.hash("text"), n_starts)
    sample = docs.filter(hash_bucket < n_examples).select(
        F.substring(sanitize_text(), start, _EXCERPT_CHARS)
    )
    rows = sample.toDF("excerpt").orderBy(F.xxhash64("excerpt")).head(n_examples)
    return train_on_examples(
        generate_synthetic_examples([row.excerpt for row in rows], n_examples)
    )


def find_personal_data(
    docs: DataFrame, weights: crf.Weights, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add the PII ``spans`` detected in each full ``text``, ordered by start offset.

    Each span has the fields of :class:`Span`. Pattern matches are always kept, and the CRF only
    adds spans between them. A null or empty text has no spans. Rows are scanned independently,
    without a shuffle.
    """

    def detect_batch(texts: pa.Array) -> list:
        return [detect_spans(texts.to_pylist(), weights, min_probability)]

    return expand_struct(
        docs,
        make_batch_udf(detect_batch, pa.struct({"spans": _SPANS_TYPE}))(
            sanitize_text()
        ),
    )


def mask_personal_data(
    docs: DataFrame, weights: crf.Weights, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with its kind, e.g. ``[EMAIL]``.

    Overlapping spans share one placeholder. Texts without spans, including nulls, are unchanged.
    """

    def mask_batch(texts: pa.Array) -> list:
        strings = texts.to_pylist()
        spans_by_text = detect_spans(strings, weights, min_probability)
        return [
            [
                _mask_spans(text, spans) if spans else None
                for text, spans in zip(strings, spans_by_text)
            ]
        ]

    masked = make_batch_udf(mask_batch, pa.struct({"text": pa.string()}))(
        sanitize_text()
    )
    return docs.withColumn("text", F.coalesce(masked["text"], "text"))


def detect_spans(
    texts: Sequence[str], weights: crf.Weights, min_probability: float = MIN_PROBABILITY
) -> list[list[Span]]:
    """Return the PII spans of each text, merging adjacent tokens that have the same label."""
    spans_by_text = [pattern_spans(text) for text in texts]
    graph = build_graph(texts, spans_by_text, ordinary=weights.ordinary)
    unary_beliefs = crf.compute_marginals(
        graph._replace(chain=graph.chain[:, :0], skip=graph.skip[:, :0]), weights
    )
    is_confident = (1 - unary_beliefs[0] >= min_probability) & ~graph.echoes
    beliefs = crf.compute_marginals(graph, weights, is_confident)
    is_pii = _find_anchored_tokens(
        graph, 1 - beliefs[0] >= min_probability, is_confident
    )
    labels = (beliefs[1:].argmax(axis=0) + 1) * (is_pii & ~graph.known)

    same_label_edges = graph.chain[:, labels[graph.chain[0]] == labels[graph.chain[1]]]
    first_tokens, last_tokens = (
        np.setdiff1d(np.flatnonzero(labels), endpoints)
        for endpoints in same_label_edges[::-1]
    )
    for first, last in zip(first_tokens, last_tokens):
        text_idx = graph.text_offsets.searchsorted(graph.starts[first], "right") - 1
        start, end = (
            np.array([graph.starts[first], graph.ends[last]])
            - graph.text_offsets[text_idx]
        )
        spans_by_text[text_idx].append(
            Span(crf.LABELS[labels[first]], int(start), int(end))
        )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]


def _find_anchored_tokens(
    graph: Graph, is_likely: np.ndarray, is_confident: np.ndarray
) -> np.ndarray:
    """Return a mask of likely PII tokens connected to a confident token through other likely ones.

    A token is confident if its own features suffice. Without this check, mentions of a frequent
    word could reinforce each other into a false positive.
    """
    # A word's first mention links its other mentions, even if it is not likely PII itself.
    chain_edges = graph.chain[:, is_likely[graph.chain].all(axis=0)]
    edges = np.hstack([chain_edges, graph.skip[:, is_likely[graph.skip[1]]]])
    reached = is_likely & is_confident
    while (is_frontier := reached[edges[0]] != reached[edges[1]]).any():
        reached[edges[:, is_frontier]] = True
    return reached & is_likely


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
