"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

from __future__ import annotations

import itertools
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doclake.llm import plans
from doclake.llm.pii import crf
from doclake.llm.pii.detection import (
    detect_spans,
    find_personal_data,
    mask_personal_data,
    train_on_corpus,
)
from doclake.llm.pii.examples import generate_synthetic_examples
from doclake.llm.pii.graph import build_graph
from doclake.llm.pii.patterns import PATTERN_KINDS, pattern_spans
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_documents,
    add_conflicting_columns,
)

_FRAGMENTS = st.sampled_from(
    [
        *"@.-_+ (a07é",
        "a@b.c",
        "255.",
        "256",
        "1.2.3.4",
        "4111111111111111",
        "+1 (555) 010-",
    ]
)


def _find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card(match: str) -> bool:
        terms = (
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(digits(match)))
        )
        return (
            14 <= len(digits(match)) <= 19
            and sum(sum(divmod(n, 10)) for n in terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def weights(spark, data_root):
    return train_on_corpus(
        spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    )


def _detect_pii(text: str, weights: crf.Weights) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in detect_spans([text], weights)[0]
    ]


@settings(max_examples=1000)
@given(st.lists(_FRAGMENTS, max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert [span[:3] for span in pattern_spans(text)] == _find_reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "a@", "@a-", "+1 ", "0 "])
def test_patterns_avoid_catastrophic_backtracking(unit):
    assert pattern_spans(unit * 300_000 + "@") == []


def test_personal_data_plan_matches_reference_on_corpus(spark, corpus_dir, texts):
    result = {
        row.doc_id: row for row in plans.personal_data(spark, corpus_dir).collect()
    }
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = _find_reference_spans(text or "")
        serialized = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        assert result[doc_id][1:6] == (
            *counts,
            sha256(",".join(serialized).encode()).hexdigest(),
        )
        assert set(serialized) <= set(result[doc_id].spans.split(","))


@pytest.mark.parametrize(
    ("text", "error"), [("Abc Def x Abc", 1e-4), ("Abc Def x Abc Def", 0.02)]
)
def test_marginals_are_exact_on_trees_and_approximate_on_cyclic_graphs(text, error):
    rng = np.random.default_rng(0)
    n_labels = len(crf.LABELS)
    graph = build_graph([text], [[]])
    vocabulary, columns = np.unique(graph.features, return_inverse=True)
    sizes = len(vocabulary) + 1, n_labels, n_labels
    weights = crf.Weights(
        vocabulary, *(rng.normal(0, 0.5, (n_labels, n)) for n in sizes)
    )
    exact = np.zeros((n_labels, len(graph.starts)))
    for labels in map(
        np.array, itertools.product(range(n_labels), repeat=len(graph.starts))
    ):
        score = weights.features[labels, columns].sum()
        score += (
            weights.chain[*labels[graph.chain]].sum()
            + weights.skip[*labels[graph.skip]].sum()
        )
        exact[labels, range(len(labels))] += np.exp(score)
    assert crf.compute_marginals(graph, weights) == pytest.approx(
        exact / exact.sum(axis=0), abs=error
    )


def test_skip_edges_propagate_name_label_to_distant_mentions(weights):
    suffix = (
        "and so the day went on. " * 200
        + "then Quillon left, with QUILLON's hat and coat"
    )
    text = f"we met Dr. Zarvek Quillon at noon {suffix}"
    first_mention = [("name", "Zarvek Quillon")]
    assert _detect_pii(text, weights) == [
        *first_mention,
        ("name", "Quillon"),
        ("name", "QUILLON"),
    ]
    assert _detect_pii(text, weights._replace(skip=0 * weights.skip)) == first_mention
    assert detect_spans([text, suffix], weights)[1] == []


@pytest.mark.parametrize(
    ("n_before", "n_after"), [(0, 50), (0, 1000), (1000, 0), (500, 500)]
)
@pytest.mark.parametrize(
    ("kind", "cue", "value"),
    # Synthetic test data.
    [
        ("name", "Dr.", "Quillon"),
        ("number", "account number", "483920175"),
        ("secret", "password:", "xK4mPq7Lw2"),
    ],
)
def test_single_cue_labels_all_mentions(weights, kind, cue, value, n_before, n_after):
    uncued = f"and then {value} came up again. "
    text = f"{uncued * n_before}we noted {cue} {value} at noon {uncued * n_after}"
    assert _detect_pii(text, weights) == [(kind, value)] * (n_before + 1 + n_after)


@pytest.mark.parametrize(
    "uncued", ["it ended. Quillon said so. ", "we asked the Quillon family. "]
)
def test_mentions_in_neutral_contexts_do_not_override_cue(weights, uncued):
    text = "we met Dr. Quillon at noon " + uncued * 50
    assert _detect_pii(text, weights) == [("name", "Quillon")] * 51


def test_repeated_token_without_cue_is_not_detected(weights):
    assert _detect_pii("and then Quillon came up again. " * 1000, weights) == []


@pytest.mark.parametrize(
    ("text", "kind", "values"),
    # Synthetic test data.
    [
        ("my name is anna meier", "name", ["anna meier"]),
        ("hello, my name is zarvek and that is all", "name", ["zarvek"]),
        ("password: correcthorse", "secret", ["correcthorse"]),
        ("Name: 王伟, and then 王伟 left", "name", ["王伟"] * 2),
        ("my name is محمد علي", "name", ["محمد علي"]),
        ("my name is प्रिया शर्मा", "name", ["प्रिया शर्मा"]),
        ("we met Dr. Quillon and then quillon left", "name", ["Quillon", "quillon"]),
        ("we met Dr. Quillon. The day ended and the night came", "name", ["Quillon"]),
        ("please contact the office, as written by the board", "name", []),
    ],
)
def test_detection_does_not_require_uppercase_or_digits(weights, text, kind, values):
    assert _detect_pii(text, weights) == [(kind, value) for value in values]


@pytest.mark.parametrize("window", [1, 3, 100])
def test_cues_and_mentions_link_across_windows_but_not_documents(window):
    texts = ["ada left, so my name is ada b c d, or Mr.", " ada met Kim and kim"]
    graph = build_graph(texts, [[], []], window)
    tokens = ["".join(texts)[start:end] for start, end in zip(graph.starts, graph.ends)]
    assert tokens == ["ada", "is", "ada", "b", "c", "Mr", "Kim", "kim"]
    assert all(map(np.array_equal, graph, build_graph(texts, [[], []])))


def test_held_out_precision_recall_and_false_positive_rate(weights, data_root):
    corpus = [
        row["text"] for row in read_sample_documents(data_root, "sf0.1")[5000:8000]
    ]
    examples = generate_synthetic_examples(
        [text[:1500] for text in corpus], 500, seed=1
    )
    detected = detect_spans([text for text, _ in examples], weights)

    def get_offsets(spans_by_text) -> set[tuple[int, int]]:
        indexed_spans = (
            (n, span) for n, spans in enumerate(spans_by_text) for span in spans
        )
        return {
            (n, offset)
            for n, span in indexed_spans
            for offset in range(span.start, span.end)
        }

    regex_offsets = get_offsets(pattern_spans(text) for text, _ in examples)
    expected = get_offsets(spans for _, spans in examples) - regex_offsets
    predicted = get_offsets(detected) - regex_offsets
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))
    clean_texts = [text for text in corpus if not re.search("[0-9=]", text)]
    assert sum(map(bool, detect_spans(clean_texts, weights))) <= 0.001 * len(
        clean_texts
    )


def test_masking_handles_edge_case_rows(spark, weights):
    pii_text = 'mail a.b@example.org, call me at 555-0134 or use token = "0a1b2c3d4e5f60718293a4b5c"'
    masked = 'mail [EMAIL], call me at [PHONE] or use token = "[SECRET]"'
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, pii_text),
        (None, pii_text),
        (1, "é 10.0.0.1@example.org"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "spans", "excerpt")
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, masked),
        (None, masked),
        (1, "é [EMAIL]"),
    ]
    assert_rows_equal(
        mask_personal_data(docs, weights).select("doc_id", "text"), expected
    )
    spans = find_personal_data(docs, weights).collect()[-1].spans
    assert spans == [("email", 2, 22, True), ("ip", 2, 10, True)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        find_personal_data(docs, train_on_corpus(docs, n_examples=10)).collect() == []
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(_FRAGMENTS | st.sampled_from([" Ada", "\n"])).map("".join), min_size=1
    ),
    st.integers(1, 9),
)
def test_graph_is_independent_of_window_size(texts, window):
    spans = list(map(pattern_spans, texts))
    assert all(
        map(
            np.array_equal, build_graph(texts, spans, window), build_graph(texts, spans)
        )
    )
