"""Tests for license template matching, checked against regexes and a naive phrase search."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doclake.llm import plans
from doclake.llm.batches import split_words
from doclake.llm.licenses import (
    LICENSE_NAMES,
    TemplateAutomaton,
    default_templates,
    scan_licenses,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, add_conflicting_columns

# Template fragments built from single-letter words, each paired with its equivalent regex.
_TEMPLATE_PARTS = st.recursive(
    st.sampled_from([("a", "a"), ("b", "b"), ("<<var;name=x;words=2>>", ".{0,2}")]),
    lambda part: st.tuples(part, part).map(
        lambda pair: (
            f"<<beginOptional>>{pair[0][0]} {pair[1][0]}<<endOptional>>",
            f"(?:{pair[0][1]}{pair[1][1]})?",
        )
    ),
    max_leaves=4,
)


def _labels(spark, *texts: str) -> list[set[str]]:
    result = scan_licenses(documents(spark, enumerate(texts))).collect()
    return [{match.label for match in row.licenses} for row in result]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(_TEMPLATE_PARTS, max_size=2),
    st.lists(_TEMPLATE_PARTS, max_size=3),
    st.text("abc", max_size=12),
)
def test_automaton_matches_equivalent_regex(prefix_parts, suffix_parts, letters):
    markup, patterns = zip(*prefix_parts, ("a", "a"), *suffix_parts)
    pattern = re.compile("".join(patterns))
    automaton = TemplateAutomaton({"x": [" ".join(markup)]})
    first_matches, second_matches = automaton.matches(
        *split_words(pa.array([" ".join(letters)] * 2))
    )
    assert first_matches == second_matches and bool(first_matches) == bool(
        pattern.search(letters)
    )
    assert all(
        pattern.fullmatch(letters[match.start : match.end]) for match in first_matches
    )


def test_license_names_in_corpus_match_phrase_search(spark, corpus_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        lowercase_text = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        matches = [
            (start, label)
            for label, (name,) in LICENSE_NAMES.items()
            for phrase in [name.lower().split()]
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        offset_bounds = (min(matches)[0], max(matches)[0]) if matches else (None, None)
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, len(words), len(matches), *offset_bounds, labels))
    result = plans.license_scan(spark, corpus_dir).collect()
    assert_rows_equal([row[:6] for row in result], expected)
    for row in result:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score < 1 and bool(row.score) == bool(row.labels)


def test_every_template_matches_itself_inside_a_comment(spark):
    templates = [
        (label, template)
        for label, variants in default_templates().items()
        for template in variants
    ]
    rendered = (re.sub("<<var.*?>>", "Someone", template) for _, template in templates)
    texts = (
        re.sub("<<.*?>>", " ", text).replace("\n", "\n * ").upper() for text in rendered
    )
    for (label, _), detected_labels in zip(
        templates, _labels(spark, *texts), strict=True
    ):
        assert label in detected_labels


def test_only_required_template_text_must_match(spark):
    template = re.sub(
        "<<beginOptional>>.*?<<endOptional>>", "", default_templates()["mit-text"][0]
    )
    text = re.sub("<<var.*?>>", "the Example Working Group", template)
    oversized_var_text = re.sub("<<var.*?>>", "word " * 30, template)
    modified_text = text.replace("without restriction", "with restriction")
    assert _labels(spark, text, modified_text, oversized_var_text, text[:-20]) == [
        {"mit-text"},
        *[set()] * 3,
    ]


@pytest.mark.parametrize(
    ("label", "opening_end", "last_words"),
    [
        ("bsd-2-clause", "DISCLAIMED.", "POSSIBILITY OF SUCH DAMAGE."),
        ("bsd-3-clause", "DISCLAIMED.", "POSSIBILITY OF SUCH DAMAGE."),
        ("isc", "AND FITNESS.", "PERFORMANCE OF THIS SOFTWARE."),
        ("unlicense", "by any means.", "DEALINGS IN THE SOFTWARE."),
        ("zlib", "restrictions:", "from any source distribution."),
    ],
)
def test_partial_license_text_does_not_match(spark, label, opening_end, last_words):
    text = " ".join(re.sub("<<.*?>>", " ", default_templates()[label][0]).split())
    # Synthetic variant: the start of the license followed by a different condition.
    modified_text = "".join(text.partition(opening_end)[:2]) + " Every use costs a fee."
    assert _labels(spark, text, modified_text, text.removesuffix(last_words)) == [
        {label},
        set(),
        set(),
    ]


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    rows = [(None, "cc cc BY, CC_by cc"), (None, "by"), (1, None), (1, None)]
    result_df = scan_licenses(
        add_conflicting_columns(documents(spark, rows), "licenses", "score")
    )
    expected = [
        (6, [("cc-by", 1, 3, 2), ("cc-by", 3, 5, 2)]),
        (1, []),
        (0, []),
        (0, []),
    ]
    assert_rows_equal(result_df.select("n_words", "licenses"), expected)
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "wording",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<other>>",
        "<<var;name=x;words=3>>",
    ],
)
def test_rejects_invalid_templates(wording):
    with pytest.raises(ValueError, match="template of x"):
        TemplateAutomaton({"x": [wording]})
