"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from doclake.llm import plans
from doclake.llm.bpe import (
    Encoder,
    decode_documents,
    encode_documents,
    build_merge_tables,
)
from doclake.llm.pieces import default_tokenizer_path, encode_by_pieces
from doclake.operators.rows import create_report_df
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS_STRATEGY,
    documents,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(build_merge_tables(json.loads(tokenizer.to_str())))


def _assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encode_by_pieces(pa.array(texts), encoder.encode).to_pylist() == expected


@settings(max_examples=400, deadline=None)
@given(batch=EDGE_CASE_TEXTS_STRATEGY)
def test_token_ids_match_reference_for_arbitrary_texts(encoder, tokenizer, batch):
    _assert_same_ids(encoder, tokenizer, batch)


def test_token_ids_match_reference_across_unicode(encoder, tokenizer):
    code_points = [code for code in range(0, 0x34000, 7) if not 0xD800 <= code < 0xE000]
    _assert_same_ids(
        encoder, tokenizer, [f"a{chr(code)}'s {chr(code)}  1" for code in code_points]
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 30)] * 2)), st.lists(st.text("ab"), min_size=1)
)
def test_arbitrary_merges_match_reference_even_with_unreachable_tokens(
    merge_indices, words
):
    tokens, merges = ["a", "b"], []
    for left, right in merge_indices:
        pair = tokens[left % len(tokens)], tokens[right % len(tokens)]
        if "".join(pair) not in tokens and len("".join(pair)) < 9:
            tokens.append("".join(pair))
            merges.append(pair)
    vocab = [*pre_tokenizers.ByteLevel.alphabet(), *reversed(tokens[2:])]
    reference = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    _assert_same_ids(
        Encoder(build_merge_tables(json.loads(reference.to_str()))),
        reference,
        words + tokens,
    )


def test_corpus_round_trip(spark, corpus_dir, texts, tokenizer):
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), text or ""
        digests = (sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(plans.bpe_round_trip(spark, corpus_dir), expected)


def test_decodes_arbitrary_and_invalid_token_ids(spark, tokenizer):
    id_sequences = [[], [50256], [172, 253], [40, 99_999, 226], list(range(100, 300))]
    rows = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in id_sequences
    ]
    rows += [(None, ""), ([None, -1, 40], "I")]
    docs_df = create_report_df(spark, rows, "ids array<bigint>, decoded string")
    assert_rows_equal(decode_documents(docs_df, default_tokenizer_path()), rows)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [(None, "I"), (None, "I")]), "ids", "decoded"
    )
    encoded_df = encode_documents(docs_df, default_tokenizer_path())
    assert_rows_equal(encoded_df.select("ids", "decoded"), [([40], "extra")] * 2)
    assert (
        encode_documents(documents(spark, []), default_tokenizer_path()).collect() == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    tokenizer_path = str(Path(default_tokenizer_path()).with_name("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, []), tokenizer_path)
