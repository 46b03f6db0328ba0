"""Tests for the binary layout, ordering and round-trip reads of token files."""

from __future__ import annotations

import json
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.errors import PythonException

from doclake.llm import plans, token_files
from doclake.llm.pieces import default_tokenizer_path, encode_by_pieces
from doclake.llm.token_files import read_token_files, write_token_files
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS_STRATEGY,
    documents,
    generate_prose,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def encode(tokenizer):
    sizes = token_files.get_token_byte_lengths(json.loads(tokenizer.to_str()))
    return partial(token_files.encode_pieces, tokenizer=tokenizer, token_sizes=sizes)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "token files"


@settings(max_examples=400, deadline=None)
@given(batch=EDGE_CASE_TEXTS_STRATEGY)
def test_encode_by_pieces_matches_tokenizer(encode, tokenizer, batch):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]
    assert encode_by_pieces(pa.array(batch), encode).to_pylist() == expected


def test_corpus_round_trips_in_doc_id_order(spark, corpus_dir, texts, tokenizer):
    expected, offset = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert_rows_equal(plans.token_files(spark, corpus_dir), expected)


@pytest.mark.parametrize(("end_id", "dtype"), [(50256, "<u2"), (2**32 - 1, "<u4")])
def test_shards_can_be_memory_mapped(spark, folder, tokenizer, end_id, dtype):
    rows = [(n * 37 % 400, generate_prose(n, 2000 * (n % 2))) for n in range(400)]
    docs = documents(spark, rows)
    manifest = write_token_files(docs, str(folder), default_tokenizer_path(), end_id)
    shards, actual = manifest.orderBy("partition").collect(), []
    assert len(shards) > 1
    for shard in shards:
        base_offsets = len(actual), sum(len(ids) for _, ids in actual)
        assert (shard.dtype, shard.document_base, shard.token_base) == (
            dtype,
            *base_offsets,
        )
        tokens = np.memmap(folder / f"{shard.shard}.tokens", dtype, "r")
        offsets = np.memmap(folder / f"{shard.shard}.offsets", "<u8", "r")
        doc_ids = np.memmap(folder / f"{shard.shard}.ids", "<i8", "r").tolist()
        actual += zip(
            doc_ids, (tokens[a:b].tolist() for a, b in zip(offsets, offsets[1:]))
        )
    assert actual == [
        (n, [*tokenizer.encode(text).ids, end_id]) for n, text in sorted(rows)
    ]

    # Simulate an orphan file left by a failed task attempt.
    (folder / "part-000000-lost.tokens").write_bytes(b"\1\2\3")
    assert (
        sorted(read_token_files(spark, str(folder)).select("doc_id", "ids").collect())
        == actual
    )


def test_preserves_null_and_duplicate_ids_and_rejects_truncated_file(spark, folder):
    rows = [(0, "I"), (None, "I"), (0, "I"), (-1, None)]
    docs = add_conflicting_columns(documents(spark, rows), "tie", "ids")
    write_token_files(docs, str(folder), default_tokenizer_path(), 2)
    expected = [
        (None, 0, 2, [40, 2]),
        (-1, 2, 1, [2]),
        (0, 3, 2, [40, 2]),
        (0, 5, 2, [40, 2]),
    ]
    assert_rows_equal(read_token_files(spark, str(folder)), expected)
    next(folder.glob("*.tokens")).write_bytes(b"")
    with pytest.raises(PythonException, match="manifest"):
        read_token_files(spark, str(folder)).collect()


def test_accepts_empty_input_and_rejects_existing_output(spark, folder):
    write_token_files(documents(spark, []), str(folder), default_tokenizer_path(), 2)
    assert read_token_files(spark, str(folder)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), str(folder), default_tokenizer_path(), 2
        )
