"""Store token ids as flat binary files that a training job can memory-map.

A folder holds one shard per partition, as three little-endian files:

``<shard>.tokens``
    the concatenated token ids of its documents, as ``uint16`` (``uint32`` for a larger vocabulary)
``<shard>.offsets``
    ``uint64``: the start offset of each document in tokens, plus the end offset of the last one
``<shard>.ids``
    ``int64``: the ``doc_id`` of each document

``manifest/`` is a Parquet table of the shards in order. Its ``token_base`` and ``document_base``
are prefix sums, which give every document a global position across all shards.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from doclake.llm.batches import (
    lengths_to_offsets,
    iter_slices,
    from_utf8_buffer,
    to_utf8_buffer,
    sanitize_text,
)
from doclake.llm.bpe import build_offset_table
from doclake.llm.pieces import (
    ENCODING_SLICE_BYTES,
    encode_by_pieces,
    read_tokenizer,
    find_word_boundaries,
)
from doclake.storage import files

_MANIFEST_SCHEMA = (
    "partition int, shard string, dtype string, n_documents bigint, n_without_id bigint,"
    " n_tokens bigint"
)

# The tokenizers library is fastest on inputs of about this many words.
_PIECES_PER_INPUT = 128
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order.

    Returns the manifest. ``folder`` must not exist and must be accessible to all executors. A null
    text produces only the end id. Null ``doc_id`` values sort first, and rows with a duplicate
    ``doc_id`` are all written, ordered by a hash of their text.

    The texts are shuffled once, to range-partition them by id. Each task attempt writes uniquely
    named files, and only the attempt that Spark commits is recorded in the manifest, so a lost
    executor can leave orphaned files but never a corrupt shard.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must fit 32 unsigned bits")
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    tokenizer = read_tokenizer(spark, tokenizer_path)
    token_sizes = get_token_byte_lengths(tokenizer)
    dtype = "<u2" if max(len(token_sizes) - 1, end_id) < 2**16 else "<u4"
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Tokenizer.from_str(json.dumps(tokenizer))
    )
    folder_uri = files.qualify_path(spark, folder)
    files.make_folder(spark, folder_uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = partial(
            encode_pieces, tokenizer=broadcast_tokenizer.value, token_sizes=token_sizes
        )
        encoded_batches = (
            (
                batch["doc_id"][row_slice],
                encode_by_pieces(batch["text"][row_slice], encode),
            )
            for batch in batches
            for row_slice in iter_slices(batch["text"], ENCODING_SLICE_BYTES)
        )
        yield from _write_shard(encoded_batches, folder_uri, dtype, end_id)

    sort_columns = ["doc_id", "tie"]
    shards = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    running_window = Window.orderBy("partition").rowsBetween(
        Window.unboundedPreceding, 0
    )
    base_offsets = {
        "token_base": F.sum("n_tokens").over(running_window) - F.col("n_tokens"),
        "document_base": F.sum("n_documents").over(running_window)
        - F.col("n_documents"),
    }
    shards.withColumns(base_offsets).write.parquet(files.join(folder_uri, "manifest"))
    return read_manifest(spark, folder_uri)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a folder of token files, with one row per shard."""
    return spark.read.parquet(files.join(folder, "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``.

    ``ids`` is an array, or a binary value of little-endian ``uint32`` if ``packed`` is set. Tasks
    memory-map local shards and use range reads for shards in an object store.
    """
    manifest = read_manifest(spark, folder)
    folder_uri = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder_uri, shard, packed)

    ids_type = "binary" if packed else "array<bigint>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def get_token_byte_lengths(tokenizer: dict) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    return np.diff(to_utf8_buffer(build_offset_table(tokenizer))[1])[:-1]


def encode_pieces(
    pieces: pa.Array, tokenizer: Tokenizer, token_sizes: np.ndarray
) -> pa.ListArray:
    """Return the token ids of each text piece.

    Adjacent pieces are concatenated before encoding wherever that does not affect tokenization.
    The ids are then split back per piece using the token byte lengths.
    """
    token_ids = [np.zeros(0, np.int32)]
    for row_slice in iter_slices(pieces):
        data, offsets = to_utf8_buffer(pieces[row_slice])
        split_mask = ~find_word_boundaries(data)[offsets]
        split_mask[::_PIECES_PER_INPUT] = True
        inputs = from_utf8_buffer(data, offsets[split_mask]).to_pylist()
        encodings = tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        token_ids += (np.array(encoding.ids, np.int32) for encoding in encodings)
    token_ids = np.concatenate(token_ids)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(token_sizes[token_ids]).searchsorted(
            to_utf8_buffer(pieces)[1]
        ),
        token_ids,
    )


def _write_shard(
    encoded_batches: Iterator[tuple[pa.Array, pa.ListArray]],
    folder: str,
    dtype: str,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one shard and yield its manifest row. Empty partitions are skipped."""
    batch = next(encoded_batches, None)
    if batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
    file_system, path = _resolve_file_system(f"{folder}/{shard_name}")
    n_documents = n_without_id = n_tokens = 0
    with (
        file_system.open_output_stream(f"{path}.tokens") as tokens_file,
        file_system.open_output_stream(f"{path}.offsets") as offsets_file,
        file_system.open_output_stream(f"{path}.ids") as ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        while batch is not None:
            doc_ids, token_ids = batch
            ends = token_ids.offsets.to_numpy()[1:].astype(np.int64)
            tokens = np.insert(token_ids.values.to_numpy().astype(dtype), ends, end_id)
            tokens_file.write(tokens)
            offsets_file.write(
                (n_tokens + ends + np.arange(1, len(ends) + 1)).astype("<u8")
            )
            ids_file.write(doc_ids.fill_null(0).to_numpy().astype("<i8"))
            n_documents += len(doc_ids)
            n_without_id += doc_ids.null_count
            n_tokens += len(tokens)
            batch = next(encoded_batches, None)
    yield pa.record_batch(
        {
            "partition": pa.array([partition_id], pa.int32()),
            "shard": [shard_name],
            "dtype": [dtype],
            "n_documents": [n_documents],
            "n_without_id": [n_without_id],
            "n_tokens": [n_tokens],
        }
    )


def _read_shard(folder: str, shard: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_file_system(f"{folder}/{shard['shard']}")
    dtype = np.dtype(shard["dtype"])
    with (
        file_system.open_input_file(f"{path}.tokens") as tokens_file,
        file_system.open_input_file(f"{path}.offsets") as offsets_file,
        file_system.open_input_file(f"{path}.ids") as ids_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(ids_file.read_buffer(), "<i8")
        actual_sizes = (
            len(doc_ids),
            len(offsets) - 1,
            tokens_file.size() / dtype.itemsize,
        )
        if actual_sizes != (
            shard["n_documents"],
            shard["n_documents"],
            shard["n_tokens"],
        ):
            raise OSError(
                f"the files of {path} do not have the sizes that the manifest records"
            )

        start = 0
        while start < len(doc_ids):
            stop = min(
                offsets.searchsorted(offsets[start] + _TOKENS_PER_BATCH), len(doc_ids)
            )
            bounds = offsets[start : stop + 1] - offsets[start]
            tokens = np.frombuffer(
                tokens_file.read_buffer(bounds[-1] * dtype.itemsize), dtype
            )
            null_id_mask = np.arange(start, stop) < shard["n_without_id"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[start:stop], mask=null_id_mask),
                    "start": shard["token_base"] + offsets[start:stop],
                    "n_tokens": np.diff(bounds),
                    "ids": _build_ids_column(tokens, bounds, packed),
                }
            )
            start = stop


def _build_ids_column(
    tokens: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if not packed:
        return pa.ListArray.from_arrays(offsets, tokens.astype(np.int64))
    buffers = map(pa.py_buffer, [(offsets * 4).astype(np.int32), tokens.astype("<u4")])
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(
        "s3" + uri.removeprefix(scheme) if scheme == "s3a" else uri
    )
