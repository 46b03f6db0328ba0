"""Helpers for vectorised processing of Arrow text batches in slices of bounded size."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are many times larger than the input text; this size keeps them cache-friendly.
SLICE_BYTES = 2**18

SPACE = 0x20


def sanitize_text(column: str | Column = "text") -> Column:
    """Cast a column to string, replacing null with empty text and invalid UTF-8 with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def make_batch_udf(
    func: Callable[..., Sequence],
    return_type: pa.StructType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Build a UDF from ``func``, which maps Arrow arrays to one sequence per ``return_type`` field.

    Batches are sliced by the size of the UDF's first argument, a text or list column. If it is the
    only argument, each slice's result is streamed back as soon as it is ready.
    """

    def process_batch(*columns: pa.Array) -> Iterator[pa.Array]:
        for row_slice in iter_slices(columns[0], slice_bytes):
            yield _to_struct_array(
                func(*(column[row_slice] for column in columns)), return_type
            )
        release_memory()

    def iterator_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return itertools.chain.from_iterable(map(process_batch, batches))

    def scalar_udf(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], return_type), *process_batch(*columns)])

    def apply_udf(*columns: Column | str) -> Column:
        udf = F.arrow_udf(
            iterator_udf if len(columns) == 1 else scalar_udf,
            from_arrow_type(return_type),
        )
        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        return udf.asNondeterministic()(*columns)

    return apply_udf


def release_memory() -> None:
    """Release unused memory to the OS, as reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text or list array into slices of at most ``limit`` bytes or elements plus one row."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*slice_starts, len(values)]))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element covered by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of :func:`to_utf8_buffer`."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``func`` to each code point's character, calling it once per distinct character."""
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_codes.max(initial=0) + 1, dtype)
    lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup_table.take(code_points)


def split_words(
    texts: pa.Array, separators: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words, and the texts' offsets into it.

    Splits on ASCII whitespace and on any of the ASCII ``separators``.
    """
    lookup_table = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    lookup_table[list(separators)] = SPACE
    data, offsets = to_utf8_buffer(texts)
    word_lists = pc.ascii_split_whitespace(
        from_utf8_buffer(lookup_table.take(data), offsets)
    )
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _to_struct_array(columns: Sequence, struct_type: pa.StructType) -> pa.Array:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, type=struct_type)
