"""Deduplicate document fields by structure to speed up schema profiling.

An *outline* is a single top-level field as a standalone document, with its string and numeric
values masked: ``{"usage":{"tokens":1,"unit":""}}``. It preserves every name, kind and form, which
is all that profiling needs. Thousands of documents can share an outline, so each distinct outline
is parsed once and its occurrences are counted.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doclake.functions.walk import parse

# Matches a line of valid JSON tokens with no number long enough to affect its inferred kind.
_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_NUMBER = r"-?(?:0|[1-9]\d{0,17})(?:\.\d{1,24})?(?:[eE][+-]?\d{1,3})?"
_SIMPLE_JSON_PATTERN = (
    rf"\A\{{(?:{_STRING}|{_NUMBER}[\]}}, ]|[\[\]{{}}:, ]|true|false|null)*\z"
)

# Matches a decimal that may exceed the column's precision, or an escape that could hide its tag.
_CONTENT_SENSITIVE_PATTERN = r'Decimal" *: *"(?:[^"]{19}|[^"]*[eE\\])|\\u00[4-7]'

_IS_VALUE_TERMINATOR = np.isin(np.arange(256), list(b",]}\n"))
_IS_DELIMITER = np.isin(np.arange(256), list(b"[]{},\n"))
_DEPTH_DELTA = np.int8([(byte in b"[{") - (byte in b"]}") for byte in range(256)])


def outline_documents(lines: pa.Array) -> tuple[dict[int, list[dict]], pa.Array]:
    """Return the parsed outlines of binary ``lines`` grouped by count, and the remaining lines.

    The remaining lines need a full parse. They include every corrupt record, since a line is a
    valid document if all of its outlines parse as non-empty objects.
    """
    is_simple = pc.and_not(
        pc.and_(
            pc.match_substring_regex(lines, _SIMPLE_JSON_PATTERN),
            pc.ends_with(lines, "}"),
        ),
        pc.match_substring_regex(lines, _CONTENT_SENSITIVE_PATTERN),
    ).to_numpy(zero_copy_only=False, writable=True)
    if not is_simple.any():
        return {}, lines
    bodies = pc.binary_slice(lines.filter(is_simple), 1, -1)
    text = b"\n".join([b"", *bodies.to_numpy(zero_copy_only=False)])
    fields, line_ids = _split_fields(*_mask_values(text))
    encoded = fields.dictionary_encode()
    outline_ids = encoded.indices.to_numpy()
    outlines = list(map(_parse_field, encoded.dictionary.to_pylist()))

    is_malformed = np.array([not outline for outline in outlines])[outline_ids]
    is_valid_line = np.bincount(line_ids, is_malformed) == 0
    counts = np.bincount(outline_ids[is_valid_line[line_ids]])
    by_count = defaultdict(list)
    for outline_id in np.flatnonzero(counts).tolist():
        by_count[int(counts[outline_id])].append(outlines[outline_id])
    is_simple[np.flatnonzero(is_simple)] = is_valid_line
    return by_count, lines.filter(~is_simple)


def _mask_values(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Empty the string values and replace each unquoted run of digits with ``1``.

    Return the resulting bytes and a boolean mask of the quoted positions.
    """
    data = np.frombuffer(text, np.uint8)
    without_escapes = text.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    is_quote = np.frombuffer(without_escapes, np.uint8) == ord('"')
    string_spans = np.flatnonzero(is_quote).reshape(-1, 2)
    next_bytes = data.take(string_spans[:, 1] + 1, mode="clip")
    value_spans = string_spans.compress(_IS_VALUE_TERMINATOR.take(next_bytes), axis=0)
    value_spans[:, 0] += 1
    run_lengths = np.diff(value_spans.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) & 1 == 0, run_lengths)

    data = data[keep_mask]
    is_quoted = np.logical_xor.accumulate(is_quote[keep_mask])
    is_digit = (data >= ord("0")) & (data <= ord("9")) & ~is_quoted
    data[is_digit] = ord("1")
    keep_mask = np.append(True, ~(is_digit[1:] & is_digit[:-1]))
    return data[keep_mask], is_quoted[keep_mask]


def _split_fields(
    data: np.ndarray, is_quoted: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split before each newline or top-level comma; return the fragments and their line indices."""
    positions = np.flatnonzero(_IS_DELIMITER.take(data) & ~is_quoted)
    delimiters = data.take(positions)
    is_newline = delimiters == ord("\n")
    depths = np.cumsum(_DEPTH_DELTA.take(delimiters))
    line_ids = np.cumsum(is_newline) - 1
    is_start = is_newline | (delimiters == ord(",")) & (
        depths == depths[is_newline].take(line_ids)
    )
    offsets = np.append(positions[is_start], len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers),
        line_ids[is_start],
    )


def _parse_field(fragment: bytes) -> dict | None:
    return parse(f"{{{fragment[1:].decode(errors='replace')}}}")
