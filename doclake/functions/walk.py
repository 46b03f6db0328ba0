"""Python-side JSON parsing and traversal for :mod:`doclake.functions.contents`.

Spark expressions can only traverse to a fixed depth, while documents can be arbitrarily nested.
Full document traversal is therefore the only step that runs in Python.

A *path* joins member names with ``.`` and adds ``[]`` for array elements: ``messages[].role``.
Its *steps* are those names, with None for an element, which keeps dots in names unambiguous.
"""

from __future__ import annotations

import base64
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import chain, compress, repeat
from typing import Any, NamedTuple

from doclake.functions.values import (
    MALFORMED,
    MAX_NAME_LENGTH,
    MAX_NESTING,
    MAX_NUMBER_DIGITS,
    PLAIN,
    TAG_KINDS,
    TAGS,
)

PathSteps = tuple[str | None, ...]

_KINDS = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    float: "double",
    list: "array",
}
_KINDS_BY_NAMES = {(name,): kind for name, kind in TAG_KINDS.items()}
_TAG_PATTERNS = {tag.route: re.compile(tag.spelling, re.ASCII) for tag in TAGS}
_CONVERSIONS = {
    "objectid": str,
    "double": float,
    "decimal": Decimal,
    "binary": base64.b64decode,
}
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Matches any JSON string escape. The group captures a lone surrogate, which Spark reads as "?".
_ESCAPE = re.compile(
    r"\\(?:ud[89ab]..\\ud[c-f]..|((?-i:u)d[89a-f][0-9a-f]{2})|.)", re.IGNORECASE
)

# Matches a token in valid JSON: a string (plus its colon if it is a key), a number or a bracket.
_TOKEN = re.compile(r'("(?:[^"\\]++|\\.)*+")(\s*:)?|(\d[\d.eE+-]*)|[][{}]')

# Normalizes opening brackets to "[" and numeric characters to "0".
_OUTLINE_TRANSLATION = bytes.maketrans(b"{123456789.eE+-", b"[" + b"0" * 14)
_LONG_NUMBER = b"0" * 64


class ValueGroup(NamedTuple):
    """Values that share a path and kind. ``owners`` holds each value's document index."""

    steps: PathSteps
    kind: str
    values: list
    owners: list[int]


def format_path(steps: PathSteps) -> str:
    """Format steps as a path string."""
    return "".join("[]" if step is None else f".{step}" for step in steps)[1:]


def parse(text: str | None) -> dict | None:
    """Parse a JSON line into a document, or return None if the line is null or malformed."""
    if text is None:
        return None
    if "\\u" in text:
        text = _ESCAPE.sub(lambda escape: "\\u003f" if escape[1] else escape[0], text)
    try:
        # The default decoder is faster, but it accepts NaN and Infinity as numbers.
        may_have_non_finite = "NaN" in text or "Infinity" in text
        document = json.loads(
            text, parse_constant=_reject_json_constant if may_have_non_finite else None
        )
    except (ValueError, RecursionError):
        return None
    exceeds_limits = len(text) > MAX_NESTING and _exceeds_parser_limits(text)
    return document if type(document) is dict and not exceeds_limits else None


def kind_of(value: Any) -> str:
    """Return the kind of a parsed value."""
    if type(value) is dict:
        return (
            TAG_KINDS.get(next(iter(value)), "object") if len(value) == 1 else "object"
        )
    return _KINDS.get(type(value)) or (
        "integer" if -(2**63) <= value < 2**63 else "double"
    )


def spelling(value: Any) -> tuple[str, Any]:
    """Return a value's form and literal: a tag's string payload if any, else the value itself."""
    if type(value) is not dict or tuple(value) not in _KINDS_BY_NAMES:
        return PLAIN, value
    ((form, content),) = value.items()
    if type(content) is dict:
        inner_key = "base64" if form == "$binary" else "$numberLong"
        form = f"{form}.{inner_key}"
        content = content.get(inner_key)
    return (
        (form, content)
        if form in _TAG_PATTERNS and type(content) is str
        else (MALFORMED, value)
    )


def literals_by_form(group: ValueGroup) -> dict[str, list]:
    """Return the group's literals keyed by form, as determined by :func:`spelling`."""
    if group.kind == "object" or dict not in (types := set(map(type, group.values))):
        return {PLAIN: group.values}
    if types == {dict}:
        names = list(chain.from_iterable(group.values))
        contents = list(chain.from_iterable(map(dict.values, group.values)))
        if set(map(type, contents)) == {str} and _TAG_PATTERNS.keys() >= set(names):
            return {
                name: list(compress(contents, map(name.__eq__, names)))
                for name in set(names)
            }
    by_form = defaultdict(list)
    for value in group.values:
        form, content = (
            next(iter(value.items())) if type(value) is dict else (PLAIN, value)
        )
        if type(content) is not str or form not in _TAG_PATTERNS:
            form, content = spelling(value)
        by_form[form].append(content)
    return by_form


def decode(kind: str, value: Any) -> Any:
    """Decode a value, or return None for a malformed tag. Dates become offsets from the epoch."""
    form, content = spelling(value)
    if form == PLAIN:
        return float(str(value)) if kind == "double" and type(value) is int else value
    if form == MALFORMED or not _TAG_PATTERNS[form].fullmatch(content):
        return None
    if kind == "integer":
        return number if kind_of(number := int(content)) == "integer" else None
    if kind == "date":
        return (
            _parse_iso_timestamp(content)
            if form == "$date"
            else timedelta(milliseconds=int(content))
        )
    return _CONVERSIONS[kind](content)


def walk(documents: Iterable[dict | None]) -> Iterator[ValueGroup]:
    """Yield all values in the documents, grouped by path and kind.

    Processing a whole field at a time, rather than value by value, keeps most loops in built-ins.
    """
    docs_by_index = {
        index: document for index, document in enumerate(documents) if document
    }
    stack = _group_by_member((), list(docs_by_index.values()), list(docs_by_index))
    while stack:
        steps, field_values, field_doc_indices = stack.pop()
        for kind, values, doc_indices in _group_by_key(
            _kinds_of(field_values), field_values, field_doc_indices
        ):
            yield ValueGroup(steps, kind, values, doc_indices)
            if kind == "object":
                stack += _group_by_member(steps, values, doc_indices)
            elif kind == "array" and any(values):
                element_doc_indices = chain.from_iterable(
                    map(repeat, doc_indices, map(len, values))
                )
                stack.append(
                    (
                        (*steps, None),
                        list(chain.from_iterable(values)),
                        list(element_doc_indices),
                    )
                )


def _exceeds_parser_limits(text: str) -> bool:
    """Return whether valid JSON exceeds the limits of Spark's parser, which builds the rows."""
    outline = text.encode().translate(_OUTLINE_TRANSLATION)
    is_small = len(outline) <= MAX_NAME_LENGTH and outline.count(b"[") <= MAX_NESTING
    if is_small and _LONG_NUMBER not in outline:
        return False
    depth = 0
    for token in _TOKEN.finditer(text):
        string, colon, number = token.groups("")
        depth += (token[0] in "[{") - (token[0] in "]}")
        name_length = len(json.loads(string).encode("utf-16-le")) // 2 if colon else 0
        n_digits = sum(map(str.isdigit, number))
        if (
            depth > MAX_NESTING
            or name_length > MAX_NAME_LENGTH
            or n_digits > MAX_NUMBER_DIGITS
        ):
            return True
    return False


def _group_by_member(
    steps: PathSteps, objects: list[dict], doc_indices: list[int]
) -> list[tuple]:
    """Return the path steps, values and document indices for each member name."""
    fields = defaultdict(lambda: ([], []))
    for names, group, group_doc_indices in _group_by_key(
        list(map(tuple, objects)), objects, doc_indices
    ):
        for name, values in zip(names, zip(*map(dict.values, group))):
            all_values, all_doc_indices = fields[name]
            all_values += values
            all_doc_indices += group_doc_indices
    return [((*steps, name), *field) for name, field in fields.items()]


def _kinds_of(values: list) -> list[str]:
    types = set(map(type, values))
    if types == {dict}:
        return list(map(_KINDS_BY_NAMES.get, map(tuple, values), repeat("object")))
    if len(types) == 1 and (int not in types or max(map(abs, values)) < 2**63):
        return [kind_of(values[0])] * len(values)
    return list(map(kind_of, values))


def _group_by_key(
    keys: list, values: list, doc_indices: list[int]
) -> list[tuple[Any, list, list[int]]]:
    if keys and keys.count(keys[0]) == len(keys):
        return [(keys[0], values, doc_indices)]
    pairs = defaultdict(list)
    for key, pair in zip(keys, zip(values, doc_indices)):
        pairs[key] += pair
    return [(key, flat[::2], flat[1::2]) for key, flat in pairs.items()]


def _parse_iso_timestamp(text: str) -> timedelta | None:
    try:
        return datetime.fromisoformat(text) - _EPOCH
    except ValueError:
        return None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
