"""Pure-Python helpers for parsing documents, detecting value kinds and normalizing ids."""

from __future__ import annotations

import base64
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DECIMAL_CONTEXT = Context(prec=100, rounding=ROUND_HALF_UP)

TYPE_TAGS = {
    "$numberInt": "integer",
    "$numberLong": "integer",
    "$numberDouble": "double",
    "$numberDecimal": "decimal",
    "$date": "date",
    "$oid": "objectid",
    "$binary": "binary",
}


def parse_document(text: str | None) -> dict | None:
    def reject_constant(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    if not isinstance(value, dict):
        return None
    # Replace unpaired surrogates, which UTF-8 cannot encode.
    return json.loads(json.dumps(value, ensure_ascii=False).encode(errors="replace"))


def is_type_tag(value: object) -> bool:
    return (
        isinstance(value, dict) and len(value) == 1 and next(iter(value)) in TYPE_TAGS
    )


def kind(value: object) -> str:
    if is_type_tag(value):
        return TYPE_TAGS[next(iter(value))]
    if type(value) is int:
        return "integer" if -(2**63) <= value < 2**63 else "double"
    names = {
        bool: "boolean",
        str: "string",
        float: "double",
        list: "array",
        dict: "object",
    }
    return names.get(type(value), "null")


def decode_value(value: object) -> object:
    """Decode an Extended JSON value, returning None for an invalid type tag."""
    if not is_type_tag(value):
        return float(value) if kind(value) == "double" else value
    (payload,) = value.values()
    try:
        return _decode_tag(kind(value), payload)
    except (ArithmeticError, KeyError, TypeError, ValueError):
        return None


def _decode_tag(tag_kind: str, payload: object) -> object:
    if tag_kind == "binary":
        return base64.b64decode(payload["base64"], validate=True)
    if tag_kind == "date" and isinstance(payload, dict):
        millis = payload["$numberLong"]
        return (
            EPOCH + timedelta(milliseconds=int(millis))
            if isinstance(millis, str)
            else None
        )
    if not isinstance(payload, str):
        return None
    if tag_kind == "date":
        timestamp = datetime.fromisoformat(payload)
        return timestamp.astimezone(UTC) if timestamp.tzinfo else None
    if tag_kind == "objectid":
        return payload if re.fullmatch("[0-9a-fA-F]{24}", payload) else None
    if tag_kind == "integer":
        return int(payload) if kind(int(payload)) == "integer" else None
    return float(payload) if tag_kind == "double" else Decimal(payload)


def is_bad(value: object) -> bool:
    return is_type_tag(value) and decode_value(value) is None


def read(value: object, path: str, target_kind: str) -> object:
    """Read the value at a dotted path as ``target_kind``; ``"id"`` gives a normalized id string."""
    for name in filter(None, path.split(".")):
        value = value.get(name) if kind(value) == "object" else None
    actual_kind = kind(value)
    decoded = decode_value(value)
    if target_kind == "array":
        return value if actual_kind == "array" else []
    if decoded is None:
        return None
    if target_kind == "id":
        if actual_kind in ("objectid", "string", "integer"):
            return str(decoded)
        return json.dumps(
            value, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
    if target_kind == "double" and actual_kind == "integer":
        return float(decoded)
    if target_kind == "decimal" and actual_kind in ("integer", "decimal"):
        quantized = Decimal(decoded).quantize(Decimal("1E-18"), context=DECIMAL_CONTEXT)
        return quantized if abs(quantized) < 10**20 else None
    return decoded if actual_kind == target_kind else None


def values(
    value: object, path: str | None = None, ancestors: tuple = ()
) -> Iterator[tuple]:
    """Recursively yield ``(path, value, ancestor paths)`` for every value in a document."""
    if path is not None:
        yield path, value, ancestors
        ancestors = (*ancestors, path)
    if path is None or kind(value) == "object":
        for name, child in value.items():
            yield from values(
                child, name if path is None else f"{path}.{name}", ancestors
            )
    elif kind(value) == "array":
        for child in value:
            yield from values(child, f"{path}[]", ancestors)


@cache
def rows(data_dir: str, name: str) -> list[SimpleNamespace]:
    """Read a table's rows, adding the parsed ``doc`` as ``document`` and its normalized ``id``."""
    result = []
    for record in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist():
        document = parse_document(record.get("doc"))
        doc_id = read((document or {}).get("_id"), "", "id")
        result.append(SimpleNamespace(**record, document=document, id=doc_id))
    return result


def documents(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [row for row in rows(data_dir, name) if row.document is not None]


def deduplicate_lines(lines: Iterable[SimpleNamespace]) -> list[SimpleNamespace]:
    return list({row.line_id: row for row in lines}.values())


def get_latest_by_id(lines: Iterable[SimpleNamespace]) -> dict[str, SimpleNamespace]:
    sorted_lines = sorted(lines, key=lambda row: row.line_id)
    return {row.id: row for row in sorted_lines if row.id is not None}


def read_latest_by_id(data_dir: str, name: str) -> dict[str, SimpleNamespace]:
    return get_latest_by_id(rows(data_dir, name))


def group_by(items: Iterable, key: Callable) -> defaultdict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def drop_nulls(items: Iterable) -> list:
    return [item for item in items if item is not None]


def total(amounts: Iterable[Decimal | None]) -> Decimal | None:
    result = None
    for amount in drop_nulls(amounts):
        result = DECIMAL_CONTEXT.add(result or 0, amount)
    return result


def fold(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def read_collections(data_dir: str) -> dict[tuple[str, str], list[SimpleNamespace]]:
    return group_by(
        rows(data_dir, "server_dump"), lambda row: (row.db_name, row.collection_name)
    )


def has_usable_names(names: tuple[str, str]) -> bool:
    return all(re.fullmatch("[a-z0-9_]+", name) for name in names)


def has_fields(lines: Iterable[SimpleNamespace]) -> bool:
    return any(row.document for row in lines)


def has_invalid_tag(row: SimpleNamespace) -> bool:
    return any(is_bad(value) for _, value, _ in values(row.document or {}))


def is_damaged(row: SimpleNamespace) -> bool:
    return row.doc is not None and row.document is None


def fields(value: object, **field_kinds: str) -> tuple:
    """Read multiple fields of an object, each as its requested kind."""
    return tuple(
        read(value, name, target_kind) for name, target_kind in field_kinds.items()
    )
