"""Declared schemas for the chat service's collections."""

from __future__ import annotations

from collections import defaultdict

from doclake.functions.fields import Field, Fields

CONVERSATION_FIELDS: Fields = {
    "_id": "id",
    "user_id": "id",
    "parent_id": "id",
    "created_at": "date",
    "updated_at": "date",
    "channel": "string",
    "lang": "string",
    "status": "string",
    "segment": "string",
    "rating": "integer",
    "tags": ["string"],
    "client": {
        "app": "string",
        "version": "string",
        "geo": {"country": "string", "point": ["double"]},
    },
    "attrs": "value",
    "messages": [
        {
            "role": "string",
            "text": "string",
            "sent_at": "date",
            "tokens": "integer",
            "attachments": [{"name": "string", "bytes": "integer", "digest": "binary"}],
        }
    ],
}

CALL_FIELDS: Fields = {
    "_id": "id",
    "conversation_id": "id",
    "started_at": "date",
    "model": "string",
    "pool": "string",
    "status": "string",
    "latency_ms": "double",
    "score": "double",
    "cost": "decimal",
    "trace": "binary",
    "streamed": "boolean",
    "usage": {
        "input_tokens": "integer",
        "output_tokens": "integer",
        "cached_tokens": "integer",
    },
    "tools": [{"name": "string", "ms": "integer", "ended_at": "date"}],
    "error": {"code": "integer", "detail": "string"},
}

USER_FIELDS: Fields = {
    "_id": "id",
    "name": "string",
    "email": "string",
    "pager": "string",
    "devices": ["string"],
    "signup_at": "date",
    "updated_at": "date",
    "born_at": "date",
    "verified": "boolean",
    "level": "integer",
    "credit": "double",
    "address": {"city": "string", "country": "string"},
    "consent": {"given_at": "date", "scopes": ["string"]},
}


def select_fields(field: Field, *paths: str) -> Field:
    """Prune a schema to dotted ``paths``, like ``messages.text``, so other fields are skipped."""
    if isinstance(field, list):
        return [select_fields(field[0], *paths)]
    subpaths = defaultdict(list)
    for path in paths:
        name, _, rest = path.partition(".")
        subpaths[name].append(rest)
    return {
        name: select_fields(field[name], *rest) if all(rest) else field[name]
        for name, rest in subpaths.items()
    }
