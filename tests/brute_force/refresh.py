"""Expected results of the full refreshes and their individual steps."""

from __future__ import annotations

from collections import Counter

from tests.brute_force.documents import (
    read_collections,
    documents,
    fields,
    fold,
    group_by,
    has_invalid_tag,
    has_fields,
    has_usable_names,
    is_bad,
    is_damaged,
    kind,
    deduplicate_lines,
    drop_nulls,
    read,
    rows,
    values,
)


def ingest_collection(data_dir):
    export = documents(data_dir, "conversation_export")
    for row in export if has_fields(export) else []:
        messages = read(row.document, "messages", "array")
        yield (
            row.id,
            *fields(row.document, status="string", created_at="date"),
            len(messages),
            sum(len(read(message, "text", "string") or "") for message in messages),
            max(
                drop_nulls(read(message, "sent_at", "date") for message in messages),
                default=None,
            ),
        )


def count_non_null_fields(lines):
    counts = Counter()
    for row in lines:
        counts.update(
            {
                name: int(not (v is None or is_bad(v)))
                for name, v in row.document.items()
            }
        )
    return dict(counts)


def refresh_replaces_table(data_dir):
    before = count_non_null_fields(documents(data_dir, "user_export_old"))
    after = count_non_null_fields(documents(data_dir, "user_export_new")) or before
    return [(name, before.get(name), after.get(name)) for name in before | after]


def refresh_attach_check(data_dir):
    export = documents(data_dir, "conversation_export")
    listing_checks = ("list_namespaces", "list_all_tables", "list_namespace_tables")
    if has_fields(export):
        results = [
            *((name, True, 1) for name in listing_checks),
            ("count_rows", True, len(export)),
        ]
    else:
        failing_checks = (listing_checks[2], "count_rows", "first_rows")
        results = [(name, True, 0) for name in listing_checks[:2]] + [
            (name, False, None) for name in failing_checks
        ]
    return [(position, *result) for position, result in enumerate(results, start=1)]


def ingest_all_collections(data_dir):
    for names, lines in read_collections(data_dir).items():
        docs = drop_nulls(row.document for row in lines)
        counts = (len(docs), sum(map(is_damaged, lines)))
        if has_usable_names(names) and has_fields(lines):
            columns = {name for document in docs for name in document}
            yield *names, "direct", *counts, len(docs), min(len(docs), 100), len(
                columns
            )
        else:
            route = "empty" if has_usable_names(names) else "rejected"
            yield *names, route, *counts, None, None, None


def attach_and_list_catalog(data_dir):
    return [
        (*row[:2], row[3])
        for row in ingest_all_collections(data_dir)
        if row[2] == "direct"
    ]


def reconcile_counts(data_dir):
    old = documents(data_dir, "user_export_old")
    new = documents(data_dir, "user_export_new")
    n_stale, n_staged = (
        len(export) if has_fields(export) else None for export in (old, new)
    )
    for phase, n_table_rows in (("stale", n_stale), ("fresh", n_staged or n_stale)):
        yield phase, len(new), n_staged, n_table_rows, len(
            new
        ) == n_staged == n_table_rows


def ingest_strict(data_dir):
    for names, lines in read_collections(data_dir).items():
        malformed_ids = [row.line_id for row in lines if is_damaged(row)]
        invalid_ids = malformed_ids or [
            row.line_id for row in lines if has_invalid_tag(row)
        ]
        paths = {path for row in lines for path, _, _ in values(row.document or {})}
        if not has_usable_names(names):
            yield *names, "bad_name", None, None, None
        elif invalid_ids:
            yield *names, "damaged_line" if malformed_ids else "bad_tag", len(
                invalid_ids
            ), min(invalid_ids), None
        elif len(set(map(fold, paths))) < len(paths):
            yield *names, "name_clash", None, None, None
        elif not paths:
            yield *names, "empty", None, None, None
        else:
            yield *names, "published", None, None, len(
                drop_nulls(row.document for row in lines)
            )


def ingest_with_quarantine(data_dir):
    for row in deduplicate_lines(rows(data_dir, "call_feed")):
        usage = read(row.document, "usage", "object")
        tokens = drop_nulls(
            fields(usage, input_tokens="integer", output_tokens="integer")
        )
        violations = {
            "lost": row.doc is None,
            "damaged": row.document is None,
            "bad_tag": has_invalid_tag(row),
            "missing_field": None
            in (row.id, *fields(row.document, started_at="date", model="string")),
            "negative_tokens": min(tokens, default=0) < 0,
        }
        yield row.line_id, next(filter(violations.get, violations), "accepted"), row.id


def stage_parquet(data_dir):
    kinds = {
        "name": "string",
        "email": "string",
        "signup_at": "date",
        "verified": "boolean",
    }
    for row in documents(data_dir, "user_export_new"):
        yield row.id, *fields(row.document, **kinds, credit="double")


scan_collection = stage_parquet


def scan_declared_schema(data_dir):
    schema = {
        "_id": "id",
        "email": "string",
        "level": "integer",
        "credit": "double",
        "born_at": "date",
    }
    for row in documents(data_dir, "user_export_new"):
        user = row.document
        mismatched_fields = [
            name
            for name, target_kind in {**schema, "address": "object"}.items()
            if user.get(name) is not None and read(user, name, target_kind) is None
        ]
        unknown_fields = user.keys() - {*schema, "address"}
        violations = (
            ",".join(sorted(names)) for names in (mismatched_fields, unknown_fields)
        )
        yield row.line_id, *fields(user, **schema), read(
            user, "address.city", "string"
        ), *violations


def decode_types(data_dir):
    kinds = {
        "started_at": "date",
        "score": "double",
        "cost": "decimal",
        "streamed": "boolean",
    }
    for row in documents(data_dir, "call_feed"):
        yield row.id, *fields(row.document, **kinds), read(
            row.document, "usage.output_tokens", "integer"
        )


def decode_tagged_types(data_dir):
    for row in deduplicate_lines(documents(data_dir, "call_feed")):
        call = row.document
        trace, tools = fields(call, trace="binary", tools="array")
        durations = drop_nulls(read(tool, "ms", "integer") for tool in tools)
        yield (
            row.line_id,
            row.id,
            *fields(call, started_at="date", latency_ms="double", score="double"),
            read(call, "usage.input_tokens", "integer"),
            read(call, "cost", "decimal"),
            None if trace is None else trace.hex(),
            sum(durations) if durations else None,
            max(
                drop_nulls(read(tool, "ended_at", "date") for tool in tools),
                default=None,
            ),
            kind(call.get("usage")) == "object",
        )


def normalize_ids(data_dir):
    for row in documents(data_dir, "server_dump"):
        yield row.line_id, (
            kind(row.document["_id"]) if "_id" in row.document else "absent"
        ), row.id


def normalize_id(data_dir):
    return [(row.line_id, row.id) for row in documents(data_dir, "user_export_new")]


def count_rows(data_dir):
    return [(len(documents(data_dir, "call_feed")),)]


def is_empty(data_dir):
    for names, lines in read_collections(data_dir).items():
        yield *names, len(drop_nulls(row.document for row in lines)), not has_fields(
            lines
        )


def write_empty_marker(data_dir):
    return [
        (*row[:2], "job_ran")
        for row in is_empty(data_dir)
        if row[3] and has_usable_names(row[:2])
    ]


def list_tables(data_dir):
    collections = read_collections(data_dir).items()
    return [
        names
        for names, lines in collections
        if has_usable_names(names) and has_fields(lines)
    ]


def ensure_namespace(data_dir):
    valid_names = filter(has_usable_names, read_collections(data_dir))
    return Counter(database for database, _ in valid_names).items()


def list_namespaces(data_dir):
    return {(database,) for database, _ in list_tables(data_dir)}


def reconcile_fields(data_dir):
    entries = [
        entry
        for row in documents(data_dir, "call_feed")
        for entry in values(row.document)
    ]
    for path, group in group_by(entries, lambda entry: entry[0]).items():
        if "_id" not in group[0][2]:
            non_null = drop_nulls(value for _, value, _ in group)
            n_invalid = sum(map(is_bad, non_null))
            yield path, len(non_null), n_invalid, len(non_null) - n_invalid, True
