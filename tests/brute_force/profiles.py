"""Expected results of the exact data profiling plans."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

from tests.brute_force.documents import (
    read_collections,
    decode_value,
    documents,
    fold,
    group_by,
    kind,
    read_latest_by_id,
    drop_nulls,
    read,
    rows,
    values,
)


def _infer_data_type(found):
    kinds = {kind(value) for value in found} - {"null"}
    if kinds == {"object"}:
        return "struct" if any(found) else "string"
    if kinds and kinds <= {"integer", "decimal", "double"}:
        return (
            "double"
            if "double" in kinds
            else "decimal" if "decimal" in kinds else "bigint"
        )
    type_by_kind = {
        "boolean": "boolean",
        "date": "timestamp",
        "binary": "binary",
        "array": "array",
    }
    return type_by_kind.get(",".join(kinds), "string")


def infer_schema(data_dir):
    for names, lines in read_collections(data_dir).items():
        by_path = group_by(
            (v for row in lines for v in values(row.document or {})), lambda v: v[0]
        )
        types = {
            path: _infer_data_type([v[1] for v in entries])
            for path, entries in by_path.items()
        }
        for path, entries in by_path.items():
            if any(
                all(types[parent] != "string" for parent in ancestors)
                for _, _, ancestors in entries
            ):
                yield *names, path, types[path], len(
                    drop_nulls(value for _, value, _ in entries)
                )


def profile_field_kinds(data_dir):
    export = documents(data_dir, "conversation_export")
    occurrences = defaultdict(list)
    for row in export:
        for path, value, _ in values(row.document):
            occurrences[path, kind(value)].append(row.line_id)
    for key, line_ids in occurrences.items():
        yield *key, len(line_ids), len(set(line_ids)), len(set(line_ids)) / len(
            export
        ), min(line_ids)


def count_paths(lines):
    return Counter(
        path for row in lines for path in {v[0] for v in values(row.document or {})}
    )


def schema_drift(data_dir):
    def summarize_schema(name):
        export = documents(data_dir, name)
        kinds = defaultdict(set)
        for row in export:
            for path, value, _ in values(row.document):
                kinds[path] |= {kind(value)} - {"null"}
        return {
            path: ",".join(sorted(path_kinds)) for path, path_kinds in kinds.items()
        }, count_paths(export)

    (old, old_counts), (new, new_counts) = summarize_schema(
        "user_export_old"
    ), summarize_schema("user_export_new")
    for path in old | new:
        change = "same" if old.get(path) == new.get(path) else "retyped"
        change = (
            "added" if path not in old else "removed" if path not in new else change
        )
        yield path, change, old.get(path), new.get(path), old_counts[path], new_counts[
            path
        ]


def meaning(value):
    decoded = decode_value(value)
    if decoded is None:
        return None
    if kind(value) == "object":
        return {
            name: meaning(child)
            for name, child in value.items()
            if meaning(child) is not None
        }
    if kind(value) == "array":
        return list(map(meaning, value))
    if kind(value) in ("integer", "double", "decimal"):
        return "number", Decimal(str(decoded)) if decoded == decoded else "NaN"
    return kind(value), decoded


def diff_exports(data_dir):
    old = read_latest_by_id(data_dir, "user_export_old")
    new = read_latest_by_id(data_dir, "user_export_new")
    for key in old | new:
        if key in old and key in new:
            before, after = old[key].document, new[key].document
            names = (before.keys() | after.keys()) - {"_id"}
            changed = sorted(
                n for n in names if meaning(before.get(n)) != meaning(after.get(n))
            )
            yield (
                (key, "changed", ",".join(changed)) if changed else (key, "same", None)
            )
        else:
            yield key, "added" if key in new else "removed", None


def document_shapes(data_dir):
    export = documents(data_dir, "conversation_export")
    for shape, lines in group_by(
        export, lambda row: ",".join(sorted(row.document))
    ).items():
        tenant_ids = set(drop_nulls(row.tenant_id for row in lines))
        yield shape, len(lines), len(tenant_ids), min(row.line_id for row in lines)


def field_name_clashes(data_dir):
    for names, lines in read_collections(data_dir).items():
        counts = count_paths(lines)
        for lowercase_path, paths in group_by(counts, fold).items():
            _, most_common = min((-counts[path], path) for path in paths)
            if len(paths) > 1:
                yield from (
                    (*names, path, lowercase_path, counts[path], path == most_common)
                    for path in paths
                )


def largest_documents(data_dir):
    export = documents(data_dir, "conversation_export")
    ranked = sorted(export, key=lambda row: (-len(row.doc.encode()), row.line_id))
    for rank, row in enumerate(ranked[:100], start=1):
        max_lengths = (
            max(
                (len(v) for _, v, _ in values(row.document) if kind(v) == target_kind),
                default=0,
            )
            for target_kind in ("array", "string")
        )
        yield rank, row.line_id, row.id, len(row.doc.encode()), *max_lengths


def _read_collections_by_name(data_dir):
    collections = {
        ".".join(names): lines for names, lines in read_collections(data_dir).items()
    }
    collections["conversations"] = rows(data_dir, "conversation_export")
    collections["users"] = rows(data_dir, "user_export_new")
    return collections


def discover_references(data_dir):
    collections = {
        **_read_collections_by_name(data_dir),
        "calls": rows(data_dir, "call_feed"),
    }
    ids_by_field = defaultdict(set)
    for collection, lines in collections.items():
        for name, value in (
            field for row in lines for field in (row.document or {}).items()
        ):
            if (
                kind(value) in ("objectid", "string", "integer")
                and decode_value(value) is not None
            ):
                ids_by_field[collection, name].add(read(value, "", "id"))
    for (collection, name), ids in ids_by_field.items():
        for target in collections if name != "_id" and len(ids) >= 10 else ():
            n_matched = len(ids & ids_by_field.get((target, "_id"), set()))
            if n_matched / len(ids) >= 0.8:
                yield collection, name, target, len(ids), n_matched, n_matched / len(
                    ids
                )


def id_collisions(data_dir):
    for collection, lines in _read_collections_by_name(data_dir).items():
        for key, records in group_by(lines, lambda row: row.id).items():
            if key is not None and len(records) > 1:
                cause = (
                    "repeat" if len({row.doc for row in records}) == 1 else "versions"
                )
                cause = (
                    "cast"
                    if len({kind(row.document["_id"]) for row in records}) > 1
                    else cause
                )
                yield collection, key, len(records), max(
                    row.line_id for row in records
                ), cause


def dangling_references(data_dir):
    conversations = read_latest_by_id(data_dir, "conversation_export")

    def get_foreign_keys(rows_by_id, name):
        return [
            (key, read(row.document, name, "id")) for key, row in rows_by_id.items()
        ]

    ticket_refs = [
        (row._id, row.conversation_id) for row in rows(data_dir, "staged_tickets")
    ]
    call_refs = get_foreign_keys(
        read_latest_by_id(data_dir, "call_feed"), "conversation_id"
    )
    relationships = {
        "conversation_user": (
            get_foreign_keys(conversations, "user_id"),
            read_latest_by_id(data_dir, "user_export_new"),
        ),
        "conversation_parent": (
            get_foreign_keys(conversations, "parent_id"),
            conversations,
        ),
        "call_conversation": (call_refs, conversations),
        "ticket_conversation": (ticket_refs, conversations),
    }
    for relationship, (refs, targets) in relationships.items():
        for target_id, referrers in group_by(refs, lambda ref: ref[1]).items():
            if target_id is not None and target_id not in targets:
                yield relationship, target_id, len(referrers), min(referrers)[0]
