"""Expected results of the incremental loads and streaming jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

from tests.brute_force.documents import (
    documents,
    fields,
    group_by,
    kind,
    read_latest_by_id,
    get_latest_by_id,
    deduplicate_lines,
    parse_document,
    read,
    rows,
    total,
    values,
)
from tests.brute_force.refresh import count_non_null_fields
from tests.brute_force.reports import sessionize

_STATE_FIELDS = {"status": "string", "rating": "integer", "updated_at": "date"}


def publish_last_copies(data_dir):
    id_counts = Counter(row.id for row in rows(data_dir, "conversation_export"))
    for key, row in read_latest_by_id(data_dir, "conversation_export").items():
        yield key, row.line_id, row.tenant_id, *fields(
            row.document, **_STATE_FIELDS
        ), id_counts[key]


def upsert_changed_documents(data_dir):
    existing = read_latest_by_id(data_dir, "user_export_old")
    update_times = [
        read(row.document, "updated_at", "date") for row in existing.values()
    ]
    table = {key: ("kept", row) for key, row in existing.items()}
    for key, row in read_latest_by_id(data_dir, "user_export_new").items():
        updated_at = read(row.document, "updated_at", "date")
        if updated_at and all(updated_at > ts for ts in update_times if ts):
            table[key] = ("updated" if key in existing else "inserted", row)
    for key, (action, row) in table.items():
        yield key, action, *fields(
            row.document, email="string", credit="double", updated_at="date"
        )


def _is_valid_change(change):
    has_document = change.op in ("insert", "replace") and change.document is not None
    return change.doc_id is not None and (
        change.op in ("update", "delete") or has_document
    )


def replay_change_feed(data_dir):
    """Replay the change feed; return ordered ``(change, before, after)`` steps and final state."""
    table = {
        key: row.document
        for key, row in read_latest_by_id(data_dir, "conversation_export").items()
    }
    changes = {
        change.change_id: change for change in rows(data_dir, "conversation_changes")
    }
    steps = []
    for _, change in sorted(changes.items()):
        before = after = table.get(change.doc_id)
        if _is_valid_change(change) and change.op != "update":
            after = None if change.op == "delete" else change.document
        elif _is_valid_change(change) and before is not None:
            merged = {**before, **(parse_document(change.set_fields) or {})}
            after = {
                name: v
                for name, v in merged.items()
                if name not in (change.unset_fields or [])
            }
        table[change.doc_id] = after
        steps.append((change, before, after))
    return steps, {
        key: document for key, document in table.items() if document is not None
    }


def apply_change_feed(data_dir):
    steps, table = replay_change_feed(data_dir)
    last_change_ids = {
        change.doc_id: change.change_id
        for change, before, after in steps
        if before is not after
    }
    for key, document in table.items():
        yield key, *fields(document, **_STATE_FIELDS), len(
            read(document, "tags", "array")
        ), last_change_ids.get(key)


def stream_apply_changes(data_dir):
    return [(*row[:4], row[5]) for row in apply_change_feed(data_dir)]


def status_history(data_dir):
    versions = defaultdict(list)
    for key, row in read_latest_by_id(data_dir, "conversation_export").items():
        versions[key].append([read(row.document, "status", "string"), None, None])
    for change, before, after in replay_change_feed(data_dir)[0]:
        old_status, new_status = (
            None if doc is None else [read(doc, "status", "string")]
            for doc in (before, after)
        )
        if old_status != new_status and old_status:
            versions[change.doc_id][-1][2] = change.op_time
        if old_status != new_status and new_status:
            versions[change.doc_id].append([*new_status, change.op_time, None])
    for key, history in versions.items():
        yield from (
            (key, number, *version) for number, version in enumerate(history, start=1)
        )


def audit_change_feed(data_dir):
    feed = rows(data_dir, "conversation_changes")
    delivery_counts = Counter(c.change_id for c in feed)
    by_doc_id = group_by(feed, lambda c: c.doc_id)
    for change, before, _ in replay_change_feed(data_dir)[0]:
        if not _is_valid_change(change):
            finding = "unusable"
        elif change.op == "insert":
            finding = "ok" if before is None else "already_exists"
        else:
            finding = "missing_target" if before is None else "ok"
        is_out_of_order = change.doc_id is not None and any(
            other.change_id > change.change_id
            and other.received_at < change.received_at
            for other in by_doc_id[change.doc_id]
        )
        yield change.change_id, finding, delivery_counts[
            change.change_id
        ], is_out_of_order


def reload_late_days(data_dir):
    def partition_by_day(lines):
        def get_start_date(row):
            started_at = read(row.document, "started_at", "date")
            return started_at and started_at.date()

        return group_by(get_latest_by_id(lines).values(), get_start_date)

    feed = rows(data_dir, "call_feed")
    before = partition_by_day(
        row for row in feed if row.received_at < datetime(2025, 5, 1, tzinfo=UTC)
    )
    after = partition_by_day(feed)
    for day in set(before) | set(after):
        old_line_ids, new_line_ids = (
            {row.line_id for row in state[day]} for state in (before, after)
        )
        cost = total(read(row.document, "cost", "decimal") for row in after[day])
        yield day, len(old_line_ids), len(
            new_line_ids
        ), cost, old_line_ids != new_line_ids


def append_with_schema_growth(data_dir):
    calls, known_fields = deduplicate_lines(documents(data_dir, "call_feed")), set()
    for month, batch in sorted(
        group_by(calls, lambda row: row.received_at.date().replace(day=1)).items()
    ):
        counts = count_non_null_fields(batch)
        known_fields |= set(counts)
        yield from (
            (month, name, name in known_fields, counts.get(name, 0))
            for name in count_non_null_fields(calls)
        )


def purge_expired_conversations(data_dir):
    retention_days = {
        tenant.tenant_id: tenant.retention_days for tenant in rows(data_dir, "tenants")
    }

    def has_expired(row):
        updated_at = read(row.document, "updated_at", "date")
        ttl_days = retention_days.get(row.tenant_id)
        if updated_at is None or ttl_days is None:
            return False
        return (datetime(2025, 5, 30, tzinfo=UTC) - updated_at) / timedelta(
            days=1
        ) > ttl_days

    return _count_deletions_by_tenant(data_dir, has_expired)


def erase_deleted_users(data_dir):
    old_ids, new_ids = (
        read_latest_by_id(data_dir, f"user_export_{suffix}").keys()
        for suffix in ("old", "new")
    )
    return _count_deletions_by_tenant(
        data_dir, lambda row: read(row.document, "user_id", "id") in old_ids - new_ids
    )


def _count_deletions_by_tenant(data_dir, should_delete):
    conversations = read_latest_by_id(data_dir, "conversation_export")
    deleted_ids = {key for key, row in conversations.items() if should_delete(row)}
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for key, row in conversations.items():
        counts[row.tenant_id][0 if key in deleted_ids else 1] += 1
    for row in read_latest_by_id(data_dir, "call_feed").values():
        key = read(row.document, "conversation_id", "id")
        counts[row.tenant_id][2 if key in deleted_ids else 3] += 1
    return [(tenant_id, *tenant_counts) for tenant_id, tenant_counts in counts.items()]


def split_arrays_to_child_tables(data_dir):
    conversations = read_latest_by_id(data_dir, "conversation_export")
    arrays = defaultdict(list)
    for key, row in conversations.items():
        for path, value, _ in values(row.document):
            if kind(value) == "array" and value:
                arrays[f"{path}[]"].append((key, len(value)))
    yield "", len(conversations), len(conversations), None
    for path, occurrences in arrays.items():
        keys, lengths = zip(*occurrences)
        yield path, sum(lengths), len(set(keys)), max(lengths) - 1


def stream_ingest_calls(data_dir):
    for row in deduplicate_lines(documents(data_dir, "call_feed")):
        call = fields(row.document, started_at="date", model="string", cost="decimal")
        yield row.line_id, row.tenant_id, row.received_at, row.id, *call


def stream_hourly_usage(data_dir):
    totals = defaultdict(lambda: [0, 0, 0])
    for row in deduplicate_lines(documents(data_dir, "call_feed")):
        started_at, model, status = fields(
            row.document, started_at="date", model="string", status="string"
        )
        if started_at:
            metrics = totals[
                started_at.replace(minute=0, second=0, microsecond=0), model
            ]
            metrics[0] += 1
            metrics[1] += status in ("error", "timeout")
            metrics[2] += read(row.document, "usage.output_tokens", "integer") or 0
    return [(*key, *metrics) for key, metrics in totals.items()]


def stream_field_watch(data_dir):
    occurrences = defaultdict(list)
    for row in documents(data_dir, "call_feed"):
        for path, value, _ in values(row.document):
            occurrences[path, kind(value)].append(row)
    for key, lines in occurrences.items():
        arrival_times = [row.received_at for row in lines]
        yield *key, min(arrival_times), max(arrival_times), min(
            row.line_id for row in lines
        )


def stream_call_sessions(data_dir):
    calls = deduplicate_lines(documents(data_dir, "call_feed"))
    records = (
        fields(row.document, started_at="date", conversation_id="id") for row in calls
    )
    for key, events in group_by(
        (r for r in records if None not in r), lambda r: r[1]
    ).items():
        yield from (
            (key, session[0][0], session[-1][0], len(session))
            for session in sessionize(events)
        )
