"""Expected results of the reports."""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

from tests.brute_force.documents import (
    decode_value,
    fields,
    fold,
    group_by,
    kind,
    read_latest_by_id,
    to_millis,
    deduplicate_lines,
    drop_nulls,
    read,
    rows,
    total,
)


def _read_latest_conversations(data_dir):
    return read_latest_by_id(data_dir, "conversation_export").values()


def _get_messages(row):
    return read(row.document, "messages", "array")


def _percentile(values, percent):
    return sorted(values)[-(-len(values) * percent // 100) - 1] if values else None


def sessionize(records):
    """Group ``(timestamp, ...)`` records into sessions, splitting at gaps over 30 minutes."""
    sessions = []
    for record in sorted(records, key=lambda record: record[0]):
        if not sessions or record[0] - sessions[-1][-1][0] > timedelta(minutes=30):
            sessions.append([])
        sessions[-1].append(record)
    return sessions


def flatten_messages(data_dir):
    for row in _read_latest_conversations(data_dir):
        for position, message in enumerate(_get_messages(row)):
            values = fields(
                message, role="string", text="string", sent_at="date", tokens="integer"
            )
            yield row.id, position, row.tenant_id, *values, len(
                read(message, "attachments", "array")
            )


def dynamic_keys_to_rows(data_dir):
    column_kinds = (
        ("string", "objectid"),
        ("integer", "double", "decimal"),
        ("boolean",),
        ("date",),
    )
    for row in _read_latest_conversations(data_dir):
        for name, value in (read(row.document, "attrs", "object") or {}).items():
            text, number, flag, timestamp = (
                decode_value(value) if kind(value) in kinds else None
                for kinds in column_kinds
            )
            number = None if number is None else float(number)
            yield row.id, name, kind(value), text, number, flag, timestamp


def conversation_overview(data_dir):
    users = {
        key: row.document
        for key, row in read_latest_by_id(data_dir, "user_export_new").items()
    }
    plans = {tenant.tenant_id: tenant.plan_name for tenant in rows(data_dir, "tenants")}
    feed = (row.document for row in read_latest_by_id(data_dir, "call_feed").values())
    calls = group_by(feed, lambda call: read(call, "conversation_id", "id"))
    tickets = group_by(
        rows(data_dir, "staged_tickets"), lambda ticket: ticket.conversation_id
    )
    for row in _read_latest_conversations(data_dir):
        yield (
            row.id,
            read(users.get(read(row.document, "user_id", "id")), "name", "string"),
            plans.get(row.tenant_id),
            len(calls[row.id]),
            total(read(call, "cost", "decimal") for call in calls[row.id]),
            len(tickets[row.id]),
            total(ticket.refund for ticket in tickets[row.id]),
        )


def daily_tenant_activity(data_dir):
    def get_group_key(row):
        created_at = read(row.document, "created_at", "date")
        return row.tenant_id, created_at and created_at.date()

    for key, conversations in group_by(
        _read_latest_conversations(data_dir), get_group_key
    ).items():
        ratings = drop_nulls(
            read(row.document, "rating", "integer") for row in conversations
        )
        yield (
            *key,
            len(conversations),
            len(
                set(
                    drop_nulls(
                        read(row.document, "user_id", "id") for row in conversations
                    )
                )
            ),
            sum(len(_get_messages(row)) for row in conversations),
            sum(row.document.get("status") == "escalated" for row in conversations),
            fmean(ratings) if ratings else None,
        )


def reply_time_percentiles(data_dir):
    reply_times = defaultdict(list)
    for row in _read_latest_conversations(data_dir):
        turns = [
            fields(message, role="string", sent_at="date")
            for message in _get_messages(row)
        ]
        for (prev_role, prev_sent_at), (role, sent_at) in itertools.pairwise(turns):
            if (
                prev_role == "user"
                and role in ("assistant", "agent")
                and prev_sent_at
                and sent_at
            ):
                if sent_at >= prev_sent_at:
                    reply_times[row.tenant_id, role].append(
                        to_millis(sent_at - prev_sent_at)
                    )
    for key, times_ms in reply_times.items():
        yield *key, len(times_ms), _percentile(times_ms, 50), _percentile(
            times_ms, 95
        ), max(times_ms)


def split_conversations_at_pauses(data_dir):
    for row in _read_latest_conversations(data_dir):
        turns = [
            fields(message, sent_at="date", role="string")
            for message in _get_messages(row)
        ]
        for number, session in enumerate(
            sessionize(turn for turn in turns if turn[0]), start=1
        ):
            n_user_messages = sum(role == "user" for _, role in session)
            yield row.id, number, session[0][0], session[-1][0], len(
                session
            ), n_user_messages


def top_tags_per_tenant(data_dir):
    for tenant_id, conversations in group_by(
        _read_latest_conversations(data_dir), lambda row: row.tenant_id
    ).items():
        counts = Counter()
        for row in conversations:
            tags = [
                tag
                for tag in read(row.document, "tags", "array")
                if isinstance(tag, str)
            ]
            counts.update({fold(tag.strip(" ")) for tag in tags} - {""})
        ranked = sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))
        yield from (
            (tenant_id, rank, *pair) for rank, pair in enumerate(ranked[:5], start=1)
        )


def sample_per_tenant(data_dir):
    for tenant_id, conversations in group_by(
        _read_latest_conversations(data_dir), lambda row: row.tenant_id
    ).items():
        ranked = sorted(
            conversations, key=lambda row: hashlib.sha256(row.id.encode()).hexdigest()
        )
        for rank, row in enumerate(ranked[:10], start=1):
            yield tenant_id, rank, row.id, *fields(
                row.document, status="string", created_at="date"
            )


def conversation_thread_roots(data_dir):
    parents = {
        row.id: read(row.document, "parent_id", "id")
        for row in _read_latest_conversations(data_dir)
    }
    for key in parents:
        node, depth = key, 0
        while parents[node] in parents and depth <= len(parents):
            node, depth = parents[node], depth + 1
        yield (
            (key, None, None, True)
            if depth > len(parents)
            else (key, node, depth, False)
        )


def usage_cost_rollup(data_dir):
    groups = defaultdict(list)
    for row in read_latest_by_id(data_dir, "call_feed").values():
        started_at, model = fields(row.document, started_at="date", model="string")
        key = (started_at and started_at.date().replace(day=1), row.tenant_id, model)
        for level in range(4):
            groups[level, *key[:level], *[None] * (3 - level)].append(row.document)
    for group_key, calls in groups.items():
        token_totals = (
            sum(drop_nulls(read(call, f"usage.{name}", "integer") for call in calls))
            for name in ("input_tokens", "output_tokens")
        )
        yield *group_key, len(calls), *token_totals, total(
            read(call, "cost", "decimal") for call in calls
        ) or 0


def feed_freshness(data_dir):
    for day, deliveries in group_by(
        rows(data_dir, "call_feed"), lambda row: row.received_at.date()
    ).items():
        lines = deduplicate_lines(deliveries)
        timestamps = (
            (row.received_at, read(row.document, "started_at", "date")) for row in lines
        )
        lags = [
            to_millis(received_at - started_at)
            for received_at, started_at in timestamps
            if started_at
        ]
        n_unparseable = sum(row.document is None for row in lines)
        n_late = sum(lag > 3_600_000 for lag in lags)
        n_early = sum(lag < 0 for lag in lags)
        yield day, len(deliveries), len(
            lines
        ), n_unparseable, n_late, n_early, _percentile(lags, 50)


def weekly_retention(data_dir):
    def get_week_start(row, name):
        timestamp = read(row.document, name, "date")
        return timestamp and timestamp.date() - timedelta(days=timestamp.weekday())

    users = read_latest_by_id(data_dir, "user_export_new")
    cohorts = {key: get_week_start(row, "signup_at") for key, row in users.items()}
    active_users = defaultdict(set)
    for row in _read_latest_conversations(data_dir):
        user_id = read(row.document, "user_id", "id")
        week = get_week_start(row, "created_at")
        if cohorts.get(user_id) and week and week >= cohorts[user_id]:
            active_users[cohorts[user_id], (week - cohorts[user_id]).days // 7].add(
                user_id
            )
    cohort_sizes = Counter(cohorts.values())
    for (cohort, offset), user_ids in active_users.items():
        yield cohort, offset, len(user_ids), cohort_sizes[cohort], len(
            user_ids
        ) / cohort_sizes[cohort]


def link_user_accounts(data_dir):
    components, user_by_identifier = {}, {}
    for user_id, row in read_latest_by_id(data_dir, "user_export_new").items():
        email, devices = fields(row.document, email="string", devices="array")
        identifiers = [("email", fold((email or "").strip(" ")))]
        identifiers += [
            ("device", device) for device in devices if isinstance(device, str)
        ]
        components[user_id] = {user_id}
        for identifier in (identifier for identifier in identifiers if identifier[1]):
            merged = (
                components[user_id]
                | components[user_by_identifier.setdefault(identifier, user_id)]
            )
            components.update(dict.fromkeys(merged, merged))
    return [
        (user_id, min(component), len(component))
        for user_id, component in components.items()
    ]


def user_habits(data_dir):
    by_user = group_by(
        _read_latest_conversations(data_dir),
        lambda row: read(row.document, "user_id", "id"),
    )
    for user_id, conversations in by_user.items():
        lengths = [
            len(read(m, "text", "string") or "")
            for row in conversations
            for m in _get_messages(row)
        ]
        if user_id is not None:
            yield user_id, len(conversations), len(lengths) / len(conversations), fmean(
                lengths or [0]
            )


def daily_ticket_backlog(data_dir):
    state_intervals = defaultdict(list)
    for ticket in rows(data_dir, "staged_tickets"):
        valid_changes = [
            change
            for change in drop_nulls(ticket.history or [])
            if None not in change.values()
        ]
        valid_changes.sort(key=lambda change: change["changed_at"])
        change_times = [change["changed_at"] for change in valid_changes]
        for change, start, end in zip(
            valid_changes, change_times, [*change_times[1:], None]
        ):
            state_intervals[ticket.tenant_id, change["state"]].append((start, end))
    for key, intervals in state_intervals.items():
        for day in {ts.date() for interval in intervals for ts in drop_nulls(interval)}:
            n_entered = sum(start.date() == day for start, _ in intervals)
            durations = [
                (end - start).total_seconds()
                for start, end in intervals
                if end and end.date() == day
            ]
            backlog_starts = [
                start
                for start, end in intervals
                if start.date() <= day and (end is None or end.date() > day)
            ]
            oldest_start = min(backlog_starts, default=None)
            mean_duration = fmean(durations) if durations else None
            yield *key, day, n_entered, len(durations), len(
                backlog_starts
            ), oldest_start, mean_duration
