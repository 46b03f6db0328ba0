"""Expected results of the plans that read the typed tickets table."""

from __future__ import annotations

import base64
import math
from datetime import datetime

from tests.brute_force.documents import group_by, drop_nulls, rows, total
from tests.odd_data import SCHEMAS


def tickets(data_dir):
    return sorted(rows(data_dir, "staged_tickets"), key=lambda ticket: ticket._id)


def encode_base64(data):
    return None if data is None else base64.b64encode(data).decode()


def _len_or_none(items):
    return None if items is None else len(items)


def _get_assignee_team(ticket):
    return (ticket.assignee or {}).get("team")


def scan_parquet(data_dir):
    for t in tickets(data_dir):
        digest = None if t.digest is None else t.digest.hex()
        yield t._id, t.subject, t.opened_at, t.refund, _get_assignee_team(
            t
        ), _len_or_none(t.history), digest


parquet_to_table = replace_table = attach_table = scan_parquet


def scan_table(data_dir):
    for ticket in tickets(data_dir):
        for position, change in enumerate(ticket.history or []):
            yield ticket._id, position, *(change.values() if change else (None, None))


def count_table(data_dir):
    return [(len(tickets(data_dir)),)]


def head_rows(data_dir):
    for position, t in enumerate(tickets(data_dir)[:5], start=1):
        yield position, t._id, t.tenant_id, t.subject, t.opened_at


def write_csv_preview(data_dir):
    for t in tickets(data_dir)[:100]:
        yield t._id, t.subject, t.refund, _get_assignee_team(t), _len_or_none(
            t.tags
        ), encode_base64(t.digest)


def run_sql(data_dir):
    plans = {tenant.tenant_id: tenant.plan_name for tenant in rows(data_dir, "tenants")}
    groups = group_by(
        tickets(data_dir), lambda t: (plans.get(t.tenant_id), _get_assignee_team(t))
    )
    for key, group in groups.items():
        n_high_priority = sum((t.priority or 0) >= 3 for t in group)
        yield *key, len(group), n_high_priority, total(t.refund for t in group)


def _get_length_or_value(value):
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, dict):
        return None
    return float(len(value) if isinstance(value, (str, bytes, list)) else value)


def table_column_stats(data_dir):
    for column in SCHEMAS["staged_tickets"].names:
        values = [getattr(ticket, column) for ticket in tickets(data_dir)]
        non_null = drop_nulls(values)
        distinct = {
            repr(value + 0.0 if isinstance(value, float) else value)
            for value in non_null
        }
        ordered = sorted(
            drop_nulls(map(_get_length_or_value, non_null)),
            key=lambda x: (math.isnan(x), x),
        ) or [None]
        yield column, len(values), len(values) - len(non_null), len(distinct), ordered[
            0
        ], ordered[-1]
