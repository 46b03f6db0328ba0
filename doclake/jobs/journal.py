"""Audit journal for refresh runs: progress, timings, failures and smoke check results."""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from typing import NamedTuple

from doclake.jobs.checks import run_table_checks
from doclake.jobs.refresh import describe_error, refresh_collection
from doclake.jobs.scheduled import RunReport
from doclake.operators.rows import create_report_df
from doclake.sources.collections import Source
from doclake.storage.updates import IncrementalTable
from doclake.storage.warehouse import Table

_JOURNAL_SCHEMA = (
    "run int, event string, n_rows bigint, elapsed_ms bigint, detail string"
)


class JournalEvent(NamedTuple):
    """One row of a journal table."""

    run: int
    event: str
    n_rows: int | None
    elapsed_ms: int
    detail: str | None


def get_journal_table(table: Table) -> Table:
    """Return the journal table that stores run events for ``table``."""
    return table.sibling("journal")


def refresh_with_journal(
    source: Source,
    table: Table,
    show: Callable[[JournalEvent], None] | None = None,
    show_sample: Callable[[object], None] | None = None,
) -> RunReport:
    """Refresh and smoke-check a table once, and append the run's events to its journal.

    ``show`` is called with each event as it occurs. Sample rows are passed only to ``show_sample``,
    if provided, and are never journaled or logged. A failed run is also journaled, and its error
    is re-raised.
    """
    journal = IncrementalTable(get_journal_table(table))
    run_id = journal.notes.get("runs", 0) + 1
    start_time = time.monotonic()
    events = []

    def record_event(
        event: str, n_rows: int | None = None, detail: str | None = None
    ) -> None:
        elapsed_ms = int(1000 * (time.monotonic() - start_time)) if events else 0
        events.append(JournalEvent(run_id, event, n_rows, elapsed_ms, detail))
        if show:
            show(events[-1])

    record_event("start")
    try:
        report = refresh_collection(
            source, table.namespace, table.name, table.warehouse, record_event
        )
        samples = {"sample": report.sample_rows, "json_sample": report.sample_json}
        if show_sample and report.route != "empty":
            for event, rows in samples.items():
                for row in rows:
                    show_sample(row)
                record_event(event, len(rows))
        attached = table.attach()
        checks = run_table_checks(table)
        record_event(
            "checked",
            checks.row_count,
            json.dumps([result.summary for result in checks.results]),
        )
        record_event("end")
    except Exception as error:
        record_event("failed", detail=describe_error(error))
        raise
    finally:
        journal.append(
            create_report_df(table.spark, events, _JOURNAL_SCHEMA).coalesce(1),
            notes={"runs": run_id},
        )
    return RunReport(report, attached, checks)
