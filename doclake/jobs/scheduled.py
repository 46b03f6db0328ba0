"""Scheduled pipeline: refresh a collection, register its table for a reader and smoke-check it."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from doclake.jobs.checks import CHECK_TIMEOUT_SECONDS, CheckReport, run_table_checks
from doclake.jobs.refresh import RefreshReport, describe_error, refresh_collection
from doclake.sources.collections import Source
from doclake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RunReport:
    """Results of the refresh, registration and check tasks."""

    refresh: RefreshReport
    attached: bool
    checks: CheckReport


def refresh_attach_check(
    source: Source,
    database: str,
    collection: str,
    warehouse: Warehouse,
    reader: Warehouse | None = None,
    timeout: float = CHECK_TIMEOUT_SECONDS,
) -> RunReport:
    """Refresh, register and check a table. Each task is retried once before the run fails.

    ``reader`` is the same warehouse accessed through another session or prefix. No data is passed
    between tasks, so the checks prove that the table is readable from catalog and storage alone.
    """
    reader_table = (reader or warehouse).table(database, collection)
    return RunReport(
        _retry_once(
            "refresh",
            lambda: refresh_collection(source, database, collection, warehouse),
        ),
        _retry_once("registration", reader_table.attach),
        _retry_once("checks", lambda: run_table_checks(reader_table, timeout=timeout)),
    )


def _retry_once(name: str, task: Callable[[], Result]) -> Result:
    try:
        return task()
    except Exception as error:
        logger.warning("Retrying the %s after: %s", name, describe_error(error))
    return task()
