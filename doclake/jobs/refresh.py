"""The full refresh: a collection becomes a table, in a namespace named after its database."""

from __future__ import annotations

import dataclasses
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row

from doclake.operators.rows import write_and_count, head_rows, to_json_rows
from doclake.sources.collections import Collection, JsonLinesSource, Source
from doclake.sources.parquet import scan_parquet
from doclake.storage.outputs import stage_parquet, write_csv_preview, write_empty_marker
from doclake.storage.warehouse import (
    CountMismatchError,
    InvalidNameError,
    Table,
    Warehouse,
)
from doclake.threads import map_in_parallel

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 5
JSON_SAMPLE_ROWS = 10


@dataclass(frozen=True)
class Publication:
    """How rows reached their table: by route ``direct`` or ``staged``."""

    route: str
    source_rows: int
    staged_rows: int | None = None


@dataclass
class RefreshReport:
    """The outcome of refreshing one collection.

    ``route`` is ``direct``, ``staged`` or ``empty``; when many collections are refreshed it may
    also be ``rejected`` or ``failed``. ``problems`` holds, by step, the errors that did not end the
    run. The samples hold data, so they are left out when the report is printed or logged.
    """

    database: str
    collection: str
    route: str
    source_rows: int | None = None
    damaged_lines: int | None = None
    staged_rows: int | None = None
    table_rows: int | None = None
    seconds: float | None = None
    columns: list[str] = dataclasses.field(default_factory=list)
    problems: dict[str, str] = dataclasses.field(default_factory=dict)
    sample_rows: list[Row] = dataclasses.field(default_factory=list, repr=False)
    sample_json: list[str] = dataclasses.field(default_factory=list, repr=False)


def refresh_collection(
    source: Source,
    database: str,
    collection: str,
    warehouse: Warehouse,
    progress: Callable[[str, int | None], None] | None = None,
) -> RefreshReport:
    """Replace a table's rows and schema with those of its collection.

    A source without rows or columns leaves a marker and keeps the table as it is, so that a broken
    export cannot wipe it. Otherwise the rows are written, compared in number with the source's
    documents, and only then published and counted again by SQL. Samples and the preview are taken
    from the table, which spares the source three reads.

    ``progress`` hears how many rows were ``read`` and ``published``, or that the source is
    ``empty``.
    """
    table = warehouse.table(database, collection)
    began = time.monotonic()

    def tell(step: str, n_rows: int | None = None) -> None:
        logger.info(
            "%s: %s",
            table.identifier,
            step if n_rows is None else f"{step} {n_rows} rows",
        )
        if progress:
            progress(step, n_rows)

    logger.info("%s: refresh started", table.identifier)
    scanned = source.scan(warehouse.spark, database, collection)
    is_empty = scanned.is_empty()
    documents = _count_documents(scanned) if is_empty else scanned.documents
    report = RefreshReport(
        database, collection, "empty", documents, scanned.damaged_lines
    )
    if documents is not None:
        tell("read", documents)
    if is_empty:
        write_empty_marker(warehouse.spark, table.marker_path)
        tell("empty")
        _inspect_published_table(scanned.rows, table, report)
    else:
        publication = publish_with_fallback(
            scanned.rows, table, scanned.state, documents
        )
        report = dataclasses.replace(report, **dataclasses.asdict(publication))
        if documents is None:
            tell("read", report.source_rows)
        tell("published", report.source_rows)
        _inspect_published_table(table.read(), table, report)
        if report.table_rows != report.source_rows:
            raise CountMismatchError(f"the counts of source and table differ: {report}")
    report.seconds = round(time.monotonic() - began, 3)
    logger.info("%s: refresh ended: %s", table.identifier, report)
    return report


def refresh_all(source: JsonLinesSource, warehouse: Warehouse) -> list[RefreshReport]:
    """Refresh every collection of a source, each on its own, so that none stops another.

    A collection whose name cannot be a table's is counted and ``rejected``, and nothing is written
    for it. One whose refresh raises an error is reported as ``failed``.
    """

    def refresh_or_reject(names: tuple[str, str]) -> RefreshReport:
        try:
            return refresh_collection(source, *names, warehouse)
        except InvalidNameError:
            scanned = source.scan(warehouse.spark, *names)
            documents = _count_documents(scanned)
            return RefreshReport(*names, "rejected", documents, scanned.damaged_lines)

    def outcome(names: tuple[str, str]) -> RefreshReport:
        try:
            return refresh_or_reject(names)
        except Exception as error:
            logger.exception("Could not refresh %s.%s", *names)
            return RefreshReport(
                *names, "failed", problems={"refresh": describe_error(error)}
            )

    return map_in_parallel(
        warehouse.spark, outcome, source.list_collections(warehouse.spark)
    )


def publish_with_fallback(
    rows: DataFrame,
    table: Table,
    state: dict[str, Any] | None = None,
    n_rows: int | None = None,
) -> Publication:
    """Replace a table; if that fails, stage the rows as Parquet and publish from there, once.

    A second failure is raised and leaves the old table, as does any other count than ``n_rows``.
    The rows are counted while they are written, so a live source that keeps changing is still
    counted exactly as it was read.
    """
    try:
        _, source_rows = write_and_count(
            rows, lambda rows: table.replace(rows, state, n_rows)
        )
        return Publication("direct", source_rows)
    except CountMismatchError:
        raise
    except Exception as error:
        logger.warning("Staging %s after: %s", table.identifier, describe_error(error))
    _, source_rows = write_and_count(
        rows, lambda rows: stage_parquet(rows, table.staging_path)
    )
    staged_rows = parquet_to_table(
        table.staging_path, table, state, n_rows or source_rows
    )
    return Publication("staged", source_rows, staged_rows)


def parquet_to_table(
    path: str,
    table: Table,
    state: dict[str, Any] | None = None,
    n_rows: int | None = None,
) -> int:
    """Publish a copy of a Parquet folder as a table, and return how many rows the folder has."""
    staged = scan_parquet(table.spark, path)
    return write_and_count(staged, lambda rows: table.replace(rows, state, n_rows))[1]


def describe_error(error: BaseException) -> str:
    """An error's type and first line, without the JVM's stack trace."""
    message = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {message}"


def _count_documents(scanned: Collection) -> int:
    return scanned.rows.count() if scanned.documents is None else scanned.documents


def _inspect_published_table(
    rows: DataFrame, table: Table, report: RefreshReport
) -> None:
    """Count the table, take the samples and write the preview. Only the count must succeed."""

    def count() -> None:
        report.table_rows = table.count()

    def sample() -> None:
        report.sample_rows = head_rows(rows, SAMPLE_ROWS).collect()

    def json_sample() -> None:
        report.sample_json = [
            row.json for row in to_json_rows(rows, JSON_SAMPLE_ROWS).collect()
        ]

    def preview() -> None:
        write_csv_preview(rows, table.preview_path)

    def attempt(step: Callable[[], None]) -> None:
        try:
            step()
        except Exception as error:
            if step is count:
                raise
            report.problems[step.__name__] = describe_error(error)
            logger.warning(
                "No %s of %s: %s", step.__name__, table.identifier, type(error).__name__
            )

    report.columns = rows.columns
    optional = [sample, json_sample, preview] if rows.columns else []
    map_in_parallel(table.spark, attempt, [count, *optional])
