"""Validated ingestion: all-or-nothing per collection, or per line with a quarantine table."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from doclake.functions.contents import has_bad_tag, count_fields
from doclake.functions.fields import Fields
from doclake.functions.sql_text import quote_text
from doclake.functions.text import lower_ascii
from doclake.jobs.refresh import publish_with_fallback
from doclake.operators.documents import get_metadata_columns, read_lines
from doclake.operators.inference import evolve_schema
from doclake.operators.schemas import DocumentSchema
from doclake.sources.collections import COLLECTION_COLUMNS, land_dump
from doclake.storage.scratch import materialize, scratch_path
from doclake.storage.warehouse import Table, Warehouse, is_valid_name
from doclake.threads import map_in_parallel, run_in_parallel

# Maps each kind of invalid line to its verdict, in order of precedence.
_LINE_ERRORS = {"damaged": "damaged_line", "bad_tag": "bad_tag"}


@dataclass(frozen=True)
class ValidationResult:
    """A collection's verdict: ``published`` or the reason it was rejected.

    Line errors also report the number of invalid lines and the ID of the first one.
    """

    db_name: str
    collection_name: str
    verdict: str
    bad_lines: int | None = None
    first_bad_line: int | None = None
    table_rows: int | None = None


def ingest_strict(dump: DataFrame, warehouse: Warehouse) -> list[ValidationResult]:
    """Validate each collection in a server dump and publish only those with no errors.

    The first failed check sets the verdict: ``bad_name``, ``damaged_line``, ``bad_tag``,
    ``name_clash`` (paths that differ only in case) or ``empty``. Nothing is written for a rejected
    collection, so its existing table is preserved and it is not marked as read.
    """
    spark = warehouse.spark
    summaries, source = run_in_parallel(
        spark,
        lambda: {
            (row.db_name, row.collection_name): row
            for row in _scan_for_errors(dump).collect()
        },
        lambda: land_dump(dump, scratch_path(spark, "landing")),
    )

    def validate_and_publish(collection_key: tuple[str, str]) -> ValidationResult:
        result = _validate_collection(collection_key, summaries.get(collection_key))
        if result.verdict != "published":
            return result
        table = warehouse.table(*collection_key)
        scan = source.scan(spark, *collection_key)
        publish_with_fallback(scan.rows, table, scan.state)
        return dataclasses.replace(result, table_rows=table.count())

    return map_in_parallel(spark, validate_and_publish, source.list_collections(spark))


def ingest_with_quarantine(
    lines: DataFrame, table: Table, fields: Fields, rules: Mapping[str, str]
) -> Table:
    """Publish a feed's valid documents and quarantine all other lines with a ``reason``.

    The reason is ``lost`` (null), ``damaged``, ``bad_tag`` or the first match in ``rules``, which
    maps reasons to SQL failure conditions over the declared ``fields``. Each ``line_id`` is written
    to exactly one of the two tables. Both are fully overwritten, so reruns are idempotent.
    Returns the quarantine table, which preserves the raw text.
    """
    checks = {
        "lost": "doc IS NULL",
        "damaged": "NOT is_document",
        "bad_tag": "_bad_tag",
        **rules,
    }
    cases = " ".join(
        f"WHEN {check} THEN {quote_text(reason)}" for reason, check in checks.items()
    )
    flagged = lines.dropDuplicates(["line_id"]).withColumn(
        "_bad_tag", has_bad_tag("doc")
    )
    parsed = read_lines(flagged, fields, flagged.columns)
    validated = materialize(
        parsed.selectExpr(*lines.columns, f"CASE {cases} END AS reason")
    )
    accepted = validated.filter("reason IS NULL")
    rejected = validated.filter("reason IS NOT NULL")
    quarantine = table.sibling("quarantine")

    def publish_accepted() -> None:
        schema = evolve_schema(
            DocumentSchema.keyed(get_metadata_columns(lines), fields), accepted
        )
        publish_with_fallback(schema.decode(accepted), table, schema.to_state())

    run_in_parallel(table.spark, publish_accepted, lambda: quarantine.replace(rejected))
    return quarantine


def _scan_for_errors(dump: DataFrame) -> DataFrame:
    """Summarise errors and count field paths for each non-empty collection in a single pass."""
    is_path = F.col("path").isNotNull()
    error_aggs = (
        F.expr(f"max(IF(line_kind = '{kind}', struct(n, first_line), NULL)) AS {kind}")
        for kind in _LINE_ERRORS
    )
    return (
        count_fields(dump, COLLECTION_COLUMNS, ranges=["line_id"], check_tags=True)
        .groupBy(
            *COLLECTION_COLUMNS,
            F.expr(lower_ascii("path")).alias("folded_path"),
            F.when(~is_path, F.col("kind")).alias("line_kind"),
        )
        .agg(
            F.sum("n_values").alias("n"),
            F.expr("min(lowest[0]) AS first_line"),
            F.expr("min(path) != max(path) AS clashes"),
        )
        .groupBy(*COLLECTION_COLUMNS)
        .agg(
            *error_aggs,
            F.bool_or("clashes").alias("clashes"),
            F.count("folded_path").alias("paths"),
        )
    )


def _validate_collection(
    collection_key: tuple[str, str], summary: Row | None
) -> ValidationResult:
    if not all(map(is_valid_name, collection_key)):
        return ValidationResult(*collection_key, "bad_name")
    for kind, verdict in _LINE_ERRORS.items():
        if summary and summary[kind]:
            return ValidationResult(
                *collection_key, verdict, summary[kind].n, summary[kind].first_line
            )
    if not (summary and summary.paths):
        return ValidationResult(*collection_key, "empty")
    return ValidationResult(
        *collection_key, "name_clash" if summary.clashes else "published"
    )
