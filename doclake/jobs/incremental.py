"""Incremental loads that update a table without a full refresh.

Each load infers the schema of its input and evolves the table schema to match: new fields become
columns, and fields that change type are widened losslessly. Input columns other than ``doc``,
such as ``line_id`` and ``tenant_id``, are stored with their documents.
``pinned`` overrides the storage type of selected fields; see :class:`DocumentSchema`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from doclake.functions.fields import Fields
from doclake.functions.sql_text import quote_name
from doclake.functions.times import utc_day
from doclake.operators.documents import (
    deduplicate_documents,
    deduplicate_lines,
    get_metadata_columns,
    read_documents,
)
from doclake.operators.inference import evolve_schema
from doclake.operators.schemas import DocumentSchema
from doclake.storage.scratch import materialize_with_metrics
from doclake.storage.updates import PartitionSpec, IncrementalTable, OffsetRanges
from doclake.storage.warehouse import Table
from doclake.threads import run_in_parallel


def publish_last_copies(
    lines: DataFrame,
    table: Table,
    pinned: Fields | None = None,
    division: PartitionSpec | None = None,
    **null_columns: str,
) -> None:
    """Create or replace a table with the latest full record for each id, plus ``n_copies``.

    ``null_columns`` gives the names and SQL types of placeholder columns that later jobs populate.
    """
    base_schema = DocumentSchema.keyed(
        [*get_metadata_columns(lines), "n_copies", *null_columns], pinned
    )
    schema, deduplicated_df = run_in_parallel(
        table.spark,
        lambda: evolve_schema(base_schema, lines),
        lambda: deduplicate_lines(lines),
    )
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in null_columns.items()
    )
    output_df = schema.decode(deduplicated_df).selectExpr("*", *null_exprs)
    IncrementalTable(table, afresh=True).rewrite(output_df, schema, division)


def upsert_changed_documents(
    lines: DataFrame,
    table: Table,
    time_field: str = "updated_at",
    pinned: Fields | None = None,
    n_buckets: int | None = None,
) -> int:
    """Upsert the latest record per ``_id`` if newer than the watermark; return the upsert count.

    The first run loads the latest record for every id. The watermark is the latest timestamp merged
    so far and is committed atomically with the rows. ``merge_action`` records whether a later run
    ``inserted`` or ``updated`` a row. Rows are never deleted, and updates that do not advance
    ``time_field`` are not detected.

    The first run splits the table into ``n_buckets`` by id. A merge rewrites only the affected
    buckets.
    """
    target = IncrementalTable(table)
    if not target.exists():
        schema = DocumentSchema.keyed(
            [*get_metadata_columns(lines), "merge_action"], pinned
        )
        return _initialize_upserts(
            lines, target, evolve_schema(schema, lines), time_field, n_buckets
        )

    changed_df = _filter_updated_after(lines, time_field, target.notes["mark"])
    upserts_df, metrics = materialize_with_metrics(
        changed_df, n_taken="count(*)", mark="max(_edited)"
    )
    if metrics["n_taken"]:
        schema = evolve_schema(target.schema, upserts_df)

        def build_upsert_rows(existing_df: DataFrame) -> DataFrame:
            existing_ids_df = existing_df.selectExpr("_id", "'updated' AS merge_action")
            labeled_df = upserts_df.join(existing_ids_df, "_id", "left").fillna(
                {"merge_action": "inserted"}
            )
            return schema.decode(labeled_df)

        target.merge(upserts_df.select("_id"), build_upsert_rows, schema, notes=metrics)
    return metrics["n_taken"]


def load_by_day(
    lines: DataFrame,
    table: Table,
    time_field: str,
    day_column: str,
    pinned: Fields | None = None,
) -> None:
    """Upsert the latest record per id into a table partitioned by the UTC day of ``time_field``.

    A record with a higher ``line_id`` replaces the existing row, even across partitions. Only
    partitions that gain or lose a row are rewritten, so rerunning a load is a no-op.
    """
    target = IncrementalTable(table)
    base_schema = DocumentSchema.keyed(
        [*get_metadata_columns(lines), day_column], pinned
    )
    schema = evolve_schema(target.schema or base_schema, lines)
    day = (
        f"{utc_day(schema.read_field(time_field, 'date'))} AS {quote_name(day_column)}"
    )
    incoming_df = deduplicate_documents(schema.decode(lines)).selectExpr("*", day)
    if not target.exists():
        target.rewrite(incoming_df, schema, PartitionSpec(day_column))
        return

    partition_expr = target.division.of_row
    existing_df = target.read().selectExpr(
        "_id", f"struct(line_id, {partition_expr} AS day) AS _held"
    )
    upserts_df, metrics = materialize_with_metrics(
        incoming_df.join(existing_df, "_id", "left").filter(
            "_held IS NULL OR line_id > _held.line_id"
        ),
        gaining=f"collect_set(array({partition_expr}))",
        losing="collect_set(IF(_held IS NULL, NULL, array(_held.day)))",
    )
    affected_days = {day for (day,) in metrics["gaining"] + metrics["losing"]}
    if affected_days:
        unchanged_df = target.read(affected_days).join(
            upserts_df.select("_id"), "_id", "left_anti"
        )
        merged_df = unchanged_df.selectExpr(
            *schema.widening(target.schema)
        ).unionByName(upserts_df.drop("_held"))
        target.replace_partitions(merged_df, affected_days, schema)


def append_documents(
    lines: DataFrame, table: Table, pinned: Fields | None = None
) -> DocumentSchema:
    """Append documents whose ``line_id`` has not been loaded yet, and return the evolved schema.

    The append is idempotent and never rewrites earlier batches or drops columns.
    """
    target = IncrementalTable(table)
    base_schema = DocumentSchema((), tuple(get_metadata_columns(lines)), pinned or {})
    schema, offsets = run_in_parallel(
        table.spark,
        lambda: evolve_schema(target.schema or base_schema, lines),
        lambda: OffsetRanges.of(lines, "line_id"),
    )
    target.append_unseen(schema.decode(lines), offsets, schema)
    return target.schema


def _initialize_upserts(
    lines: DataFrame,
    target: IncrementalTable,
    schema: DocumentSchema,
    time_field: str,
    n_buckets: int | None,
) -> int:
    observation = Observation()
    watermark = F.expr(
        f"max(unix_micros({schema.read_field(time_field, 'date')})) AS mark"
    )
    latest_df = deduplicate_documents(schema.decode(lines)).selectExpr(
        "*", "CAST(NULL AS STRING) AS merge_action"
    )
    observed_df = latest_df.observe(
        observation, F.expr("count(*) AS n_taken"), watermark
    )
    target.rewrite(
        observed_df,
        schema,
        PartitionSpec.by_key(target.table, "_id", n_buckets),
        observation,
    )
    return target.notes["n_taken"]


def _filter_updated_after(
    lines: DataFrame, time_field: str, watermark: int | None
) -> DataFrame:
    """Return the latest line per id if newer than ``watermark``, adding ``_id`` and ``_edited``.

    ``_edited`` is ``time_field`` in epoch microseconds. A document with an older timestamp may
    still be the latest line for its id, so it is included in deduplication with a null payload.
    """
    parsed_df = read_documents(lines, {"_id": "id", time_field: "date"}, lines.columns)
    updated_micros = F.unix_micros(parsed_df[-1])
    is_newer = (
        updated_micros.isNotNull() if watermark is None else updated_micros > watermark
    )
    candidates_df = parsed_df.select(
        *get_metadata_columns(lines),
        "_id",
        updated_micros.alias("_edited"),
        F.when(is_newer, parsed_df["doc"]).alias("doc"),
    )
    return deduplicate_documents(candidates_df).filter("doc IS NOT NULL")
