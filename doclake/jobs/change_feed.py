"""Change data capture (CDC): sync a published table with its collection's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions.fields import Fields
from doclake.functions.sql_text import named_struct, quote_name
from doclake.jobs.incremental import publish_last_copies
from doclake.operators.changes import (
    CHANGE_PAYLOAD_SQL,
    compute_net_changes,
    read_changes,
)
from doclake.operators.inference import evolve_schema
from doclake.operators.schemas import DocumentSchema
from doclake.storage.scratch import materialized
from doclake.storage.updates import PartitionSpec, IncrementalTable, OffsetRanges
from doclake.storage.warehouse import Table
from doclake.threads import run_in_parallel


def publish_starting_table(
    export: DataFrame,
    table: Table,
    pinned: Fields | None = None,
    n_buckets: int | None = None,
) -> None:
    """Publish a deduplicated export as the initial snapshot for :func:`apply_changes`.

    The table is split into ``n_buckets`` by id, so a batch rewrites only the affected buckets.
    """
    partition_spec = PartitionSpec.by_key(table, "_id", n_buckets)
    publish_last_copies(export, table, pinned, partition_spec, last_change_id="BIGINT")


def apply_changes(changes: DataFrame, table: Table) -> None:
    """Merge a batch of changes into the table, for all fields, in ``change_id`` order.

    Valid changes are logged in ``<table>_changes`` and invalid ones are quarantined in
    ``<table>_unusable_changes``. Later changes already logged for the same documents are replayed
    with the batch, so batches can be late, duplicated or split at any point. A stale change never
    restores a deleted row, and a failed merge leaves the table unchanged.

    A new initial snapshot resets the log, since its export already includes the earlier changes.
    """
    target = IncrementalTable(table)
    target.require_published()
    change_log = IncrementalTable(
        table.sibling("changes"), afresh=not target.notes.get("has_log")
    )
    quarantine = IncrementalTable(table.sibling("unusable_changes"))

    offsets = OffsetRanges.of(changes, "change_id")
    replay_df = changes
    if not offsets.ranges:
        return
    if change_log.exists():
        # Earlier changes are already applied, and Parquet statistics let Spark skip their files.
        recent_df = change_log.read().filter(F.col("change_id") >= offsets.ranges[0][0])
        replay_df = changes.unionByName(recent_df.join(changes, "doc_id", "left_semi"))
    payloads_df = replay_df.filter("doc_id IS NOT NULL").selectExpr(
        f"{CHANGE_PAYLOAD_SQL} AS doc"
    )
    schema = evolve_schema(target.schema, payloads_df)

    with materialized(
        read_changes(replay_df, schema.inferred_fields, inferred=True)
    ) as parsed_df:
        valid_df = parsed_df.filter("usable")
        invalid_df = parsed_df.filter("NOT usable")
        incoming_df = valid_df.filter(offsets.condition)
        run_in_parallel(
            table.spark,
            lambda: change_log.append_unseen(
                incoming_df.select(changes.columns), offsets
            ),
            lambda: quarantine.append_unseen(
                invalid_df.select(changes.columns), offsets
            ),
        )
        net_df = compute_net_changes(valid_df)
        keys_df = valid_df.selectExpr("doc_id AS _id")
        target.merge(
            keys_df,
            lambda df: _merge_changes(df, net_df, schema),
            schema,
            {"has_log": True},
        )


def _merge_changes(
    existing_df: DataFrame, net_df: DataFrame, schema: DocumentSchema
) -> DataFrame:
    """Apply net changes, returning the undeleted changed rows with their latest field values."""
    columns = {}
    for column in schema.carried:
        columns[column] = f"IF(last_reset IS NULL, old.{quote_name(column)}, NULL)"
    for i, column in enumerate(schema.columns.values()):
        columns[column] = (
            f"IF(write_{i} IS NULL, old.{quote_name(column)}, write_{i}.value)"
        )
    columns.update(_id="doc_id", last_change_id="last_change_id")
    if "tenant_id" in schema.carried:
        columns["tenant_id"] = (
            "IF(last_reset IS NULL, old.tenant_id, last_reset.tenant_id)"
        )
    return (
        net_df.join(
            existing_df.selectExpr("_id AS doc_id", "struct(*) AS old"),
            "doc_id",
            "left",
        )
        .filter("IF(last_reset IS NULL, old IS NOT NULL, last_reset.op != 'delete')")
        .selectExpr(f"{named_struct(columns)} AS changed")
        .select("changed.*")
    )
