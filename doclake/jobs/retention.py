"""Retention and user erasure jobs that delete conversations and cascade to their calls.

Both tables are rewritten, so no active data file contains the deleted rows. The rows remain in
storage until the superseded directories returned by each job are removed.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions.times import MILLIS_PER_DAY
from doclake.storage.scratch import materialize, materialize_with_metrics
from doclake.storage.updates import IncrementalTable
from doclake.storage.warehouse import Table


class DeletionResult(NamedTuple):
    """The number of deleted conversations and the directories that may still hold deleted rows."""

    n_conversations: int
    superseded_folders: list[str]


def purge_expired(
    conversations: Table, calls: Table, tenants_df: DataFrame, now: datetime
) -> DeletionResult:
    """Delete conversations that have expired as of ``now``.

    A conversation expires its tenant's ``retention_days`` after ``updated_at``. It never expires
    if either value is null.
    """
    target = IncrementalTable(conversations)
    updated_ms = F.unix_millis(F.expr(target.read_field("updated_at", "date")))
    retention_ms = F.col("retention_days").cast("bigint") * MILLIS_PER_DAY
    expired_df = (
        target.read()
        .select("_id", "tenant_id", updated_ms.alias("updated"))
        .join(tenants_df.select("tenant_id", "retention_days"), "tenant_id")
        .filter(F.col("updated") < F.unix_millis(F.lit(now)) - retention_ms)
    )
    return _cascade_delete(target, IncrementalTable(calls), expired_df)


def erase_users(
    conversations: Table, calls: Table, users_df: DataFrame
) -> DeletionResult:
    """Delete the conversations of the users identified by ``_id`` in ``users_df``."""
    target = IncrementalTable(conversations)
    owners_df = target.read().selectExpr(
        "_id", f"{target.read_field('user_id', 'id')} AS user_id"
    )
    user_ids_df = materialize(users_df.selectExpr("_id AS user_id"))
    to_delete_df = owners_df.join(user_ids_df, "user_id", "left_semi")
    return _cascade_delete(target, IncrementalTable(calls), to_delete_df)


def _cascade_delete(
    conversations: IncrementalTable, calls: IncrementalTable, to_delete_df: DataFrame
) -> DeletionResult:
    """Delete calls before conversations, so a run that fails between the two is safe to retry.

    The ids are materialized before the joins. Spark can then broadcast a small id set, or otherwise
    split the skewed partition of a conversation that has a large share of all calls.
    """
    ids_df, metrics = materialize_with_metrics(
        to_delete_df.selectExpr("_id AS _doomed_id"), n="count(*)"
    )
    if metrics["n"]:
        for table, join_key in ((calls, "conversation_id"), (conversations, "_id")):
            join_condition = (
                F.expr(table.read_field(join_key, "id")) == ids_df["_doomed_id"]
            )
            retained_df = table.read().join(ids_df, join_condition, "left_anti")
            table.rewrite(retained_df, table.schema, table.division)
    superseded_folders = (
        conversations.table.unused_folders() + calls.table.unused_folders()
    )
    return DeletionResult(metrics["n"], superseded_folders)
