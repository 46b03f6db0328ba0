"""Parse a change data capture (CDC) feed, compute net changes and field history, and audit it.

A feed has the columns ``change_id`` (the authoritative order), ``op``, ``op_time``,
``received_at``, ``doc_id``, ``doc``, ``set_fields`` and ``unset_fields``. An insert or replace
overwrites the whole document with ``doc`` and a delete removes it; these three are *resets*, which
supersede all earlier changes. An update sets the top-level fields in ``set_fields`` and then
removes those in ``unset_fields``, but only if the document exists at that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions.fields import Fields
from doclake.functions.sql_text import quote_name, quote_text
from doclake.operators.documents import (
    read_documents,
    read_latest_documents,
    read_lines,
)
from doclake.operators.ordered import RunningAggregate, add_running_aggregates
from doclake.storage.scratch import materialize

# Selects the JSON payload of a change based on its operation.
CHANGE_PAYLOAD_SQL = "CASE WHEN op IN ('insert', 'replace') THEN doc WHEN op = 'update' THEN set_fields END"


def read_changes(
    changes: DataFrame, fields: Fields, *, inferred: bool = False
) -> DataFrame:
    """Parse changes, adding a ``usable`` flag and a ``write_n`` column for the n-th field.

    Each ``write_n`` is a struct holding the new ``value``, which may be null. The struct itself is
    null if the change does not write to the field.
    """
    payloads = changes.selectExpr("*", f"{CHANGE_PAYLOAD_SQL} AS body")
    value_columns = [f"value_{i}" for i in range(len(fields))]
    parsed = read_lines(
        payloads, fields, payloads.columns, text="body", inferred=inferred
    )

    write_exprs = []
    for i, name in enumerate(map(quote_text, fields)):
        is_unset = f"op = 'update' AND array_contains(unset_fields, {name})"
        is_written = (
            f"op != 'update' OR array_contains(set_names, {name}) OR {is_unset}"
        )
        value_expr = f"named_struct('value', IF({is_unset}, NULL, value_{i}))"
        write_exprs.append(f"IF({is_written}, {value_expr}, NULL) AS write_{i}")
    set_names_expr = (
        "IF(op = 'update' AND has_body, json_object_keys(body), NULL) AS set_names"
    )
    usable_expr = (
        "doc_id IS NOT NULL AND (op IN ('update', 'delete') OR has_body) AS usable"
    )
    return (
        parsed.toDF(*payloads.columns, "has_body", *value_columns)
        .selectExpr("*", set_names_expr)
        .selectExpr(*changes.columns, usable_expr, *write_exprs)
    )


def compute_net_changes(usable_changes: DataFrame) -> DataFrame:
    """Collapse the usable changes from :func:`read_changes` into one net change per ``doc_id``.

    The result has ``last_change_id``, the ``op`` and ``tenant_id`` of the ``last_reset`` if there
    is one, and the last write to each field. Each of these is a maximum by ``change_id``, so hot
    keys are partially aggregated before the shuffle, and neither input order nor duplicates
    affect the result.
    """
    last_writes = (
        F.expr(f"max_by({column}, IF({column} IS NULL, NULL, change_id)) AS {column}")
        for column in usable_changes.columns
        if column.startswith("write_")
    )
    last_reset = "max_by(struct(op, tenant_id), IF(op = 'update', NULL, change_id)) AS last_reset"
    last_change = F.max("change_id").alias("last_change_id")
    return usable_changes.groupBy("doc_id").agg(
        last_change, F.expr(last_reset), *last_writes
    )


def build_field_history(
    export: DataFrame, changes: DataFrame, field_name: str, kind: str = "string"
) -> DataFrame:
    """Build the SCD Type 2 history of a top-level field, with numbered versions per document.

    A version is valid from ``valid_from`` (null if it comes from the export) until the next value
    or a delete at ``valid_to`` (null if it is current). Null is versioned like any other value.
    """
    snapshot = read_latest_documents(export, {field_name: kind}).toDF(
        "_id", "line_id", "value"
    )
    initial_inserts = snapshot.selectExpr("_id", "'insert' AS op", "value")
    writes = (
        read_changes(changes, {field_name: kind})
        .filter("usable AND write_0 IS NOT NULL")
        .selectExpr("doc_id AS _id", "change_id", "op_time", "op", "write_0.value")
        .distinct()
    )
    with_prior_state = add_running_aggregates(
        materialize(initial_inserts.unionByName(writes, allowMissingColumns=True)),
        ["_id"],
        "change_id",
        reset=RunningAggregate("max", "IF(op = 'update', NULL, struct(change_id, op))"),
        previous=RunningAggregate("max", "struct(change_id, value)"),
    )
    # While a document exists, every write since its last reset has taken effect.
    is_changed = "op = 'delete' OR NOT value <=> previous.value"
    transitions = (
        with_prior_state.selectExpr(
            "*", "coalesce(reset.op != 'delete', false) AS ends"
        )
        .filter(f"IF(ends, {is_changed}, op IN ('insert', 'replace'))")
        .selectExpr(
            "_id", "change_id", "op_time", "value", "ends", "op != 'delete' AS begins"
        )
    )
    versioned = add_running_aggregates(
        materialize(transitions),
        ["_id"],
        "change_id",
        begun=RunningAggregate("sum", "IF(begins, 1, 0)"),
        following=RunningAggregate("min", "struct(change_id, op_time)", later=True),
    )
    return versioned.filter("begins").selectExpr(
        "_id",
        "coalesce(begun, 0) + 1 AS version",
        f"value AS {quote_name(field_name)}",
        "op_time AS valid_from",
        "following.op_time AS valid_to",
    )


def audit_changes(export: DataFrame, changes: DataFrame) -> DataFrame:
    """Check each change for consistency with the export and the preceding changes.

    Many ``already_exists`` or ``missing_target`` findings mean that the feed has lost changes and
    a full refresh is needed. ``overtaken`` flags out-of-order delivery: a later change to the same
    document arrived first.
    """
    delivery_counts = (
        read_changes(changes, {})
        .groupBy("change_id", "doc_id", "op", "usable", "received_at")
        .agg(F.count("*").alias("deliveries"))
    )
    initial_inserts = (
        read_documents(export, {"_id": "id"})
        .filter("_id IS NOT NULL")
        .distinct()
        .selectExpr("_id AS doc_id", "'insert' AS op", "true AS usable")
    )
    with_aggregates = add_running_aggregates(
        materialize(
            delivery_counts.unionByName(initial_inserts, allowMissingColumns=True)
        ),
        ["doc_id"],
        "change_id",
        reset=RunningAggregate(
            "max", "IF(usable AND op != 'update', struct(change_id, op), NULL)"
        ),
        next_arrival=RunningAggregate("min", "received_at", later=True),
    )
    finding_expr = """
        CASE WHEN NOT usable THEN 'unusable'
             WHEN op = 'insert' THEN IF(reset.op != 'delete', 'already_exists', 'ok')
             ELSE IF(reset.op != 'delete', 'ok', 'missing_target') END AS finding"""
    out_of_order = "coalesce(doc_id IS NOT NULL AND next_arrival < received_at, false) AS overtaken"
    return with_aggregates.filter("deliveries IS NOT NULL").selectExpr(
        "change_id", finding_expr, "deliveries", out_of_order
    )
