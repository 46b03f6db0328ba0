"""Reports on the model call feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.analytics.fields import CALL_FIELDS, select_fields
from doclake.functions.times import millis_between, utc_day, utc_month
from doclake.operators.documents import (
    read_documents,
    read_latest_documents,
    read_lines,
)
from doclake.operators.ordered import exact_percentiles
from doclake.storage.scratch import materialize

LATE_AFTER_MS = 3_600_000

_TOKEN_FIELDS = ("usage.input_tokens", "usage.output_tokens")

# Load-time validation for calls: the fields to read, and a predicate for each quarantine reason.
REQUIRED_FIELDS = select_fields(
    CALL_FIELDS, "_id", "started_at", "model", *_TOKEN_FIELDS
)
QUARANTINE_RULES = {
    "missing_field": "_id IS NULL OR started_at IS NULL OR model IS NULL",
    "negative_tokens": "usage.input_tokens < 0 OR usage.output_tokens < 0",
}


def flatten_calls(lines: DataFrame) -> DataFrame:
    """Flatten each delivered call document into one typed row with aggregated tool metrics."""
    scalars = ("_id", "started_at", "latency_ms", "score", "cost", "trace")
    fields = select_fields(
        CALL_FIELDS, *scalars, "usage.input_tokens", "tools.ms", "tools.ended_at"
    )
    tools_ms_expr = (
        "aggregate(tools.ms, CAST(NULL AS BIGINT), (n, ms) -> coalesce(n + ms, n, ms))"
    )
    return (
        read_documents(lines, fields, ["line_id"])
        .selectExpr(
            "line_id",
            "_id",
            "started_at",
            "latency_ms",
            "score",
            "usage.input_tokens",
            "cost",
            "lower(hex(trace)) AS trace_hex",
            f"{tools_ms_expr} AS tools_ms",
            "array_max(tools.ended_at) AS tools_ended_at",
            "usage IS NOT NULL AS has_usage",
        )
        .dropDuplicates(["line_id"])
    )


def compute_usage_cost_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate calls, tokens and exact cost by month, tenant and model, with subtotals.

    ``level`` is the number of grouping columns, which distinguishes a null key from a subtotal.
    Subtotals are rolled up from the finest-grained aggregates rather than from individual calls.
    """
    fields = select_fields(CALL_FIELDS, "started_at", "model", "cost", *_TOKEN_FIELDS)
    group_cols = ["call_month", "tenant_id", "model"]
    measures = ["n_calls", "input_tokens", "output_tokens", "cost"]
    sums = [F.sum(name).alias(name) for name in measures]
    return (
        read_latest_documents(lines, fields, ["tenant_id"])
        .selectExpr(
            f"{utc_month('started_at')} AS call_month",
            "tenant_id",
            "model",
            "1L AS n_calls",
            "coalesce(usage.input_tokens, 0) AS input_tokens",
            "coalesce(usage.output_tokens, 0) AS output_tokens",
            "coalesce(cost, 0) AS cost",
        )
        .groupBy(*group_cols)
        .agg(*sums)
        .rollup(*group_cols)
        .agg(F.expr(f"{len(group_cols)} - bit_count(grouping_id()) AS level"), *sums)
        .select("level", *group_cols, *measures)
    )


def compute_feed_freshness(lines: DataFrame) -> DataFrame:
    """Report rows, distinct lines, malformed lines and ingestion lag per UTC arrival day.

    A call's lag is its arrival time minus its ``started_at``; the median is exact.
    """
    histogram = materialize(
        read_lines(
            lines, select_fields(CALL_FIELDS, "started_at"), ["line_id", "received_at"]
        )
        .groupBy(
            "line_id",
            "is_document",
            F.expr(f"{utc_day('received_at')} AS received_day"),
            F.expr(f"{millis_between('started_at', 'received_at')} AS lag"),
        )
        .count()
        .groupBy("received_day", "lag")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_lines"),
            F.expr("count_if(NOT is_document) AS n_unreadable"),
        )
    )
    medians = exact_percentiles(
        histogram.filter("lag IS NOT NULL"),
        ["received_day"],
        "lag",
        "n_lines",
        median_lag_ms=50,
    )
    totals = histogram.groupBy("received_day").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_lines", "n_unreadable")),
        F.expr(f"sum(IF(lag > {LATE_AFTER_MS}, n_lines, 0)) AS n_late"),
        F.expr("sum(IF(lag < 0, n_lines, 0)) AS n_early"),
    )
    return totals.join(medians.drop("n_lines"), "received_day", "left")
