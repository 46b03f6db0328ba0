"""Sessionize events based on an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions.times import floor_divide


def aggregate_events_to_spans(
    events: DataFrame, key: str, time_col: str, max_gap: timedelta, count_col: str
) -> DataFrame:
    """Aggregate events to one span (``first_at``, ``last_at``) per key and ``max_gap``-long bucket.

    A key's events in the same time bucket always belong to the same session, so even a hot key
    contributes at most one row per bucket to :func:`merge_spans`.
    """
    bucket_sql = floor_divide(f"unix_micros({time_col})", _to_microseconds(max_gap))
    agg_exprs = (
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count("*").alias(count_col),
    )
    return (
        events.groupBy(key, F.expr(f"{bucket_sql} AS _slot"))
        .agg(*agg_exprs)
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, key: str, max_gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart, summing ``sum_cols``.

    ``session`` numbers each key's sessions from 1. Sessions are themselves spans, so late-arriving
    events can be merged into them at any time.
    """
    window_prefix = f"PARTITION BY {key} ORDER BY first_at, last_at ROWS BETWEEN UNBOUNDED PRECEDING AND"
    max_previous_end = f"max(unix_micros(last_at)) OVER ({window_prefix} 1 PRECEDING)"
    is_same_session = (
        f"unix_micros(first_at) - {_to_microseconds(max_gap)} <= {max_previous_end}"
    )
    return (
        spans.selectExpr("*", f"IF({is_same_session}, 0, 1) AS _starts")
        .selectExpr(
            "*",
            f"sum(_starts) OVER (PARTITION BY {key} ORDER BY first_at, last_at) AS session",
        )
        .groupBy(key, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
