"""Reports on support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions.times import utc_day

# A ticket's valid state changes, sorted by timestamp with ties broken by array position.
_STATE_CHANGES = """
    sort_array(filter(
        transform(history, (step, n) -> struct(step.changed_at AS at, n, step.state AS state)),
        change -> change.at IS NOT NULL AND change.state IS NOT NULL))"""

_STATE_INTERVALS = """
    transform(changes, (change, n) ->
        struct(change.state AS state, change.at AS began, get(changes, n + 1).at AS ended))"""

# Open-ended intervals have a null exit day, which is treated as later than all other days.
_DAILY_WINDOW = "PARTITION BY tenant_id, state ORDER BY state_day"
_CUMULATIVE_WINDOW = f"{_DAILY_WINDOW} NULLS LAST"
_LATER_DAYS_WINDOW = (
    f"{_DAILY_WINDOW} DESC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def compute_daily_backlog(tickets: DataFrame) -> DataFrame:
    """Count ticket entries, exits and remaining backlog per tenant, state and UTC day.

    Each state change opens an interval, which the ticket's next change closes. ``oldest_since`` is
    the start of the oldest open interval, and ``mean_stay_seconds`` is the mean duration of the
    intervals that closed that day.

    Intervals are aggregated by day before windowing, so even the largest tenant has at most one
    row per calendar day in a window partition. They are never exploded into the days they span.
    """
    state_events = (
        tickets.selectExpr("tenant_id", f"{_STATE_CHANGES} AS changes")
        .selectExpr("tenant_id", f"inline({_STATE_INTERVALS})")
        .selectExpr("*", "explode(array(false, true)) AS is_exit")
    )
    duration_micros = "CAST(unix_micros(ended) - unix_micros(began) AS DECIMAL(20))"
    daily_totals = state_events.groupBy(
        "tenant_id",
        "state",
        F.expr(f"{utc_day('IF(is_exit, ended, began)')} AS state_day"),
    ).agg(
        F.expr("count_if(NOT is_exit) AS n_entered"),
        F.expr("count_if(is_exit) AS n_exited"),
        F.expr("min(began) FILTER (WHERE is_exit) AS oldest_exiting"),
        F.expr(f"sum({duration_micros}) FILTER (WHERE is_exit) AS micros"),
    )
    return (
        daily_totals.withColumn(
            "backlog", F.expr(f"sum(n_entered - n_exited) OVER ({_CUMULATIVE_WINDOW})")
        )
        .selectExpr(
            "* EXCEPT (oldest_exiting, micros)",
            f"IF(backlog > 0, min(oldest_exiting) OVER ({_LATER_DAYS_WINDOW}), NULL) AS oldest_since",
            "try_divide(double(micros), n_exited * 1e6) AS mean_stay_seconds",
        )
        .filter("state_day IS NOT NULL")
    )
