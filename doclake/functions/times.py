"""SQL builders for UTC dates and times. Spark's built-in functions use the session time zone."""

from __future__ import annotations

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR


def floor_divide(dividend: str, divisor: int) -> str:
    """Divide, rounding toward negative infinity so pre-1970 timestamps truncate correctly."""
    return f"(({dividend}) - pmod({dividend}, {divisor})) DIV {divisor}"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    hours = floor_divide(f"unix_millis({timestamp})", MILLIS_PER_HOUR)
    return f"timestamp_millis(({hours}) * {MILLIS_PER_HOUR})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    days = floor_divide(f"unix_millis({timestamp})", MILLIS_PER_DAY)
    return f"date_from_unix_date(CAST({days} AS INT))"


def utc_week(timestamp: str) -> str:
    """Return the Monday that starts the timestamp's UTC week."""
    return f"trunc({utc_day(timestamp)}, 'WEEK')"


def utc_month(timestamp: str) -> str:
    """Return the first day of the timestamp's UTC month."""
    return f"trunc({utc_day(timestamp)}, 'MONTH')"


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor_divide(f"unix_micros({end}) - unix_micros({start})", 1000)
