"""Order-dependent aggregates that tolerate heavily skewed groups.

A window processes each group in a single task. These operators check the largest group first and,
if it is too large, range-partition the rows and combine partial aggregates across partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.storage.scratch import materialize

# Target partition size. Groups up to this size do not trigger repartitioning.
ROWS_PER_PIECE = 200_000

# At most two rows per partition are broadcast, so this also bounds the broadcast size.
MAX_PIECES = 50_000

# SQL templates that merge two partial results of each aggregate function.
_COMBINE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class RunningAggregate(NamedTuple):
    """A ``sum``, ``min`` or ``max`` of the SQL expression ``value`` within a group.

    It covers the preceding rows, or the following rows if ``later`` is set.
    """

    function: str
    value: str
    later: bool = False


def add_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order_col: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column per aggregate. Each excludes the current row and is null for an empty frame.

    ``order_col`` must be unique within a group; nulls sort first. Null keys form their own group.
    ``rows`` is scanned more than once, so it should be materialized.
    """
    group_sizes = rows.groupBy(*keys).count()
    max_group_size, n_rows = group_sizes.agg(F.max("count"), F.sum("count")).first()
    if (max_group_size or 0) <= ROWS_PER_PIECE:
        return rows.selectExpr(
            "*", *_build_window_expressions(keys, order_col, aggregates)
        )

    n_partitions = min(math.ceil(n_rows / ROWS_PER_PIECE), MAX_PIECES)
    repartitioned_df = rows.repartitionByRange(n_partitions, *keys, order_col)
    with_partition_ids = materialize(
        repartitioned_df.withColumn("_piece", F.spark_partition_id())
    )
    partition_keys = [*keys, "_piece"]

    partial_exprs = (
        F.expr(f"{agg.function}({agg.value}) AS {name}")
        for name, agg in aggregates.items()
    )
    carryover_aggs = {
        f"_outside_{name}": agg._replace(value=name) for name, agg in aggregates.items()
    }
    carryover_df = (
        with_partition_ids.groupBy(*partition_keys)
        .agg(*partial_exprs)
        .selectExpr(
            f"struct({', '.join(partition_keys)}) AS _cut",
            f"count(*) OVER (PARTITION BY {', '.join(keys)}) AS _n_pieces",
            *_build_window_expressions(keys, "_piece", carryover_aggs),
        )
        .filter("_n_pieces > 1")
    )
    # Only a partition's first and last groups can span partitions, which bounds the broadcast size.
    partial_df = with_partition_ids.selectExpr(
        "*", *_build_window_expressions(partition_keys, order_col, aggregates)
    )
    joined_df = partial_df.join(
        F.broadcast(carryover_df),
        F.expr(f"struct({', '.join(partition_keys)}) = _cut"),
        "left",
    )
    combined_exprs = (
        f"{_COMBINE_SQL[agg.function].format(name, f'_outside_{name}')} AS {name}"
        for name, agg in aggregates.items()
    )
    return joined_df.selectExpr(*rows.columns, *combined_exprs)


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    **percentiles: int,
) -> DataFrame:
    """Return each group's values at ranks ``ceil(n * percent / 100)``, and ``n`` as ``weight``.

    ``histogram`` should be materialized and have one row per group and non-null ``value``, with its
    frequency in ``weight``.
    """
    cumulative_df = add_running_aggregates(
        histogram.select(*keys, value, weight),
        keys,
        value,
        _below=RunningAggregate("sum", weight),
        _above=RunningAggregate("sum", weight, later=True),
    )
    cumulative_weight = f"(coalesce(_below, 0) + {weight})"
    total_weight = f"({cumulative_weight} + coalesce(_above, 0))"
    percentile_exprs = (
        F.expr(
            f"min({value}) FILTER (WHERE {cumulative_weight} * 100 >= {total_weight} * {percent:d}) AS {name}"
        )
        for name, percent in percentiles.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum(weight).alias(weight), *percentile_exprs
    )


def _build_window_expressions(
    keys: Sequence[str], order_col: str, aggregates: Mapping[str, RunningAggregate]
) -> list[str]:
    return [
        f"{agg.function}({agg.value}) OVER (PARTITION BY {', '.join(keys)}"
        f" ORDER BY {order_col} {'DESC' if agg.later else 'ASC'}"
        f" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {name}"
        for name, agg in aggregates.items()
    ]
