"""Approximate data profiling using fixed-size sketches or sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions.contents import count_fields, count_scalars
from doclake.functions.sql_text import evaluate_once
from doclake.functions.text import join_sorted_names
from doclake.functions.values import KEY_KINDS, read_scalar
from doclake.operators.documents import read_documents, read_members
from doclake.storage.scratch import materialize_with_metrics

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# The percentile rank error is at most 1/2000 of a group's row count.
_PERCENTILE_ACCURACY = 2000


def estimate_field_counts(
    lines: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return each field path's kinds and estimated document count from a ``fraction`` of the lines.

    Sampling uses a hash of ``line_id``, so a retried task selects the same lines.
    """
    sample = lines.filter(
        f"pmod(xxhash64(line_id, {seed:d}), 1000000) < {round(fraction * 1e6)}"
    )
    return (
        count_fields(sample)
        .filter("path IS NOT NULL")
        .groupBy("path")
        .agg(
            F.expr(join_sorted_names("collect_set(kind)")).alias("kinds"),
            F.rint(F.sum("n_holders") / fraction).cast("bigint").alias("est_documents"),
        )
    )


def estimate_field_cardinality(lines: DataFrame) -> DataFrame:
    """Return the exact count and approximate distinct count of valid scalars per field path."""
    sketch = F.hll_sketch_agg(F.xxhash64("kind", "text"), _HLL_LOG_REGISTERS)
    return (
        count_scalars(lines)
        .selectExpr("path", "kind", "n", "posexplode(texts) AS (position, text)")
        .groupBy("path")
        .agg(
            F.expr("sum(IF(position = 0, n, 0)) AS n_values"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )
    )


def profile_document_sizes(
    lines: DataFrame, group_by: Sequence[str], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return exact document and byte counts and approximate size percentiles for each group."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    with_sizes = lines.selectExpr(
        *group_by, "doc", "CAST(octet_length(doc) AS BIGINT) AS n_bytes"
    )
    return (
        read_documents(with_sizes, {}, [*group_by, "n_bytes"])
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("n_documents"),
            F.sum("n_bytes").alias("total_bytes"),
            F.expr(
                f"percentile_approx(n_bytes, array({quantiles}), {_PERCENTILE_ACCURACY}) AS sizes"
            ),
        )
        .selectExpr(
            "* EXCEPT (sizes)",
            *(
                f"sizes[{i}] AS p{percentile}_bytes"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_values(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the frequent strings, integers and object ids (heavy hitters) of each top-level field.

    Returns every value that occurs in at least ``min_share`` of all documents, and none below half
    that threshold. The frequent-items sketch for each field overcounts by less than a fifth of
    ``min_share``.
    """
    value_expr = read_scalar("member", KEY_KINDS, "STRING")
    # Add a null-keyed sentinel entry to every document to count documents in the same pass.
    sentinel = "array(struct(CAST(NULL AS STRING) key, CAST('' AS VARIANT) value))"
    top_k_expr = (
        f"approx_top_k(field_value, {round(2 / min_share)}, {round(20 / min_share)})"
    )
    top_values = (
        read_members(lines)
        .selectExpr(
            f"inline(concat(map_entries(members), {sentinel})) AS (field_name, member)"
        )
        .selectExpr("field_name", evaluate_once(value_expr, "field_value"))
        .filter("field_value IS NOT NULL")
        .groupBy("field_name")
        .agg(F.count("*").alias("n_documents"), F.expr(f"{top_k_expr} AS leaders"))
    )
    materialized, metrics = materialize_with_metrics(
        top_values, documents="coalesce(max(n_documents), 0)"
    )
    return (
        materialized.filter("field_name IS NOT NULL")
        .selectExpr("field_name", "inline(leaders) AS (field_value, approx_documents)")
        .filter(F.col("approx_documents") >= 0.75 * min_share * metrics["documents"])
    )
