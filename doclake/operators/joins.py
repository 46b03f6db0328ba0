"""A salted many-to-one join for skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup(
    fact_df: DataFrame, dimension_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join ``fact_df`` to a ``dimension_df`` of any size with one row per ``join_key``.

    Adaptive query execution cannot split a skewed join whose other side has just been aggregated.
    Instead, fact rows are salted by hashing the ``salt_by`` column, and each dimension row is
    replicated once per salt used by its key: many times for a hot key and once for a rare one.
    """
    n_salts = 4 * fact_df.sparkSession.sparkContext.defaultParallelism
    salted_facts = fact_df.selectExpr(
        "*", f"pmod(xxhash64({salt_by}), {n_salts}) AS _salt"
    )
    replicated_dimension = dimension_df.join(
        salted_facts.select(join_key, "_salt").distinct(), join_key
    )
    return salted_facts.join(replicated_dimension, [join_key, "_salt"], "left").drop(
        "_salt"
    )
