"""Key normalization, duplicate key detection and referential integrity checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions.sql_text import evaluate_once
from doclake.functions.values import KEY_KINDS, id_text, kind_of, read_scalar
from doclake.operators.documents import read_documents, read_members
from doclake.storage.scratch import materialize


def normalize_ids(
    lines: DataFrame, passthrough_cols: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Return each document's key type as ``id_kind`` and the key's string form as ``_id``.

    No rows are dropped or deduplicated, even if keys of different types yield the same string.
    """
    return read_documents(lines, {"_id": "value"}, passthrough_cols).selectExpr(
        *passthrough_cols,
        f"coalesce({kind_of('_id')}, 'absent') AS id_kind",
        f"{id_text('_id')} AS _id",
    )


def find_id_collisions(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find duplicate ids within each ``by`` group and classify their ``cause``.

    The cause is ``cast`` if the keys only became equal as strings, ``repeat`` if the documents have
    identical text, and ``versions`` otherwise. Documents are compared using two 64-bit hashes to
    avoid shuffling their text.
    """
    hashed_lines = lines.selectExpr(
        "*", "xxhash64(doc) AS hash_a", "xxhash64(1, doc) AS hash_b"
    )

    def has_multiple_values(expr: str) -> str:
        return f"min({expr}) != max({expr})"

    cause_sql = f"""
        CASE WHEN {has_multiple_values("xxhash64(id_kind)")} THEN 'cast'
             WHEN {has_multiple_values("hash_a")} OR {has_multiple_values("hash_b")} THEN 'versions'
             ELSE 'repeat' END"""
    return (
        normalize_ids(hashed_lines, [*by, "line_id", "hash_a", "hash_b"])
        .groupBy(*by, "_id")
        .agg(
            F.count("_id").alias("n_documents"),
            F.max("line_id").alias("last_line_id"),
            F.expr(cause_sql).alias("cause"),
        )
        .filter("n_documents > 1")
    )


def find_dangling_references(
    df: DataFrame, foreign_key: str, target_df: DataFrame
) -> DataFrame:
    """Find ``foreign_key`` values with no matching ``_id`` in ``target_df``, with row counts.

    Both sides are reduced to one row per key before the join, so hot keys cannot skew it.
    """
    return (
        df.filter(F.col(foreign_key).isNotNull())
        .groupBy(F.col(foreign_key).alias("missing_id"))
        .agg(F.count("*").alias("n_rows"), F.min("_id").alias("first_id"))
        .join(
            target_df.selectExpr("_id AS missing_id").distinct(),
            "missing_id",
            "left_anti",
        )
    )


def discover_references(
    lines: DataFrame, min_match_rate: float = 0.8, min_distinct_values: int = 10
) -> DataFrame:
    """Find top-level fields of each ``collection`` that are likely foreign keys to a ``target``.

    Documents declare no foreign keys, so this shows how to join their tables. A field is reported
    if it has at least ``min_distinct_values`` distinct values and at least ``min_match_rate`` of
    them are ids of the target. Values are deduplicated before the join, so each matches at most one
    id per collection.
    """
    distinct_values = materialize(
        read_members(lines, ["collection"])
        .selectExpr("collection", "explode(members) AS (field_name, member)")
        .selectExpr(
            "*", evaluate_once(read_scalar("member", KEY_KINDS, "STRING"), "value")
        )
        .filter("value IS NOT NULL")
        .select("collection", "field_name", "value")
        .distinct()
    )
    field_keys = ["collection", "field_name"]
    candidates = distinct_values.filter("field_name != '_id'")
    target_ids = distinct_values.filter("field_name = '_id'").selectExpr(
        "collection AS target", "value"
    )
    match_counts = (
        candidates.join(target_ids, "value").groupBy(*field_keys, "target").count()
    )
    return (
        candidates.groupBy(*field_keys)
        .agg(F.count("*").alias("n_values"))
        .join(match_counts, field_keys)
        .selectExpr(
            *field_keys,
            "target",
            "n_values",
            "count AS n_matched",
            "count / n_values AS share",
        )
        .filter(
            (F.col("n_values") >= min_distinct_values)
            & (F.col("share") >= min_match_rate)
        )
    )
