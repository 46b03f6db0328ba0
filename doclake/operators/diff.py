"""Compare two exports of a collection to show how a refresh would change each document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions.contents import changed_fields
from doclake.operators.documents import read_latest_documents


def diff_exports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify the latest document for each id as ``added``, ``removed``, ``changed`` or ``same``.

    ``changed_fields`` lists the top-level fields that differ at any depth. Values are compared
    after decoding: key order and type tag format are ignored, numbers compare by value, and nulls,
    missing fields and invalid tags are treated as equal. Only documents whose raw JSON differs
    are compared field by field.
    """
    old_docs = read_latest_documents(old, {}, ["doc"]).selectExpr(
        "_id", "doc AS before"
    )
    new_docs = read_latest_documents(new, {}, ["doc"]).selectExpr("_id", "doc AS after")
    before, after = F.col("before"), F.col("after")
    changed_names = changed_fields(
        F.when(before != after, before), F.when(before != after, after)
    )
    is_changed = F.array_size("names") > 0
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(is_changed, "changed")
        .otherwise("same")
    )
    return (
        old_docs.join(new_docs, "_id", "full")
        .withColumn("names", F.array_remove(changed_names, "_id"))
        .select(
            "_id",
            change_type.alias("change"),
            F.when(is_changed, F.array_join("names", ",")).alias("changed_fields"),
        )
    )
