"""Field-level reconciliation of a table with its source, to catch data loss that row counts miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclake.functions.contents import count_values
from doclake.functions.conversions import as_json
from doclake.functions.fields import column_names
from doclake.functions.sql_text import named_struct, quote_name
from doclake.functions.text import format_path
from doclake.operators.schemas import DocumentSchema


def reconcile_fields(
    lines: DataFrame, table_df: DataFrame, schema: DocumentSchema
) -> DataFrame:
    """Count the non-null ``source_values``, ``bad_tags`` and ``table_values`` for each ``path``.

    A path ``matches`` if invalid type tags account for the whole difference. Table rows are
    serialized back to documents and counted the same way as the source, so every value is included
    whether it is stored in its own column, a mixed-type field or a map. An id counts as one value.
    """
    column_mapping = zip(
        column_names(schema.fields).values(), map(quote_name, schema.columns.values())
    )
    struct_df = table_df.selectExpr(f"{named_struct(dict(column_mapping))} AS document")
    serialized_df = struct_df.selectExpr(f"{as_json('document', schema.fields)} AS doc")
    source_counts = count_values(lines).toDF("steps", "source_values", "bad_tags")
    table_counts = count_values(serialized_df).selectExpr(
        "steps", "n - n_bad AS table_values"
    )
    id_fields = [name for name, field in schema.fields.items() if field == "id"]
    count_cols = ("source_values", "bad_tags", "table_values")
    return (
        source_counts.unionByName(table_counts, allowMissingColumns=True)
        .filter((F.size("steps") == 1) | ~F.col("steps")[0].isin(id_fields))
        .groupBy("steps")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
        .selectExpr(f"{format_path('steps')} AS path", *count_cols)
        .withColumn(
            "matches",
            F.col("source_values") - F.col("bad_tags") == F.col("table_values"),
        )
    )
