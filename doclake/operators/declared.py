"""Read documents against a declared schema and surface the data that does not conform to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doclake.functions.fields import Fields, column_names, read_value
from doclake.functions.sql_text import quote_name, quote_text, string_array_literal
from doclake.functions.text import join_sorted_names
from doclake.functions.values import kind_of, members
from doclake.operators.documents import read_members

_VALUE_COLUMNS = {
    "text_value": "text",
    "number_value": "number",
    "flag_value": "boolean",
    "time_value": "date",
}


def scan_with_schema_violations(
    lines: DataFrame, fields: Fields, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document with its declared ``fields`` and top-level schema violations.

    ``misfit_fields`` lists the fields that read as null because of an invalid type tag or a type
    mismatch. ``unknown_fields`` lists the fields that are not declared.
    """
    columns = {
        name: quote_name(column) for name, column in column_names(fields, keep).items()
    }
    raw = {name: f"members[{quote_text(name)}]" for name in fields}
    value_exprs = (
        f"{read_value(raw[name], fields[name])} AS {columns[name]}" for name in fields
    )
    invalid_fields = ", ".join(
        f"IF({column} IS NULL AND {raw[name]} IS NOT NULL AND NOT is_variant_null({raw[name]}), "
        f"{quote_text(name)}, NULL)"
        for name, column in columns.items()
    )
    unknown_fields = f"array_except(map_keys(members), {string_array_literal(fields)})"
    return (
        read_members(lines, keep)
        .selectExpr("*", *value_exprs)
        .selectExpr(
            *keep,
            *columns.values(),
            f"{join_sorted_names(f'array({invalid_fields})')} AS misfit_fields",
            f"{join_sorted_names(unknown_fields)} AS unknown_fields",
        )
    )


def explode_members(df: DataFrame, column: str) -> DataFrame:
    """Explode the VARIANT object in ``column`` into one row per member, with ``name`` and ``kind``.

    Each value populates at most one of four typed columns, so the schema stays fixed regardless
    of which keys the documents contain. Non-object values produce no rows.
    """
    other_columns = [quote_name(name) for name in df.columns if name != column]
    exploded = df.selectExpr(
        *other_columns, f"explode({members(column)}) AS (name, member)"
    )
    return exploded.selectExpr(
        *other_columns,
        "name",
        f"{kind_of('member')} AS kind",
        *(
            f"{read_value('member', field)} AS {alias}"
            for alias, field in _VALUE_COLUMNS.items()
        ),
    )
