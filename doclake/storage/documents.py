"""Read published document tables using a declared schema, regardless of the inferred types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doclake.functions.fields import Fields
from doclake.operators.schemas import DocumentSchema
from doclake.storage import files
from doclake.storage.warehouse import Table


def get_stored_schema(table: Table) -> DocumentSchema:
    """Return the schema stored when the document table was last published."""
    state = table.state()
    if "schema" not in state:
        raise ValueError(f"{table.identifier} was not published from JSON documents")
    return DocumentSchema.from_state(state)


def read_fields(
    table: Table, fields: Fields, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Read declared fields from a catalog table, keeping ``passthrough_columns`` unchanged.

    The result is the same whether a field is stored as a typed column, a mixed-type column or has
    no column, so reports keep working when a refresh changes the table's schema. A collection that
    has always been empty has a marker instead of a table and returns an empty DataFrame.
    """
    is_published = table.is_registered() or table.attach()
    if not is_published and files.exists(table.spark, table.marker_path):
        return DocumentSchema().read(table.spark.range(0), fields)
    return get_stored_schema(table).read(table.read(), fields, passthrough_columns)
