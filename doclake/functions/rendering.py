"""SQL builders that serialize typed columns to plain JSON, Extended JSON and CSV cells."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from doclake.functions.sql_text import named_struct, quote_name, quote_text, unless_null

MILLISECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_NUMBER_TAGS = {
    ByteType: "$numberInt",
    ShortType: "$numberInt",
    IntegerType: "$numberInt",
    LongType: "$numberLong",
    FloatType: "$numberDouble",
    DoubleType: "$numberDouble",
    DecimalType: "$numberDecimal",
}


def base64_text(column: str) -> str:
    """Encode bytes as base64, removing the line breaks that Spark inserts into long output."""
    return rf"replace(base64({column}), '\r\n', '')"


def to_plain_json(
    column: str, timestamp_format: str = MILLISECOND_FORMAT, keep_nulls: bool = False
) -> str:
    """Serialize a struct, array or map to JSON with UTC timestamps, ignoring session settings."""
    options = (
        f"'timeZone', 'UTC', 'timestampFormat', {quote_text(timestamp_format)}, "
        f"'ignoreNullFields', '{str(not keep_nulls).lower()}'"
    )
    return f"to_json({column}, map({options}))"


def to_extended_json(schema: StructType) -> str:
    """Serialize a row to Extended JSON, preserving types for import into a document database."""
    members = {
        field.name: _add_type_tags(quote_name(field.name), field.dataType, 0)
        for field in schema
    }
    return to_plain_json(named_struct(members), keep_nulls=True)


def to_csv_cell(column: str, data_type: DataType) -> str:
    """Format a column for CSV: nested values as JSON, binary as base64 and timestamps in UTC."""
    if isinstance(data_type, (StructType, ArrayType, MapType, VariantType)):
        return to_plain_json(column, MICROSECOND_FORMAT)
    if isinstance(data_type, BinaryType):
        return base64_text(column)
    if isinstance(data_type, TimestampType):
        return f"get_json_object({to_plain_json(f'array({column})', MICROSECOND_FORMAT)}, '$[0]')"
    return _plain_text(column)


def _add_type_tags(column: str, data_type: DataType, depth: int) -> str:
    element = f"_element{depth}"
    if isinstance(data_type, ArrayType):
        tagged = _add_type_tags(element, data_type.elementType, depth + 1)
        return f"transform({column}, {element} -> {tagged})"
    if isinstance(data_type, MapType):
        tagged = _add_type_tags(element, data_type.valueType, depth + 1)
        return f"transform_values({column}, (_key{depth}, {element}) -> {tagged})"
    if isinstance(data_type, StructType):
        members = {
            field.name: _add_type_tags(
                f"{column}.{quote_name(field.name)}", field.dataType, depth
            )
            for field in data_type
        }
    elif type(data_type) in _NUMBER_TAGS:
        members = {_NUMBER_TAGS[type(data_type)]: _plain_text(column)}
    elif isinstance(data_type, BinaryType):
        members = {
            "$binary": named_struct({"base64": base64_text(column), "subType": "'00'"})
        }
    elif isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        millis = _plain_text(_epoch_millis(column, data_type))
        members = {"$date": named_struct({"$numberLong": millis})}
    else:
        return column
    return unless_null(column, named_struct(members))


def _epoch_millis(column: str, data_type: DataType) -> str:
    """Convert to epoch milliseconds, rounding down. DATE and TIMESTAMP_NTZ are treated as UTC."""
    if isinstance(data_type, TimestampType):
        return f"unix_millis({column})"
    utc_string = f"concat(CAST(CAST({column} AS TIMESTAMP_NTZ) AS STRING), 'Z')"
    return f"unix_millis(CAST({utc_string} AS TIMESTAMP_LTZ))"


def _plain_text(column: str) -> str:
    # Unlike CAST outside ANSI mode, try_cast never formats a decimal in scientific notation.
    return f"try_cast({column} AS STRING)"
