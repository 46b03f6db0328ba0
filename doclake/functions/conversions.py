"""SQL builders that convert a decoded column from one field declaration to another."""

from __future__ import annotations

import json

from doclake.functions import paths, values
from doclake.functions.fields import (
    ANY_SCALAR,
    CONTAINER_KINDS,
    SCALARS,
    Field,
    MixedField,
    column_names,
    column_type,
    struct_field_exprs,
    read_value,
)
from doclake.functions.rendering import base64_text
from doclake.functions.sql_text import (
    coalesce,
    let,
    named_struct,
    quote_name,
    quote_text,
    unless_null,
)


def convert(column: str, source: Field, target: Field, depth: int = 0) -> str:
    """Convert a column decoded as ``source``, as if its documents had been decoded as ``target``.

    Used to widen existing rows during schema evolution and to extract one kind from a mixed column.
    """
    typed_null = f"CAST(NULL AS {column_type(target)})"
    # Compare reprs because dict equality ignores field order, which matters for structs.
    if repr(source) == repr(target):
        return column
    if source == "value":
        return read_value(column, target)
    by_kind = _split_by_kind(column, source)
    if by_kind.keys().isdisjoint(_accepted_kinds(target)):
        return typed_null
    if isinstance(target, MixedField):
        members = {
            kind: convert(*by_kind.get(kind, ("NULL", "null")), field, depth)
            for kind, field in target.kinds.items()
        }
        coercions = {
            name: convert(column, source, name, depth) for name in target.readings
        }
        return unless_null(column, named_struct(members | coercions))
    if isinstance(source, MixedField):
        if target in source.readings.values():
            return f"{column}.{target}"
        exprs = (convert(*member, target, depth) for member in by_kind.values())
        return coalesce([expr for expr in exprs if expr != typed_null])
    if isinstance(source, list) and isinstance(target, list):
        element = f"_stored{depth}"
        converted = convert(element, source[0], target[0], depth + 1)
        return f"transform({column}, {element} -> {converted})"
    if isinstance(source, dict) and isinstance(target, dict):
        inputs = struct_field_exprs(column, source)
        members = {
            alias: convert(
                inputs.get(name, "NULL"), source.get(name, "null"), target[name], depth
            )
            for name, alias in column_names(target).items()
        }
        return unless_null(
            column, f"CAST({named_struct(members)} AS {column_type(target)})"
        )
    if _is_cast(source, target):
        return f"try_cast({column} AS {column_type(target)})"
    json_expr = as_json(column, source, depth)
    return let("_value", f"parse_json({json_expr})", read_value("_value", target))


def as_json(column: str, field: Field, depth: int = 0) -> str:
    """Serialize a decoded column to JSON, preserving kinds and omitting null struct fields."""
    if isinstance(field, MixedField):
        return coalesce(
            [as_json(*part, depth) for part in _split_by_kind(column, field).values()]
        )
    if isinstance(field, list):
        element = f"_stored{depth}"
        json_items = (
            f"transform({column}, {element} -> {as_json(element, field[0], depth + 1)})"
        )
        return f"concat('[', array_join({json_items}, ',', 'null'), ']')"
    if isinstance(field, dict):
        concat_args = ["','"]
        for name, column_name in sorted(column_names(field).items()):
            json_key = quote_text(json.dumps(name, ensure_ascii=False) + ":")
            json_value = as_json(
                f"{column}.{quote_name(column_name)}", field[name], depth
            )
            concat_args.append(f"concat({json_key}, {json_value})")
        return unless_null(
            column, f"concat('{{', concat_ws({', '.join(concat_args)}), '}}')"
        )
    if field in CONTAINER_KINDS:
        return paths.to_json(column, field, lambda entry: as_json(entry, ANY_SCALAR))
    if field in ("string", "text", "id"):
        return f"to_json(CAST({column} AS VARIANT))"
    if field in ("double", "number"):
        return values.double_json(column)
    if field == "objectid":
        return _wrap_in_template('{"$oid":"%s"}', column)
    if field == "decimal":
        return _wrap_in_template(
            '{"$numberDecimal":"%s"}', f"to_json(CAST({column} AS VARIANT))"
        )
    if field == "digits":
        return _wrap_in_template('{"$numberDecimal":"%s"}', column)
    if field == "binary":
        return _wrap_in_template(
            '{"$binary":{"base64":"%s","subType":"00"}}', base64_text(column)
        )
    if field == "date":
        return _date_json(column)
    return f"to_json({column})" if field == "value" else f"CAST({column} AS STRING)"


def _accepted_kinds(field: Field) -> tuple[str, ...]:
    """Return the kinds that a declaration accepts, with its primary kind first."""
    if isinstance(field, MixedField):
        return tuple(field.kinds)
    if not isinstance(field, str):
        return ("object",) if isinstance(field, dict) else ("array",)
    if field in ("id", "value"):
        return (*values.SCALAR_KINDS, *CONTAINER_KINDS)
    return SCALARS[field].kinds if field in SCALARS else (field,)


def _split_by_kind(column: str, field: Field) -> dict[str, tuple[str, Field]]:
    """Map each kind in a stored column to its SQL expression and field declaration."""
    if isinstance(field, MixedField):
        return {
            kind: (f"{column}.{quote_name(kind)}", spec)
            for kind, spec in field.kinds.items()
        }
    return {_accepted_kinds(field)[0]: (column, field)}


def _is_cast(source: Field, target: Field) -> bool:
    if target == "id":
        return source in values.KEY_KINDS
    return all(
        isinstance(field, str) and field in SCALARS for field in (source, target)
    )


def _date_json(column: str) -> str:
    # Epoch milliseconds cover the full year range, but only ISO strings preserve microseconds.
    epoch = _wrap_in_template(
        '{"$date":{"$numberLong":"%s"}}', f"CAST(unix_millis({column}) AS STRING)"
    )
    pattern = quote_text("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    options = f"map('timeZone', 'UTC', 'timestampFormat', {pattern})"
    iso = f"to_json({named_struct({'$date': column})}, {options})"
    return f"IF(unix_micros({column}) % 1000 != 0, {iso}, {epoch})"


def _wrap_in_template(template: str, expr: str) -> str:
    prefix, suffix = template.split("%s")
    return f"concat({quote_text(prefix)}, {expr}, {quote_text(suffix)})"
