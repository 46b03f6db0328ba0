"""Field declarations and SQL builders that decode documents into typed columns.

A declaration mirrors the structure of its document: a dict for an object, a one-element list for
an array, :class:`MixedField` for a field with multiple kinds, and a type name for anything else::

    {"_id": "id", "rating": "integer", "messages": [{"text": "string", "sent_at": "date"}]}

Valid type names are the keys of :data:`SCALARS`, plus:

``id``
    the string representation of a key or reference of any kind
``object``, ``array``
    an arbitrarily nested container, flattened into a map from paths to decoded values; see
    :mod:`doclake.functions.paths` and :data:`ANY_SCALAR`
``null``
    a field that has never had a value
``value``
    the raw VARIANT, for use with the expressions in :mod:`doclake.functions.values`
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from doclake.functions import paths, values
from doclake.functions.sql_text import (
    coalesce,
    let,
    named_struct,
    quote_name,
    unless_null,
)


class InferredField(NamedTuple):
    """A declared type name for a field whose values are known to use only the given ``forms``.

    This often lets the JSON parser build the column directly, without an intermediate VARIANT.
    """

    name: str
    forms: tuple[str, ...]


@dataclass(frozen=True)
class MixedField:
    """A union of ``kinds``, stored as a struct with one member per kind. Each value populates one.

    ``readings`` are extra members that coerce several kinds to a ``number`` or an ``id`` string.
    """

    kinds: dict[str, Field]
    readings: dict[str, Field]

    @property
    def members(self) -> dict[str, Field]:
        return self.kinds | self.readings


Field = str | InferredField | MixedField | list["Field"] | dict[str, "Field"]
Fields = dict[str, Field]


class ScalarType(NamedTuple):
    """A SQL column type and the value kinds it accepts."""

    sql_type: str
    kinds: tuple[str, ...]


# Narrower types come first. ``digits`` stores decimals as strings when DECIMAL would round them.
SCALARS = {
    "boolean": ScalarType("BOOLEAN", ("boolean",)),
    "string": ScalarType("STRING", ("string",)),
    "objectid": ScalarType("STRING", ("objectid",)),
    "text": ScalarType("STRING", ("string", "objectid")),
    "integer": ScalarType("BIGINT", ("integer",)),
    "decimal": ScalarType("DECIMAL(38,18)", ("decimal", "integer")),
    "digits": ScalarType("STRING", ("decimal",)),
    "double": ScalarType("DOUBLE", ("double", "integer")),
    "number": ScalarType("DOUBLE", ("double", "integer", "decimal")),
    "date": ScalarType("TIMESTAMP_LTZ", ("date",)),
    "binary": ScalarType("BINARY", ("binary",)),
}

CONTAINER_KINDS = ("object", "array")

# Struct fields of each map value in a flattened ``object`` or ``array``. Nested containers also
# have an ``object`` or ``array`` field that holds their number of direct children.
ANY_SCALAR = MixedField(
    {kind: "digits" if kind == "decimal" else kind for kind in values.SCALAR_KINDS},
    {"number": "number"},
)

# For each coercion of a mixed field: the kinds that can be cast directly, and the target SQL type.
_COERCIONS = {
    "number": (values.NUMBER_KINDS, "DOUBLE"),
    "id": (values.KEY_KINDS, "STRING"),
}

# When an object has at least this many fields of one type, they are decoded in a single loop to
# keep the query plan small for wide objects.
_LOOP_THRESHOLD = 4


def disambiguate_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Convert field names to unique, Spark-safe column names.

    Documents are case-sensitive and tables are not, so a name that collides case-insensitively with
    an earlier or ``reserved`` one gets a suffix: ``eventID``, ``eventId_2``. Empty names and names
    that would trigger SQL ``${variable}`` substitution get an underscore. All others are unchanged.
    """
    used, columns = set(map(_fold_case, reserved)), []
    for name in names:
        stem = name.replace("${", "$_{") or "_"
        candidates = itertools.chain(
            [stem], (f"{stem}_{n}" for n in itertools.count(2))
        )
        columns.append(
            next(column for column in candidates if _fold_case(column) not in used)
        )
        used.add(_fold_case(columns[-1]))
    return columns


def column_names(
    fields: Collection[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each field name to its column name; see :func:`disambiguate_names`."""
    return dict(zip(fields, disambiguate_names(fields, reserved)))


def struct_field_exprs(struct: str, fields: Fields) -> dict[str, str]:
    """Map each field name to SQL that selects it from ``struct`` by its column name."""
    return {
        name: f"{struct}.{quote_name(column)}"
        for name, column in column_names(fields).items()
    }


def column_type(field: Field) -> str:
    """Return the SQL type of a field's decoded column."""
    if isinstance(field, MixedField):
        return column_type(field.members)
    if isinstance(field, list):
        return f"ARRAY<{column_type(field[0])}>"
    if isinstance(field, dict):
        names = column_names(field)
        members = (
            f"{quote_name(names[name])}: {column_type(field[name])}" for name in field
        )
        return f"STRUCT<{', '.join(members)}>"
    if field in CONTAINER_KINDS:
        entry_fields = ANY_SCALAR.members | dict.fromkeys(CONTAINER_KINDS, "integer")
        return f"MAP<STRING, {column_type(entry_fields)}>"
    if field in SCALARS:
        return SCALARS[field].sql_type
    return "VARIANT" if field == "value" else "STRING"


def parsed_type(field: Field, renamed: bool = False) -> str:
    """Return the intermediate SQL type to parse a field into before :func:`decode`."""
    if isinstance(field, list):
        return f"ARRAY<{parsed_type(field[0], renamed)}>"
    if isinstance(field, dict):
        names = column_names(field).values() if renamed else field
        types = (parsed_type(member, renamed) for member in field.values())
        members = (
            f"{quote_name(name)}: {sql_type}" for name, sql_type in zip(names, types)
        )
        return f"STRUCT<{', '.join(members)}>"
    if _is_always_plain(field):
        return SCALARS[field.name].sql_type
    if tags := _exclusive_tags(field):
        return f"STRUCT<{', '.join(tag.member_type('STRING') for tag in tags)}>"
    return values.ONLY_STRINGS if field == "string" else "VARIANT"


def with_column_names(parsed: str, field: Field) -> str:
    """Recursively rename the struct fields of a parsed value using :func:`column_names`."""
    renamed_type = parsed_type(field, renamed=True)
    return (
        parsed
        if renamed_type == parsed_type(field)
        else f"CAST({parsed} AS {renamed_type})"
    )


def decode(parsed: str, field: Field, depth: int = 0) -> str:
    """Decode the type tags in a :func:`parsed_type` value that already uses its column names."""
    if isinstance(field, dict):
        return _decode_members(parsed, field, depth)
    if isinstance(field, list):
        element = f"_element{depth}"
        decoded = decode(element, field[0], depth + 1)
        return (
            parsed
            if decoded == element
            else f"transform({parsed}, {element} -> {decoded})"
        )
    if isinstance(field, MixedField):
        return _decode_mixed(parsed, field, {})
    if field in CONTAINER_KINDS:
        return paths.flatten(parsed, field, _decode_entry)
    if field == "value" or _is_always_plain(field):
        return parsed
    if field == "string":
        return f"CAST({parsed} AS STRING)"
    if tags := _exclusive_tags(field):
        sql_type = SCALARS[field.name].sql_type
        return coalesce(
            [f"try_cast({tag.read_parsed(parsed)} AS {sql_type})" for tag in tags]
        )
    is_known = isinstance(field, InferredField) and field.name in values.SCALAR_KINDS
    return (
        _read_known_kind(parsed, field.name, field)
        if is_known
        else _read_single(parsed, field)
    )


def read_value(value: str, field: Field) -> str:
    """Decode a VARIANT as ``field``. Mismatched parts become null without affecting the rest."""
    if isinstance(field, InferredField):
        return _read_single(value, field)
    if parsed_type(field) == "VARIANT":
        return decode(value, field)
    if not isinstance(field, dict):
        return decode(_cast_to_parsed_type(value, field), field)
    untagged = f"IF({values.tag_kind(value)} IS NULL, {_cast_to_parsed_type(value, field)}, NULL)"
    return let("_object", untagged, decode("_object", field))


def _cast_to_parsed_type(value: str, field: Field) -> str:
    return with_column_names(values.cast(value, parsed_type(field)), field)


def _read_single(value: str, field: str | InferredField) -> str:
    name, forms = field if isinstance(field, InferredField) else (field, None)
    if name == "null":
        return "CAST(NULL AS STRING)"
    if name == "id":
        return values.id_text(value, forms)
    sql_type, kinds = SCALARS[name]
    return values.read_scalar(value, kinds, sql_type, forms)


def _decode_entry(value: str) -> str:
    """Decode any VARIANT into a map value for a flattened ``object`` or ``array``."""
    sizes = {
        "object": f"bigint(array_size(map_keys({values.members(value)})))",
        "array": f"bigint(array_size({values.elements(value)}))",
    }
    return _decode_mixed(value, ANY_SCALAR, sizes)


def _decode_mixed(value: str, field: MixedField, extra_exprs: dict[str, str]) -> str:
    """Decode a mixed field, detecting its kind once so only the matching member is evaluated."""
    exprs = {
        kind: _read_known_kind(value, kind, spec) for kind, spec in field.kinds.items()
    } | extra_exprs
    guarded = {
        kind: f"IF(_kind = '{kind}', {sql}, NULL)" for kind, sql in exprs.items()
    }
    refs = {kind: f"_found.{quote_name(kind)}" for kind in guarded}

    members = {kind: refs[kind] for kind in field.kinds}
    for name, coercion in field.readings.items():
        kinds, sql_type = _COERCIONS[name]
        casts = [
            f"try_cast({refs[kind]} AS {sql_type})" for kind in kinds if kind in refs
        ]
        members[name] = coalesce(
            [*casts, read_value(value, coercion)] if name == "id" else casts
        )
    members |= {kind: refs[kind] for kind in extra_exprs}
    all_null = " AND ".join(f"{sql} IS NULL" for sql in refs.values())
    struct = let(
        "_found",
        named_struct(guarded),
        f"IF({all_null}, NULL, {named_struct(members)})",
    )
    return unless_null(value, let("_kind", values.kind_of(value), struct))


def _read_known_kind(value: str, kind: str, field: Field) -> str:
    """Like :func:`read_value`, but for a VARIANT known to be null or of ``kind``."""
    if isinstance(field, dict):
        return let(
            "_object", _cast_to_parsed_type(value, field), decode("_object", field)
        )
    if kind in CONTAINER_KINDS:
        return read_value(value, field)
    name, forms = field if isinstance(field, InferredField) else (field, None)
    return values.read_known_kind(value, kind, SCALARS[name].sql_type, forms)


def _is_always_plain(field: Field) -> bool:
    return (
        isinstance(field, InferredField)
        and field.name in SCALARS
        and field.forms == (values.PLAIN,)
    )


def _exclusive_tags(field: Field) -> list[values.Tag]:
    """Return a field's tags if all its values are tagged and each tag has a distinct outer key."""
    if not (isinstance(field, InferredField) and field.name in SCALARS):
        return []
    tags = values.tags_for_forms(field.forms)
    return (
        tags
        if len({tag.route.split(".")[0] for tag in tags}) == len(field.forms)
        else []
    )


def _decode_members(parsed: str, fields: Fields, depth: int) -> str:
    sources = {}
    members = {}
    columns_by_decoder = defaultdict(list)
    for name, column in column_names(fields).items():
        sources[column] = f"{parsed}.{quote_name(column)}"
        members[column] = decode(sources[column], fields[name], depth + 1)
        if members[column] != sources[column] and not isinstance(
            fields[name], (dict, list)
        ):
            columns_by_decoder[decode("_looping", fields[name])].append(column)
    if members == sources:
        return parsed

    loops, loops_var = {}, f"_looped{depth}"
    for decoder, columns in columns_by_decoder.items():
        if len(columns) >= _LOOP_THRESHOLD:
            loop, inputs = f"loop{len(loops)}", ", ".join(
                sources[column] for column in columns
            )
            loops[loop] = f"transform(array({inputs}), _looping -> {decoder})"
            members.update(
                {name: f"{loops_var}.{loop}[{i}]" for i, name in enumerate(columns)}
            )
    struct = named_struct(members)
    return unless_null(
        parsed, let(loops_var, named_struct(loops), struct) if loops else struct
    )


def _fold_case(name: str) -> str:
    return name.upper().lower()
