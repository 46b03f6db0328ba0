"""SQL builders that decode a VARIANT document value with strict type checking.

JSON has no date, decimal, ObjectId or binary types, so exports encode them as *tags*: objects with
a single ``$``-prefixed key, as in Extended JSON. A *bad tag* has an invalid payload; it keeps its
kind and decodes to null. Values are never coerced: the string ``"12"`` is not read as a number.

A value's *form* is its encoding: :data:`PLAIN`, a tag's ``route``, or :data:`MALFORMED`. When
schema inference has determined a field's ``forms``, these functions skip the checks for all others.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from doclake.functions.sql_text import (
    coalesce,
    quote_name,
    quote_text,
    string_array_literal,
    string_literal_list,
    unless_null,
)


class Tag(NamedTuple):
    """An Extended JSON encoding of a ``kind`` as a tagged string.

    ``route`` is the dotted path to the string payload, ``spelling`` is the regex it must match,
    and ``conversion`` is the SQL template that converts it to a value.
    """

    kind: str
    route: str
    spelling: str
    conversion: str

    def member_type(self, payload_type: str) -> str:
        """Return the DDL for this tag as a struct field."""
        outer, *inner = map(quote_name, self.route.split("."))
        return f"{outer}: " + (
            f"STRUCT<{inner[0]}: {payload_type}>" if inner else payload_type
        )

    def read_parsed(self, struct: str) -> str:
        """Decode this tag from a struct parsed with :meth:`member_type`; null if invalid."""
        payload = self._content(struct)
        return f"IF({payload} RLIKE {self._whole}, {self.conversion.format(payload)}, NULL)"

    def read(self, value: str) -> str:
        """Decode this tag from a VARIANT; null if invalid. The expensive cast is emitted once."""
        payload = self._content(
            cast(value, f"STRUCT<{self.member_type(ONLY_STRINGS)}>")
        )
        return self.conversion.format(
            f"get(regexp_extract_all({payload}, {self._whole}, 0), 0)"
        )

    def _content(self, struct: str) -> str:
        return f"CAST({struct}.{quote_name(*self.route.split('.'))} AS STRING)"

    @property
    def _whole(self) -> str:
        return quote_text(rf"\A(?:{self.spelling})\z")


_INTEGER = r"[+-]?\d{1,38}"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?"
_OFFSET = r"Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?"
_DAY = r"(?!0000)\d\d\d\d-(?:0[1-9]|1[0-2])-(?:[12]\d|0[1-9]|3[01])"
_INSTANT = rf"{_DAY}T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:{_OFFSET})"
_EPOCH_MILLIS = r"[+-]?\d{1,15}"
_BASE64 = r"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"

# Prefixes of payloads that may be well-formed but still overflow or be invalid calendar dates.
_MAYBE_OUT_OF_RANGE = r"[+-]?\d{19}|\d{4}-(?:02-29|02-3|(?:0[469]|11)-31)"

_ESCAPED_DOLLAR = r"\u0024"

# Spark requires seconds in timestamps with an offset, so insert them at position 17 if missing.
_WITH_SECONDS = "regexp_replace({}, '^(?=[Z+-])', ':00', 17)"

# Supported Extended JSON tags. Decimals remain strings here because their precision depends on the
# target column type.
TAGS = (
    Tag("objectid", "$oid", r"[0-9a-fA-F]{24}", "{}"),
    Tag("integer", "$numberInt", _INTEGER, "try_cast({} AS BIGINT)"),
    Tag("integer", "$numberLong", _INTEGER, "try_cast({} AS BIGINT)"),
    Tag("double", "$numberDouble", f"{_NUMBER}|NaN|-?Infinity", "CAST({} AS DOUBLE)"),
    Tag("decimal", "$numberDecimal", _NUMBER, "{}"),
    Tag("date", "$date", _INSTANT, f"try_cast({_WITH_SECONDS} AS TIMESTAMP_LTZ)"),
    Tag(
        "date",
        "$date.$numberLong",
        _EPOCH_MILLIS,
        "timestamp_millis(CAST({} AS BIGINT))",
    ),
    Tag("binary", "$binary.base64", _BASE64, "unbase64({})"),
)

TAG_KINDS = {tag.route.split(".")[0]: tag.kind for tag in TAGS}

SCALAR_KINDS = (
    "string",
    "objectid",
    "integer",
    "decimal",
    "double",
    "boolean",
    "date",
    "binary",
)
NUMBER_KINDS = ("integer", "double", "decimal")
KEY_KINDS = ("objectid", "string", "integer")

# Limits of Spark's JSON parser. A line that exceeds any of them is a corrupt record.
MAX_NESTING = 998
MAX_NUMBER_DIGITS = 1000
MAX_NAME_LENGTH = 50_000

# Forms for an untagged value and for a tag with no string payload at the expected path.
PLAIN = "plain"
MALFORMED = "malformed"

# Every VARIANT can be cast to STRING, but only a string can be cast to this type.
ONLY_STRINGS = "BINARY"

Forms = Collection[str] | None

# Kinds of untagged values, keyed by VARIANT type name prefix. VARIANT stores fractional numbers
# as either DECIMAL or DOUBLE.
_PLAIN_KINDS = {
    "VOID": "null",
    "BOOL": "boolean",
    "STRI": "string",
    "BIGI": "integer",
    "DOUB": "double",
    "DECI": "double",
    "ARRA": "array",
    "OBJE": "object",
}


def cast(value: str, sql_type: str) -> str:
    """Cast a VARIANT to ``sql_type``, with null for each part that cannot be cast.

    Field access also uses casts, because Spark handles a missing path with an exception, which
    costs several times as much as reading the value.
    """
    return f"try_variant_get({value}, '$', {quote_text(sql_type)})"


def members(value: str) -> str:
    """Return an object's members as a map of VARIANTs; null for tags and non-objects."""
    return f"IF({tag_kind(value)} IS NULL, {cast(value, 'MAP<STRING, VARIANT>')}, NULL)"


def get_member(value: str, name: str) -> str:
    """Return the named member of an object as a VARIANT; null for tags and non-objects."""
    member_map = (
        members(value) if name in TAG_KINDS else cast(value, "MAP<STRING, VARIANT>")
    )
    return f"{member_map}[{quote_text(name)}]"


def elements(value: str) -> str:
    """Return an array's elements as VARIANTs; null for non-arrays."""
    return cast(value, "ARRAY<VARIANT>")


def tag_kind(value: str) -> str:
    """Return a tag's kind, even if its payload is invalid; null for untagged values."""
    kinds = ", ".join(
        f"{string_array_literal([name])}, '{kind}'" for name, kind in TAG_KINDS.items()
    )
    return f"try_element_at(map({kinds}), {_member_names(value)})"


def kind_of(value: str) -> str:
    """Return the value's kind: ``null`` for an explicit JSON null, SQL NULL for a missing value."""
    kinds = ", ".join(f"'{prefix}', '{kind}'" for prefix, kind in _PLAIN_KINDS.items())
    return f"coalesce({tag_kind(value)}, map({kinds})[{_type_prefix(value)}])"


def read_scalar(
    value: str, kinds: Sequence[str], sql_type: str, forms: Forms = None
) -> str:
    """Decode a tagged or untagged value as ``sql_type``; null if its kind is not in ``kinds``."""
    tags = [tag for tag in tags_for_forms(forms) if tag.kind in kinds]
    prefixes = [prefix for prefix, kind in _PLAIN_KINDS.items() if kind in kinds]
    plain = f"CAST(NULL AS {sql_type})"
    if prefixes == ["STRI"]:
        plain = f"CAST({cast(value, ONLY_STRINGS)} AS STRING)"
    elif prefixes and (forms is None or PLAIN in forms):
        plain = f"IF({_type_prefix(value)} IN ({string_literal_list(prefixes)}), {cast(value, sql_type)}, NULL)"
    if not tags:
        return plain
    tagged = coalesce([f"try_cast({tag.read(value)} AS {sql_type})" for tag in tags])
    return f"IF(array_size({_member_names(value)}) = 1, {tagged}, {plain})"


def read_known_kind(value: str, kind: str, sql_type: str, forms: Forms = None) -> str:
    """Like :func:`read_scalar`, but skip type checks for a value known to be null or ``kind``."""
    tags = [tag for tag in tags_for_forms(forms) if tag.kind == kind]
    casts = [f"try_cast({tag.read(value)} AS {sql_type})" for tag in tags]
    if kind in _PLAIN_KINDS.values() and (forms is None or PLAIN in forms):
        casts.insert(0, cast(value, sql_type))
    return coalesce(casts or [f"CAST(NULL AS {sql_type})"])


def id_text(value: str, forms: Forms = None) -> str:
    """Normalize a key or reference of any kind to a string join key.

    ObjectIds become hex strings, strings are unchanged, integers become decimal strings, and
    anything else becomes compact JSON with sorted keys. Nulls and bad tags become null.
    """
    scalar = read_scalar(value, KEY_KINDS, "STRING", forms)
    return unless_null(value, coalesce([scalar, _fallback_key(value, forms)]))


def double_json(number: str) -> str:
    """Serialize a DOUBLE as a JSON number if it is finite, otherwise as a ``$numberDouble`` tag."""
    tagged = quote_text(r'{"\$numberDouble":"$1"}')
    return f"regexp_replace(CAST({number} AS STRING), '^(NaN|-?Infinity)$', {tagged})"


def may_contain_bad_tag(text: str) -> str:
    """Build a cheap prefilter on JSON text, false only if every ``$`` key starts a valid tag."""
    valid_patterns = []
    for tag in TAGS:
        key_pattern = re.escape(tag.route[1:].replace(".", '":{"'))
        valid_patterns.append(
            f'{key_pattern}":"(?!{_MAYBE_OUT_OF_RANGE})(?:{tag.spelling})"'
        )
    suspect_pattern = quote_text(rf'"\$(?!{"|".join(valid_patterns)})')
    return f"{text} RLIKE {suspect_pattern} OR contains({text}, {quote_text(_ESCAPED_DOLLAR)})"


def tags_for_forms(forms: Forms) -> list[Tag]:
    """Return the tags that a field with the given forms may contain."""
    return [tag for tag in TAGS if forms is None or tag.route in forms]


def _member_names(value: str) -> str:
    # Cast to empty structs so that Spark does not materialize the map values.
    return f"map_keys({cast(value, 'MAP<STRING, STRUCT<>>')})"


def _type_prefix(value: str) -> str:
    return f"substring(schema_of_variant({value}), 1, 4)"


def _fallback_key(value: str, forms: Forms) -> str:
    """Serialize a key as compact JSON; null for nulls, bad tags and tags of :data:`KEY_KINDS`."""
    is_excluded = f"is_variant_null({value})"
    if forms is None or set(forms) - {PLAIN}:
        tags = (tag for tag in tags_for_forms(forms) if tag.kind not in KEY_KINDS)
        null_checks = (f"{tag.read(value)} IS NULL" for tag in tags)
        is_excluded += " OR " + " AND ".join(
            [f"{tag_kind(value)} IS NOT NULL", *null_checks]
        )
    return f"IF({is_excluded}, NULL, {_compact_json(value)})"


def _compact_json(value: str) -> str:
    """Serialize a VARIANT as compact JSON, restoring the ``.0`` Spark drops from values like 4.0.

    Field types are looked up by name in the VARIANT's schema, which is temporarily appended to the
    JSON. Array elements have no individual types, so their ``.0`` cannot be restored.
    """
    zero_scale_decimal = r"DECIMAL\((?:\d|1[0-8]),0\)"
    member_pattern = rf'"([^"]*)":-?\d++(?=[,}}].*\n.*[< ]`?\1`?: {zero_scale_decimal})'
    pattern = rf"\A-?\d++(?=\n{zero_scale_decimal})|{member_pattern}"
    annotated = rf"concat(to_json({value}), '\n', schema_of_variant({value}))"
    return rf"substring_index(regexp_replace({annotated}, {quote_text(pattern)}, '$0.0'), '\n', 1)"
