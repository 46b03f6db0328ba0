"""SQL builders that flatten a nested object or array into a map from paths to decoded values.

A *path* joins field names with ``.`` and puts array indices in brackets: ``seen[0].at``. Any ``.``,
``[`` or backslash in a name is escaped with a backslash. Each container has its own entry, which
precedes those of its children. Neither the map's type nor the size of the generated SQL depends
on the data's field names or nesting depth.
"""

from __future__ import annotations

from collections.abc import Callable

from doclake.functions import values
from doclake.functions.sql_text import let, named_struct, quote_text, unless_null

_SPECIAL = quote_text(r"[.\[\\]")
_ESCAPED = quote_text(r"(?s)\\(.)")
_STEP = quote_text(r"(?s)\[\d+\]|\.(?:[^.\[\\]|\\.)*+")


def flatten(value: str, kind: str, decode: Callable[[str], str]) -> str:
    """Flatten a VARIANT ``object`` or ``array`` into a map, applying ``decode`` to each value.

    SQL expressions cannot recurse, so each iteration expands one nesting level until all containers
    are expanded. There is one iteration per nested opening bracket, so flat or missing values need
    none.
    """

    def build_entry(path: str, child: str, is_expanded: str = "false") -> str:
        return named_struct({"path": path, "value": child, "is_open": is_expanded})

    def expand_object(parent: str, prefix: str) -> str:
        escaped_name = rf"regexp_replace(_member.key, {_SPECIAL}, '\\\\$0')"
        entry = build_entry(f"concat({prefix}, {escaped_name})", "_member.value")
        return f"transform(map_entries({values.members(parent)}), _member -> {entry})"

    def expand_array(parent: str, prefix: str) -> str:
        entry = build_entry(f"concat({prefix}, '[', string(_position), ']')", "_item")
        return f"transform({values.elements(parent)}, (_item, _position) -> {entry})"

    children = expand_object("_entry.value", "_entry.path, '.'"), expand_array(
        "_entry.value", "_entry.path"
    )
    expanded = (
        f"concat(array({build_entry('_entry.path', '_entry.value', 'true')}),"
        f" IF(_entry.is_open, array(), coalesce({', '.join(children)}, array())))"
    )
    bracket_count = f"regexp_count(to_json({value}), {quote_text(r'[{\[]')})"
    flattened = (
        f"reduce(array_repeat(0, least({bracket_count}, {values.MAX_NESTING}) - 1),"
        f" {(expand_object if kind == 'object' else expand_array)(value, quote_text(''))},"
        " (_entries, _round) -> IF(array_contains(_entries.is_open, false),"
        f" flatten(transform(_entries, _entry -> {expanded})), _entries),"
        " _entries -> map_from_arrays("
        f"_entries.path, transform(_entries.value, _inner -> {decode('_inner')})))"
    )
    return unless_null(value, flattened)


def to_json(path_map: str, kind: str, scalar_json: Callable[[str], str]) -> str:
    """Serialize a map built by :func:`flatten` back to a JSON ``object`` or ``array``.

    Each map value is a struct whose ``object`` or ``array`` field is set for containers. A path's
    segments determine which brackets are open, and the next path determines how many stay open.
    """
    opening, closing, prefix = ("{", "}", ".") if kind == "object" else ("[", "]", "")
    steps = f"regexp_extract_all(concat('{prefix}', _pair.key), {_STEP}, 0)"
    entries = f"transform(map_entries({path_map}), _pair -> struct({steps} AS steps, _pair.value))"

    last_step = "element_at(_entry.steps, -1)"
    key = f"to_json(CAST(regexp_replace(substring({last_step}, 2), {_ESCAPED}, '$1') AS VARIANT))"
    brackets = "nvl2(_entry.value.object, '{}', nvl2(_entry.value.array, '[]', ''))"
    closers = "array_join(transform(_entry.steps, _step -> IF(_step LIKE '[%', ']', '}')), '')"
    next_depth = "array_size(get(_entries, _number + 1).steps)"
    entry_json = (
        f"concat(IF({last_step} LIKE '[%', '', concat({key}, ':')),"
        f" coalesce(nullif(left({brackets}, 1), ''), {scalar_json('_entry.value')}, 'null'),"
        f" reverse(substring(concat({closers}, right({brackets}, 1)), coalesce({next_depth}, 1) + 1)),"
        f" IF({next_depth} <= size(_entry.steps), ',', ''))"
    )
    body = f"array_join(transform(_entries, (_entry, _number) -> {entry_json}), '')"
    return let("_entries", entries, f"concat('{opening}', {body}, '{closing}')")
