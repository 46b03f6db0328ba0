"""Helpers for building SQL expressions.

Expressions derived from a document's schema can have thousands of nodes. Generating them as SQL
strings takes one JVM call instead of one call per node.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence


def quote_name(*parts: str) -> str:
    """Quote an identifier, joining multiple parts into a qualified name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_text(text: str) -> str:
    """Quote a string literal so that neither escapes nor ``${variables}`` are expanded in it."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_literal_list(strings: Iterable[str]) -> str:
    """Build a comma-separated list of string literals."""
    return ", ".join(map(quote_text, strings))


def string_array_literal(strings: Iterable[str]) -> str:
    """Build an array literal of strings."""
    return f"array({string_literal_list(strings)})"


def coalesce(exprs: Sequence[str]) -> str:
    """Return SQL for the first non-null value among one or more expressions."""
    return exprs[0] if len(exprs) == 1 else f"coalesce({', '.join(exprs)})"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    pairs = (f"{quote_text(name)}, {expr}" for name, expr in fields.items())
    return f"named_struct({', '.join(pairs)})"


def unless_null(expr: str, result: str) -> str:
    """Return null if ``expr`` is null, else ``result``, so that rebuilt null structs stay null."""
    return f"IF({expr} IS NULL, NULL, {result})"


def let(variable: str, expr: str, body: str) -> str:
    """Evaluate ``expr`` once and bind it to ``variable`` for reuse in ``body``."""
    return f"transform(array({expr}), {variable} -> {body})[0]"


def evaluate_once(expr: str, alias: str) -> str:
    """Build a select expression that evaluates an expensive ``expr`` only once.

    Predicate pushdown inlines a projected expression into every filter that references it.
    Wrapping the expression in a generator prevents this.
    """
    return f"explode(array({expr})) AS {alias}"
