"""SQL builders that normalize names and labels for comparison."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters. Unlike ``lower``, this leaves non-ASCII characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def normalize_label(text: str) -> str:
    """Trim a free-text label and lowercase its ASCII letters. Blank labels become null."""
    return f"IF(trim({text}) = '', NULL, {lower_ascii(f'trim({text})')})"


def join_sorted_names(names: str) -> str:
    """Sort an array of names by code point and join them with commas."""
    return f"array_join(sort_array({names}), ',')"


def format_path(steps: str) -> str:
    """Format an array of field names as a path. A null entry denotes array elements (``[]``)."""
    segments = f"transform({steps}, _step -> coalesce(concat('.', _step), '[]'))"
    return f"substring(array_join({segments}, ''), 2)"
