"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from doclake.operators.rows import create_report_df
from doclake.sources.collections import JsonLinesSource
from doclake.storage.warehouse import FolderTable, Table


def text_of(document: object) -> str | None:
    """Serialize a dict to a JSON line. Strings and None are returned unchanged."""
    return (
        json.dumps(document, ensure_ascii=False)
        if isinstance(document, dict)
        else document
    )


def make_lines_df(
    spark: SparkSession, *documents: object, first_line: int = 0
) -> DataFrame:
    """Create a DataFrame with one row per document and sequential line IDs."""
    rows = enumerate(map(text_of, documents), start=first_line)
    return create_report_df(spark, rows, "line_id bigint, doc string")


def comparable(value: object) -> object:
    """Normalize to a hashable value, with UTC timestamps and floats at 12 significant digits."""
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return value


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    expected_in_utc: bool = False,
) -> None:
    """Assert that the rows match, ignoring order but counting duplicates.

    Naive timestamps are treated as local time, which is how Spark returns them. Set
    ``expected_in_utc`` to treat the expected timestamps as UTC instead.
    """
    if expected_in_utc:
        expected = ([_as_utc(value) for value in row] for row in expected)
    actual_counts = Counter(
        map(comparable, actual.collect() if isinstance(actual, DataFrame) else actual)
    )
    expected_counts = Counter(map(comparable, expected))
    unexpected = sorted((actual_counts - expected_counts).elements(), key=repr)[:5]
    missing = sorted((expected_counts - actual_counts).elements(), key=repr)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def write_jsonl_source(
    root: Path, *documents: object, folder: str = "shop/orders"
) -> JsonLinesSource:
    """Write the documents to a collection's JSON Lines file, overwriting it if it exists."""
    (root / folder).mkdir(parents=True, exist_ok=True)
    text = "".join(f"{text_of(document)}\n" for document in documents)
    (root / folder / "part-0.jsonl").write_text(text, encoding="utf-8")
    return JsonLinesSource(str(root))


def inject_publish_failures(
    monkeypatch: pytest.MonkeyPatch, table: Table, times: int = 1
) -> None:
    """Make the table's next ``times`` publish calls fail after their data has been written."""
    original_publish = FolderTable.publish
    failures = [OSError("made-up failure")] * times

    def publish_or_fail(self: FolderTable, *args: object) -> None:
        if failures and self.path() == table.path():
            raise failures.pop()
        original_publish(self, *args)

    monkeypatch.setattr(FolderTable, "publish", publish_or_fail)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _as_utc(value: object) -> object:
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
