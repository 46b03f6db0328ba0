"""Round-trip tests for JSON and CSV exports."""

from __future__ import annotations

import csv
import json
import math
from datetime import datetime
from decimal import Decimal

import pytest

from doclake.operators.rows import create_report_df
from doclake.plans import tables
from doclake.sources.collections import JsonLinesSource, scan_collection
from doclake.storage.outputs import (
    read_csv_preview,
    write_csv_preview,
    write_tagged_json,
)
from tests.brute_force.documents import EPOCH, decode_value, is_type_tag, to_millis
from tests.brute_force.tables import encode_base64, tickets
from tests.helpers import assert_rows_equal
from tests.odd_data import SCHEMAS, TEXTS

COLUMNS = SCHEMAS["staged_tickets"].names


def _ticket_to_dict(ticket):
    return {name: getattr(ticket, name) for name in COLUMNS}


def _to_plain_json(value, keep_nulls=False):
    """Convert a value to its plain JSON form with exact numbers, decoding type tags first."""
    value = decode_value(value) if is_type_tag(value) else value
    if isinstance(value, dict):
        field_names = (name for name in value if keep_nulls or value[name] is not None)
        return [(name, _to_plain_json(value[name], keep_nulls)) for name in field_names]
    if isinstance(value, list):
        return [_to_plain_json(element, keep_nulls) for element in value]
    if isinstance(value, datetime):
        return value.isoformat(timespec="milliseconds").replace("+00:00", "Z")
    if isinstance(value, float):
        return Decimal(repr(value)) if math.isfinite(value) else json.dumps(value)
    return encode_base64(value) if isinstance(value, bytes) else value


def _parse_json_line(line):
    return json.loads(line, parse_float=Decimal, object_pairs_hook=list)


def _str_or_none(value):
    value = to_millis(value - EPOCH) if isinstance(value, datetime) else value
    return None if value is None else str(value)


def test_json_lines(spark, data_dir):
    lines = sorted(tables.export_json_lines(spark, data_dir).collect())
    for line, ticket in zip(lines, tickets(data_dir), strict=True):
        fields = _to_plain_json(_ticket_to_dict(ticket))
        assert _parse_json_line(line.json) == fields
        expected = (
            len(fields),
            *map(dict(fields).get, ("subject", "opened_at", "digest")),
        )
        assert (line["_id"], *line[2:]) == (ticket._id, *expected)


def test_json_sample(spark, data_dir):
    sample = [
        _parse_json_line(row.json)
        for row in tables.to_json_rows(spark, data_dir).collect()
    ]
    assert sample == [
        _to_plain_json(_ticket_to_dict(ticket)) for ticket in tickets(data_dir)[:10]
    ]


def test_tagged_json(spark, data_dir):
    lines = sorted(tables.export_tagged_json(spark, data_dir).collect())
    for line, ticket in zip(lines, tickets(data_dir), strict=True):
        assert _to_plain_json(json.loads(line.doc), True) == _to_plain_json(
            _ticket_to_dict(ticket), True
        )
        first_changed_at = ((ticket.history or [None])[0] or {}).get("changed_at")
        expected = (
            ticket.tenant_id,
            ticket.opened_at,
            ticket.refund,
            encode_base64(ticket.digest),
        )
        assert line[2:] == tuple(map(_str_or_none, (*expected, first_changed_at)))


def test_tagged_json_round_trip_preserves_types(spark, tmp_path):
    df = spark.sql(
        """SELECT '7' AS _id, 1.50BD AS amount, X'00FF' AS bytes, 2.0D AS score,
                  array(named_struct('at', timestamp_millis(-1), 'n', 1L), NULL) AS steps"""
    )
    source = JsonLinesSource(str(tmp_path))
    for _ in range(2):
        write_tagged_json(df, source.path("shop", "orders"))
    restored_df = scan_collection(spark, source, "shop", "orders")
    assert_rows_equal(restored_df, df.collect())
    assert dict(restored_df.dtypes) == {**dict(df.dtypes), "amount": "decimal(38,18)"}


@pytest.mark.parametrize(
    "texts", [[], [*TEXTS, "\r", '""', "ends in \\", "x" * 100_000, None]]
)
def test_preview_writes_single_standard_csv_file(spark, tmp_path, texts):
    output_dir = tmp_path / "preview"
    rows = [(text, "end") for text in texts]
    write_csv_preview(
        create_report_df(spark, rows, "text string, `a,b` string"), str(output_dir)
    )
    assert_rows_equal(read_csv_preview(spark, str(output_dir)), rows)
    (file,) = output_dir.glob("*.csv")
    with file.open(newline="", encoding="utf-8") as stream:
        assert list(csv.reader(stream)) == [
            ["text", "a,b"],
            *([t or "", "end"] for t in texts),
        ]
