"""Tests that approximate profiles stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from doclake.plans import profiles
from tests.brute_force.documents import (
    decode_value,
    documents,
    group_by,
    kind,
    read,
    values,
)
from tests.brute_force.profiles import meaning, count_paths


def test_sampled_fields(spark, data_dir):
    export = documents(data_dir, "conversation_export")
    path_counts = count_paths(export)
    path_kind_counts = Counter()
    for row in export:
        path_kind_counts.update(
            {(path, kind(value)) for path, value, _ in values(row.document)}
        )
    reported = set()
    for path, kinds, estimate in profiles.infer_schema_sampled(
        spark, data_dir
    ).collect():
        assert (
            abs(estimate - path_counts[path]) <= 18 * math.sqrt(path_counts[path]) + 10
        )
        reported |= {(path, name) for name in kinds.split(",")}
    assert reported and {
        pair for pair, n in path_kind_counts.items() if n >= 200
    } <= reported <= set(path_kind_counts)


def test_field_cardinality(spark, data_dir):
    scalars = defaultdict(list)
    for row in documents(data_dir, "call_feed"):
        for path, value, _ in values(row.document):
            if (
                kind(value) not in ("array", "object")
                and decode_value(value) is not None
            ):
                scalars[path].append((kind(value), meaning(value)))
    result = profiles.approx_field_cardinality(spark, data_dir).collect()
    assert {row.path: row.n_values for row in result} == {
        p: len(v) for p, v in scalars.items()
    }
    for row in result:
        assert row.approx_distinct == pytest.approx(
            len(set(scalars[row.path])), rel=0.05, abs=2
        )


def test_document_sizes(spark, data_dir):
    rows_by_tenant = group_by(
        documents(data_dir, "conversation_export"), lambda row: row.tenant_id
    )
    result = profiles.approx_document_sizes(spark, data_dir).collect()
    assert len(result) == len(rows_by_tenant)
    for tenant, n, total_bytes, *percentiles in result:
        sizes = sorted(len(row.doc.encode()) for row in rows_by_tenant[tenant])
        assert (n, total_bytes) == (len(sizes), sum(sizes))
        for quantile, size in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert size in sizes[max(min_rank - 1, 0) : max_rank]


def test_frequent_values(spark, data_dir):
    export = documents(data_dir, "conversation_export")
    counts = Counter(
        (name, read(value, "", "id"))
        for row in export
        for name, value in row.document.items()
        if kind(value) in ("string", "integer", "objectid")
        and decode_value(value) is not None
    )
    result = {
        row[:2]: row[2]
        for row in profiles.approx_frequent_values(spark, data_dir).collect()
    }
    assert {pair for pair, n in counts.items() if n >= 0.01 * len(export)} <= set(
        result
    )
    for pair, estimate in result.items():
        assert abs(estimate - counts[pair]) <= 0.005 * len(export) <= counts[pair]
