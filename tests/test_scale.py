"""Tests for code paths specific to large or skewed data, and for physical plan structure."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from doclake.operators import graphs, ordered
from doclake.operators.joins import lookup
from doclake.operators.profiling import find_largest_documents
from doclake.operators.rows import create_report_df
from doclake.plans.dataset import DATABASE, land_export
from doclake.plans.index import discover_plans
from tests.brute_force import loads, reports
from tests.helpers import assert_rows_equal, make_lines_df, get_physical_plan


@pytest.mark.parametrize(
    "expected",
    [
        loads.status_history,
        loads.audit_change_feed,
        reports.reply_time_percentiles,
        reports.feed_freshness,
    ],
)
def test_splitting_groups_into_chunks_preserves_results(
    spark, monkeypatch, odd_dir, expected
):
    monkeypatch.setattr(ordered, "ROWS_PER_PIECE", 1)
    monkeypatch.setattr(ordered, "MAX_PIECES", 12)
    assert_rows_equal(
        discover_plans()[expected.__name__](spark, odd_dir), expected(odd_dir)
    )


def test_connected_components_are_independent_of_edge_batch_size(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_AT_ONCE", 3)
    nodes = random.Random(0).sample(range(90), 90)
    chains = nodes[:50], nodes[50:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components_df = graphs.connected_components(
        create_report_df(spark, edges, "node int, other int")
    )
    assert_rows_equal(
        components_df,
        [(n, min(chain)) for chain in chains for n in chain if n != min(chain)],
    )


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    chain_df = spark.range(3000).selectExpr("id", "id - 1 AS parent")
    cycle_df = spark.range(3000, 3700).selectExpr(
        "id", "IF(id = 3000, 3500, id - 1) AS parent"
    )
    expected = [(n, 0, n) for n in range(3000)] + [
        (n, None, None) for n in range(3000, 3700)
    ]
    assert_rows_equal(graphs.resolve_roots(chain_df.union(cycle_df)), expected)


def test_lookup_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = session.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    dimension_df = session.range(8000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(fact_df, dimension_df, "key", "id")
    assert_rows_equal(joined_df, fact_df.join(dimension_df, "key", "left").collect())
    key_partitions = joined_df.select(
        "key", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in key_partitions if row.key == 0}) > 1


def test_find_largest_documents_ignores_long_malformed_lines(spark):
    # The truncated lines are synthetic test data.
    lines_df = make_lines_df(
        spark, {"a": [1, 2]}, {}, {"a": "longer"}, *['{"a": "' + "x" * 50] * 5
    )
    largest_df = find_largest_documents(lines_df, 2).select(
        "line_id", "longest_array", "longest_string"
    )
    assert_rows_equal(largest_df, [(2, 0, 6), (0, 2, 0)])


def test_refresh_parses_json_once_without_shuffle_or_python_udfs(spark, odd_dir):
    source = land_export(spark, odd_dir, "conversation_export", "conversations")
    plan = get_physical_plan(source.scan(spark, DATABASE, "conversations").rows)
    assert plan.count("from_json(") == 1
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize(
    ("name", "n_parses"),
    [
        ("conversation_overview", 3),
        # One parse for each of the two input batches.
        ("stream_ingest_calls", 2),
    ],
)
def test_plans_avoid_redundant_json_parsing(
    spark, monkeypatch, odd_dir, name, n_parses
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    discover_plans()[name](spark, odd_dir)
    assert sum(plan.count("from_json(") for plan in plans) == n_parses


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("head_rows", "TakeOrderedAndProject"),
        ("sample_per_tenant", "10, Partial"),
        ("top_tags_per_tenant", "5, Partial"),
        ("daily_tenant_activity", "partial_max_by"),
        ("approx_document_sizes", "partial_percentile_approx"),
    ],
)
def test_plans_reduce_rows_before_shuffle(spark, odd_dir, name, step):
    assert step in get_physical_plan(discover_plans()[name](spark, odd_dir))
