"""Compare every exact-result plan against a row-by-row reference implementation and DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pytest

from doclake.plans.index import discover_plans
from doclake.plans.sql import load_plan_statements
from tests import odd_data
from tests.brute_force import loads, profiles, refresh, reports, tables
from tests.helpers import assert_rows_equal

BRUTE_FORCE_BY_PLAN = {
    name: getattr(module, name)
    for module in (refresh, tables, profiles, loads, reports)
    for name in discover_plans()
    if hasattr(module, name)
}

# Approximations, ML models and plans with free-form text output have dedicated tests.
TESTED_ELSEWHERE = {
    "approx_document_sizes",
    "approx_field_cardinality",
    "approx_frequent_values",
    "classify_conversation_segments",
    "cluster_users",
    "discover_conversation_topics",
    "export_json_lines",
    "export_tagged_json",
    "infer_schema_sampled",
    "predict_escalation",
    "run_table_checks",
    "to_json_rows",
}


@pytest.fixture(scope="session")
def result_of(spark, request):
    """Return a cached lookup of plan results. Plans selected for this session run concurrently."""
    selected_plans = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if "result_of" in item.fixturenames
    )

    @cache
    def run_plans(data_dir):
        def collect_rows(name):
            return discover_plans()[name](spark, data_dir).collect()

        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(collect_rows, name) for name in selected_plans}

    return lambda data_dir, name: run_plans(data_dir)[name].result()


def test_all_plans_are_tested():
    assert discover_plans().keys() == BRUTE_FORCE_BY_PLAN.keys() | TESTED_ELSEWHERE


def test_all_plans_are_documented():
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert [name for name in discover_plans() if f"`{name}`" not in plan_docs] == []


@pytest.mark.parametrize("name", BRUTE_FORCE_BY_PLAN)
def test_plan_matches_brute_force(result_of, data_dir, name):
    expected = list(BRUTE_FORCE_BY_PLAN[name](data_dir))
    assert expected
    assert_rows_equal(result_of(data_dir, name), expected)


@pytest.mark.parametrize("name", load_plan_statements())
def test_plan_matches_duckdb_sql(result_of, data_root, name):
    data_dir = str(data_root / "sf0.01")
    with duckdb.connect() as connection:
        for table in odd_data.SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_plan_statements()[name])
        actual = result_of(data_dir, name)
        assert list(actual[0].asDict()) == expected.columns
        assert_rows_equal(actual, expected.fetchall(), expected_in_utc=True)
