"""Tests for schema inference and evolution."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest

from doclake.functions.fields import MixedField
from doclake.jobs.incremental import append_documents
from doclake.jobs.refresh import refresh_collection
from doclake.operators.inference import evolve_schema, infer_schema
from doclake.operators.schemas import DocumentSchema
from doclake.plans.dataset import DATABASE, land_export
from doclake.storage.documents import read_fields
from tests.brute_force import documents as plain
from tests.helpers import assert_rows_equal, write_jsonl_source, make_lines_df

OBJECT_ID = {"$oid": "0" * 24}
PRICE = {"$numberDecimal": "2.50"}
DAY = {"$date": "2025-03-01T08:05Z"}
DECODED_DAY = datetime(2025, 3, 1, 8, 5, tzinfo=UTC)
INVALID_TAG = {"$numberInt": "12ms"}

# Pairs of (field values, expected type declaration that covers all of them).
CASES = [
    ([1, {"$numberLong": "2"}, None], "integer"),
    (
        [1, 2.5],
        MixedField({"integer": "integer", "double": "double"}, {"number": "number"}),
    ),
    ([PRICE, {"$numberDecimal": "1E-18"}, {"$numberDecimal": "none"}], "decimal"),
    ([PRICE, {"$numberDecimal": "1E-20"}], "digits"),
    ([{"$numberDecimal": "1E+30"}], "digits"),
    (["x", OBJECT_ID], MixedField({"string": "string", "objectid": "objectid"}, {})),
    ([12, "12"], MixedField({"string": "string", "integer": "integer"}, {})),
    (
        [[1], {"a": 1}],
        MixedField({"object": {"a": "integer"}, "array": ["integer"]}, {}),
    ),
    ([{}], "object"),
    ([{f"name{n}": n} for n in range(20)], "object"),
    ([None], "null"),
    ([[]], ["null"]),
    ([[[True]]], [["boolean"]]),
    ([{"a": 1}, {"b": OBJECT_ID}], {"a": "integer", "b": "objectid"}),
    ([{"$timestamp": {"t": 1}}], {"$timestamp": {"t": "integer"}}),
]


@pytest.fixture
def refreshed(tmp_path, table):
    """Return a function that refreshes the table from documents and reads it as a SQL client would."""

    def refresh(*documents):
        refresh_collection(
            write_jsonl_source(tmp_path, *documents), "shop", "orders", table.warehouse
        )
        return table.read()

    return refresh


def test_infers_narrowest_lossless_type_per_field(spark):
    documents = (
        {f"f{n}": value} for n, (values, _) in enumerate(CASES) for value in values
    )
    fields = infer_schema(make_lines_df(spark, *documents)).fields
    assert fields == {f"f{n}": declaration for n, (_, declaration) in enumerate(CASES)}


def test_schema_is_independent_of_line_order(spark):
    documents = [{"z": 1, "b": 1}, {"B": "x", "_id": 1}, {"a": 2.5}]
    forward_schema, reversed_schema = (
        infer_schema(make_lines_df(spark, *documents[::step])) for step in (1, -1)
    )
    assert forward_schema == reversed_schema
    assert list(forward_schema.columns.values()) == ["_id", "B", "a", "b_2", "z"]


def test_field_names_are_case_sensitive(spark):
    lines = make_lines_df(spark, {"a": 1, "o": {"k": 2}}, {"A": 3, "o": {"K": 4}})
    assert_rows_equal(
        infer_schema(lines).decode(lines), [(None, 1, (None, 2)), (3, None, (4, None))]
    )


def test_schema_evolution_preserves_column_names_and_order(spark):
    initial_schema = infer_schema(make_lines_df(spark, {"b": 1}))
    evolved_schema = evolve_schema(
        initial_schema, make_lines_df(spark, {"a": 1, "B": 1})
    )
    assert list(evolved_schema.columns.items()) == [
        ("b", "b"),
        ("B", "B_2"),
        ("a", "a"),
    ]
    assert (
        DocumentSchema.from_state(json.loads(json.dumps(evolved_schema.to_state())))
        == evolved_schema
    )


def test_type_outlier_affects_only_its_own_row(refreshed, table):
    typical_doc = {"cost": PRICE, "rating": 4, "status": "open", "tiny": 3}
    outlier_doc = {
        "cost": 0.5,
        "rating": 4.5,
        "status": OBJECT_ID,
        "tiny": {"$numberDecimal": "1E-20"},
    }
    df = refreshed(typical_doc, outlier_doc, dict.fromkeys(typical_doc, INVALID_TAG))
    stored_df = df.select(
        "cost.decimal", "rating.number", "status.string", "tiny.decimal"
    )
    assert_rows_equal(
        stored_df, [(2.5, 4.0, "open", None), (None, 4.5, None, "1E-20"), (None,) * 4]
    )
    assert df.filter("cost IS NULL AND status IS NULL").count() == 1
    declared_df = read_fields(
        table, {"cost": "decimal", "rating": "integer", "status": "string"}
    )
    assert_rows_equal(declared_df, [(2.5, 4, "open"), (None,) * 3, (None,) * 3])


def test_plain_sql_joins_on_mixed_type_foreign_keys(spark, warehouse, data_root):
    data_dir = str(data_root / "sf0.01")
    table_identifiers = {}
    for name, export in (
        ("conversations", "conversation_export"),
        ("users", "user_export_new"),
    ):
        refresh_collection(
            land_export(spark, data_dir, export, name), DATABASE, name, warehouse
        )
        table_identifiers[name] = warehouse.table(DATABASE, name).identifier
    join_sql = "SELECT c._id FROM {conversations} c SEMI JOIN {users} u ON c.user_id.id = u._id"
    users = plain.read_latest_by_id(data_dir, "user_export_new")
    conversations = plain.documents(data_dir, "conversation_export")
    expected = [
        [c.id]
        for c in conversations
        if plain.read(c.document, "user_id", "id") in users
    ]
    assert_rows_equal(spark.sql(join_sql.format(**table_identifiers)), expected)


def test_struct_to_map_evolution_preserves_values(spark, table):
    append_documents(
        make_lines_df(spark, {"attrs": {"a.b": [DAY], "price": PRICE}}), table
    )
    dynamic_key_lines = make_lines_df(
        spark, *({"attrs": {f"name{n}": n}} for n in range(20)), first_line=1
    )
    schema = append_documents(dynamic_key_lines, table)
    assert (
        evolve_schema(schema, make_lines_df(spark, {"attrs": {"yet another": 1}}))
        == schema
    )
    stored_df = table.read().filter("line_id = 0")
    columns = r"attrs['a\\.b[0]'].date", "attrs.price.number"
    assert_rows_equal(stored_df.selectExpr(*columns), [(DECODED_DAY, 2.5)])
    declared_df = read_fields(table, {"attrs": {"a.b": ["date"], "name3": "integer"}})
    populated_df = declared_df.select("attrs.*").toDF("days", "number").dropna("all")
    assert_rows_equal(populated_df, [([DECODED_DAY], None), (None, 3)])


def test_schema_is_independent_of_profile_size(spark, monkeypatch):
    def make_object(n_fields, value):
        return {f"m{n}_id": value for n in range(n_fields)}

    nested = make_object(300, 1)
    for _ in range(24):
        nested = {"child": nested}
    lines = make_lines_df(
        spark,
        {
            "arrays": make_object(300, [1]),
            "wide": make_object(501, 1),
            "deep": {"a": nested, "b": nested},
        },
        *(
            {"fits": make_object(125, value), "over": make_object(126, value)}
            for value in (1, 2.5)
        ),
        *({"sparse": {"a": {f"n{n}": 1}, "b": {f"n{n}": 1}}} for n in range(300)),
    )
    baseline_fields = infer_schema(lines).fields
    assert {name for name, field in baseline_fields.items() if field == "object"} == {
        "wide",
        "over",
    }
    monkeypatch.setattr("doclake.operators.inference.SIGHTINGS_AT_ONCE", 1)
    collapsed_schema = infer_schema(lines)
    assert collapsed_schema.fields == baseline_fields
    assert (
        not collapsed_schema.tree.members["wide"].members
        and not collapsed_schema.tree.members["over"].members
    )


def test_sampled_inference_finds_common_fields(spark):
    lines = make_lines_df(spark, *({"n": n} for n in range(200)))
    assert infer_schema(lines, sampling_ratio=0.2).fields == {"n": "integer"}
