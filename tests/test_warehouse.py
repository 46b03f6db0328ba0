"""Tests for table publishing, table registration, and the shared scratch folder."""

from __future__ import annotations

import json
import shutil
from unittest.mock import MagicMock

import pytest
from pyspark.errors import AnalysisException

from doclake.storage import files
from doclake.storage.scratch import materialize, materialized, shared_folder
from doclake.storage.warehouse import Warehouse
from tests.helpers import assert_rows_equal, get_physical_plan


def test_task_failure_during_replace_preserves_existing_rows(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "IF(id < 99, id, raise_error('made up')) AS other"
    )
    with pytest.raises(Exception, match="made up"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_reader_keeps_snapshot_across_table_replacements(spark, table):
    table.replace(spark.range(1))
    snapshot_df = table.read()
    for _ in range(5):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert_rows_equal(snapshot_df.union(table.read()), [(0,), (5,)])
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 5
    assert not any(
        folder in file
        for folder in unused_folders
        for file in table.read().inputFiles()
    )


def test_copied_warehouse_attaches_using_only_root_path(spark, warehouse, tmp_path):
    original = Warehouse(spark, str(tmp_path / "here"), warehouse.prefix)
    original.table("shop", "orders").replace(spark.range(2))
    original.table("crm", "orders").replace(spark.range(3))
    files.make_folder(spark, original.table("crm", "never_published").marker_path)
    shutil.copytree(tmp_path / "here", tmp_path / "over there")

    copy = Warehouse(
        spark.newSession(), str(tmp_path / "over there"), f"copy_{warehouse.prefix}"
    )
    for _ in range(2):
        assert [table.count() for table in copy.attach_all()] == [3, 2]
    assert_rows_equal(copy.list_tables(), [("shop", "orders"), ("crm", "orders")])
    assert_rows_equal(copy.list_tables("crm"), [("crm", "orders")])
    assert not any(
        "/here/" in file for file in copy.table("crm", "orders").read().inputFiles()
    )


def test_read_supports_predicate_pushdown_and_column_pruning(spark, table):
    table.replace(
        spark.range(3).selectExpr("id", "named_struct('a', id, 'b', id) AS pair", "1 x")
    )
    plan = get_physical_plan(table.read().filter("id = 1").select("pair.a"))
    assert "EqualTo(id,1)" in plan
    assert "ReadSchema: struct<id:bigint,pair:struct<a:bigint>>" in plan


def test_replace_does_not_overwrite_externally_created_table(spark, table):
    table.ensure_namespace()
    spark.range(1).write.saveAsTable(
        table.identifier, path=table.sibling("foreign").path()
    )
    with pytest.raises(AnalysisException):
        table.replace(spark.range(5))
    assert table.count() == 1


def test_replace_delegates_to_configured_catalog_branch():
    # Spark does not ship with a versioned catalog, so assert on mocked calls instead.
    spark, df = MagicMock(), MagicMock()
    spark.conf.getAll = {
        "spark.sql.catalog.lake": "a.Catalog",
        "spark.sql.catalog.lakes": "other",
    }
    table = (
        Warehouse(spark, "root", catalog="lake").branch("trial").table("shop", "orders")
    )
    table.replace(df, {"note": 1})

    assert dict(call.args for call in spark.conf.set.call_args_list) == {
        "spark.sql.catalog.lake__trial": "a.Catalog",
        "spark.sql.catalog.lake__trial.ref": "trial",
    }
    spark.sql.assert_called_once_with(
        "CREATE NAMESPACE IF NOT EXISTS `lake__trial`.`shop`"
    )
    df.writeTo.assert_called_once_with("`lake__trial`.`shop`.`orders`")
    table_property_mock = df.writeTo.return_value.tableProperty
    assert json.loads(table_property_mock.call_args.args[1]) == {"note": 1}
    table_property_mock.return_value.createOrReplace.assert_called_once_with()


def test_materialize_writes_to_shared_folder(spark):
    input_files = materialize(spark.range(3)).inputFiles()
    assert input_files and all(
        shared_folder(spark).removeprefix("file:") in file for file in input_files
    )


def test_materialized_context_deletes_only_its_own_files(spark):
    source_df = materialize(spark.range(3))
    with materialized(source_df) as temp_df:
        assert temp_df.count() == 3
    assert not any(files.exists(spark, file) for file in temp_df.inputFiles())
    assert source_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark = MagicMock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)
