"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from doclake.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_app_scratch_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode can do without the setting."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for temporary data that is deleted when the application exits."""
    return files.join(
        _get_app_scratch_folder(spark), f"{label}-{uuid.uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to a scratch Parquet table.

    Downstream plans see the actual data size, which Spark uses to decide whether to broadcast.
    """
    return _read_materialized(rows, scratch_path(rows.sparkSession, "rows"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return SQL aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = (
        F.expr(expression).alias(name) for name, expression in metrics.items()
    )
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so streams do not accumulate files."""
    spark = rows.sparkSession
    with files.short_lived_folder(spark, _get_app_scratch_folder(spark)) as folder:
        yield _read_materialized(rows, files.join(folder, "rows"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``. Unlike Parquet, this preserves order and supports any schema."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


def _get_app_scratch_folder(spark: SparkSession) -> str:
    root = shared_folder(spark)
    if root not in _app_scratch_folders:
        _app_scratch_folders[root] = files.make_temporary_folder(spark, root, "doclake")
    return _app_scratch_folders[root]


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
