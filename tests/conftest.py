from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from doclake.plans.dataset import create_scratch_warehouse
from doclake.storage.warehouse import Table, Warehouse
from tests import odd_data

_JAVA_OPTIONS = (
    # Test queries are too short to benefit from the optimizing JIT compiler.
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    # With fewer retries, Java 17 can throw a spurious OutOfMemoryError during native decompression.
    "-XX:+UnlockDiagnosticVMOptions -XX:GCLockerRetryAllocationCount=100"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession with a large UTC offset to expose session time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _JAVA_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case dataset to a temporary directory and return its path."""
    return odd_data.write(tmp_path_factory.mktemp("odd"), odd_data.tables())


@pytest.fixture(scope="session", params=["hand-built", "sf0.01", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the directory of each test dataset.

    Covers the edge cases, the sample data and, if present, a copy with nulls and duplicates.
    """
    if request.param == "hand-built":
        return request.getfixturevalue("odd_dir")
    dataset_dir = request.getfixturevalue("data_root") / request.param
    if request.param == "odd" and not dataset_dir.exists():
        pytest.skip(f"there is no {dataset_dir}")
    return str(dataset_dir)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return create_scratch_warehouse(spark)


@pytest.fixture
def table(warehouse: Warehouse) -> Table:
    return warehouse.table("shop", "orders")
