"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from epitally.schemas import INPUT_TABLES
from tests.awkward_tables import write_edge_case_tables
from tests.building import append_parquet_file

TINY_DATA_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:MetaspaceSize=512m",
    "spark.driver.memory": "4g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a time zone behind UTC, so that time zone bugs shift dates by a day."""
    folder = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        .config(map=TINY_DATA_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(folder / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hollow_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty input tables, except for one all-null row in each of the two that allow it."""
    folder = tmp_path_factory.mktemp("hollow")
    for name, schema in INPUT_TABLES.items():
        append_parquet_file(
            folder / f"{name}.parquet", schema, [{}] if name.endswith("_daily") else []
        )
    return str(folder)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)
