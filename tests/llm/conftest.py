"""Fixtures specific to the corpus tests."""

import os
from collections.abc import Iterator

import pytest

COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE coalescing so that small shuffles keep multiple partitions, as large ones do."""
    spark.conf.set(COALESCE_PARTITIONS_CONF, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_CONF)


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
