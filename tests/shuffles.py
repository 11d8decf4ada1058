"""Helpers for checking shuffle file cleanup in a local Spark session."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from time import monotonic, sleep

from pyspark.sql import SparkSession


@contextmanager
def leaving_no_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Assert that shuffle files created inside the ``with`` block are removed.

    Spark cleans them up asynchronously, so this polls for up to five seconds.
    """
    existing_files = _list_shuffle_files(spark)
    yield
    deadline = monotonic() + 5
    while (
        remaining_files := _list_shuffle_files(spark) - existing_files
    ) and monotonic() < deadline:
        sleep(0.1)
    assert not remaining_files, f"{len(remaining_files)} shuffle files are left."


def _list_shuffle_files(spark: SparkSession) -> set[str]:
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [local_dir.getPath() for local_dir in disk_block_manager.localDirs()]
    names = (
        name
        for local_dir in local_dirs
        for _, _, files in os.walk(local_dir)
        for name in files
    )
    return {name for name in names if name.startswith("shuffle_")}
