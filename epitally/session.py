"""Spark session utilities: session creation, scratch directories, checkpointing and caching."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Target partition size for scans and shuffles of highly compressed tables.
DENSE_PARTITION_BYTES = 8 * 2**20
PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# Rows are larger in a shuffle than in storage. AQE coalesces partitions that end up too small.
PARTITIONS_PER_SCAN_TASK = 4
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_session(app_name: str = "epitally") -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to spark-submit and the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def session_for_dense_table(spark: SparkSession, stored_bytes: int) -> SparkSession:
    """Return a session that scales the partition count with a highly compressed table's size.

    Spark sizes partitions by compressed bytes, so at a few bytes per row a default task would
    sort or aggregate tens of millions of rows. The caller's session is not modified: its config
    is copied to a new session, preserving any smaller partition sizes. If the table fits in one
    partition, the original session is returned.
    """
    if stored_bytes <= DENSE_PARTITION_BYTES:
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level configs cannot be set per session, and already apply to the new one.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key in PARTITION_SIZE_CONFS:
        session.conf.set(
            key, min(_parse_byte_size(spark.conf.get(key)), DENSE_PARTITION_BYTES)
        )
    num_partitions = PARTITIONS_PER_SCAN_TASK * stored_bytes // DENSE_PARTITION_BYTES
    session.conf.set(
        SHUFFLE_PARTITIONS_CONF,
        max(int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)), num_partitions),
    )
    return session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="epitally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/epitally/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss.

    Unlike a cache, a checkpoint need not be unpersisted, so a returned DataFrame may depend on it.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several writes and unpersist on exit.

    Lineage is preserved, so lost blocks are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Otherwise shuffle files remain until the JVM garbage-collects their plan, and accumulate over
    a job's steps. A DataFrame built in the block must be used for only one action.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``64m``, into a number of bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
