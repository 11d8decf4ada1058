"""Interleaves sources so that every prefix of the mix matches the target weights.

This is single-processor proportionate-fair (Pfair) scheduling. The mix is a sequence of slots that
each hold one block of documents. Block k of a source with weight w has release time floor(k / w)
and exclusive deadline ceil((k + 1) / w), and each slot takes the released block with the earliest
deadline. After any t slots, each source's block count differs from t * w by less than one.

The schedule is split into segments that tasks compute independently. Documents are then joined to
their slots. No source is ever sorted in a single task.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    expr,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)

from epitally.llm.jobs import map_batches, materialize

Weights = Mapping[str | None, float]
MAX_SOURCES = 100_000
SLOT_SCHEMA = "slot long, number long, block long, is_missing boolean"
SLOTS_PER_BATCH = 65_536
# Maximum warm-up length, in segments. Segments are enlarged to fit, which keeps the work linear.
MAX_WARMUP = 8


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    block_documents: int = 1,
    max_epochs: int = 1,
    seed: int = 0,
    segment_slots: int = 100_000,
) -> DataFrame:
    """Build the mix plan, with one row per document and epoch in which it is used.

    Each source's documents are shuffled by ``seed``. The mix ends as soon as any source is
    exhausted, after ``max_epochs`` passes over its documents. A document that does not fit in the
    mix, or whose source has no weight, gets one row with ``selected`` false and null scheduling
    columns. The output columns are ``doc_id``, ``source``, ``selected``, ``epoch``, ``block``
    (within its source), ``slot`` and ``position`` (within the mix, zero-based and contiguous).

    Weights are relative and are never rounded. Each task schedules at least ``segment_slots``
    slots, which does not affect the result. A task's warm-up can be as long as the gap between two
    blocks of the lowest-weight source, so for a share below about 1e-8 use larger blocks or group
    the sources.

    Weights of sources without a full block are ignored. A null source is treated as a regular
    source with the key ``None``. Rows are deduplicated, rows with a null ``doc_id`` are dropped,
    and other columns are ignored.
    """
    if (
        min(block_documents, max_epochs, segment_slots) < 1
        or min(weights.values(), default=0) < 0
    ):
        raise ValueError(
            "Sizes and epochs must be at least 1, and no weight may be negative."
        )
    if len(weights) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources. Group them first."
        )
    spark = documents.sparkSession
    names = sorted(
        (name for name in weights if weights[name]), key=lambda s: (s is None, s)
    )
    source_lookup = pa.table(
        {"number": np.arange(len(names)), "name": pa.array(names, pa.string())}
    )
    members = _get_source_members(documents).join(
        broadcast(spark.createDataFrame(source_lookup)), expr("source <=> name"), "left"
    )
    members = materialize(members.drop("name"), "mix-members")
    sizes = members.filter(col("number").isNotNull()).groupBy("number").count()
    blocks_by_source = {
        index: size * max_epochs // block_documents for index, size in sizes.collect()
    }
    block_counts = [blocks_by_source.get(index, 0) for index in range(len(names))]
    shares = to_integer_shares(
        [weights[name] if count else 0 for name, count in zip(names, block_counts)]
    )

    sample_index = col("epoch") * col("size") + col("rank")
    scheduled = (
        _with_rank(
            members.join(broadcast(sizes.toDF("number", "size")), "number"), seed
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("block", call_function("div", sample_index, lit(block_documents)))
        .join(
            _build_schedule(spark, shares, block_counts, segment_slots),
            ["number", "block"],
        )
        .withColumn(
            "position", col("slot") * block_documents + sample_index % block_documents
        )
        .select("doc_id", "number", "epoch", "block", "slot", "position")
    )
    selected = col("position").isNotNull().alias("selected")
    return members.join(scheduled, ["doc_id", "number"], "left").select(
        "doc_id", "source", selected, "epoch", "block", "slot", "position"
    )


def sort_by_mix_position(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the selected documents with their ``position``, sorted by that column."""
    positions = plan.filter("selected").select("doc_id", "position")
    return documents.drop("position").join(positions, "doc_id").orderBy("position")


def get_stored_positions(documents: DataFrame) -> DataFrame:
    """Return the first ``position`` of each ``doc_id`` in a table written in mix order.

    Positions follow file name and then row order, regardless of how Spark reads the files.
    """
    file_split = struct(
        input_file_name(), input_file_block_start(), spark_partition_id()
    )
    row_id = monotonically_increasing_id()
    rows = materialize(
        documents.select("doc_id", file_split.alias("piece"), row_id.alias("row")),
        "mix-order",
    )
    preceding_rows = F.sum("count").over(Window.orderBy("piece")) - col("count")
    offsets = (
        rows.groupBy("piece")
        .agg(F.count("*").alias("count"), F.min("row").alias("first"))
        .select("piece", (preceding_rows - col("first")).alias("shift"))
    )
    position = F.min(col("row") + col("shift")).alias("position")
    return rows.join(offsets, "piece").groupBy("doc_id").agg(position)


def compute_tempered_weights(
    documents: DataFrame, exponent: float = 0.5, max_sources: int = MAX_SOURCES
) -> Weights:
    """Compute weights that downweight large sources without oversampling any source.

    Up to the mean size, a source's weight is its document count. Above the mean, the weight grows
    with the size raised to ``exponent``. Raises ``ValueError`` if there are more than
    ``max_sources`` sources.
    """
    sizes = dict(
        _get_source_members(documents).groupBy("source").count().take(max_sources + 1)
    )
    if len(sizes) > max_sources:
        raise ValueError(
            f"There are more than {max_sources} sources. Group them first."
        )
    mean = sum(sizes.values()) / max(1, len(sizes))
    return {
        name: min(n, round(mean * (n / mean) ** exponent)) for name, n in sizes.items()
    }


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Scale weights to integers, preserving the exact ratios of their decimal representations."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    return [int(weight * scale) for weight in exact_weights]


def pfair_order(
    shares: Sequence[int], start: int, stop: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(slot, source, block)`` for each slot in ``[start, stop)``.

    Ties go to the lowest source index. The warm-up begins at the release time of the oldest block
    that is not yet due at ``start``. Blocks released before then all have earlier deadlines, so it
    only matters how many of them are pending, not which ones.
    """
    period = sum(shares)
    sources = [source for source, share in enumerate(shares) if share]

    def get_release_slot(source: int, block: int) -> int:
        return block * period // shares[source]

    warmup_start = min(
        get_release_slot(source, start * shares[source] // period) for source in sources
    )
    n_scheduled = [warmup_start * share // period for share in shares]
    lagging_sources = (
        source for source in sources if warmup_start * shares[source] % period
    )
    for source in islice(lagging_sources, warmup_start - sum(n_scheduled)):
        n_scheduled[source] += 1
    release_queue = sorted((get_release_slot(s, n_scheduled[s]), s) for s in sources)
    ready_queue = []
    for slot in range(warmup_start, stop):
        while release_queue and release_queue[0][0] <= slot:
            _, source = heapq.heappop(release_queue)
            heapq.heappush(
                ready_queue,
                (_deadline(n_scheduled[source], shares[source], period), source),
            )
        _, source = heapq.heappop(ready_queue)
        if slot >= start:
            yield slot, source, n_scheduled[source]
        n_scheduled[source] += 1
        heapq.heappush(
            release_queue, (get_release_slot(source, n_scheduled[source]), source)
        )


def _deadline(block: int, share: int, period: int) -> int:
    return ((block + 1) * period + share - 1) // share


def _build_schedule(
    spark: SparkSession, shares: list[int], block_counts: list[int], segment_slots: int
) -> DataFrame:
    """Assign a source ``number`` and ``block`` to each ``slot`` until a source is exhausted."""
    period = sum(shares)
    available = np.array(block_counts)
    active_sources = [
        (n_blocks, share) for n_blocks, share in zip(block_counts, shares) if share
    ]
    horizon = min(
        (_deadline(n_blocks, share, period) for n_blocks, share in active_sources),
        default=0,
    )
    longest_gap = min(
        horizon, max((period // share for _, share in active_sources), default=0)
    )
    segment_length = max(segment_slots, longest_gap // MAX_WARMUP)

    def schedule_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for start in (
            offset for batch in batches for offset in batch["id"].to_pylist()
        ):
            order = pfair_order(shares, start, min(start + segment_length, horizon))
            while rows := list(islice(order, SLOTS_PER_BATCH)):
                slot, source, block = np.array(rows).T
                columns = {"slot": slot, "number": source, "block": block}
                yield pa.record_batch(
                    {**columns, "is_missing": block >= available[source]}
                )

    segment_starts = spark.range(
        0, horizon, segment_length, max(1, math.ceil(horizon / segment_length))
    )
    slots = materialize(
        map_batches(segment_starts, schedule_segments, SLOT_SCHEMA), "mix-slots"
    )
    end_slot = slots.filter("is_missing").agg(F.min("slot")).first()[0] or 0
    # Force a sort-merge join: the table compresses so well that Spark would try to broadcast it.
    return slots.filter(col("slot") < end_slot).drop("is_missing").hint("merge")


def _get_source_members(documents: DataFrame) -> DataFrame:
    members = documents.select("doc_id", col("source").cast("string"))
    return members.filter(col("doc_id").isNotNull()).distinct()


def _with_rank(members: DataFrame, seed: int) -> DataFrame:
    """Add a zero-based ``rank`` within each source, determined only by the seed and the ids.

    A source of n documents is hashed into sqrt(n) buckets. A document's rank is its row number
    within its bucket plus the bucket's offset, which is a prefix sum of the bucket sizes.
    """
    bucketed = members.withColumn("lot", xxhash64("doc_id", lit(seed))).withColumn(
        "slice", pmod("lot", ceil(sqrt("size")))
    )
    running_total = F.sum("count").over(Window.partitionBy("number").orderBy("slice"))
    offsets = (
        bucketed.groupBy("number", "slice")
        .count()
        .select("number", "slice", (running_total - col("count")).alias("base"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("number", "slice").orderBy("lot", "doc_id")
    )
    return bucketed.join(offsets, ["number", "slice"]).withColumn(
        "rank", col("base") + row_number - 1
    )
