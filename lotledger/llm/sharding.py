"""Shard a corpus by proportional stratified interleaving, preserving the source distribution in each shard.

Rows are ranked within each source by a seeded hash. Row k of n gets the fractional rank
(k + 1/2) / n, so a global sort on that fraction spreads every source evenly, and any contiguous
range matches the overall source distribution. The sorted rows are then split into equal-sized shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.session import get_shuffle_partitions
from lotledger.sources.scratch import materialize

# Slices are hash-partitioned across tasks, so many small slices per task cause less skew than one large one.
_SLICES_PER_PARTITION = 16


def interleave_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add or replace the columns ``shard`` (zero-based) and ``slot`` (contiguous from 0 within each shard).

    Shard sizes differ by at most one row. The result depends on the ids, sources and seed, not on
    input order or partitioning. No source or shard is bottlenecked on a single task. All columns
    are shuffled twice, so pass only those that are needed.

    Null sources form their own stratum. Rows with null or duplicate ids each get a slot, with ties
    broken by a content hash. Texts are not otherwise read, so their length does not matter. With
    fewer rows than shards, some shards are empty. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    payload = df.drop("shard", "slot")
    # Wrap the source in a struct to make the join key null-safe.
    keyed = payload.select(
        F.struct(F.col(source_column)).alias("stratum"),
        F.xxhash64(F.lit(seed), id_column).alias("draw"),
        F.struct("*").alias("row"),
    )
    fraction = ((F.col("rank") + 0.5) / F.col("total")).alias("fraction")
    with_fraction = materialize(
        _rank_within_stratum(keyed).select("stratum", "draw", fraction, "row"),
        "fractions",
    )

    # Equal-sized sources have identical fractions. The ``draw`` hash breaks those ties and spreads the rows out.
    ranked = _rank_globally(with_fraction, ["fraction", "draw", "stratum"])
    shard = F.expr(f"rank * {num_shards} div total")
    first_rank = F.expr(
        f"((rank * {num_shards} div total) * total + {num_shards - 1}) div {num_shards}"
    )
    return ranked.select(
        "row.*",
        shard.cast("int").alias("shard"),
        (F.col("rank") - first_rank).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files by name gives rows in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _rank_within_stratum(df: DataFrame) -> DataFrame:
    """Add per-stratum ``rank`` (by ``draw``) and ``total``. The hash is uniform, so fixed-width slices are balanced."""
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sliced = df.withColumn("slice", F.floor(F.col("draw") / 2.0**64 * num_slices))
    slice_window = Window.partitionBy("stratum", "slice").orderBy(
        "draw", F.xxhash64(F.to_json("row"))
    )
    rank = F.col("before") + F.row_number().over(slice_window) - 1
    return sliced.join(
        _compute_slice_offsets(sliced, ["stratum"]), ["stratum", "slice"]
    ).withColumn("rank", rank)


def _rank_globally(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the global ``rank`` by ``keys`` and the ``total`` row count, using Spark's sampled range partitioning."""
    sorted_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    # The id holds the partition index in its upper bits and the row offset in its lower 33. Spark resamples
    # the range boundaries on each evaluation, so materialize the rows to keep them stable.
    indexed = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id()), "order"
    )
    indexed = indexed.withColumn("slice", F.shiftright("place", 33))
    # Safe to broadcast: there is only one offset per shuffle partition.
    joined = indexed.join(F.broadcast(_compute_slice_offsets(indexed, [])), "slice")
    return joined.withColumn("rank", F.col("before") + F.col("place") % 2**33)


def _compute_slice_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each slice's row offset within its group (``before``) and the group's row count (``total``)."""
    group_window = Window.partitionBy(*keys)
    offset = F.sum("count").over(group_window.orderBy("slice")) - F.col("count")
    counts = df.groupBy(*keys, "slice").count()
    return counts.select(
        *keys,
        "slice",
        offset.alias("before"),
        F.sum("count").over(group_window).alias("total"),
    )
