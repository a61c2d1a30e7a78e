"""Explode each row into numbered copies based on a count column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.session import get_shuffle_partitions

BLOCK_ROWS = 10_000


def repeat_rows(
    df: DataFrame, count_col: str, output_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``output_col``.

    Rows with more than ``block_rows`` copies are first split into blocks and repartitioned, so no
    single task generates all the copies. ``df`` is scanned twice; for a materialized table, the
    second scan skips files that contain no such rows.
    """
    count = F.col(count_col)
    one = F.lit(1).cast("long")
    single_block_df = df.filter(count.between(1, block_rows)).withColumn("_first", one)
    multi_block_df = (
        df.filter(count > block_rows)
        .withColumn("_first", F.explode(F.sequence(one, count, F.lit(block_rows))))
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    block_indices = F.sequence(
        "_first", F.least(F.col("_first") + (block_rows - 1), count)
    )
    return (
        single_block_df.unionByName(multi_block_df)
        .withColumn(output_col, F.explode(block_indices))
        .drop("_first")
    )
