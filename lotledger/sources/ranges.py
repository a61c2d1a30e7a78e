"""Data skipping helpers for reading only the part of a large table that a small batch needs.

Parquet stores min/max statistics for every row group and page. When a table is sorted by document
number, range filters on that column skip the row groups and pages that cannot match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.sources.scratch import materialize

MAX_RANGES = 32

_MAX_CELLS = 4096


def range_partition_by(df: DataFrame, key: str) -> DataFrame:
    """Range-partition by the key and sort within each partition.

    Ties are broken by a hash of the row, so the rows of a hot key are spread over many partitions.
    """
    return df.repartitionByRange(key, F.xxhash64(*df.columns)).sortWithinPartitions(key)


def materialize_by_key(df: DataFrame, key: str, label: str) -> DataFrame:
    """Apply `range_partition_by` on an integer key and `materialize` the result."""
    return materialize(range_partition_by(df, key), label)


def near_keys(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate of at most `MAX_RANGES` ranges covering the batch's non-null integer keys.

    Other values may also match, so this is a prefilter for an exact join, not a replacement. Keys
    are grouped into buckets, which are widened until there are few enough to collect to the driver.
    """
    for shift_bits in (*range(4, 64, 8), 63):
        buckets_df = (
            batch_df.filter(F.col(key).isNotNull())
            .groupBy(F.shiftright(key, shift_bits))
            .agg(F.min(key), F.max(key))
        )
        bounds = sorted(row[1:] for row in buckets_df.take(_MAX_CELLS + 1))
        if len(bounds) <= _MAX_CELLS:
            break
    if not bounds:
        return F.lit(False)
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    starts = sorted([0, *indices_by_gap[: MAX_RANGES - 1]])
    ranges = (
        (bounds[start][0], bounds[stop - 1][1])
        for start, stop in zip(starts, [*starts[1:], len(bounds)])
    )
    return F.expr(
        " OR ".join(
            f"(`{key}` >= {low}L AND `{key}` <= {high}L)" for low, high in ranges
        )
    )
