"""Compare two DataFrames as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_row_counts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in each DataFrame, as ``left_rows`` and ``right_rows``.

    The comparison is null-safe. It uses a single aggregation, so heavily duplicated rows are
    counted map-side instead of causing a skewed join.
    """
    combined_df = left_df.withColumn("_left", F.lit(True)).unionByName(
        right_df.withColumn("_left", F.lit(False))
    )
    return combined_df.groupBy(*left_df.columns).agg(
        F.count_if("_left").alias("left_rows"),
        F.count_if(~F.col("_left")).alias("right_rows"),
    )
