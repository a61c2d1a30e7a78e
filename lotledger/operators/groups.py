"""Skew-resistant window calculations.

A standard window processes each group in a single task, which fails for very large groups such as
a recall memo or the receivables account. `apply_per_group` detects these hot groups and distributes
them across the cluster, while using standard windows for the rest. Both paths are exact, so the
path a group takes affects only the run time, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotledger.functions.money import zero_if_null
from lotledger.operators.joins import join_null_safe, lookup_join, lookup_join_null_safe
from lotledger.session import get_shuffle_partitions
from lotledger.sources.scratch import materialize

HOT_GROUP_ROWS_CONF = "spark.lotledger.hotGroupRows"
HOT_GROUP_ROWS = 100_000

# For up to this many hot groups, key hashes are collected to the driver and summaries are broadcast.
# Above this limit, they stay in a DataFrame and use shuffle joins.
LISTED_HOT_GROUPS = 10_000

# Group sizes are estimated by sampling. This is the expected sample size of a group at the threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 100

# Slices are hash-partitioned, so several small slices per task balance better than one large slice.
_SLICES_PER_PARTITION = 4


class Groups:
    """Window calculations for groups that each fit in one task. Sorting is ascending, with nulls first."""

    def __init__(self, keys: Sequence[str]):
        self.keys = keys

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, sharing the shuffle required by the other calculations."""
        return df.repartition(*self.keys).distinct()

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row."""
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )

    def number(self, df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return df.withColumn(
            name, F.row_number().over(self._ordered(order_by)).cast("long")
        )

    def running_sum(
        self, df: DataFrame, order_by: Sequence[str], value: Column, name: str
    ) -> DataFrame:
        """Add the running sum of a non-null value, including the current row."""
        window = self._ordered(order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(name, F.sum(value).over(window))

    def previous(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the previous row's value (lag) of ``column``, with each group sorted by that column."""
        return df.withColumn(name, F.lag(column).over(self._ordered([column])))

    def _ordered(self, order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order_by)


class HotGroups(Groups):
    """Distributed implementation of `Groups` for groups of any size.

    Totals are aggregated and joined back. For ordered calculations, each group is range-partitioned
    into slices. Each slice is processed independently, then combined with a summary of the preceding
    slices. There is at most one summary per hot group and range partition boundary, so the summaries
    are broadcast when ``broadcast_summaries`` indicates that there are few hot groups.
    """

    def __init__(self, keys: Sequence[str], broadcast_summaries: bool):
        super().__init__(keys)
        self._few = broadcast_summaries
        self._slices = Groups([*keys, "_slice"])

    def distinct(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        totals = df.groupBy(*self.keys).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        return self._with_summaries(df, totals, self.keys)

    def number(self, df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
        return self.running_sum(df, order_by, F.lit(1), name)

    def running_sum(
        self, df: DataFrame, order_by: Sequence[str], value: Column, name: str
    ) -> DataFrame:
        per_slice_df = self._slices.running_sum(
            self._cut(df, order_by, F.sum, value), order_by, value, name
        )
        return per_slice_df.withColumn(
            name, F.col(name) + zero_if_null("_before")
        ).drop("_slice", "_before")

    def previous(self, df: DataFrame, column: str, name: str) -> DataFrame:
        per_slice_df = self._slices.previous(
            self._cut(df, [column], F.max, F.col(column)), column, name
        )
        return per_slice_df.withColumn(name, F.coalesce(name, "_before")).drop(
            "_slice", "_before"
        )

    def _cut(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        agg_func: Callable[[Column], Column],
        value: Column,
    ) -> DataFrame:
        """Add ``_slice`` (the range partition ID) and ``_before`` (``value`` aggregated over the group's preceding slices)."""
        num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        partitioned_df = df.repartitionByRange(num_slices, *self.keys, *order_by)
        # Spark resamples range boundaries on each evaluation, so materialize to keep slice IDs stable.
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", F.spark_partition_id()), "slices"
        )
        preceding_window = self._ordered(["_slice"]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        summaries = (
            sliced_df.groupBy(*self._slices.keys)
            .agg(agg_func(value).alias("_own"))
            .select(
                *self._slices.keys,
                agg_func(F.col("_own")).over(preceding_window).alias("_before"),
            )
        )
        return self._with_summaries(sliced_df, summaries, self._slices.keys)

    def _with_summaries(
        self, df: DataFrame, summaries: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        if self._few:
            return join_null_safe(df, F.broadcast(summaries), keys, "inner")
        return lookup_join_null_safe(df, summaries, keys, "inner")


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, groups)`` without sending an entire hot group to a single task.

    Null is treated as a regular key value. ``df`` is read multiple times, so it should be a plain
    scan of a source or a materialized table.
    """
    hot_groups = _detect_hot_groups(df, keys)
    hot_key_hashes = [row["_group"] for row in hot_groups.take(LISTED_HOT_GROUPS + 1)]
    if not hot_key_hashes:
        return transform(df, Groups(keys))
    can_broadcast = len(hot_key_hashes) <= LISTED_HOT_GROUPS
    if can_broadcast:
        is_hot = F.xxhash64(*keys).isin(hot_key_hashes)
        regular_df = df.filter(~is_hot)
        hot_df = df.filter(is_hot)
    else:
        hashed_df = df.withColumn("_group", F.xxhash64(*keys))
        materialized_groups = materialize(hot_groups, "hot-groups")
        regular_df = lookup_join(
            hashed_df, materialized_groups, ["_group"], "left_anti"
        ).drop("_group")
        hot_df = materialize(
            lookup_join(hashed_df, materialized_groups, ["_group"], "left_semi").drop(
                "_group"
            ),
            "hot-rows",
        )
    return transform(regular_df, Groups(keys)).unionByName(
        transform(hot_df, HotGroups(keys, can_broadcast))
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted ascending with nulls first."""
    return apply_per_group(
        df, keys, lambda subset_df, groups: groups.number(subset_df, order_by, name)
    )


def _detect_hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key hashes, as ``_group``, of groups whose size estimated by sampling exceeds the threshold."""
    threshold = int(df.sparkSession.conf.get(HOT_GROUP_ROWS_CONF, str(HOT_GROUP_ROWS)))
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    sample_counts = (
        df.sample(fraction, seed=0).groupBy(F.xxhash64(*keys).alias("_group")).count()
    )
    return sample_counts.filter(F.col("count") > threshold * fraction).select("_group")
