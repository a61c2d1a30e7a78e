"""Tests that operators return correct results and balance work across tasks under key skew."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from lotledger.operators import groups as groups_module
from lotledger.operators.allocation import allocate
from lotledger.operators.compare import compare_row_counts
from lotledger.operators.groups import (
    HOT_GROUP_ROWS_CONF,
    with_row_number,
    apply_per_group,
)
from lotledger.operators.joins import flag_match, lookup_join, semi_join, anti_join
from lotledger.operators.repeat import repeat_rows
from lotledger.session import settings
from tests.support import bag, get_physical_plan

NUM_ROWS = 60_000

# Simulate large data with low thresholds, and disable automatic broadcast joins and partition coalescing.
CLUSTER_LIKE_CONF = {
    HOT_GROUP_ROWS_CONF: 1_000,
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def half_on_one_key(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark.range(0, NUM_ROWS, 1, 16).selectExpr(
            "if(id % 2 = 0, 0, id) AS key", "id", "xxhash64(id) AS noise"
        )


def largest_task_share(df, *columns):
    """Return the largest fraction of rows output by one task, selecting `columns` to force their evaluation."""
    rows_per_task = Counter(
        df.select(F.spark_partition_id().alias("task"), *columns)
        .toArrow()["task"]
        .to_pylist()
    )
    assert rows_per_task.total() == NUM_ROWS
    return max(rows_per_task.values()) / NUM_ROWS


def test_row_numbering_splits_skewed_group(half_on_one_key):
    numbered_df = with_row_number(half_on_one_key, ["key"], ["id"], "place")
    assert largest_task_share(numbered_df, "place") < 0.15
    assert numbered_df.filter("place <> if(key = 0, id / 2 + 1, 1)").isEmpty()


def test_allocation_splits_skewed_group(half_on_one_key):
    df = half_on_one_key.selectExpr("*", "100.00 AS amount", "1.00 AS weight")
    allocated_df = allocate(df, ["key"], "amount", "weight", ["id"])
    assert largest_task_share(allocated_df, "balanced_share") < 0.15
    assert allocated_df.filter("key = 0").agg(F.sum("balanced_share")).first()[0] == 100


def test_lookup_join_splits_skewed_key_unlike_plain_join(half_on_one_key):
    counts_df = half_on_one_key.groupBy("key").count()
    assert (
        largest_task_share(
            half_on_one_key.join(counts_df, "key", "left"), "noise", "count"
        )
        > 0.5
    )
    assert (
        largest_task_share(
            lookup_join(half_on_one_key, counts_df, ["key"]), "noise", "count"
        )
        < 0.15
    )


def test_chained_joins_each_split_skewed_key(half_on_one_key):
    matched_df = semi_join(half_on_one_key, half_on_one_key, ["key"])
    assert (
        largest_task_share(
            lookup_join(matched_df, half_on_one_key.groupBy("key").count(), ["key"]),
            "noise",
            "count",
        )
        < 0.15
    )


def test_repeat_rows_distributes_copies_across_tasks(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        repeated_df = repeat_rows(
            spark.sql(f"SELECT {NUM_ROWS}L AS times"), "times", "copy", block_rows=1_000
        )
        assert largest_task_share(repeated_df, "copy") < 0.15


def test_repeat_rows_numbers_copies_across_block_boundaries(spark):
    repeated_df = repeat_rows(spark.range(11), "id", "copy", block_rows=3)
    assert bag(repeated_df) == Counter(
        (count, copy) for count in range(11) for copy in range(1, count + 1)
    )


def test_window_calculations_match_python_reference(spark, any_hot_threshold):
    rng = random.Random(5)
    keys = [None] * 60 + ["a"] * 200 + [f"k{index // 3}" for index in range(60)]
    rows = [
        (key, time, rng.randint(-9, 9))
        for key, time in zip(keys, rng.sample(range(999), len(keys)))
    ]
    rows += [("a", None, 7), (None, None, 1)]

    def add_window_columns(df, groups):
        df = groups.totals(groups.distinct(df), total=F.sum("value"))
        df = groups.running_sum(
            groups.number(df, ["time"], "place"), ["time"], F.col("value"), "so_far"
        )
        return groups.previous(df, "time", "before")

    expected = Counter()
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] or "", -1 if row[1] is None else row[1])
    )
    for key, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        _, times, values = zip(*group_rows)
        for position, (time, value, running_sum, prev_time) in enumerate(
            zip(times, values, accumulate(values), (None, *times))
        ):
            expected[
                key, time, value, sum(values), position + 1, running_sum, prev_time
            ] += 1
    input_df = spark.createDataFrame(
        rows + rows[::4], "key string, time int, value int"
    )
    assert bag(apply_per_group(input_df, ["key"], add_window_columns)) == expected


def test_all_skewed_groups_are_split_when_hot_key_limit_is_exceeded(
    half_on_one_key, monkeypatch
):
    monkeypatch.setattr(groups_module, "LISTED_HOT_GROUPS", 1)
    skewed_df = half_on_one_key.withColumn("key", F.nullif(F.col("id") % 3, F.lit(0)))
    numbered_df = with_row_number(skewed_df, ["key"], ["id"], "place")
    assert largest_task_share(numbered_df, "place") < 0.2
    assert numbered_df.filter(
        "place <> id div 3 + 1"
    ).isEmpty() and "Broadcast" not in get_physical_plan(numbered_df)


def test_null_join_keys_never_match_and_duplicate_matches_add_no_rows(spark):
    left_df = spark.createDataFrame(
        [(1, 1), (1, None), (None, 1), (2, 2)], "a long, b long"
    )
    right_df = spark.createDataFrame([(1, 1), (1, 1), (1, None)], "a long, b long")
    assert bag(semi_join(left_df, right_df, ["a", "b"])) == Counter([(1, 1)])
    assert bag(anti_join(left_df, right_df, ["a", "b"])) == Counter(
        [(1, None), (None, 1), (2, 2)]
    )
    assert bag(
        flag_match(left_df, right_df.distinct(), ["a", "b"], "found"), "found"
    ) == {(True,): 1, (False,): 3}


def test_lookup_join_matches_int_and_long_keys(spark):
    int_key_df = spark.sql("SELECT 7 AS key")
    long_key_df = spark.sql("SELECT 7L AS key, 'found' AS value")
    assert bag(lookup_join(int_key_df, long_key_df, ["key"])) == Counter([(7, "found")])


def test_comparison_counts_duplicates_and_is_null_safe(spark):
    left_df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    right_df = spark.createDataFrame([(1, None), (2, "y")], "a int, b string")
    assert bag(compare_row_counts(left_df, right_df)) == Counter(
        [(1, None, 2, 1), (2, "x", 1, 0), (2, "y", 0, 1)]
    )
