"""Tests that join prefiltering preserves all rows and matches while keeping most rows out of the shuffle."""

from collections import Counter

import pytest

from lotledger.operators import joins, sieve
from lotledger.session import settings
from lotledger.sources.batches import UpsertTable
from lotledger.sources.target import Target
from tests.support import STATIC_SHUFFLE_CONF, bag, measure_shuffle_bytes


@pytest.mark.parametrize(("words", "most"), [(1, 1000), (8, 500), (sieve.WORDS, 101)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "WORDS", words)
    left_df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    right_df = spark.range(0, 1000, 10).selectExpr("int(nullif(id, 0)) AS key")
    candidates, non_candidates = map(
        bag, sieve.split_join_candidates(left_df, right_df.union(right_df), ["key"])
    )
    assert bag(right_df) <= candidates and candidates.total() <= most
    assert candidates + non_candidates == bag(left_df)


@pytest.mark.parametrize("replaced", [20, 1980])
def test_upsert_table_read_does_not_shuffle_wide_rows(
    spark, tmp_path, monkeypatch, replaced
):
    table = UpsertTable(Target(spark, str(tmp_path)), "table", ["id"])
    for batch_size in (2000, replaced):
        table.merge(
            spark.range(batch_size).selectExpr(
                "id", f"{batch_size} AS size", "repeat('x', 2000) AS text"
            )
        )
    with settings(spark, STATIC_SHUFFLE_CONF):
        assert measure_shuffle_bytes(table.read()) < 1_000_000
    for num_words in (sieve.WORDS, 1):
        monkeypatch.setattr(sieve, "WORDS", num_words)
        assert bag(table.read(), "id", "size") == Counter(
            (n, replaced if n < replaced else 2000) for n in range(2000)
        )


@pytest.mark.parametrize("length", [1, joins.BROADCAST_LIST_ROWS + 1])
def test_lookup_is_broadcast_only_within_row_threshold(spark, length):
    df = spark.range(3).selectExpr("nullif(id, 0) AS key")
    lookup_df = spark.range(1, 2).selectExpr("id AS key", "id")
    with settings(spark, STATIC_SHUFFLE_CONF):
        joined_df = joins.size_aware_lookup_join(df, lookup_df, "key", length)
        assert (measure_shuffle_bytes(joined_df) == 0) == (length == 1)
    assert bag(joined_df) == Counter([(None, None), (1, 1), (2, None)])
