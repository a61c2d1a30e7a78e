"""Joins that tolerate a heavily skewed left side, and a union for DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# `size_aware_lookup_join` broadcasts lookup tables of up to this many rows, and shuffle-joins larger ones.
BROADCAST_LIST_ROWS = 2_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on same-named keys in a way that lets adaptive query execution (AQE) split hot keys.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle. An input
    that was just grouped or joined on the same keys would skip its shuffle, pinning a hot key to
    one task. Also joining on a key hash with a join-specific seed prevents this, and gives a
    sort-merge join a far more selective leading sort column than the company key. Spark can still
    broadcast either side if it is small enough.
    """
    key_aliases = _right_key_aliases(keys)
    key_types = dict(df.select(*keys).dtypes)
    # Equal values produce the same hash only if they have the same type.
    left_keys_sql = ", ".join(f"`{key}`" for key in keys)
    right_keys_sql = ", ".join(
        f"try_cast(`{key_aliases[key]}` AS {key_types[key]})" for key in keys
    )
    seed = lookup_df.semanticHash()
    conditions = [
        F.expr(
            f"xxhash64('{seed}', {left_keys_sql}) = xxhash64('{seed}', {right_keys_sql})"
        ),
        _build_join_condition(key_aliases, "="),
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def size_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, lookup_row_count: int
) -> DataFrame:
    """Left-join wide rows to a lookup table with one small value per key, broadcasting it if its row count allows.

    Spark stops auto-broadcasting such a table well before broadcasting costs as much as shuffling the wide rows.
    """
    if lookup_row_count > BROADCAST_LIST_ROWS:
        return lookup_join(df, lookup_df, [key])
    key_aliases = _right_key_aliases([key])
    return df.join(
        F.broadcast(lookup_df.withColumnsRenamed(key_aliases)),
        _build_join_condition(key_aliases, "="),
        "left",
    ).drop(key_aliases[key])


def lookup_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a null-safe `lookup_join` by wrapping the keys in a struct, where nulls compare equal."""
    struct_key = {"_keys": F.struct(*keys)}
    return lookup_join(
        df.withColumns(struct_key),
        lookup_df.withColumns(struct_key).drop(*keys),
        ["_keys"],
        how,
    ).drop("_keys")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys have a match in ``other_df``. Either side may be skewed."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys contain a null or have no match in ``other_df``. Either side may be skewed."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def flag_match(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in ``lookup_df``, which must be unique on ``keys``."""
    joined_df = lookup_join(
        df, lookup_df.select(*keys, F.lit(True).alias(flag_col)), keys
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def join_null_safe(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Run a null-safe equi-join on same-named keys, keeping the key columns from ``df``."""
    key_aliases = _right_key_aliases(keys)
    return df.join(
        other_df.withColumnsRenamed(key_aliases),
        [_build_join_condition(key_aliases, "<=>"), *conditions],
        how,
    ).drop(*key_aliases.values())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _right_key_aliases(keys: Sequence[str]) -> dict[str, str]:
    """Return aliases for the right side's join keys to avoid ambiguous column names."""
    return {key: f"_twin_{key}" for key in keys}


def _build_join_condition(key_aliases: Mapping[str, str], operator: str) -> Column:
    return F.expr(
        " AND ".join(
            f"`{key}` {operator} `{alias}`" for key, alias in key_aliases.items()
        )
    )
