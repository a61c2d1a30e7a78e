"""Bloom filter pre-filtering, to avoid shuffling wide rows that cannot match.

The join keys are hashed into a bitset table, which is broadcast. That table has at most `WORDS` rows
regardless of the key count. More keys raise the false positive rate, but there are no false negatives,
so the filter must be followed by an exact join or aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Must be a power of two. With ten million keys, the false positive rate is about 1 in 14.
WORDS = 2**20


def split_join_candidates(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may occur in ``keys_df`` and rows whose keys do not.

    Key comparison is null-safe. Each output reads both inputs, so materialize the inputs if both outputs are used.
    """
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"{hash_sql} & {WORDS - 1}")
    bit_mask = F.expr(
        f"(1L << int({hash_sql} >>> 58)) | (1L << int(({hash_sql} >>> 52) & 63))"
    )
    # Align the key types: equal values have the same hash only if they have the same type.
    keys_df = keys_df.select(
        *(
            F.col(key).try_cast(dtype).alias(key)
            for key, dtype in df.select(*keys).dtypes
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.coalesce(F.bit_or(bit_mask), F.lit(0)).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi"), df.join(
        F.broadcast(bloom_filter), might_contain, "left_anti"
    )


def candidates(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose keys occur in ``keys_df``, plus any Bloom filter false positives."""
    return split_join_candidates(df, keys_df, keys)[0]
