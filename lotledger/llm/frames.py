"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.components import with_component
from lotledger.operators.joins import lookup_join
from lotledger.sources.scratch import materialize

BROADCAST_KEYS_CONF = "spark.lotledger.broadcastKeys"
MAX_BROADCAST_KEYS = 1_000_000


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def fits_broadcast(keys: DataFrame) -> bool:
    """Check that the row count is at most ``spark.lotledger.broadcastKeys``. Rows must be fixed-width."""
    return keys.count() <= int(
        keys.sparkSession.conf.get(BROADCAST_KEYS_CONF, str(MAX_BROADCAST_KEYS))
    )


def split_by_key(
    df: DataFrame, key: Column, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against the single-column ``lookup_keys``.

    This avoids shuffling rows that cannot match in a subsequent exact join. Eight-byte key hashes
    are broadcast if there are at most ``spark.lotledger.broadcastKeys`` of them. Above that limit,
    all rows are returned as possible matches and filtering is left to the downstream join.
    """
    if not fits_broadcast(lookup_keys):
        return df, df.limit(0)
    hashes = F.broadcast(
        lookup_keys.select(F.xxhash64(*lookup_keys.columns).alias("_wanted_hash"))
    )
    join_condition = F.xxhash64(key) == hashes["_wanted_hash"]
    return df.join(hashes, join_condition, "left_semi"), df.join(
        hashes, join_condition, "left_anti"
    )


def prefilter_by_key(df: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` may occur in the same column of ``lookup_keys``; see `split_by_key`."""
    return split_by_key(df, F.col(key), lookup_keys.select(key))[0]


def with_component_min(
    nodes: DataFrame, id_column: str, edges: DataFrame, value_column: str, name: str
) -> DataFrame:
    """Add column ``name`` with the minimum ``value_column`` in each node's connected component."""
    components = materialize(with_component(nodes, id_column, edges), "components")
    component_mins = components.groupBy("component").agg(
        F.min(value_column).alias(name)
    )
    return lookup_join(components, component_mins, ["component"]).drop("component")
