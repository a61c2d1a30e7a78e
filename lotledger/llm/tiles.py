"""Pairwise comparison within hash buckets of any size, without materializing the pairs.

A bucket is split into blocks of bounded weight, and each pair of blocks is a *tile* that one task
compares as a matrix. A tile emits a spanning forest of its matches, so its output grows with the
number of members rather than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.joins import lookup_join


def assign_tiles(
    members: DataFrame, bucket_columns: Sequence[str], block_weight: int
) -> DataFrame:
    """Assign each ``node`` to ``tiles`` so that one tile is responsible for each pair of members in a bucket.

    ``members`` has the bucket columns, ``node``, ``weight`` and ``clique``. Members with the same
    non-null clique need not be compared. A bucket's largest clique gets dedicated blocks that are
    paired only with blocks outside that clique, so a bucket with no other members has no tiles.

    Each entry of ``tiles`` holds the bucket, the tile's blocks ``low`` and ``high``, and the node's
    ``block``. A tile of two different blocks is responsible only for cross-block pairs.
    """

    def count_blocks(weight: Column, size: Column) -> Column:
        return F.least(F.ceil(weight / block_weight), size).cast("int")

    clique_stats = members.groupBy(*bucket_columns, "clique").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size")
    )
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("weight", "size", "clique"))
    )
    largest_weight, largest_size = (
        F.coalesce(largest_clique[field], F.lit(0)) for field in ("weight", "size")
    )
    bucket_stats = clique_stats.groupBy(*bucket_columns).agg(
        largest_clique["clique"].alias("largest"),
        count_blocks(
            F.sum("weight") - largest_weight, F.sum("size") - largest_size
        ).alias("open"),
        count_blocks(largest_weight, largest_size).alias("closed"),
        F.sum("size").alias("size"),
    )

    in_largest_clique = F.col("clique") == F.col("largest")
    num_other_blocks = F.col("open")
    num_clique_blocks = F.col("closed")
    node_hash = F.xxhash64("node")
    block = (
        F.when(
            in_largest_clique, num_other_blocks + F.pmod(node_hash, num_clique_blocks)
        )
        .otherwise(F.pmod(node_hash, num_other_blocks))
        .cast("int")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest_clique, num_other_blocks).otherwise(
            num_other_blocks + num_clique_blocks
        )
        - 1,
    )
    assignments = lookup_join(
        members, bucket_stats.filter("size > 1 AND open > 0"), bucket_columns, "inner"
    ).select(
        *bucket_columns,
        "node",
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    tile_coords = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    return assignments.groupBy("node").agg(
        F.collect_list(F.struct(*bucket_columns, *tile_coords, "block")).alias("tiles")
    )


def gather_tiles(
    assignments: DataFrame, nodes: DataFrame, bucket_columns: Sequence[str]
) -> DataFrame:
    """Return one row per tile, where each entry of ``members`` holds a node's ``block`` and its row of ``nodes``."""
    replicated = nodes.join(assignments, "node").select(
        *nodes.columns, F.inline("tiles")
    )
    tile_keys = [*bucket_columns, "low", "high"]
    member = F.struct("block", *nodes.columns)
    return (
        replicated.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list(member).alias("members"))
    )


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given the edges ``left[i]``-``right[i]``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
