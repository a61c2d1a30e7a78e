"""Connected components by randomised contraction, based on Bögeholz, Brand and Todor (ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.joins import lookup_join
from lotledger.sources.scratch import materialize


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies the connected component of each row's node.

    ``edges`` has two node columns of any orderable type. Each component uses an arbitrary one of
    its nodes as its ID.

    Each iteration merges every node into a nearby one and keeps the edges between distinct merged
    nodes. This removes a constant fraction of the nodes on average, so chains of any length take a
    logarithmic number of iterations over shrinking tables. Neighbours are aggregated and never
    collected into a list, so the cost of a high-degree node is linear in its edge count.
    """
    remaining_edges = _materialize_edges(edges.toDF("low", "high"))
    merge_maps = []
    while not remaining_edges.isEmpty():
        merge_map = _materialize_merge_map(remaining_edges, seed=len(merge_maps))
        merge_maps.append(merge_map)
        remaining_edges = _materialize_edges(
            _relabel_nodes(
                _relabel_nodes(remaining_edges, "low", merge_map), "high", merge_map
            )
        )

    labelled_df = df.withColumn("component", F.col(node_col))
    if not merge_maps:
        return labelled_df
    # Compose the merge maps in reverse order so that each is joined only once.
    component_map = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        component_map = _relabel_nodes(merge_map, "merged", component_map)
    return _relabel_nodes(labelled_df, "component", component_map)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("low") != F.col("high"))
    canonical_edges = non_loop_edges.select(
        F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")
    )
    return materialize(canonical_edges.distinct(), "edges")


def _materialize_merge_map(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the nearby representative that it is ``merged`` into.

    Each node selects the neighbour with the lowest seeded hash, then follows that neighbour's own
    selection if its hash is lower still. This contracts a pair or a whole star in one iteration.
    """
    neighbours = edges.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)")
    hashed_neighbour = F.struct(
        F.xxhash64(F.lit(seed), "neighbour").alias("draw"), "neighbour"
    )
    min_neighbours = neighbours.groupBy("node").agg(
        F.min(hashed_neighbour).alias("pick")
    )
    two_hop_df = lookup_join(
        min_neighbours.withColumn("via", F.col("pick.neighbour")),
        min_neighbours.toDF("via", "onward"),
        ["via"],
    )
    return materialize(
        two_hop_df.select(
            "node", F.least("pick", "onward")["neighbour"].alias("merged")
        ),
        "merge",
    )


def _relabel_nodes(df: DataFrame, node_col: str, merge_map: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, leaving unmapped nodes unchanged."""
    joined_df = lookup_join(
        df,
        merge_map.select(F.col("node").alias(node_col), F.col("merged").alias("_into")),
        [node_col],
    )
    return joined_df.withColumn(node_col, F.coalesce("_into", node_col)).drop("_into")
