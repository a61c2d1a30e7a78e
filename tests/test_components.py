"""Test connected components against a brute-force reference that merges sets edge by edge."""

import random
from collections import defaultdict

import pytest

from lotledger.operators.components import with_component

NODES = range(-50, 550)

_rng = random.Random(11)
GRAPHS = {
    "only loops and nulls": [(1, 1), (2, None)],
    "a long chain and a hub": [(n, n + 1) for n in range(-50, 300)]
    + [(n, 500) for n in range(310, 500)],
    "random with repeats": [
        (_rng.choice(NODES), _rng.choice(NODES)) for _ in range(300)
    ]
    * 2,
}


def brute_force_components(edges):
    components = {node: frozenset([node]) for node in NODES}
    for src, dst in edges:
        if dst is not None:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("graph", GRAPHS)
def test_components_match_brute_force(spark, graph):
    edges_df = spark.createDataFrame(GRAPHS[graph], "one long, other long")
    nodes_by_component = defaultdict(set)
    for node, component in with_component(
        spark.range(NODES.start, NODES.stop), "id", edges_df
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force_components(
        GRAPHS[graph]
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
