"""Tests for embedding clustering, using all-pairs cosine similarity as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm.embeddings import HyperplaneLSH, cluster_embeddings
from lotledger.llm.tiles import assign_tiles, find_component_roots
from tests.llm.corpus import smallest_linked, table, with_conflicting_columns


def make_embeddings(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


@pytest.mark.parametrize(
    "crowd_sample", [4096, 0], ids=["with cliques", "without cliques"]
)
def test_degrees_and_components_match_brute_force(spark, crowd_sample):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 24))
    clusters = [
        centre + rng.normal(0, noise, (70, 24))
        for centre, noise in zip(centres, (0.01, 0.08, 0.12, 0.2))
    ]
    chain = [
        np.cos(angle) * np.eye(24)[0] + np.sin(angle) * np.eye(24)[1]
        for angle in np.arange(0, 3, 0.06)
    ]
    vectors = np.vstack(
        [
            *clusters,
            chain,
            rng.normal(size=(100, 24)),
            clusters[2][:30],
            3 * clusters[1][:5],
        ]
    )
    labels = rng.integers(2, size=len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = smallest_linked(
        range(len(vectors)), lambda left, right: adjacency[left, right]
    )

    embeddings_df = make_embeddings(
        spark, list(zip(range(len(vectors)), vectors, labels))
    )
    actual = cluster_embeddings(
        embeddings_df, block_vectors=8, crowd_sample=crowd_sample
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (i, adjacency[i].sum() - 1, root, root == i) for i, root in enumerate(roots)
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    cluster_rows = [
        (30, [1.0, 0.0], 1),
        (31, [1e300, 0.0], 1),
        (32, [1e-300, 0.0], 1),
        (32, [1e-300, 0.0], 1),
    ]
    actual = cluster_embeddings(
        with_conflicting_columns(
            make_embeddings(spark, rows + cluster_rows), "node", "id", "kept"
        )
    ).collect()
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 30, row[0] == 30) for row in cluster_rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert cluster_embeddings(make_embeddings(spark, [])).collect() == []


@pytest.mark.parametrize("vectors", [100, 10**7])
def test_lsh_recall_at_threshold_holds_across_corpus_sizes(vectors):
    lsh = HyperplaneLSH.tuned(vectors, 0.98, 0.02, 0)
    rng = np.random.default_rng(5)
    false_negatives = 0
    for _ in range(1000):
        vector, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        neighbour = 0.98 * vector + math.sqrt(1 - 0.98**2) * orthogonal
        false_negatives += not (
            lsh.signatures(vector) == lsh.signatures(neighbour)
        ).any()
    assert false_negatives <= 35


def test_tiles_pair_clique_only_with_other_bucket_members(spark):
    members = spark.range(2000).selectExpr(
        "id % 2 AS bucket", "id AS node", "1 AS weight"
    )
    members = members.selectExpr("*", "IF(node = 0, NULL, 7) AS clique")
    entries = assign_tiles(members, ["bucket"], 50).selectExpr("inline(tiles)")
    tile_sizes = entries.groupBy("bucket", "low", "high").count().collect()
    assert {tuple(row[:3]) for row in tile_sizes} == {
        (0, 0, block) for block in range(21)
    }
    assert max(row["count"] for row in tile_sizes) < 100


def test_component_roots_match_brute_force():
    left, right = np.random.default_rng(6).integers(200, size=(2, 170))
    edges = {frozenset(edge) for edge in zip(left, right)}
    expected = smallest_linked(range(200), lambda *pair: frozenset(pair) in edges)
    assert find_component_roots(200, left, right).tolist() == expected
