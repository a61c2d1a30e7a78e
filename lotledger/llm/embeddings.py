"""Find near-duplicate vectors using random-hyperplane LSH, exact cosine similarity and connected components.

A vector's signature in a hash table records which side of each hyperplane it is on (Charikar, STOC 2002).
Vectors that collide in any table are compared exactly, in tiles of bounded size. A pair is counted
only in the first table where it collides, so links are counted without materializing the pairs.

A hot bucket of near-duplicates would still have quadratic cost. Hot buckets are therefore detected in a
sample, and all vectors within half the threshold angle of a bucket's centre form a *clique*: by the
triangle inequality they are all linked, so they only need comparing with vectors outside the clique.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.frames import with_component_min
from lotledger.llm.tasks import with_computed_columns
from lotledger.llm.tiles import assign_tiles, gather_tiles, find_component_roots
from lotledger.operators.joins import lookup_join
from lotledger.sources.scratch import materialize

_BUCKET_KEY = ("label", "dimensions", "table", "signature")

# Signature bits added to the bit length of the vector count, so that chance collisions are rare.
_SPARE_BITS = 4

_MIN_HOT_BUCKET_SIZE = 4

# Keeps clique members within the threshold despite floating-point rounding.
_CLIQUE_MARGIN = 1e-9


@dataclass(frozen=True)
class HyperplaneLSH:
    """Locality-sensitive hashing with ``tables`` independent hash tables of ``bits`` hyperplanes each."""

    bits: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls, vector_count: int, threshold: float, miss_rate: float, seed: int
    ) -> HyperplaneLSH:
        """Choose far more buckets than vectors, and enough tables to meet ``miss_rate`` for pairs at the threshold."""
        bits = vector_count.bit_length() + _SPARE_BITS
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits,
            (
                math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
                if collision_prob < 1
                else 1
            ),
            seed,
        )

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Compute one signature per hash table for a vector, or for each row of a matrix."""
        sign_bits = (
            vectors
            @ _random_hyperplanes(
                self.tables * self.bits, vectors.shape[-1], self.seed
            ).T
            > 0
        )
        return sign_bits.reshape(*vectors.shape[:-1], self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-6,
    block_vectors: int = 256,
    crowd_sample: int = 4096,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    Two rows are linked if their labels match and their double-precision cosine similarity is at least
    ``threshold``. There are no false positives. A pair at the threshold is missed with probability
    ``miss_rate``, and more similar pairs less often. Up to ``crowd_sample`` vectors are collected to
    the driver to detect hot buckets, which saves comparisons without adding false links.

    A row has no links if its id or label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions never link. Identical vectors, including duplicate
    rows, always link and are hashed once. Other columns are ignored. Empty input returns an empty result.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold must be in (0, 1] and the miss rate in (0, 1).")
    rows = _with_node_ids(
        vectors.select(id_column, label_column, vector_column).toDF(
            "id", "label", "vector"
        )
    )
    distinct_vectors = (
        rows.filter(F.col("node").isNotNull())
        .groupBy("node", "label")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    distinct_vectors = materialize(distinct_vectors, "vectors")
    lsh = HyperplaneLSH.tuned(distinct_vectors.count(), threshold, miss_rate, seed)
    nodes = materialize(
        _with_signatures(distinct_vectors, lsh, threshold, crowd_sample), "signatures"
    )

    bucket_members = nodes.select(
        "label",
        F.size("vector").alias("dimensions"),
        F.posexplode("signatures").alias("table", "signature"),
        "node",
        F.lit(1).alias("weight"),
        "clique",
    )
    tiles = gather_tiles(
        assign_tiles(bucket_members, _BUCKET_KEY, block_vectors),
        nodes.drop("label", "first_id"),
        _BUCKET_KEY,
    )
    compare = partial(_compare_tiles, threshold=threshold)
    links = materialize(
        tiles.mapInArrow(compare, "node binary, root binary, links long"), "links"
    )
    links = links.union(_clique_links(nodes))

    link_counts = nodes.select("node", "first_id", "copies").join(
        links.groupBy("node").sum("links"), "node", "left"
    )
    link_counts = link_counts.select(
        "node",
        "first_id",
        (F.col("copies") - 1 + F.zeroifnull("sum(links)")).alias("n_links"),
    )
    components = with_component_min(
        link_counts, "node", links.select("node", "root"), "first_id", "component_id"
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(rows.select("id", "node"), components, ["node"]).select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _with_node_ids(df: DataFrame) -> DataFrame:
    """Add ``node``, a hash of the label and vector, or null if the row cannot be linked."""
    # Spark orders NaN above infinity, and array_max and array_min both ignore nulls.
    max_abs = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    is_valid = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    hash_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "label", "vector")), 16, "0")
        for salt in range(2)
    )
    return df.withColumn("node", F.when(is_valid, F.unhex(F.concat(*hash_parts))))


def _with_signatures(
    distinct_vectors: DataFrame, lsh: HyperplaneLSH, threshold: float, crowd_sample: int
) -> DataFrame:
    """Add ``signatures`` and ``clique``, the id of the first hot-bucket centre within half the threshold angle."""
    sample = (
        distinct_vectors.orderBy("node")
        .limit(crowd_sample)
        .select("vector")
        .toArrow()["vector"]
        .to_pylist()
    )
    centres = distinct_vectors.sparkSession.sparkContext.broadcast(
        _find_hot_bucket_centres(sample, lsh)
    )
    clique_threshold = math.cos(math.acos(threshold) / 2) + _CLIQUE_MARGIN

    def hash_and_assign_cliques(vectors):
        for unit_vectors in _iter_normalized_matrices(vectors):
            clique_ids, centre_vectors = centres.value.get(
                unit_vectors.shape[1], ([], unit_vectors[:0])
            )
            for signatures, is_close in zip(
                lsh.signatures(unit_vectors),
                unit_vectors @ centre_vectors.T >= clique_threshold,
            ):
                yield signatures, (
                    clique_ids[is_close.argmax()] if is_close.any() else None
                )

    return with_computed_columns(
        distinct_vectors,
        F.col("vector"),
        hash_and_assign_cliques,
        "signatures array<long>, clique int",
    )


def _find_hot_bucket_centres(
    sample: list[list[float]], lsh: HyperplaneLSH
) -> dict[int, tuple[list[int], np.ndarray]]:
    """Map each vector dimension to the clique ids and unit centres of the first table's hot buckets, largest first."""
    buckets = defaultdict(list)
    for unit_vectors in _iter_normalized_matrices(sample):
        for vector, signatures in zip(unit_vectors, lsh.signatures(unit_vectors)):
            buckets[len(vector), signatures[0]].append(vector)
    hot_buckets = sorted(
        (bucket for bucket in buckets.values() if len(bucket) >= _MIN_HOT_BUCKET_SIZE),
        key=len,
        reverse=True,
    )
    centres_by_dim = defaultdict(dict)
    for clique_id, bucket in enumerate(hot_buckets):
        centres_by_dim[len(bucket[0])][clique_id] = np.sum(bucket, axis=0)
    return {
        dim: (list(centres), _normalize_vectors(list(centres.values())))
        for dim, centres in centres_by_dim.items()
    }


def _clique_links(nodes: DataFrame) -> DataFrame:
    """Return each clique member with the clique's root (minimum node) and the row count of its other nodes."""
    members = nodes.filter(F.col("clique").isNotNull())
    cliques = members.groupBy("label", "clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return lookup_join(members, cliques, ["label", "clique"]).select(
        "node", "root", F.col("rows") - F.col("copies")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node's component root and linked row count, using only the links assigned to its tile."""
    for batch in batches:
        results = []
        for table, low, high, tile in zip(
            *(batch[name] for name in ("table", "low", "high", "members"))
        ):
            members = tile.values
            adjacency = _tile_links(members, table.as_py(), low != high, threshold)
            link_counts = adjacency @ members.field("copies").to_numpy()
            if link_counts.any():
                linked_indices = np.flatnonzero(link_counts)
                nodes = members.field("node")
                roots = find_component_roots(len(members), *np.nonzero(adjacency))
                results.append(
                    [
                        nodes.take(linked_indices),
                        nodes.take(roots[linked_indices]),
                        pa.array(link_counts[linked_indices]),
                    ]
                )
        if results:
            yield pa.record_batch(
                [pa.concat_arrays(column) for column in zip(*results)],
                ["node", "root", "links"],
            )


def _tile_links(
    members: pa.StructArray, table_index: int, is_cross_block: bool, threshold: float
) -> np.ndarray:
    def get_field_matrix(name: str) -> np.ndarray:
        return members.field(name).flatten().to_numpy().reshape(len(members), -1)

    vectors = _rescale_vectors(get_field_matrix("vector"))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = np.triu(vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1)
    if not adjacency.any():
        return adjacency
    cliques = members.field("clique").fill_null(-1).to_numpy()
    blocks = members.field("block").to_numpy()
    adjacency &= (cliques[:, None] != cliques) | (cliques < 0)
    if is_cross_block:
        adjacency &= blocks[:, None] != blocks
    for earlier_signatures in get_field_matrix("signatures").T[:table_index]:
        if not adjacency.any():
            break
        adjacency &= earlier_signatures[:, None] != earlier_signatures
    return adjacency | adjacency.T


def _rescale_vectors(vectors) -> np.ndarray:
    """Cast vectors to float64 and scale each exactly by a power of two so that squaring cannot overflow."""
    vectors = np.asarray(vectors, np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _normalize_vectors(vectors) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _iter_normalized_matrices(vectors: list[list[float]]) -> Iterator[np.ndarray]:
    """Yield L2-normalized vectors in input order, as one matrix per consecutive run of the same dimension."""
    return (_normalize_vectors(list(run)) for _, run in groupby(vectors, len))


@lru_cache(maxsize=8)
def _random_hyperplanes(count: int, dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (count, dimensions)
    )
