"""Near-duplicate document detection with SimHash, using the anchor points of a covering code as join keys.

The anchors are the codewords of a Hamming code, so every bit string is within one bit of an anchor:
its *home* anchor. Two fingerprints within distance d are both within 1 + d of either one's home
anchor, so each fingerprint probes all anchors within 1 + d and is compared with the fingerprints
assigned to them (Afrati et al., "Fuzzy joins using MapReduce", ICDE 2012).

Fingerprints are XOR-folded to the code length, which never increases Hamming distance. At
distance 2 the 31-bit code needs 156 probes and has 2^26 anchors. Billions of fingerprints would collide
there by chance, so they use the 63-bit code, which needs 652 probes. Both find the same pairs.

A large cluster of near-duplicates creates a few hot anchors under any code. To handle this skew,
hot anchors are split into tiles that are compared in separate tasks.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat
from math import comb, inf
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lotledger.llm.frames import fits_broadcast, text_or_empty, with_component_min
from lotledger.llm.tasks import with_computed_columns
from lotledger.operators.joins import lookup_join
from lotledger.session import get_shuffle_partitions
from lotledger.sources.scratch import materialize

COVERING_RADIUS = 1

# Row limit for the broadcast table of flip masks, whose size depends only on the parameters.
MAX_FLIPS = 1_000_000

# Assumed cost of shuffling one probe row, measured in comparisons.
_COMPARISONS_PER_VISIT = 20

_SHINGLE_BATCH_SIZE = 1 << 15


def cluster_by_simhash(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    seed: int = 42,
    parity_bits: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. The code length is
    2^parity_bits - 1, chosen by `choose_parity_bits` by default; a shorter code means fewer probes
    but more fingerprints per anchor. Fingerprints are deduplicated first, so any number of exact
    duplicates costs one comparison.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Texts are never
    truncated. Duplicate rows and ids each produce an output row. A row with a null id can connect
    other rows but never supplies the component id, which is null if the component has only null ids.
    Other columns are ignored, and empty input returns no rows.
    """

    def compute_fingerprints(texts):
        return [(fingerprint(text, shingle_words, seed),) for text in texts]

    texts = docs.select(
        F.col(id_column).alias("id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    fingerprints = materialize(
        with_computed_columns(
            texts, F.col("text"), compute_fingerprints, "fingerprint long"
        ).drop("text"),
        "simhash",
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id")),
        "fingerprints",
    )
    edges = find_near_duplicate_pairs(
        distinct_fingerprints.select("fingerprint"), max_distance, parity_bits
    )
    components = with_component_min(
        distinct_fingerprints, "fingerprint", edges, "first_id", "component_id"
    )
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace and only A-Z are lowercased. A text with fewer than ``shingle_words`` words is one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    parity_bits: int | None = None,
    tile_homes: int = 256,
) -> DataFrame:
    """Return each pair ``low`` < ``high`` of the distinct ``fingerprint`` values within ``max_distance``, once.

    An anchor with more than ``tile_homes`` assigned fingerprints is split into tiles of about that size.
    """
    if parity_bits is None:
        parity_bits = choose_parity_bits(fingerprints.count(), max_distance)
    if not 2 <= parity_bits <= 6:
        raise ValueError("parity_bits must be from 2 to 6.")
    code_length = 2**parity_bits - 1
    flip_masks = _generate_flip_masks(
        fingerprints.sparkSession, code_length, COVERING_RADIUS + max_distance
    )
    folded = fingerprints.withColumn(
        "word", _xor_fold(F.col("fingerprint"), code_length)
    )
    folded = folded.withColumn("syndrome", _syndrome(F.col("word"), parity_bits))

    def expand_to_anchors(df: DataFrame, radius: int, output_column: str) -> DataFrame:
        joined = df.join(
            F.broadcast(flip_masks.filter(F.col("bits") <= radius)), "syndrome"
        )
        return joined.select(
            F.col("word").bitwiseXOR(F.col("flip")).alias("anchor"),
            F.col("fingerprint").alias(output_column),
        )

    # A small input fans out into many probes. An explicit partition count stops Spark from coalescing by size.
    repartitioned = folded.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    build_side = expand_to_anchors(folded, COVERING_RADIUS, "low")
    probe_side = expand_to_anchors(
        repartitioned, COVERING_RADIUS + max_distance, "high"
    )

    block_counts = build_side.groupBy("anchor").agg(
        F.ceil(F.count("*") / tile_homes).cast("int").alias("blocks")
    )
    hot_anchors = materialize(block_counts.filter("blocks > 1"), "crowded-anchors")
    join_keys = ["anchor"]
    if not hot_anchors.isEmpty():
        hot_anchors = (
            F.broadcast(hot_anchors) if fits_broadcast(hot_anchors) else hot_anchors
        )
        build_side = _replicate_to_tiles(build_side, hot_anchors, "low", "high")
        probe_side = _replicate_to_tiles(probe_side, hot_anchors, "high", "low")
        join_keys += ["low_block", "high_block"]
    is_within_distance = (
        F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance
    )
    candidate_pairs = probe_side.join(build_side.hint("shuffle_hash"), join_keys)
    return candidate_pairs.filter(
        is_within_distance & (F.col("low") < F.col("high"))
    ).select("low", "high")


def choose_parity_bits(num_fingerprints: int, max_distance: int) -> int:
    """Return 5 or 6 parity bits, whichever has the lower estimated cost of probes and random collisions."""

    def estimate_cost(parity_bits: int) -> float:
        code_length = 2**parity_bits - 1
        num_masks = _count_flip_masks(code_length, COVERING_RADIUS + max_distance)
        num_probes = num_masks / 2**parity_bits
        num_anchors = 2 ** (code_length - parity_bits)
        return (
            num_probes * (_COMPARISONS_PER_VISIT + num_fingerprints / num_anchors)
            if num_masks <= MAX_FLIPS
            else inf
        )

    return min((5, 6), key=estimate_cost)


def _replicate_to_tiles(
    df: DataFrame, hot_anchors: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each row into one of its anchor's ``blocks`` and replicate it for each block of the other side."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.hash(side), num_blocks).alias(f"{side}_block")
    other_block = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias(
        f"{other_side}_block"
    )
    return lookup_join(df, hot_anchors, ["anchor"]).select(
        "anchor", side, block, other_block
    )


def _xor_fold(bits: Column, code_length: int) -> Column:
    chunks = (F.shiftrightunsigned(bits, start) for start in range(0, 64, code_length))
    return reduce(lambda left, right: left.bitwiseXOR(right), chunks).bitwiseAND(
        2**code_length - 1
    )


def _syndrome(word: Column, parity_bits: int) -> Column:
    """Return the Hamming syndrome: the XOR of the 1-based positions of the set bits, 0 exactly for anchors."""
    positions = range(1, 2**parity_bits)
    parity_masks = (
        sum(1 << position - 1 for position in positions if position >> bit & 1)
        for bit in range(parity_bits)
    )
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in enumerate(parity_masks)
    )


def _count_flip_masks(code_length: int, radius: int) -> int:
    return sum(comb(code_length, num_bits) for num_bits in range(radius + 1))


def _generate_flip_masks(
    spark: SparkSession, code_length: int, radius: int
) -> DataFrame:
    """Return all masks that flip up to ``radius`` bits. A word XOR a mask with the same syndrome is an anchor."""
    if _count_flip_masks(code_length, radius) > MAX_FLIPS:
        raise ValueError(
            "This distance needs too many visits; choose fewer parity_bits."
        )
    flip_positions = [
        positions
        for num_bits in range(radius + 1)
        for positions in combinations(range(1, code_length + 1), num_bits)
    ]
    columns = {
        "syndrome": pa.array(
            [reduce(xor, positions, 0) for positions in flip_positions], pa.int32()
        ),
        "flip": [
            sum(1 << position - 1 for position in positions)
            for positions in flip_positions
        ],
        "bits": [len(positions) for positions in flip_positions],
    }
    return spark.createDataFrame(pa.table(columns))
