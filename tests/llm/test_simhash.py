"""Test SimHash clustering against brute-force fingerprinting and all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from lotledger.llm import queries
from lotledger.llm.frames import MAX_BROADCAST_KEYS, BROADCAST_KEYS_CONF
from lotledger.llm.simhash import (
    choose_parity_bits,
    find_near_duplicate_pairs,
    cluster_by_simhash,
)
from lotledger.session import settings
from tests.llm.corpus import (
    make_documents,
    replace_words,
    generate_text,
    smallest_linked,
    table,
    with_conflicting_columns,
)


def brute_force_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("max_distance, parity_bits", [(2, 5), (0, 5), (3, 4), (2, 6)])
def test_finds_each_near_duplicate_pair_exactly_once(spark, max_distance, parity_bits):
    rng, fingerprints = random.Random(3), set()
    for value in [0, *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(12):
            fingerprints.add(value - 2**63)
            value ^= 1 << rng.choice(
                [0, 31, 62, 63, rng.randrange(64), rng.randrange(64)]
            )
    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], fingerprint=pa.int64()
    )
    pairs_df = find_near_duplicate_pairs(fingerprints_df, max_distance, parity_bits)
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected


@pytest.mark.parametrize("broadcast_keys", [0, MAX_BROADCAST_KEYS])
def test_skewed_buckets_are_tiled_without_losing_pairs(spark, broadcast_keys):
    # Bits 31 apart fold to the same position, so these fingerprints fall into very few buckets.
    bits = [0, 1, 2, 3, 31, 32, 33, 34, 62]
    fingerprints = sorted(
        sum(1 << bit for bit in set_bits)
        for count in range(5)
        for set_bits in combinations(bits, count)
    )
    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], fingerprint=pa.int64()
    )
    with settings(spark, {BROADCAST_KEYS_CONF: broadcast_keys}):
        pairs_df = find_near_duplicate_pairs(fingerprints_df, 2, tile_homes=8)
    assert "high_block" in pairs_df._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, pairs_df.collect())) == [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]


def test_uses_more_parity_bits_when_collision_cost_exceeds_probe_cost():
    assert [choose_parity_bits(count, 2) for count in (0, 10**9, 10**10)] == [5, 5, 6]
    assert choose_parity_bits(10**12, 4) == 5


def test_clusters_edge_case_rows(spark):
    base_text = generate_text(400, 1)
    texts = [
        None,
        "",
        " \t",
        "one",
        "ONE",
        "É a",
        "é a",
        "a\u00a0b c\x0bd\x1ce",
        "a b c d",
        base_text,
        generate_text(70_000, 2),
    ]
    texts += [
        replace_words(base_text, *range(0, 9 * count, 9)) for count in range(1, 30)
    ]
    fingerprints = [brute_force_simhash(text) for text in texts]
    roots = smallest_linked(
        fingerprints, lambda left, right: hamming_distance(left, right) <= 2
    )
    assert any(
        hamming_distance(fingerprints[i], fingerprints[root]) > 2
        for i, root in enumerate(roots)
    )

    rows = [*enumerate(texts), (9, base_text), (None, base_text), (None, "alone")]
    expected = [
        *zip(range(len(texts)), fingerprints, roots),
        (9, fingerprints[9], 9),
        (None, fingerprints[9], 9),
    ]
    actual = cluster_by_simhash(
        with_conflicting_columns(
            make_documents(spark, rows), "id", "fingerprint", "component"
        )
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter([*expected, (None, brute_force_simhash("alone"), None)])
    assert cluster_by_simhash(make_documents(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark, small_extract):
    docs = (
        pq.read_table(f"{small_extract}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    fingerprints = [brute_force_simhash(doc["text"]) for doc in docs]
    roots = smallest_linked(
        fingerprints, lambda left, right: hamming_distance(left, right) <= 2
    )
    expected = [
        (doc["doc_id"], f"{fingerprint:016x}", docs[root]["doc_id"])
        for doc, fingerprint, root in zip(docs, fingerprints, roots)
    ]
    assert (
        sorted(map(tuple, queries.simhash_dedup(spark, small_extract).collect()))
        == expected
    )
