"""Tests for the invariants of stratified sharding."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from lotledger.llm import queries
from lotledger.llm.sharding import interleave_shards, write_shards
from lotledger.session import settings
from tests.llm.corpus import table, with_conflicting_columns

SOURCES = {"hot": 1500, "a": 400, "b": 400, None: 203, "rare": 3}


def make_corpus(spark, rows=None):
    rows = list(enumerate(Counter(SOURCES).elements())) if rows is None else rows
    return table(spark, rows, doc_id=pa.int64(), source=pa.string())


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_shards_are_ordered_by_fractional_rank_and_preserve_source_proportions(spark):
    rows = (
        interleave_shards(make_corpus(spark), 7)
        .selectExpr("*", "xxhash64(0, doc_id) AS draw")
        .collect()
    )
    assert_balanced_and_contiguous(rows, 7)
    fractional_ranks = {}
    for source, size in SOURCES.items():
        source_rows = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.draw
        )
        fractional_ranks |= {
            row: (rank + 0.5) / size for rank, row in enumerate(source_rows)
        }
        assert all(
            abs(sum(row.shard == shard for row in source_rows) - size / 7) < 2
            for shard in range(7)
        )
    expected = sorted(rows, key=lambda row: (fractional_ranks[row], row.draw))
    assert sorted(rows, key=lambda row: (row.shard, row.slot)) == expected


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    baseline = set(interleave_shards(make_corpus(spark), 7).collect())
    with settings(spark, {"spark.sql.shuffle.partitions": 9}):
        assert (
            set(interleave_shards(make_corpus(spark).repartition(5), 7).collect())
            == baseline
        )
    assert (
        len(set(interleave_shards(make_corpus(spark), 7, seed=1).collect()) & baseline)
        < 20
    )


def test_handles_edge_case_rows(spark):
    input_rows = [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, "a")]
    conflicting_df = with_conflicting_columns(
        make_corpus(spark, input_rows), "shard", "rank", "row", "slice", "count", "draw"
    )
    rows = interleave_shards(
        conflicting_df.selectExpr("*", "repeat('long ', 200000) AS text"), 8
    ).collect()
    assert Counter((row.doc_id, row.source) for row in rows) == Counter(input_rows)
    assert {(row.rank, row.row, row.draw) for row in rows} == {("rank", "row", "draw")}
    assert_balanced_and_contiguous(rows, 8)
    assert interleave_shards(make_corpus(spark, []), 8).collect() == []


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    write_shards(interleave_shards(make_corpus(spark), 3), str(tmp_path / "shards"))
    shard_dirs = sorted((tmp_path / "shards").glob("shard=*"))
    slots_by_shard = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        for shard_dir in shard_dirs
    ]
    assert slots_by_shard == [list(range(size)) for size in (836, 835, 835)]


def test_sizes_and_checksums(spark, tmp_path):
    texts = [None, "", "é" * 5, "plain"]
    pq.write_table(
        pa.table({"doc_id": range(4), "text": texts, "source": ["a"] * 4}),
        tmp_path / "documents.parquet",
    )
    actual = sorted(queries.stratified_shards(spark, str(tmp_path)).collect())
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row.size, row.text_crc32) for row in actual] == [
        (len(encoded) + 16, zlib.crc32(encoded)) for encoded in encoded_texts
    ]
    assert {(row.law, row.grown_shard) for row in actual} == {("rows", None)}
