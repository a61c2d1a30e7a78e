"""Cross-document deduplication of paragraphs and passages.

Each paragraph's MinHash signature is split into LSH bands. Paragraphs that share a band are verified
by exact Jaccard similarity, and the verified pairs are grouped into connected components. In each
component, only the document with the smallest id keeps its paragraphs.

Paragraph matching misses a passage embedded in other text, because the enclosing paragraph is not
similar to any other. So each word window also gets a band of a single MinHash, and windows that
share it are verified by equality. Both kinds of band go through one collision search, and only
documents with a collision are read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.frames import (
    prefilter_by_key,
    split_by_key,
    text_or_empty,
    with_component_min,
)
from lotledger.llm.hashing import isin_hashes, distinct
from lotledger.llm.passages import MatchConfig, Passages, remove_marked_words
from lotledger.llm.tasks import with_computed_columns
from lotledger.llm.tiles import assign_tiles, gather_tiles, find_component_roots
from lotledger.operators.joins import flag_match, lookup_join
from lotledger.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_REPORT_COLUMNS = ("removed_words", "removed_spans")

# Target size of a tile's block: this many paragraphs, or the equivalent bytes at the typical paragraph size.
_BLOCK_PARAGRAPHS = 256
_PARAGRAPH_BYTES = 2048

# A band with at most this many blocks outside its largest clique has too few tiles to justify counting shingles.
_CROWDED_BLOCKS = 16

# Sentinel clique id for band members that are known to be mutually dissimilar.
_UNLIKE = 0
_ROUNDING_TOLERANCE = 1e-9


def deduplicate_substrings(
    docs: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicated text and add ``removed_words`` and ``removed_spans`` (character offsets in the original).

    A paragraph is removed if it is transitively similar to one in a document with a smaller id.
    Any ``matching.min_words`` consecutive words are removed if they also appear in such a document.
    Shorter matches and repeats within a single document are kept.

    No rows are dropped. Null, empty and short texts are unchanged, texts of any length are searched
    in full, and a later copy of a long enough text becomes empty. Rows that share an id count as
    one document, so duplicate rows get the same result. Rows with a null id are excluded from
    matching. Other columns are preserved, except that existing ``removed_words`` and
    ``removed_spans`` are replaced. Empty input returns no rows.
    """
    texts = docs.select(
        F.col(id_column).alias("id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    texts = texts.filter(F.col("id").isNotNull()).withColumn(
        "digest", F.unhex(F.md5("text"))
    )

    signatures = materialize(_compute_band_keys(texts, matching), "signed-texts")
    candidates = materialize(
        _candidates(
            texts, materialize(_find_key_collisions(signatures), "collisions"), matching
        ),
        "candidates",
    )
    duplicates = (
        _find_duplicate_paragraphs(candidates, matching)
        .union(_find_duplicate_windows(candidates))
        .union(_find_duplicate_texts(texts, signatures))
    )
    marks = materialize(
        duplicates.groupBy("id").agg(F.collect_list("mark").alias("marks")), "marks"
    )
    return _cut(docs.drop(*_REPORT_COLUMNS), marks, matching, id_column, text_column)


def _compute_band_keys(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the first id, last id and all band ``keys`` of each distinct text that is long enough to match."""

    def compute_keys(batch):
        for passages in (Passages(text, matching) for text in batch):
            bands = (bands for _, _, bands in passages.banded_paragraphs())
            yield (np.concatenate([distinct(passages.anchors()), *bands]),)

    signatures = with_computed_columns(
        texts, F.col("text"), compute_keys, "keys array<long>"
    ).filter(F.size("keys") > 0)
    return signatures.groupBy("digest").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.first("keys").alias("keys"),
    )


def _find_key_collisions(signatures: DataFrame) -> DataFrame:
    """Return the ``keys`` that occur more than once in the corpus, grouped by ``id``."""
    keys = signatures.select(
        F.col("first_id").alias("id"), F.explode("keys").alias("key")
    )
    colliding_keys = keys.groupBy("key").count().filter("count > 1").select("key")
    return (
        lookup_join(keys, colliding_keys, ["key"], "left_semi")
        .groupBy("id")
        .agg(F.collect_list("key").alias("keys"))
    )


def _candidates(
    texts: DataFrame, collisions: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return each document's ``paragraphs`` and ``windows`` that have a colliding key."""

    def extract_candidates(rows):
        for row in rows:
            passages, keys = Passages(row["text"], matching), set(row["keys"])
            paragraphs = [
                (mark, b" ".join(passages.words[word_slice]), colliding_bands)
                for mark, word_slice, bands in passages.banded_paragraphs()
                if (
                    colliding_bands := [band for band in bands.tolist() if band in keys]
                )
            ]
            yield paragraphs, distinct(
                passages.windows()[isin_hashes(passages.anchors(), row["keys"])]
            )

    candidate_texts = prefilter_by_key(texts, "id", collisions).join(collisions, "id")
    schema_ddl = "paragraphs array<struct<node: long, text: binary, bands: array<long>>>, windows array<long>"
    return with_computed_columns(
        candidate_texts, F.struct("text", "keys"), extract_candidates, schema_ddl
    ).select("id", "paragraphs", "windows")


def _find_duplicate_paragraphs(
    candidates: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return ``id`` and ``mark`` for paragraphs whose connected component includes one from an earlier document."""
    occurrences = candidates.select("id", F.inline("paragraphs"))
    paragraphs = occurrences.groupBy("node").agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("text").alias("text"),
        F.first("bands").alias("bands"),
    )
    paragraphs = materialize(paragraphs, "paragraphs")
    edges = _link_similar_paragraphs(paragraphs, matching)
    canonical_ids = with_component_min(
        paragraphs.select("node", "first_id"), "node", edges, "first_id", "keeper"
    )
    duplicates = lookup_join(
        occurrences.select("id", "node"), canonical_ids, ["node"]
    ).filter(F.col("id") > F.col("keeper"))
    return duplicates.select("id", F.col("node").alias("mark"))


def _link_similar_paragraphs(paragraphs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return edges that put any two similar paragraphs sharing a band in the same connected component.

    Each paragraph is first compared with the leader (most frequent paragraph) of each of its bands
    and assigned to the clique of the most frequent leader it matches. This resolves a large cluster
    of near-duplicates with one comparison per member. A band's non-leaders that are in different
    cliques are then compared in tiles.
    """
    texts = paragraphs.select("node", "text")
    weight = F.greatest(F.octet_length("text"), F.lit(_PARAGRAPH_BYTES)).alias("weight")
    members = paragraphs.select(
        "node", "copies", weight, F.explode("bands").alias("band")
    )
    leaders = members.groupBy("band").agg(
        F.max(F.struct("copies", "node")).alias("leader")
    )
    non_leaders = materialize(
        lookup_join(members, leaders, ["band"]).filter("node != leader.node"),
        "followers",
    )

    def verify_pairs(pairs):
        return [(bool(matching.similar(pair)[0, 1]),) for pair in pairs]

    pairs = (
        non_leaders.select("node", "leader", F.col("leader.node").alias("root"))
        .distinct()
        .join(texts, "node")
    )
    pairs = lookup_join(pairs, texts.toDF("root", "leader_text"), ["root"])
    verified = with_computed_columns(
        pairs, F.array("text", "leader_text"), verify_pairs, "similar boolean"
    ).filter("similar")
    verified = materialize(verified.select("node", "root", "leader"), "leader-links")

    cliques = verified.groupBy("node").agg(F.max("leader")["node"].alias("clique"))
    candidates = _prune_hot_bands(
        non_leaders.drop("copies", "leader").join(cliques, "node", "left"),
        texts,
        matching,
    )
    assignments = assign_tiles(
        candidates, ["band"], _BLOCK_PARAGRAPHS * _PARAGRAPH_BYTES
    )
    tiles = gather_tiles(assignments, texts, ["band"])
    tile_edges = tiles.mapInArrow(
        partial(_link_tiles, matching=matching), "node long, root long"
    )
    return verified.select("node", "root").union(tile_edges)


def _prune_hot_bands(
    members: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Prune comparisons in hot bands that cannot produce a match.

    Boilerplate puts many otherwise different paragraphs into one band. However, a similarity of t
    requires sharing a fraction t of each paragraph's shingles, and 2t / (1 + t) of the shorter
    one's. Members whose ratio from `_shared_shingle_ratios` is below the first bound are dropped
    from the band, and those below the second need not be compared with each other.
    """
    clique_weights = members.groupBy("band", "clique").agg(
        F.sum("weight").alias("weight")
    )
    largest_clique_weight = F.max(F.nvl2("clique", "weight", F.lit(0)))
    band_weights = clique_weights.groupBy("band").agg(
        (F.sum("weight") - largest_clique_weight).alias("unsettled")
    )
    is_hot = F.col("unsettled") > _CROWDED_BLOCKS * _BLOCK_PARAGRAPHS * _PARAGRAPH_BYTES
    hot_bands = materialize(band_weights.filter(is_hot).select("band"), "crowded-bands")
    if hot_bands.isEmpty():
        return members

    members = flag_match(members, hot_bands, ["band"], "crowded")
    node_groups = (
        members.filter("crowded")
        .select("node", F.coalesce("clique", "node").alias("holder"))
        .distinct()
    )
    node_groups = materialize(node_groups, "holders")
    shared_ratios = _shared_shingle_ratios(
        prefilter_by_key(texts, "node", node_groups).join(node_groups, "node"), matching
    )
    ratio = F.when(
        F.col("crowded"), F.zeroifnull("share") + _ROUNDING_TOLERANCE
    ).otherwise(1.0)
    clique = F.when(
        ratio < 2 * matching.similarity / (1 + matching.similarity), _UNLIKE
    ).otherwise(F.col("clique"))
    candidates = members.join(shared_ratios, "node", "left").filter(
        ratio >= matching.similarity
    )
    return materialize(
        candidates.select("band", "node", "weight", clique.alias("clique")),
        "contenders",
    )


def _shared_shingle_ratios(paragraphs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the fraction (``share``) of each ``node``'s shingles also found under another ``holder``, if nonzero."""

    def hash_shingles(texts):
        return [(matching.shingles(text),) for text in texts]

    shingle_sets = materialize(
        with_computed_columns(
            paragraphs, F.col("text"), hash_shingles, "shingles array<long>"
        ).drop("text"),
        "shingles",
    )
    shingles = shingle_sets.select(
        "node",
        "holder",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("holder") < F.max("holder")).alias("common"))
        .filter("common")
    )
    matched = lookup_join(
        shingles,
        materialize(shared_shingles.select("shingle"), "common-shingles"),
        ["shingle"],
        "left_semi",
    )
    return matched.groupBy("node").agg((F.count("*") / F.max("size")).alias("share"))


def _link_tiles(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest over the similar paragraphs in each tile."""
    for batch in batches:
        for tile in batch["members"]:
            nodes = tile.values.field("node").to_numpy()
            adjacency = matching.similar(tile.values.field("text").to_pylist())
            roots = nodes[
                find_component_roots(len(nodes), *np.nonzero(np.triu(adjacency, 1)))
            ]
            if (is_non_root := nodes != roots).any():
                yield pa.record_batch(
                    {"node": nodes[is_non_root], "root": roots[is_non_root]}
                )


def _find_duplicate_windows(candidates: DataFrame) -> DataFrame:
    """Return ``id`` and ``mark`` for windows that also appear in an earlier document."""
    windows = candidates.select("id", F.explode("windows").alias("mark"))
    id_ranges = windows.groupBy("mark").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    return _exclude_first_occurrences(windows, id_ranges, "mark")


def _find_duplicate_texts(texts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return ``id`` and the full-text hash as ``mark`` for exact duplicates of an earlier document."""
    return _exclude_first_occurrences(
        texts.select("id", "digest", F.xxhash64("text").alias("mark")),
        signatures,
        "digest",
    )


def _exclude_first_occurrences(
    occurrences: DataFrame, id_ranges: DataFrame, key: str
) -> DataFrame:
    duplicate_keys = id_ranges.filter("first_id < last_id").select(key, "first_id")
    return (
        lookup_join(occurrences, duplicate_keys, [key], "inner")
        .filter("id > first_id")
        .select("id", "mark")
    )


def _cut(
    docs: DataFrame,
    marks: DataFrame,
    matching: MatchConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    def remove_duplicate_spans(rows):
        for row in rows:
            if row is None:
                yield None, 0, []
                continue
            removal_mask = (
                Passages(row["text"].encode(), matching).marked_words(row["marks"])
                | row["whole"]
            )
            remaining_text, spans = remove_marked_words(row["text"], removal_mask)
            yield remaining_text, int(removal_mask.sum()), spans

    candidates, unaffected = split_by_key(docs, F.col(id_column), marks.select("id"))
    text = F.col("row")[text_column]
    joined = candidates.select(
        F.col(id_column).alias("id"), F.struct("*").alias("row")
    ).join(marks, "id", "left")
    is_exact_duplicate = F.array_contains(
        "marks", F.xxhash64(text.cast("binary"))
    ).alias("whole")
    udf_input = F.when(
        F.col("marks").isNotNull() & text.isNotNull(),
        F.struct(text.alias("text"), "marks", is_exact_duplicate),
    )
    deduplicated = with_computed_columns(
        joined,
        udf_input,
        remove_duplicate_spans,
        f"rest string, removed_words long, removed_spans {_SPANS_TYPE}",
    )
    deduplicated = deduplicated.withColumn(
        "row", F.col("row").withField(f"`{text_column}`", F.coalesce("rest", text))
    )
    unchanged = unaffected.select(
        "*", F.lit(0).cast("long"), F.array().cast(_SPANS_TYPE)
    )
    return deduplicated.select("row.*", *_REPORT_COLUMNS).union(unchanged)
