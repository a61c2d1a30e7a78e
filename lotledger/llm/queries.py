"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id,
embedding, label). See each operator's docstring for how it handles nulls, duplicates and other edge cases.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import bpe
from lotledger.llm.decontamination import measure_contamination
from lotledger.llm.embeddings import cluster_embeddings
from lotledger.llm.frames import text_or_empty
from lotledger.llm.licenses import scan_licenses
from lotledger.llm.quality import QualityModel, score_quality, train_quality
from lotledger.llm.sharding import interleave_shards
from lotledger.llm.simhash import cluster_by_simhash
from lotledger.llm.substrings import deduplicate_substrings
from lotledger.llm.toxicity import score_toxicity, train_toxicity
from lotledger.llm.urls import Rule, filter_urls

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Advertising, tracking, gambling and adult hosts, plus admin pages on any site.
URL_BLOCKLIST = (
    Rule("block", "ads.*"),
    Rule("block", "ads-*.*"),
    Rule("block", "*-track.*"),
    Rule("block", "*casino*.*"),
    Rule("block", "adult-?.*"),
    Rule("block", "xxx"),
    Rule("block", "*", "/wp-admin/"),
    Rule("block", "*", "/*/wp-admin/"),
)

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return tokenize_with_digests(docs, tokenizer_dir).drop("tokens")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove paragraphs and passages duplicated from earlier documents, and report what was removed."""
    deduped = deduplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        (F.col("removed_words") > 0).alias("changed"),
        "removed_words",
        "removed_spans",
        "text",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses quoted or referenced in each document, with the coverage and span of each match."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    coverage = F.zeroifnull(F.array_max("license_matches.coverage")).alias(
        "best_coverage"
    )
    return scanned.select(
        "doc_id",
        (F.size("licenses") > 0).alias("licensed"),
        coverage,
        "licenses",
        "license_matches",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's raw host and path, the matching rule from `URL_RULES`, and the allow/block verdict.

    If no rule matches, the verdict falls back to ``canonical_rule``: the longest rule in `URL_RULES`
    or `URL_BLOCKLIST` that matches ``canonical_url``. Pages matching neither are allowed.
    """
    canonical_df = filter_urls(
        read_table(spark, folder, "pages"), URL_RULES + URL_BLOCKLIST
    )
    canonical_df = canonical_df.withColumn("canonical_url", F.concat("host", "path"))
    canonical_df = canonical_df.withColumnsRenamed(
        {"rule": "canonical_rule", "verdict": "canonical_verdict"}
    )
    verdicts_df = filter_urls(canonical_df, URL_RULES, canonical=False)
    verdict = F.nvl2("rule", "verdict", "canonical_verdict").alias("verdict")
    return verdicts_df.select(
        "page_id", "host", "path", "rule", verdict, "canonical_url", "canonical_rule"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    overlap = measure_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` quarter of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(4) == 2
    model = train_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _select_predictions(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    return _select_predictions(
        score_quality(docs, quality_model(docs, folder)),
        _is_quality_holdout(),
        QUALITY_THRESHOLD,
    )


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards with equal row counts, stratified by source.

    The sharding strategy (``law``) is ``rows``. Only key-based sharding can add a shard without
    moving other rows, so ``grown_shard`` is null.
    """
    content = text_or_empty("text").cast("binary")
    size = F.octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES
    docs = read_table(spark, folder, "documents")
    manifest = docs.select(
        "doc_id", "source", size.alias("size"), F.crc32(content).alias("text_crc32")
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = interleave_shards(manifest, NUM_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's count of same-label near-duplicates and the first vector in its cluster."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train a quality model on ``docs`` using the labels in ``folder``, excluding the holdout set."""
    return train_quality(
        docs,
        read_table(docs.sparkSession, folder, "labels").filter(~_is_quality_holdout()),
    )


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents, with digests to verify the round trip. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    codec = bpe.load_codec(
        docs.sparkSession,
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}",
    )
    tokenized = bpe.encode(docs.select("doc_id", "text"), codec, round_trip=True)
    digests = F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokenized.select("doc_id", "n_tokens", *digests, "tokens")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _assign_fold(3) == 1


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
