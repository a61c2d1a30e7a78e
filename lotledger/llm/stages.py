"""Pipeline stages from raw documents to training tokens. Each takes a session, documents and a corpus folder.

Every stage except the last returns the retained rows with all input columns, regardless of their
names. Empty input returns no rows, and texts are evaluated in full whatever their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.decontamination import measure_contamination
from lotledger.llm.frames import split_by_key, text_or_empty
from lotledger.llm.quality import score_quality
from lotledger.llm.queries import (
    QUALITY_THRESHOLD,
    quality_model,
    read_table,
    tokenize_with_digests,
)
from lotledger.llm.simhash import cluster_by_simhash
from lotledger.llm.substrings import deduplicate_substrings
from lotledger.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score below 0.5 on the quality classifier trained on the folder's labels.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and
    empty texts get the majority label. If there are no labels, all rows are kept.
    """
    scored = score_quality(_pack_row_struct(docs), quality_model(docs, folder))
    return scored.filter(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def keep_one_per_simhash_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of SimHash near-duplicates.

    Null, empty and blank texts form one cluster. Rows that share an id are distinguished by their
    text, and exact duplicates are reduced to one row.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(text_or_empty("text")).alias("text"),
    )
    clusters = cluster_by_simhash(docs.select(row_key.alias("doc_id"), "text"))
    key_counts = clusters.groupBy("doc_id", "component_id").count()
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicate_keys = key_counts.filter(~is_canonical | (F.col("count") > 1)).select(
        F.col("doc_id").alias("key"), is_canonical.alias("stays")
    )
    duplicate_keys = materialize(duplicate_keys, "near-copies")

    candidates, unaffected = split_by_key(docs, row_key, duplicate_keys.select("key"))
    deduplicated = candidates.select(
        row_key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    retained = deduplicated.join(duplicate_keys.filter("NOT stays"), "key", "left_anti")
    return unaffected.union(retained.select("row.*"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove paragraphs and passages that appear in an earlier document, and drop documents that become empty.

    ``n_chars`` is recomputed when the text changes. Null and empty texts and rows with a null id
    pass through unchanged, and duplicate rows get the same result.
    """
    deduplicated = deduplicate_substrings(_pack_row_struct(docs, "text"))
    is_changed = F.col("removed_words") > 0
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
    }
    retained = deduplicated.filter(~is_changed | (F.col("text") != ""))
    return retained.select(
        *(
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a ten-word window with an item in the folder's benchmark.

    Null and empty texts are kept. Rows that share an id, including null, are kept or dropped together.
    """
    contamination = measure_contamination(docs, read_table(spark, folder, "benchmark"))
    contaminated_ids = materialize(
        contamination.filter("n_hit > 0").select("doc_id"), "contaminated"
    )
    candidates, unaffected = split_by_key(docs, F.col("doc_id"), contaminated_ids)
    join_condition = candidates["doc_id"].eqNullSafe(contaminated_ids["doc_id"])
    return unaffected.union(
        candidates.join(contaminated_ids, join_condition, "left_anti")
    )


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``tokens`` and digests of the token ids and decoded text.

    Null and empty texts have no tokens, and duplicate rows are preserved.
    """
    return tokenize_with_digests(docs)


def _pack_row_struct(docs: DataFrame, *excluded_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that keeps input columns from clashing with an operator's."""
    packed_columns = (
        F.col(f"`{name}`") for name in docs.columns if name not in excluded_columns
    )
    return docs.select("doc_id", "text", F.struct(*packed_columns).alias("row"))
