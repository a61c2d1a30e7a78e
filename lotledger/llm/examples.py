"""Sample a bounded set of labelled training examples for the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.frames import text_or_empty
from lotledger.llm.hashing import hash_shingles, hash_words
from lotledger.llm.tasks import with_computed_columns
from lotledger.operators.joins import semi_join
from lotledger.sources.scratch import materialize

_MINHASH_SHINGLE_WORDS = 16


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Materialize ``text`` and ``label`` (0 or 1) for up to ``max_examples`` documents, sampled by id hash.

    Labels that are null, non-binary or have no matching document are ignored. Each id keeps its maximum
    label and its first text in sort order. Exact duplicates and most near-duplicates share a ``family``
    (MinHash) and are deduplicated per label, so that no single text can dominate a model.
    """
    valid_labels = (
        labels.select(id_column, label_column)
        .toDF("id", "label")
        .withColumn("label", F.col("label").cast("int"))
    )
    valid_labels = (
        valid_labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    sampled_labels = (
        semi_join(valid_labels, texts, ["id"])
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    examples = with_computed_columns(
        examples,
        F.col("text").cast("binary"),
        lambda batch: map(_compute_minhash, batch),
        "family long",
    )
    return materialize(
        examples.groupBy("family", "label").agg(F.min("text").alias("text")), "examples"
    )


def _compute_minhash(text: bytes) -> tuple[int]:
    """Compute a single MinHash, using shingles long enough that unrelated texts do not share them by chance."""
    word_hashes = hash_words(text.split() or [b""])
    return (
        int(
            hash_shingles(word_hashes, min(_MINHASH_SHINGLE_WORDS, len(word_hashes)))
            .view(np.int64)
            .min()
        ),
    )
