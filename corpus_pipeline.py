"""Turn raw documents into training tokens: filter by quality, deduplicate, decontaminate and tokenize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.llm import stages
from lotledger.llm.queries import read_table
from lotledger.sources import scratch

STAGES = [
    ("quality_filter", stages.keep_good_quality),
    ("simhash_dedup", stages.keep_one_per_simhash_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("bpe_tokens", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the remaining documents' tokens.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back as the
    next stage's input. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{scratch.new_folder(spark, name)}/rows"
        with scratch.scope(spark):
            stage_output = stage(spark, docs, sf_dir)
            stage_output.write.parquet(path)
        docs = spark.read.schema(stage_output.schema).parquet(path)
    return docs
