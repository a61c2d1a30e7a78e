"""Tests for each corpus pipeline stage on synthetic and edge-case rows, plus an end-to-end run."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotledger.llm import stages
from tests.llm.corpus import (
    make_documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    words,
)

ITEM = generate_text(30, "item")
PASSAGE = generate_text(60, "passage")
LONG = generate_text(40_000, "long")
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "key",
    "stays",
    "id",
    "removed_words",
    "fingerprint",
    "n_hit",
    "tokens",
    "count",
)


def generate_low_quality_text(seed):
    return " | ".join(words(80, seed))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = [
        generate_low_quality_text(seed) if seed % 4 == 0 else generate_text(80, seed)
        for seed in range(40)
    ]
    texts += [
        LONG,
        LONG,
        replace_words(LONG, 7),
        f"{generate_text(90, 50)} {PASSAGE}",
        f"{PASSAGE} {generate_text(90, 51)}",
        generate_low_quality_text(52),
    ]
    texts += [f"{generate_text(60, 53)} {ITEM}"]
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "n_chars": [len(text) for text in texts],
        },
        "labels": {
            "doc_id": range(40),
            "quality": [int(seed % 4 > 0) for seed in range(40)],
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def count_retained_rows(spark, stage, folder, rows):
    docs_df = with_conflicting_columns(
        make_documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars"),
        *CONFLICTING_COLUMNS,
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    retained_rows = result_df.collect()
    assert all(
        row[3:] == CONFLICTING_COLUMNS
        and row.n_chars == (None if row.text is None else len(row.text))
        for row in retained_rows
    )
    return Counter(row[:2] for row in retained_rows)


def test_quality_stage(spark, folder):
    high_quality = [(seed, generate_text(80, seed)) for seed in range(40) if seed % 4]
    high_quality += [
        (50, None),
        (51, ""),
        (None, LONG),
        (52, generate_text(80, 52)),
        (52, generate_text(80, 52)),
    ]
    low_quality = [
        (seed, generate_low_quality_text(seed)) for seed in range(0, 40, 4)
    ] + [(None, generate_low_quality_text(60)), (52, generate_low_quality_text(61))]
    assert count_retained_rows(
        spark, stages.keep_good_quality, folder, high_quality + low_quality
    ) == Counter(high_quality)


def test_simhash_stage(spark, folder):
    originals = [
        (1, None),
        (2, LONG),
        (3, generate_text(50, 1)),
        (3, generate_text(50, 2)),
        (None, generate_text(50, 3)),
    ]
    duplicates = [
        (4, ""),
        (5, replace_words(LONG, 7)),
        (None, LONG),
        (3, generate_text(50, 1)),
        (None, generate_text(50, 3)),
    ] + [(3, LONG)] * 2
    assert count_retained_rows(
        spark, stages.keep_one_per_simhash_group, folder, duplicates + originals
    ) == Counter(originals)


def test_passage_stage(spark, folder):
    unchanged = [(1, None), (2, ""), (3, f"{LONG} {PASSAGE}"), (None, PASSAGE)]
    rows = [*unchanged, (4, PASSAGE), *[(5, f"{ITEM} {PASSAGE} end")] * 2]
    assert count_retained_rows(
        spark, stages.cut_repeated_passages, folder, rows
    ) == Counter([*unchanged, *[(5, f"{ITEM} end")] * 2])


def test_decontamination_stage(spark, folder):
    clean = [(1, None), (2, ""), (3, LONG), (4, "a"), (4, "a")]
    contaminated = [(5, f"{LONG} {ITEM}"), (None, ITEM), (6, ITEM), (6, ITEM)]
    assert count_retained_rows(
        spark, stages.drop_contaminated, folder, clean + contaminated
    ) == Counter(clean)


def test_tokenization_stage(spark, folder):
    docs_df = with_conflicting_columns(
        make_documents(spark, [(1, None), (2, ""), (None, "a b"), (3, "a"), (3, "a")]),
        *CONFLICTING_COLUMNS,
    )
    actual = Counter(
        row[:2] for row in stages.tokenize(spark, docs_df, folder).collect()
    )
    assert actual == Counter([(1, 0), (2, 0), (None, 2), (3, 1), (3, 1)])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, folder, stage):
    assert (
        stage(
            spark, spark.read.parquet(f"{folder}/documents.parquet").limit(0), folder
        ).collect()
        == []
    )


def test_end_to_end_run_applies_every_stage(spark, folder):
    tokens_by_doc_id = {
        row.doc_id: row.tokens for row in corpus_pipeline.run(spark, folder).collect()
    }
    assert tokens_by_doc_id.keys() == {seed for seed in range(40) if seed % 4} | {
        40,
        43,
        44,
    }
    assert (
        tokens_by_doc_id[44]
        == stages.tokenize(
            spark, make_documents(spark, [(44, generate_text(90, 51))]), folder
        )
        .first()
        .tokens
    )
