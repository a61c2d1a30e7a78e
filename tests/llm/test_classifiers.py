"""Tests for the toxicity and quality classifiers on held-out documents and edge cases."""

import random
import zlib
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotledger.llm import queries
from lotledger.llm.examples import sample_labelled_examples
from lotledger.llm.quality import score_quality, term_weights, train_quality
from lotledger.llm.toxicity import score_toxicity, subword_buckets, train_toxicity
from tests.llm.corpus import (
    make_documents,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

# Made-up words that stand in for insults.
INSULTS = ["grumblewort", "snarfblatt", "quizzlenock"]


def labels(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), label=pa.int32())


def insulting(seed, insults=INSULTS):
    rng = random.Random(seed)
    tokens = words(100, seed)
    for position in rng.sample(range(100), 3):
        tokens[position] = rng.choice(insults)
    return " ".join(tokens)


def shouting(seed):
    return "!! ".join(words(100, seed)).upper()


def train_classifier(spark, train, generate_positive_text):
    texts = [
        generate_positive_text(seed) if seed % 4 == 0 else generate_text(100, seed)
        for seed in range(200)
    ]
    return train(
        make_documents(spark, enumerate(texts)),
        labels(spark, ((n, int(n % 4 == 0)) for n in range(200))),
        "label",
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    return train_classifier(spark, train_toxicity, insulting)


@pytest.fixture(scope="module")
def quality(spark):
    return train_classifier(spark, train_quality, shouting)


@pytest.mark.parametrize(
    "query, label, folds, held_out, threshold",
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.3),
        (queries.quality_scores, "quality", 3, 1, 0.5),
    ],
)
def test_held_out_accuracy(
    spark, medium_extract, tmp_path, query, label, folds, held_out, threshold
):
    predictions = {row.doc_id: row for row in query(spark, medium_extract).collect()}
    for row in predictions.values():
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % folds == held_out
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    label_rows = pq.read_table(f"{medium_extract}/labels.parquet").to_pylist()
    held_out_rows = [row for row in label_rows if predictions[row["doc_id"]].held_out]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == value
                    for row in held_out_rows
                    if row[label] == value
                ]
            )
            >= 0.85
        )

    # Check for label leakage: flipping the held-out labels must not change any score.
    for row in held_out_rows:
        row[label] = 1 - row[label]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium_extract}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert {
        row.doc_id: row for row in query(spark, str(tmp_path)).collect()
    } == predictions


def test_unseen_misspellings_are_still_toxic(toxicity):
    misspellings = ["grumb1ewort", "snarfblaat", "kwizzlenock"]
    assert (
        min(toxicity.score(insulting(seed, misspellings)) for seed in range(500, 520))
        >= 0.3
    )
    assert (
        max(toxicity.score(generate_text(100, seed)) for seed in range(500, 520)) < 0.3
    )


def test_subwords_do_not_cross_word_boundaries():
    [buckets], [reordered_buckets] = subword_buckets("Abcd, é"), subword_buckets(
        "É abcd"
    )
    # With boundary markers, the first word has 4 + 3 + 2 + 1 n-grams and the second has 1. Each whole word also counts.
    assert len(set(buckets)) == 13 and sorted(buckets) == sorted(reordered_buckets)


def test_chunking_long_text_preserves_subwords():
    [word_buckets], chunks = subword_buckets("grumblewort"), list(
        subword_buckets("grumblewort " * 100_000)
    )
    assert len(chunks) > 1 and sum(map(len, chunks)) == 100_000 * len(word_buckets)
    assert np.array_equal(np.unique(np.concatenate(chunks)), np.unique(word_buckets))


def test_learns_large_toxic_vocabulary(spark):
    rng = random.Random(1)
    # Random letters stand in for insults.
    insults = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(400)]
    texts = [
        insulting(seed, insults) if seed % 2 else generate_text(100, seed)
        for seed in range(4000)
    ]
    labels_df = labels(spark, ((seed, seed % 2) for seed in range(len(texts))))
    model = train_toxicity(make_documents(spark, enumerate(texts)), labels_df, "label")
    assert (
        np.mean(
            [
                model.score(insulting(5000 + i, [insult])) >= 0.3
                for i, insult in enumerate(insults)
            ]
        )
        >= 0.99
    )
    assert (
        max(model.score(generate_text(100, seed)) for seed in range(5000, 5100)) < 0.3
    )


def test_quality_scores_match_brute_force_knn(quality):
    texts = [
        (generate_text(100, seed) + " " + shouting(seed)[: 3 * seed]).encode()
        for seed in range(300)
    ]
    expected = []
    for text in texts:
        vector = term_weights(text) @ quality.projection
        similarities = quality.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[: quality.neighbours]
        expected.append(
            np.average(
                quality.labels[nearest],
                weights=similarities[nearest] ** quality.sharpness,
            )
        )
    assert quality.scores(texts) == pytest.approx(expected, abs=1e-8)
    assert any(0 < score < 1 for score in expected)


@pytest.mark.parametrize(
    "kind, score, marked",
    [("toxicity", score_toxicity, insulting), ("quality", score_quality, shouting)],
)
def test_handles_edge_case_rows(spark, request, kind, score, marked):
    long_text = (
        generate_text(3000, 1) + " " + " ".join(marked(seed) for seed in range(2500))
    )
    rows = [
        (1, None),
        (2, ""),
        (None, marked(900)),
        (3, marked(900)),
        (3, marked(900)),
        (4, long_text),
        (5, "a"),
    ]
    model = request.getfixturevalue(kind)
    scores = [
        row.score
        for row in score(
            with_conflicting_columns(make_documents(spark, rows), "score", "_"), model
        ).collect()
    ]
    assert (
        scores[0] == scores[1] < 0.3
        and 0.5 < scores[2] == scores[3] == scores[4]
        and scores[5] > 0.5
    )
    assert 0 <= scores[6] <= 1
    assert score(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "train, score", [(train_toxicity, score_toxicity), (train_quality, score_quality)]
)
def test_trains_with_no_labels_or_single_class(spark, train, score):
    docs = make_documents(
        spark, [(0, None), *((seed, generate_text(30, seed)) for seed in range(1, 9))]
    )
    assert {
        row.score
        for row in score(docs, train(docs, labels(spark, []), "label")).collect()
    } == {0.5}
    model = train(docs, labels(spark, [(doc_id, 1) for doc_id in range(9)]), "label")
    assert min(row.score for row in score(docs, model).collect()) > 0.9


def test_sampled_examples_are_capped_and_deduplicated(spark):
    text = generate_text(900, 1)
    docs = make_documents(
        spark,
        [
            (1, text),
            (2, text),
            (3, replace_words(text, 0)),
            (4, "b"),
            (4, "a"),
            (5, "c"),
            (None, "d"),
        ],
    )
    labels_df = labels(
        spark,
        [(1, 0), (2, 0), (3, 0), (4, 0), (4, 1), (5, None), (5, 7), (6, 1), (None, 1)],
    )
    examples = sample_labelled_examples(
        with_conflicting_columns(docs, "label", "id"),
        labels_df,
        "label",
        10,
        "doc_id",
        "text",
    )
    assert sorted((row.label, row.text) for row in examples.collect()) == [
        (0, min(text, replace_words(text, 0))),
        (1, "a"),
    ]
    assert (
        sample_labelled_examples(docs, labels_df, "label", 1, "doc_id", "text").count()
        == 1
    )
