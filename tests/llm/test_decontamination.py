"""Tests for phrase and proximity search, using a brute-force scan as the reference."""

import random
import re

import pyarrow as pa
import pytest

from lotledger.llm.decontamination import (
    build_index,
    measure_contamination,
    find_matches,
)
from lotledger.llm.frames import BROADCAST_KEYS_CONF
from lotledger.session import settings
from tests.llm.corpus import (
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def make_benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items):
    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        n = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[start : start + n])
            for start in range(len(item_tokens) - n + 1)
        } - {()}
        for start in range(len(doc_tokens) - n + 1):
            if tuple(doc_tokens[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(doc_tokens), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "broadcast_keys", [1000, 0], ids=["small tables", "large tables"]
)
def test_contamination_matches_brute_force(spark, broadcast_keys):
    rng = random.Random(2)
    item_text = generate_text(25, "item")
    items = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (2, "Éa B"),
        (3, "solo"),
        (4, None),
        (5, "?!"),
        (None, "no name"),
    ]
    items += [(20 + i, " ".join(rng.choices("ab", k=13))) for i in range(4)] + [
        (2, "c " * 12)
    ]
    texts = [
        None,
        "",
        item_text.title().replace(" ", ", "),
        " ".join(item_text.split()[3:12]),
        "ÉA-b éa b",
        "solo_solo solos",
    ]
    texts += [
        "no name",
        "c " * 30,
        "Éa",
        f"{generate_text(30_000, 1)} {item_text}",
        "😀solo solo\u00a0",
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(10)]
    rows = [*enumerate(texts), (2, texts[2]), (None, item_text)]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "term", "doc", "pos", "col", "n_hit"
    )
    with settings(spark, {BROADCAST_KEYS_CONF: broadcast_keys}):
        actual = measure_contamination(
            docs,
            with_conflicting_columns(make_benchmark(spark, items), "words", "phrase"),
        ).collect()
    assert len(actual) == len(dict(rows))
    assert {row.doc_id: row[1:] for row in actual} == {
        doc_id: brute_force_contamination(text, items) for doc_id, text in rows
    }


def test_proximity_search_allows_inserted_and_swapped_words(spark):
    texts = [
        "the quick rare fox ran",
        "so the very quick rare ran fox",
        "the quick rare a b c fox ran",
    ]
    texts += ["the quick fox ran"]
    matches = find_matches(
        build_index(make_documents(spark, enumerate(texts))),
        make_benchmark(spark, [(7, texts[0])]),
        slop=1,
    )
    assert sorted(map(tuple, matches.collect())) == [
        (0, 7, 0, 0, 4, True),
        (1, 7, 0, 1, 6, False),
    ]


def test_empty_tables(spark):
    assert (
        measure_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert [
        tuple(row)
        for row in measure_contamination(
            make_documents(spark, [(1, "a")]), make_benchmark(spark, [])
        ).collect()
    ] == [(1, 1, 0, [])]
