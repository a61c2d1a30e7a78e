"""Test substring deduplication against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from lotledger.llm import substrings
from lotledger.llm.frames import BROADCAST_KEYS_CONF
from lotledger.llm.hashing import hash_words
from lotledger.llm.passages import MatchConfig, remove_marked_words
from lotledger.llm.tiles import gather_tiles
from lotledger.session import settings
from tests.llm.corpus import (
    make_documents,
    replace_words,
    generate_text,
    smallest_linked,
    with_conflicting_columns,
)


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected_remaining_words(rows):
    """Return the words each row should retain, by comparing all word windows and paragraph pairs."""
    lowercase_words = [(text or "").lower().split() for _, text in rows]
    removed_offsets = [set() for _ in rows]
    occurrences_by_key, paragraphs = {}, []
    for row_index, (doc_id, text) in enumerate(rows):
        if doc_id is not None:
            for offset in range(len(lowercase_words[row_index]) - 49):
                window = tuple(lowercase_words[row_index][offset : offset + 50])
                occurrences_by_key.setdefault(window, []).append(
                    (doc_id, row_index, range(offset, offset + 50))
                )
            offset = 0
            for line in map(str.split, (text or "").lower().split("\n")):
                if len(line) >= 50:
                    paragraphs.append(
                        (
                            shingles(line),
                            (doc_id, row_index, range(offset, offset + len(line))),
                        )
                    )
                offset += len(line)
    roots = smallest_linked(
        [shingle_set for shingle_set, _ in paragraphs],
        lambda a, b: 5 * len(a & b) >= 4 * len(a | b),
    )
    for root, (_, occurrence) in zip(roots, paragraphs):
        occurrences_by_key.setdefault(root, []).append(occurrence)
    for occurrences in occurrences_by_key.values():
        min_doc_id = min(doc_id for doc_id, _, _ in occurrences)
        for doc_id, row_index, span in occurrences:
            removed_offsets[row_index].update(span if doc_id > min_doc_id else ())
    return [
        [
            word
            for offset, word in enumerate((text or "").split())
            if offset not in removed
        ]
        for (_, text), removed in zip(rows, removed_offsets)
    ]


def make_corpus():
    paragraph = generate_text(120, "paragraph")
    passage = generate_text(50, "passage")
    chain_base = generate_text(130, "chain")
    texts = [
        f"{generate_text(20, 0)}\n{paragraph}\n{generate_text(9, 'menu')}",
        None,
        "",
        " \n",
        "too short",
        "too short",
    ]
    texts += [
        f"{generate_text(9, 'menu')}\n{replace_words(paragraph, 40, 80)}\n{generate_text(60, 1)}",
        texts[0],
        paragraph.title(),
    ]
    texts += [
        f"{generate_text(70, seed)} {passage} {generate_text(70, -seed)}"
        for seed in (2, 3)
    ]
    texts += [
        f"{generate_text(30, 4)} " + passage.replace(" ", "\n", 7),
        f"{generate_text(30, 5)} {passage.rpartition(' ')[0]} end",
    ]
    texts += [
        replace_words(chain_base, *(40, 85, 20, 62, 105, 120)[:count])
        for count in (6, 0, 2, 4)
    ]
    rng = random.Random(0)
    texts += [
        replace_words(paragraph, *rng.sample(range(120), rng.randint(1, 6)))
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(60, 'twice')}\n{generate_text(60, 'twice')}",
        f"{generate_text(30_000, 6)} {passage}",
    ]
    edge_case_rows = [
        (6, texts[6]),
        (6, generate_text(80, 7)),
        (0, texts[0]),
        (None, paragraph),
        (2**40, generate_text(80, 7)),
    ]
    return [*enumerate(texts), *edge_case_rows]


@pytest.mark.parametrize(
    "broadcast_keys, block", [(1000, 256), (0, 4)], ids=["small table", "large table"]
)
def test_deduplication_matches_brute_force(spark, monkeypatch, broadcast_keys, block):
    monkeypatch.setattr(substrings, "_BLOCK_PARAGRAPHS", block)
    monkeypatch.setattr(substrings, "_CROWDED_BLOCKS", 4)
    rows = make_corpus()
    docs_df = with_conflicting_columns(
        make_documents(spark, rows),
        "id",
        "row",
        "marks",
        "rest",
        "removed_words",
        "_wanted_hash",
    )
    with settings(spark, {BROADCAST_KEYS_CONF: broadcast_keys}):
        actual = substrings.deduplicate_substrings(
            docs_df.withColumn("old", docs_df.text)
        ).collect()

    assert Counter((row.doc_id, row.old) for row in actual) == Counter(rows)
    expected = dict(zip(rows, expected_remaining_words(rows)))
    for row in actual:
        assert (row.text or "").split() == expected[row.doc_id, row.old]
        assert row.removed_words == len((row.old or "").split()) - len(
            expected[row.doc_id, row.old]
        )
        removed_offsets = {
            offset for start, stop in row.removed_spans for offset in range(start, stop)
        }
        assert row.text == (
            row.old
            and "".join(
                char
                for offset, char in enumerate(row.old)
                if offset not in removed_offsets
            )
        )
        assert (row.id, row.row, row.marks, row.rest) == ("id", "row", "marks", "rest")
    removed_counts = {(row.doc_id, row.old): row.removed_words for row in actual}
    assert [removed_counts[row] for row in rows[:17]] == [
        0,
        0,
        0,
        0,
        0,
        0,
        120,
        149,
        120,
        0,
        50,
        50,
        0,
        0,
        130,
        130,
        130,
    ]


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    def make_text_with_boilerplate(seed, num_unique_words):
        return " ".join(
            [
                generate_text(45, "stock"),
                *(f"w{seed}x{i}" for i in range(num_unique_words)),
            ]
        )

    def spy_gather_tiles(assigned_df, *args):
        tile_assignment_counts.append(assigned_df.selectExpr("explode(tiles)").count())
        return gather_tiles(assigned_df, *args)

    # Seven unique words each put two paragraphs just below the similarity threshold; five, just above.
    texts = [
        make_text_with_boilerplate(seed, 7 if seed % 2 else 30) for seed in range(600)
    ]
    tile_assignment_counts = []
    texts += [
        make_text_with_boilerplate(600, 5),
        make_text_with_boilerplate(601, 5),
        replace_words(texts[10], 47),
        replace_words(texts[11], 48),
    ]
    monkeypatch.setattr(substrings, "_BLOCK_PARAGRAPHS", 4)
    monkeypatch.setattr(substrings, "_CROWDED_BLOCKS", 4)
    monkeypatch.setattr(substrings, "gather_tiles", spy_gather_tiles)
    actual = (
        substrings.deduplicate_substrings(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.text.split() for row in actual] == expected_remaining_words(
        list(enumerate(texts))
    )
    assert [row.doc_id for row in actual if row.removed_words] == [601, 602, 603]
    num_bands, _ = MatchConfig().banding
    assert tile_assignment_counts[0] < num_bands * len(texts)


def test_handles_empty_input(spark):
    assert substrings.deduplicate_substrings(make_documents(spark, [])).collect() == []


def test_similarity_is_exact_for_paragraphs_of_any_length():
    texts = [generate_text(20_000, 1)]
    texts += [
        replace_words(texts[0], *range(10, 10 + 40 * count, 40)) for count in (444, 445)
    ] + [generate_text(50, 2), "a " * 50]
    shingle_sets = [shingles(text.split()) for text in texts]
    expected = [
        [5 * len(left & right) >= 4 * len(left | right) for right in shingle_sets]
        for left in shingle_sets
    ]
    assert MatchConfig().similar(
        [text.encode() for text in texts]
    ).tolist() == expected and expected[0][1:3] == [1, 0]


def test_lsh_banding_meets_target_recall_at_similarity_threshold():
    config, false_negatives = MatchConfig(), 0
    for seed in range(2000):
        # Replacing one of 49 words leaves 40 of 50 distinct shingles in common (Jaccard similarity 0.8).
        pair = generate_text(49, seed), replace_words(generate_text(49, seed), 24)
        keys = [
            config.band_keys(hash_words(text.encode().split()), [slice(0, 49)])
            for text in pair
        ]
        false_negatives += not (keys[0] == keys[1]).any()
    assert config.similar([text.encode() for text in pair]).all()
    assert false_negatives <= 6


@pytest.mark.parametrize(
    "text, rest",
    [
        ("a X b", "a b"),
        ("a\nX X\nb", "a\nb"),
        ("a X\nb", "a\nb"),
        ("a\nX b", "a\nb"),
        (" X a X\n", "a"),
        (" X ", ""),
    ],
)
def test_removing_words_collapses_surrounding_whitespace(text, rest):
    assert (
        remove_marked_words(text, np.array([word == "X" for word in text.split()]))[0]
        == rest
    )
