"""Tests that BPE encoding matches the tokenizers library and round-trips."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotledger.llm import bpe, queries
from tests.llm.corpus import (
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
CODEC = bpe.Codec(TOKENIZER.to_str())

FRAGMENTS = [*"a \n'!=0é語😀\u00a0", "ab", "'s", "'re", "<|endoftext|>", "<|", " the"]
repeated_fragments = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70, 301])
).map(lambda pair: pair[0] * pair[1])


def expected_token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(repeated_fragments, max_size=30).map("".join), st.floats(0, 1))
def test_join_matches_full_encoding_at_any_split_point(text, split_fraction):
    split_index = round(len(text) * split_fraction)
    assert CODEC.join(
        CODEC.encode(text[:split_index]), CODEC.encode(text[split_index:])
    ).tolist() == expected_token_ids(text)


def test_tree_encoding_matches_reference_and_round_trips(spark):
    texts = [None, "", " ", "short", generate_text(700, 1), "a" * 3001, "語😀a" * 400]
    texts += ["x <|endoftext|>y" * 90, " " * 999 + "x", "é" * 150]
    rows = [*enumerate(texts), (4, texts[4]), (4, texts[5]), (None, texts[6])]
    codec = bpe.load_codec(spark, TOKENIZER_PATH)
    docs = with_conflicting_columns(
        make_documents(spark, rows), "tokens", "digest", "row", "node", "decoded"
    )
    actual = bpe.with_token_ids(
        bpe.encode(docs, codec, leaf_chars=200, round_trip=True)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert row.token_ids == expected_token_ids(row.text) and row.n_tokens == len(
            row.token_ids
        )
        assert row.decoded == (row.text or "")
        assert (row.digest, row.row, row.node) == ("digest", "row", "node")


def test_encodes_long_text_with_a_million_spaces(spark):
    text = "😀a" * 40_000 + " " * 1_100_000 + generate_text(20_000, 2)
    row = (
        bpe.encode(
            make_documents(spark, [(1, text)]),
            bpe.load_codec(spark, TOKENIZER_PATH),
            400_000,
        )
        .select("tokens")
        .first()
    )
    assert np.frombuffer(row.tokens, "<u4").tolist() == expected_token_ids(text)


def test_decode_handles_null_and_partial_character(spark):
    partial_ids = expected_token_ids("😀")[:1]
    tokens_df = table(
        spark, [(None,), (np.array(partial_ids, "<u4").tobytes(),)], tokens=pa.binary()
    )
    decoded = [
        row.decoded
        for row in bpe.decode(
            tokens_df, bpe.load_codec(spark, TOKENIZER_PATH)
        ).collect()
    ]
    assert decoded == [None, TOKENIZER.decode(partial_ids, skip_special_tokens=False)]


def test_empty_input_returns_no_rows(spark):
    assert queries.tokenize_with_digests(make_documents(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_codec(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_corpus_digests_match_reference(spark, small_extract):
    def compute_digests(text):
        ids = expected_token_ids(text)
        decoded = TOKENIZER.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    docs = pq.read_table(f"{small_extract}/documents.parquet").to_pylist()
    actual = queries.bpe_round_trip(spark, small_extract).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc["doc_id"], *compute_digests(doc["text"])) for doc in docs
    )
