"""Byte-level BPE encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is recursively bisected, regardless of token boundaries, into leaf chunks that separate
tasks encode. Siblings are then merged level by level. Only tokens near a chunk boundary can be
wrong, so a window around the boundary is re-encoded, doubling in size until both of its ends match
the existing tokens. The result is identical to encoding the text in a single pass.

Tokens are stored in the format training jobs read: little-endian uint32 ids in a binary column.
"""

from __future__ import annotations

import json
from functools import cached_property, reduce
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotledger.llm.frames import text_or_empty
from lotledger.llm.tasks import with_computed_columns
from lotledger.operators.joins import lookup_join
from lotledger.sources.scratch import materialize

TOKEN_DTYPE = np.dtype("<u4")

# The regex that byte-level tokenizers use to split text before applying BPE merges.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to their own code point in a vocabulary file. The rest map to code points from 256 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# tiktoken's regex engine overflows on a million consecutive spaces, so limit it to shorter texts.
_FAST_ENCODER_CHARS = 500_000


class Codec:
    """A byte-level BPE encoder and decoder built from a JSON definition in the tokenizers library's format.

    Special tokens are recognised in the input but never added. Truncation and padding are disabled.
    """

    def __init__(self, definition: str):
        config = json.loads(definition) | {"truncation": None, "padding": None}
        _validate_tokenizer_config(config)
        self.definition = json.dumps(config)
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # A chunk boundary affects pre-tokenization for a few characters, or for the length of a special token.
        self.margin = max([32, *(len(content.encode()) for content in self.special)])

    def encode(self, text: str) -> np.ndarray:
        """Encode a text to token ids without chunking."""
        if len(text) > _FAST_ENCODER_CHARS:
            return np.array(
                self._general.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                TOKEN_DTYPE,
            )
        return self._fast.encode_to_numpy(text, allowed_special="all").astype(
            TOKEN_DTYPE, copy=False
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens. Invalid UTF-8 is replaced with U+FFFD."""
        return self._fast.decode(ids.tolist())

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the encoding of their concatenation.

        A sequence is a valid BPE encoding if and only if every adjacent token pair is, so two
        encodings can be spliced where their overlapping tokens match.
        """
        window_radius = 2 * self.margin
        while True:
            start = max(len(left) - window_radius, 0)
            stop = min(window_radius, len(right))
            while start > 0 and self._continues_character(left[start]):
                start -= 1
            while stop < len(right) and self._continues_character(right[stop]):
                stop += 1
            old_ids = np.concatenate([left[start:], right[:stop]])
            new_ids = self.encode(self.decode(old_ids))
            left_matches = start == 0 or np.array_equal(
                new_ids[: self.margin], old_ids[: self.margin]
            )
            right_matches = stop == len(right) or np.array_equal(
                new_ids[-self.margin :], old_ids[-self.margin :]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[stop:]])
            window_radius *= 2

    def _continues_character(self, token: int) -> bool:
        return self._fast.decode_single_token_bytes(token)[0] & 0xC0 == 0x80

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        non_printable_bytes = (
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        )
        byte_decoder = dict(enumerate(non_printable_bytes, 256))
        vocabulary = json.loads(self.definition)["model"]["vocab"]
        mergeable_tokens = (
            (token, rank)
            for token, rank in vocabulary.items()
            if token not in self.special
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in mergeable_tokens
        }
        return tiktoken.Encoding(
            "codec",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)


def load_codec(spark: SparkSession, path: str) -> Broadcast[Codec]:
    """Read a vocabulary file on the driver and broadcast it; its size does not depend on the data."""
    return spark.sparkContext.broadcast(Codec(Path(path).read_text(encoding="utf-8")))


def encode(
    docs: DataFrame,
    codec: Broadcast[Codec],
    leaf_chars: int = 32_768,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add or overwrite the ``tokens`` and ``n_tokens`` (token count) columns, preserving all others.

    Texts of up to ``leaf_chars`` bytes are encoded without a shuffle. Longer texts are shuffled and
    deduplicated, so each is encoded once. Null or empty text has no tokens. No id is required, so
    rows with null ids and duplicate rows are preserved. Empty input returns an empty result.

    Setting ``round_trip`` is equivalent to calling `decode` on the result, but uses half as many Python workers.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive.")
    input_df = docs.drop("tokens", "n_tokens")
    text = text_or_empty(text_column)
    is_long = F.octet_length(text) > leaf_chars
    encoded = _encode_column(input_df.filter(~is_long), text, codec, round_trip)

    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    long_rows = materialize(
        input_df.filter(is_long).select(digest, F.struct("*").alias("row")),
        "long-texts",
    )
    if not long_rows.isEmpty():
        distinct_texts = long_rows.groupBy("digest").agg(
            F.first(F.col("row")[text_column]).alias("text")
        )
        roots = materialize(
            _encode_as_trees(distinct_texts, codec, leaf_chars), "roots"
        )
        joined = lookup_join(long_rows, roots, ["digest"], "inner").select(
            "row.*", "tokens"
        )
        encoded = encoded.union(decode(joined, codec) if round_trip else joined)
    return encoded.withColumn(
        "n_tokens", (F.octet_length("tokens") / TOKEN_DTYPE.itemsize).cast("long")
    )


def decode(df: DataFrame, codec: Broadcast[Codec]) -> DataFrame:
    """Decode ``tokens`` into a ``decoded`` column, propagating nulls. Out-of-vocabulary ids raise an error."""

    def decode_batch(batch):
        return [
            (
                (
                    None
                    if tokens is None
                    else codec.value.decode(np.frombuffer(tokens, TOKEN_DTYPE))
                ),
            )
            for tokens in batch
        ]

    return with_computed_columns(df, F.col("tokens"), decode_batch, "decoded string")


def with_token_ids(df: DataFrame) -> DataFrame:
    """Unpack the binary ``tokens`` column into a ``token_ids`` integer array, propagating nulls."""

    def unpack_batch(batch):
        return [
            (None if tokens is None else np.frombuffer(tokens, "<i4"),)
            for tokens in batch
        ]

    return with_computed_columns(
        df, F.col("tokens"), unpack_batch, "token_ids array<int>"
    )


def _encode_as_trees(
    texts: DataFrame, codec: Broadcast[Codec], leaf_chars: int
) -> DataFrame:
    """Compute ``tokens`` per ``digest`` by tree reduction. Node n has children 2n and 2n + 1 on the next level."""

    def merge_siblings(batch):
        sibling_groups = (
            [np.frombuffer(tokens, TOKEN_DTYPE) for tokens in children]
            for children in batch
        )
        return [
            (reduce(codec.value.join, siblings).tobytes(),)
            for siblings in sibling_groups
        ]

    depth = F.greatest(F.ceil(F.log2(F.length("text") / leaf_chars)), F.lit(0)).cast(
        "int"
    )
    chunk_size = F.ceil(F.length("text") / F.pow(2, depth))
    # Split in a single regex pass; `substring` would rescan the text from the start for every leaf.
    chunks = F.regexp_extract_all(
        "text", F.format_string("(?s).{1,%d}+", chunk_size), 0
    )
    chunk_rows = texts.select(
        "digest", depth.alias("depth"), F.posexplode(chunks).alias("node", "piece")
    )
    leaves = materialize(
        _encode_column(
            chunk_rows.repartition("digest", "node"), F.col("piece"), codec
        ).drop("piece"),
        "leaves",
    )

    def get_leaves_at(level: int) -> DataFrame:
        return leaves.filter(F.col("depth") == level).drop("depth")

    max_depth = leaves.agg(F.max("depth")).first()[0]
    nodes = get_leaves_at(max_depth)
    for level in reversed(range(max_depth)):
        child_tokens = F.sort_array(F.collect_list(F.struct("node", "tokens")))[
            "tokens"
        ].alias("halves")
        pairs = nodes.groupBy("digest", F.shiftright("node", 1).alias("parent")).agg(
            child_tokens
        )
        parents = with_computed_columns(
            pairs, F.col("halves"), merge_siblings, "tokens binary"
        )
        nodes = get_leaves_at(level).union(parents.select("digest", "parent", "tokens"))
    return nodes.drop("node")


def _encode_column(
    df: DataFrame, text: Column, codec: Broadcast[Codec], round_trip: bool = False
) -> DataFrame:
    def encode_batch(texts):
        for ids in map(codec.value.encode, texts):
            yield (
                (ids.tobytes(), codec.value.decode(ids))
                if round_trip
                else (ids.tobytes(),)
            )

    return with_computed_columns(
        df,
        text,
        encode_batch,
        "tokens binary, decoded string" if round_trip else "tokens binary",
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError(
            "Only plain byte-level BPE, which loses nothing of a text, can be joined from halves."
        )
    merged_token_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_token_ids != sorted(set(merged_token_ids)):
        raise ValueError(
            "The vocabulary must number its tokens in the order of their merges."
        )
