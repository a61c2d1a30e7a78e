"""Toxicity scoring with averaged subword embeddings and a linear softmax classifier.

A text is represented as a bag of words and their character 3- to 6-grams, hashed into buckets. Each
bucket has an embedding; the bag's mean embedding passes through a linear layer and a softmax, and
the embeddings and layer are trained jointly (Joulin et al., "Bag of tricks for efficient text
classification", 2016). A misspelling never seen in training still shares most of its n-grams, and
therefore their embeddings, with the intended word.

A few insults in a long text barely move the mean, and a model with a million trainable embeddings
tends to overfit. So only buckets associated with the label get an embedding, with no cap on their
number. The rest stay zero, and each embedding's learning rate scales with its association.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.examples import sample_labelled_examples
from lotledger.llm.frames import text_or_empty
from lotledger.llm.tasks import with_computed_columns
from lotledger.sources.scratch import materialize

NGRAM_LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 22

# A text's in-vocabulary subwords: their vocabulary indices, and their frequencies relative to all its subwords.
Bag = tuple[np.ndarray, np.ndarray]

# A word is a run of ASCII letters, digits and non-ASCII characters. Code 128 represents all non-ASCII characters.
_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_IS_WORD_CHAR = np.array([bool(_WORD_PATTERN.match(chr(code))) for code in range(129)])
_ROLL = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 1 << 20

# Additive smoothing: each bucket gets this many pseudo-occurrences at the overall toxic rate.
_SMOOTHING_COUNT = 10
_MIN_ASSOCIATION = 0.2

_STEPS, _BATCH, _LEARNING_RATE = 400, 128, 0.02

# Scales the relative frequency of one subword in a text of typical length to about 1.
_INPUT_SCALE = 1000.0


@dataclass
class Vocabulary:
    """The hash buckets that have an embedding."""

    buckets: np.ndarray

    def bag(self, text: str) -> Bag:
        """Return the indices and relative frequencies of the text's in-vocabulary subwords."""
        matched_indices = [np.empty(0, np.int32)]
        num_subwords = 0
        for buckets in subword_buckets(text):
            indices = self._places[buckets]
            matched_indices.append(indices[indices >= 0])
            num_subwords += len(buckets)
        indices, counts = np.unique(np.concatenate(matched_indices), return_counts=True)
        return indices, (counts / max(num_subwords, 1)).astype(np.float32)

    @cached_property
    def _places(self) -> np.ndarray:
        bucket_to_index = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_index[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_index


@dataclass
class ToxicityModel:
    """One embedding per vocabulary bucket, and a linear layer over the mean embedding."""

    vocabulary: Vocabulary
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability of label 1."""
        indices, frequencies = self.vocabulary.bag(text)
        return float(
            _softmax(frequencies @ self.vectors[indices] @ self.weights + self.bias)[1]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = 20_000,
    dimensions: int = 16,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit the model on at most ``max_examples`` untruncated texts, chosen by `sample_labelled_examples`.

    Spark counts the subwords and builds the bags. Only the examples' in-vocabulary subwords are
    collected to the driver, and the 2^22 buckets bound the model size. With no examples every text
    scores 0.5; with only one class, every text scores close to that label.
    """
    examples = sample_labelled_examples(
        docs, labels, label_column, max_examples, id_column, text_column
    )
    toxic_buckets = _select_toxic_buckets(examples).toArrow().sort_by("bucket")
    vocabulary = Vocabulary(toxic_buckets["bucket"].to_numpy())

    schema_ddl = "places array<int>, shares array<float>"
    featurized = with_computed_columns(
        examples, F.col("text"), lambda texts: map(vocabulary.bag, texts), schema_ddl
    )
    table = (
        featurized.drop("text")
        .toArrow()
        .sort_by([("family", "ascending"), ("label", "ascending")])
    )
    bags = [
        (indices.values.to_numpy(), frequencies.values.to_numpy())
        for indices, frequencies in zip(*table.columns[-2:])
    ]
    parameters = _fit(
        bags,
        table["label"].to_numpy(),
        toxic_buckets["association"].to_numpy(),
        dimensions,
        seed,
    )
    return ToxicityModel(vocabulary, *parameters)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    name: str = "score",
) -> DataFrame:
    """Add each row's probability of being toxic, computed from its text alone and without a shuffle.

    Texts are never truncated. Texts with no in-vocabulary subwords, including null and empty ones,
    get the score of the zero vector. Identical texts get identical scores. Other columns are
    preserved, except that an existing column called ``name`` is replaced. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts):
        return [(broadcast_model.value.score(text),) for text in texts]

    return with_computed_columns(
        docs, text_or_empty(text_column), score_batch, f"`{name}` double"
    )


def subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of a text's words and their n-grams, one bounded chunk of text at a time.

    Case is ignored, and a word's start and end boundaries count as characters in its n-grams.
    """
    for chunk in _iter_text_chunks(text):
        code_points = np.frombuffer(f" {chunk.lower()} ".encode("utf-32-le"), "<u4")
        is_word_char = _IS_WORD_CHAR.take(code_points, mode="clip")
        symbols = code_points * is_word_char + np.uint32(1)
        hashes = symbols[:-1] * _ROLL + symbols[1:]
        is_within_word = is_word_char[1:]
        subword_hashes = []
        for length in NGRAM_LENGTHS:
            hashes = hashes[:-1] * _ROLL + symbols[length - 1 :]
            is_within_word = is_within_word[:-1] & is_word_char[length - 2 : -1]
            subword_hashes.append(hashes[is_within_word] * _MIX)
        # A word has one trigram per character, and is hashed by summing their bit-mixed hashes.
        word_starts = np.flatnonzero(~is_word_char[:-2][is_word_char[1:-1]])
        subword_hashes.append(
            np.add.reduceat(
                subword_hashes[0] ^ subword_hashes[0] >> np.uint32(15),
                word_starts,
                dtype=np.uint32,
            )
            * _MIX
        )
        yield np.concatenate(subword_hashes) >> np.uint32(32 - BUCKET_BITS)


def _iter_text_chunks(text: str) -> Iterator[str]:
    """Yield bounded chunks of text that end on word boundaries, unless a word overruns by more than `_CHUNK_CHARS`."""
    start = 0
    while start < len(text):
        stop = start + _CHUNK_CHARS
        if word_match := _WORD_PATTERN.match(text, stop, stop + _CHUNK_CHARS):
            stop = word_match.end()
        yield text[start:stop]
        start = stop


def _select_toxic_buckets(examples: DataFrame) -> DataFrame:
    """Return all buckets that are overrepresented in toxic examples, with their ``association``.

    Association is the smoothed fraction of a bucket's occurrences that are in toxic examples, scaled
    from 0 (the base rate) to 1. Occurrences are counted over the distinct words of each example, so
    a stem with several inflections counts more than once, but a repeated word does not.
    """
    counts = examples.mapInArrow(
        _count_bucket_occurrences, "bucket long, uses long, toxic long"
    ).groupBy("bucket")
    counts = materialize(
        counts.agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")),
        "subwords",
    )
    base_rate = counts.agg(F.try_divide(F.sum("toxic"), F.sum("uses"))).scalar()
    association = F.try_divide(
        F.col("toxic") - base_rate * F.col("uses"),
        (1 - base_rate) * (F.col("uses") + _SMOOTHING_COUNT),
    )
    return counts.select("bucket", association.alias("association")).filter(
        F.col("association") >= _MIN_ASSOCIATION
    )


def _count_bucket_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each bucket's occurrences in a partition, both in total and in toxic examples."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            for buckets in subword_buckets(
                " ".join(dict.fromkeys(_WORD_PATTERN.findall(text.as_py().lower())))
            ):
                np.add.at(counts[label], buckets, 1)
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "uses": counts[:, seen_buckets].sum(axis=0),
            "toxic": counts[1, seen_buckets],
        }
    )


def _fit(
    bags: Sequence[Bag],
    labels: np.ndarray,
    association: np.ndarray,
    dimensions: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the embeddings, weights and bias by minimising cross-entropy with RMSProp on random mini-batches.

    Each step updates only the embeddings in its batch, so its cost does not grow with the vocabulary.
    """
    rng = np.random.default_rng(seed)
    feature_scale = (_INPUT_SCALE * association / association.max(initial=1)).astype(
        np.float32
    )
    embeddings = np.zeros((len(feature_scale), dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + 0.5).astype(np.float32)
    parameters = (embeddings, weights, bias)
    second_moments = [np.zeros_like(parameter) for parameter in parameters]

    for step in range(_STEPS if len(feature_scale) else 0):
        batch = rng.integers(len(bags), size=_BATCH)
        indices, frequencies = map(
            np.concatenate, zip(*(bags[example] for example in batch))
        )
        rows = np.repeat(
            np.arange(_BATCH), [len(bags[example][0]) for example in batch]
        )
        active_indices, columns = np.unique(indices, return_inverse=True)
        inputs = (frequencies * feature_scale[indices])[:, None]
        mean_embeddings = _sum_by_group(inputs * embeddings[indices], rows, _BATCH)
        logit_gradients = (
            _softmax(mean_embeddings @ weights + bias)
            - np.eye(2, dtype=np.float32)[labels[batch]]
        ) / _BATCH
        embedding_gradients = _sum_by_group(
            inputs * (logit_gradients @ weights.T)[rows], columns, len(active_indices)
        )
        gradients = (
            embedding_gradients,
            mean_embeddings.T @ logit_gradients,
            logit_gradients.sum(axis=0),
        )
        learning_rate = (
            _LEARNING_RATE * (1 - step / _STEPS) * (1 - 0.999 ** (step + 1)) ** 0.5
        )
        for parameter, second_moment, index, gradient in zip(
            parameters, second_moments, (active_indices, ..., ...), gradients
        ):
            second_moment[index] += 0.001 * (gradient**2 - second_moment[index])
            parameter[index] -= (
                learning_rate * gradient / (np.sqrt(second_moment[index]) + 1e-8)
            )
    return (
        (embeddings * feature_scale[:, None]).astype(np.float64),
        weights.astype(np.float64),
        bias.astype(np.float64),
    )


def _sum_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows by group id, returning one row for each of the ``num_groups`` groups."""
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T], axis=1
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
