"""Score document quality by weighted k-nearest-neighbour voting in a latent semantic space.

Each text is converted to three groups of count features: hashed words, hashed character shapes and
repetition. The counts are weighted by inverse document frequency (IDF) and projected onto the
leading singular vectors of the labelled examples (Deerwester et al., 1990). Document vectors are
then compared with all example vectors in batches, so the nearest-neighbour search is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.examples import sample_labelled_examples
from lotledger.llm.frames import text_or_empty
from lotledger.llm.hashing import hash_shingles, hash_words
from lotledger.llm.tasks import with_computed_columns

_TERM_BITS = 10
_REPETITION_SHINGLE_LENGTHS = (2, 5)
NUM_TERMS = 2 * 2**_TERM_BITS + 2 * len(_REPETITION_SHINGLE_LENGTHS)

# Maps bytes to shapes: A for uppercase, 0 for digits, a for lowercase and non-ASCII. Other bytes are unchanged.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)

_BLOCK_DOCUMENTS = 128
_POWER_ITERATIONS = 4


@dataclass
class QualityModel:
    """k-NN model holding the latent-space projection and the training examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    @property
    def prior(self) -> float:
        """Smoothed fraction of positive labels, used as the score for texts with no similar example."""
        return (self.labels.sum() + 0.5) / (len(self.labels) + 1)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the similarity-weighted fraction of positive labels among each text's nearest neighbours."""
        scores = np.full(len(texts), self.prior)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(texts) if k else 0, _BLOCK_DOCUMENTS):
            batch = slice(start, start + _BLOCK_DOCUMENTS)
            vectors = _normalize_rows(
                np.array([term_weights(text) for text in texts[batch]])
                @ self.projection
            )
            similarities = vectors @ self.examples.T
            # Include examples tied with the k-th neighbour, within floating-point tolerance.
            cutoff = np.partition(similarities, -k, axis=1)[:, -k, None] - 1e-12
            rows, cols = np.nonzero(similarities >= np.maximum(cutoff, 1e-6))
            votes = similarities[rows, cols] ** self.sharpness
            total = np.bincount(rows, votes, len(vectors))
            np.divide(
                np.bincount(rows, votes * self.labels[cols], len(vectors)),
                total,
                scores[batch],
                where=total > 0,
            )
        return scores.round(9)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 6000,
    dimensions: int = 48,
    neighbours: int = 9,
    sharpness: float = 16.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train on at most ``max_examples`` untruncated texts, selected by `sample_labelled_examples`.

    Both the data collected to the driver and the model size are bounded by ``max_examples`` times the
    fixed number of terms. Each neighbour is weighted by its cosine similarity raised to ``sharpness``.
    With no training examples, every text scores 0.5.
    """
    examples = sample_labelled_examples(
        docs, labels, label_column, max_examples, id_column, text_column
    )
    terms, train_labels = _collect_training_data(examples)
    projection = fit_latent_projection(terms, dimensions, seed)
    vectors = _normalize_rows((terms @ projection).astype(np.float64))
    return QualityModel(
        projection.astype(np.float64), vectors, train_labels, neighbours, sharpness
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text", name: str = "score"
) -> DataFrame:
    """Add a quality score between 0 and 1, computed from each row's text alone without a shuffle.

    Texts are never truncated. Null, empty and blank texts get the model's prior, and identical texts
    get identical scores. An existing column called ``name`` is replaced; all others are preserved.
    Empty input gives empty output.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    text = text_or_empty(text_column).cast("binary")
    return with_computed_columns(
        docs,
        text,
        lambda texts: zip(bc_model.value.scores(texts).tolist()),
        f"`{name}` double",
    )


def term_weights(text: bytes) -> np.ndarray:
    """Return square-root term frequencies, normalized per feature group to weight groups and text lengths equally."""
    words = hash_words(text.lower().split())
    if not len(words):
        return np.zeros(NUM_TERMS)
    shapes = np.frombuffer(b" " + text.translate(_CHAR_SHAPE_TABLE) + b" ", np.uint8)
    shape_runs = shapes[np.r_[True, shapes[1:] != shapes[:-1]]]
    feature_groups = [
        _hashed_counts(words),
        _hashed_counts(hash_shingles(shape_runs.astype(np.uint64), 3)),
    ]
    for length in _REPETITION_SHINGLE_LENGTHS:
        shingles = np.sort(hash_shingles(words, length))
        num_duplicates = np.count_nonzero(shingles[1:] == shingles[:-1])
        feature_groups.append(np.array([len(words) - num_duplicates, num_duplicates]))
    return np.sqrt(np.concatenate([counts / counts.sum() for counts in feature_groups]))


def fit_latent_projection(terms: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Use randomized SVD to fit a matrix that applies IDF and projects onto the leading right singular vectors."""
    idf = (1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))).astype(
        np.float32
    )
    norms = np.sqrt(np.einsum("dt,dt,t->d", terms, terms, idf**2)).clip(min=1e-6)[
        :, None
    ]

    def tfidf_matmul(basis: np.ndarray) -> np.ndarray:
        """Multiply the L2-normalized TF-IDF matrix by ``basis`` without materializing that large matrix."""
        return terms @ (idf[:, None] * basis) / norms

    basis = np.random.default_rng(seed).standard_normal(
        (NUM_TERMS, min(2 * dimensions, len(terms))), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(idf[:, None] * (terms.T @ (tfidf_matmul(basis) / norms))).Q
    return idf[:, None] * (
        basis
        @ np.linalg.svd(tfidf_matmul(basis), full_matrices=False).Vh[:dimensions].T
    )


def _collect_training_data(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect term weights and labels to the driver, in an order that is independent of partitioning."""

    def featurize(texts):
        return [(term_weights(text).astype(np.float32),) for text in texts]

    table = (
        with_computed_columns(
            examples, F.col("text").cast("binary"), featurize, "terms array<float>"
        )
        .drop("text")
        .toArrow()
    )
    labels = table["label"].to_numpy()
    order = np.lexsort([labels, table["family"].to_numpy()])
    rows = [row.values.to_numpy() for row in table["terms"]]
    return (
        np.array([rows[i] for i in order], np.float32).reshape(-1, NUM_TERMS),
        labels[order],
    )


def _hashed_counts(hashes: np.ndarray) -> np.ndarray:
    return np.bincount(
        (hashes >> np.uint64(64 - _TERM_BITS)).view(np.int64), minlength=2**_TERM_BITS
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
