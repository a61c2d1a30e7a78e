"""Per-document helpers for substring deduplication: paragraph LSH bands, window anchors and span removal."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from lotledger.llm.hashing import (
    isin_hashes,
    distinct,
    multipliers,
    hash_shingles,
    hash_words,
)

# Word-character lookup table indexed by code point. Higher code points are clipped to the last entry.
_IS_WORD_CHAR = np.array([not bytes([code]).isspace() for code in range(128)])
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MatchConfig:
    """Duplicate matching settings. Words are split on ASCII whitespace, and ASCII case is ignored.

    Paragraphs and passages shorter than ``min_words`` are skipped. Paragraphs match when the Jaccard
    similarity of their shingles reaches ``similarity``. LSH banding finds a pair exactly at that
    threshold with probability ``recall``.
    """

    min_words: int = 50
    similarity: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words
            and 0 < self.similarity <= 1
            and 0 < self.recall < 1
        ):
            raise ValueError(f"Not a valid matching: {self}")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """LSH (bands, rows per band), using the most selective bands that meet ``recall`` within ``max_hashes``."""

        def required_bands(rows: int) -> int:
            collision_prob = self.similarity**rows
            return (
                math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
                if collision_prob < 1
                else 1
            )

        band_sizes = range(1, self.max_hashes + 1)
        rows = max(
            (
                rows
                for rows in band_sizes
                if rows * required_bands(rows) <= self.max_hashes
            ),
            default=1,
        )
        return required_bands(rows), rows

    def band_keys(self, hashes: np.ndarray, paragraphs: Sequence[slice]) -> np.ndarray:
        """Return one key per MinHash band for each paragraph, given as a slice of the text's word hashes."""
        bands, rows = self.banding
        perms = multipliers(bands * rows, "minhash").astype(np.uint32)
        doc_shingles = (
            hash_shingles(hashes, self.shingle_words) >> np.uint64(32)
        ).astype(np.uint32)[:, None]
        signatures = np.full((len(paragraphs), len(perms)), 2**32 - 1, np.uint32)
        for signature, span in zip(signatures, paragraphs):
            shingles = doc_shingles[span.start : span.stop - self.shingle_words + 1]
            for i in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    np.minimum.reduce(shingles[i : i + _SHINGLE_BATCH_SIZE] * perms),
                    out=signature,
                )
        return (
            (signatures * multipliers(bands * rows, "band"))
            .reshape(-1, bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def shingles(self, paragraph: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of a paragraph."""
        return distinct(
            hash_shingles(hash_words(paragraph.split()), self.shingle_words)
        ).view(np.int64)

    def similar(self, paragraphs: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix of the paragraph pairs whose exact Jaccard similarity meets the threshold."""
        sets = [self.shingles(text) for text in paragraphs]
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        order = shingles.argsort()
        is_dup = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
        # Only shingles shared by multiple paragraphs contribute to an intersection, so only they get a column.
        is_shared = is_dup[:-1] | is_dup[1:]
        rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
        cols = np.cumsum(~is_dup[:-1][is_shared]) - 1
        intersections = np.zeros((len(sets), len(sets)))
        for start in range(0, cols.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
            batch = slice(*cols.searchsorted([start, start + _SHINGLE_BATCH_SIZE]))
            incidence = np.zeros((len(sets), cols[batch][-1] - start + 1), np.float32)
            incidence[rows[batch], cols[batch] - start] = 1
            intersections += incidence @ incidence.T
        np.fill_diagonal(intersections, sizes)
        return (
            intersections / (sizes[:, None] + sizes - intersections) >= self.similarity
        )


class Passages:
    """A text's paragraphs (lines of at least ``min_words`` words) and sliding windows of ``min_words`` words.

    Each is identified by a fingerprint (or *mark*), a signed 64-bit hash of its words, so positions
    never need to be shuffled.
    """

    def __init__(self, text: bytes, matching: MatchConfig):
        lines = [line.split() for line in text.lower().split(b"\n")]
        bounds = pairwise(accumulate(map(len, lines), initial=0))
        self.matching = matching
        self.words = list(chain.from_iterable(lines))
        self.hashes = hash_words(self.words)
        self._paragraphs = [
            slice(start, stop)
            for start, stop in bounds
            if stop - start >= matching.min_words
        ]

    def paragraphs(self) -> Iterator[tuple[int, slice]]:
        """Yield (fingerprint, word span) for each paragraph."""
        for span in self._paragraphs:
            yield xxh3_64_intdigest(self.hashes[span]) - 2**63, span

    def banded_paragraphs(self) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Return (fingerprint, word span, LSH band keys) for each distinct paragraph."""
        spans = dict(self.paragraphs())
        return zip(
            spans,
            spans.values(),
            self.matching.band_keys(self.hashes, list(spans.values())),
        )

    def windows(self) -> np.ndarray:
        """Return the fingerprint of each window."""
        return hash_shingles(self.hashes, self.matching.min_words).view(np.int64)

    def anchors(self) -> np.ndarray:
        """Return each window's MinHash over long shingles, shared by identical windows and about 16 adjacent ones."""
        if len(self.hashes) < self.matching.min_words:
            return np.empty(0, np.int64)
        length = math.ceil(0.4 * self.matching.min_words)
        shingles = hash_shingles(self.hashes, length).view(np.int64)
        return sliding_window_view(
            shingles, len(self.hashes) - self.matching.min_words + 1
        ).min(axis=0)

    def marked_words(self, fingerprints: Sequence[int]) -> np.ndarray:
        """Return a boolean mask of the words in any paragraph or window matching ``fingerprints``."""
        starts = np.flatnonzero(isin_hashes(self.windows(), fingerprints))
        deltas = np.zeros(len(self.words) + 1, np.int64)
        deltas[starts] += 1
        deltas[starts + self.matching.min_words] -= 1
        word_mask = deltas.cumsum()[:-1] > 0
        fingerprint_set = set(fingerprints)
        for fingerprint, span in self.paragraphs():
            word_mask[span] |= fingerprint in fingerprint_set
        return word_mask


def remove_marked_words(
    text: str, word_mask: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the words flagged in ``word_mask`` and return the remaining text and the removed character spans.

    Whitespace is kept on one side of each removed span, preferring the side with a line break.
    For spans at the start or end of the text, it is removed on both sides.
    """
    in_word = _IS_WORD_CHAR.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    # The whitespace before word n spans offsets[2n] to offsets[2n + 1].
    offsets = [0, *_find_run_boundaries(in_word).tolist(), len(text)]
    spans = []
    for first, stop in _find_run_boundaries(word_mask).reshape(-1, 2).tolist():
        gap_before = offsets[2 * first : 2 * first + 2]
        gap_after = offsets[2 * stop : 2 * stop + 2]
        if first == 0 or stop == len(word_mask):
            spans.append((gap_before[0], gap_after[1]))
        elif "\n" in text[gap_after[0] : gap_after[1]]:
            spans.append((gap_before[0], gap_after[0]))
        else:
            spans.append((gap_before[1], gap_after[1]))
    bounds = [0, *chain.from_iterable(spans), len(text)]
    return (
        "".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])),
        spans,
    )


def _find_run_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return the interleaved start and stop indices of each run of True values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1])
