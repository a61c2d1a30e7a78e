"""Detect license texts and notices in documents using winnowed fingerprints and banded alignment.

Templates are fingerprinted by taking the minimum hash in each sliding window of word trigrams
(Schleimer, Wilkerson and Aiken, SIGMOD 2003). An inverted index maps fingerprints to their template
and position, and is probed with every trigram of a document. When enough of a template's fingerprints
cluster around one diagonal, a banded local alignment measures the template's coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.frames import text_or_empty
from lotledger.llm.hashing import hash_shingles, hash_words
from lotledger.llm.license_texts import standard_templates
from lotledger.llm.tasks import with_computed_columns

GRAM_WORDS = 3
WINNOW_WINDOW_SIZE = 4

# Templates shorter than this must match exactly, since one changed word can mean a different license.
NOTICE_WORDS = 16

# Caps the size of the broadcast index. All published licenses combined are well below this limit.
MAX_TEMPLATE_CHARS = 50_000_000

_CANDIDATE_SHARE = 0.25
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_FILTER_BITS = 20

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_MATCHES_SCHEMA = "license_matches array<struct<license: string, coverage: double, start: int, stop: int>>"


class Alignment(NamedTuple):
    """Local alignment result: score, number of matched words, and word span in the document."""

    score: int
    matched: int
    start: int
    stop: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_coverage: float = 0.8,
    band: int = 16,
    text_column: str = "text",
) -> DataFrame:
    """Add ``license_matches`` (ordered by position) and ``licenses`` (sorted, distinct license names).

    Templates are (license, text) pairs and default to `standard_templates`. Each match contains the
    ``license``, its ``coverage`` (the fraction of template words matched in order, at least
    ``min_coverage``) and the ``start`` and ``stop`` character offsets. Matching ignores case and
    punctuation, and tolerates up to ``band`` consecutive inserted or deleted words. Overlaps are
    resolved by highest alignment score, then highest coverage, earliest start and license name.

    Null and empty texts have no matches, and long texts are never truncated. Rows are scanned
    independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    Existing columns with either output name are replaced; all others are preserved.
    """
    index = TemplateIndex(standard_templates() if templates is None else templates)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def scan_batch(texts):
        return [
            (broadcast_index.value.scan(text, min_coverage, band),) for text in texts
        ]

    scanned = with_computed_columns(
        docs, text_or_empty(text_column), scan_batch, _MATCHES_SCHEMA
    )
    return scanned.withColumn(
        "licenses", F.array_sort(F.array_distinct("license_matches.license"))
    )


class TemplateIndex:
    """Word hashes of each template and an inverted index of their winnowed fingerprints."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                "The templates are too many for one index; scan for them in several passes."
            )
        self.licenses = [name for name, _ in templates]
        self.words = []
        self.needed = []
        self.postings = defaultdict(list)
        for template_id, (name, text) in enumerate(templates):
            words = _tokenize_and_hash(text)
            if len(words) < GRAM_WORDS:
                raise ValueError(
                    f"A template of {name} has fewer than {GRAM_WORDS} words."
                )
            ngrams = hash_shingles(words, GRAM_WORDS)
            positions = winnow(ngrams, WINNOW_WINDOW_SIZE).tolist()
            for position in positions:
                self.postings[int(ngrams[position])].append((template_id, position))
            self.words.append(words.tolist())
            self.needed.append(
                len(positions) * (1 if len(words) < NOTICE_WORDS else _CANDIDATE_SHARE)
            )
        # Prefilter that rejects nearly all of a document's trigrams with a single array lookup.
        self.may_be_indexed = np.zeros(1 << _FILTER_BITS, bool)
        self.may_be_indexed[[ngram >> 64 - _FILTER_BITS for ngram in self.postings]] = (
            True
        )

    def scan(
        self, text: str, min_coverage: float, band: int
    ) -> list[tuple[str, float, int, int]]:
        """Return (license, coverage, start, stop) for each match, with end-exclusive character offsets."""
        words, alignments = _tokenize_and_hash(text), []
        for template_id, low, high in self._candidates(words, band):
            template = self.words[template_id]
            offset = max(low - band, 0)
            region = words[offset : high + band + len(template)].tolist()
            is_notice = len(template) < NOTICE_WORDS
            margin = 0 if is_notice else band
            score, matched, start, stop = align(
                template, region, low - margin - offset, high + margin - offset
            )
            if (coverage := matched / len(template)) >= (
                1 if is_notice else min_coverage
            ):
                alignments.append(
                    (
                        -score,
                        -coverage,
                        start + offset,
                        self.licenses[template_id],
                        stop + offset,
                    )
                )
        if not alignments:
            return []

        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        covered = np.zeros(len(words), bool)
        matches = []
        for _, coverage, start, name, stop in sorted(alignments):
            if not covered[start:stop].any():
                covered[start:stop] = True
                matches.append((name, -coverage, spans[start][0], spans[stop - 1][1]))
        return sorted(matches, key=lambda match: match[2])

    def _candidates(
        self, words: np.ndarray, band: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (template id, min diagonal, max diagonal) for each cluster with enough distinct fingerprints."""
        ngrams = hash_shingles(words, GRAM_WORDS)
        hits = defaultdict(lambda: defaultdict(set))
        for doc_pos in np.flatnonzero(
            self.may_be_indexed[ngrams >> np.uint64(64 - _FILTER_BITS)]
        ).tolist():
            for template_id, template_pos in self.postings.get(
                int(ngrams[doc_pos]), ()
            ):
                hits[template_id][doc_pos - template_pos].add(template_pos)

        for template_id, diagonal_hits in hits.items():
            length = len(self.words[template_id])
            diagonals = sorted(diagonal_hits)
            # Diagonals within one occurrence drift by less than this; the next is a full template length away.
            radius = 0 if length < NOTICE_WORDS else max(band, length // 2)
            for peak in sorted(
                diagonals, key=lambda diagonal: -len(diagonal_hits[diagonal])
            ):
                if peak in diagonal_hits:
                    nearby = diagonals[
                        bisect_left(diagonals, peak - radius) : bisect_right(
                            diagonals, peak + radius
                        )
                    ]
                    cluster = [
                        diagonal for diagonal in nearby if diagonal in diagonal_hits
                    ]
                    if (
                        len(set().union(*map(diagonal_hits.pop, cluster)))
                        >= self.needed[template_id]
                    ):
                        yield template_id, cluster[0], cluster[-1]


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash. Shorter inputs form a single window."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(
    template: Sequence[int], words: Sequence[int], low: int, high: int
) -> Alignment:
    """Return the best banded Smith-Waterman alignment, pairing template word i only with words i + low to i + high."""
    best = Alignment(0, 0, 0, 0)
    prev_row = {}
    empty_cell = (0, 0, 0)
    for row, template_word in enumerate(template):
        # Each cell holds (score, matched word count, start) for the best alignment ending there.
        current_row = {}
        for column in range(max(row + low, 0), min(row + high + 1, len(words))):
            score, matched, start = prev_row.get(column - 1, (0, 0, column))
            is_match = words[column] == template_word
            cell = (
                score + (_MATCH if is_match else _MISMATCH),
                matched + is_match,
                start,
            )
            score, matched, start = max(
                prev_row.get(column, empty_cell),
                current_row.get(column - 1, empty_cell),
            )
            cell = max(cell, (score + _GAP, matched, start))
            if cell[0] > 0:
                current_row[column] = cell
                if cell[0] > best.score:
                    best = Alignment(*cell, column + 1)
        prev_row = current_row
    return best


def _tokenize_and_hash(text: str) -> np.ndarray:
    return hash_words(text.encode().translate(_WORD_TRANSLATION_TABLE).split())
