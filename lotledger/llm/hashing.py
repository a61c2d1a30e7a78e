"""64-bit word and shingle hashes that are deterministic across machines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each shingle of ``length`` consecutive words. Return an empty array if there are too few words."""
    if len(hashes) < length:
        return hashes[:0]
    return np.correlate(hashes, multipliers(length, "shingle"), "valid")


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the unique hashes in ascending order. Several times faster than ``np.unique`` on short arrays."""
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def isin_hashes(hashes: np.ndarray, targets: Sequence[int]) -> np.ndarray:
    """Return a boolean mask of the hashes that occur in ``targets``."""
    sorted_targets = np.sort(np.asarray(targets, hashes.dtype))
    if not len(sorted_targets):
        return np.zeros(len(hashes), bool)
    return (
        sorted_targets.take(sorted_targets.searchsorted(hashes), mode="clip") == hashes
    )


@cache
def multipliers(count: int, salt: str) -> np.ndarray:
    """Generate deterministic, pseudorandom odd multipliers that vary with ``salt``."""
    return hash_words([f"{salt} {i}".encode() for i in range(count)]) | np.uint64(1)
