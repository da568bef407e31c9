"""Word-shingle sets of texts as 64-bit fingerprints, and their MinHash signatures."""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

#: Odd multipliers that mix two word fingerprints into one of the pair.
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Shingles hashed at a time, so that a very long text needs no more memory than a short one.
_BLOCK = 4096


def shingle_set(text: str | None, size: int = 2) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``size`` words.

    Words are what ASCII white space leaves, with A-Z in lower case.  A text
    with fewer words is one shingle as a whole; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    mixed = ids[: len(ids) - width + 1].copy()
    for k in range(1, width):
        mixed = (mixed * _LEFT) ^ (ids[k : len(ids) - width + 1 + k] * _RIGHT)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def set_digest(shingles: np.ndarray) -> bytes:
    """Sixteen bytes that are equal for equal shingle sets."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


class MinHasher:
    """Minima of ``count`` universal hash functions ``(a * x + b) mod 2^64``."""

    def __init__(self, count: int = 128, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.a = draw.integers(0, 2**63, count, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        self.b = draw.integers(0, 2**63, count, dtype=np.uint64)[:, None]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The upper 32 bits of each minimum, one per hash function."""
        least = np.full(len(self.a), np.iinfo(np.uint64).max, np.uint64)
        for k in range(0, len(shingles), _BLOCK):
            hashed = self.a * shingles[None, k : k + _BLOCK]
            hashed += self.b
            np.minimum(least, hashed.min(axis=1), out=least)
        return (least >> np.uint64(32)).astype(np.uint32)


def jaccard_at_least(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether intersection over union of two sorted distinct arrays reaches ``percent``."""
    small, large = min(len(left), len(right)), max(len(left), len(right))
    if not small or 100 * small < percent * large:
        return False
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= percent * (len(left) + len(right) - both)
