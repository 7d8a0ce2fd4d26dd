"""Shingle sets and their circulant MinHash signatures (Li and Li, ICML 2022)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

# An odd multiplier, 2 ** 64 over the golden ratio, that chains several hashes into one.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


class SimilarityConfig(NamedTuple):
    """When two texts are near duplicates, and how their signatures are made.

    They are if the sets of their ``shingle_words``-word shingles have a Jaccard similarity of ``percent``.
    There are so many bands that such a pair shares none with a chance of at most ``max_miss``.
    """

    percent: int = 75
    shingle_words: int = 5
    band_rows: int = 4
    max_miss: float = 1e-6
    universe_bits: int = 20
    seed: int = 0

    @property
    def bands(self) -> int:
        band_miss = 1 - (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.max_miss, band_miss)) if band_miss else 1

    def links(self, shared, size, other_size):
        """Whether sets of two sizes with ``shared`` common shingles are linked; for numbers, arrays and columns."""
        return 100 * shared >= self.percent * (size + other_size - shared)


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as sorted 64-bit hashes. Fewer words than a shingle takes make one."""
    words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(words):
        return words.view(np.int64)
    width = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for step in range(width):
        shingles = shingles * _HASH_MULTIPLIER + words[step : step + len(shingles)]
    shingles = np.sort(shingles.view(np.int64))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def build_permutations(similarity: SimilarityConfig) -> tuple[np.ndarray, np.ndarray]:
    """The two permutations of the universe. The second has its end repeated in front, so shifts need not wrap."""
    chance = np.random.default_rng(similarity.seed)
    scatter, ring = (
        chance.permutation(1 << similarity.universe_bits).astype(np.uint32)
        for _ in range(2)
    )
    return scatter, np.concatenate(
        [ring[-similarity.bands * similarity.band_rows :], ring]
    )


def compute_signature(
    shingles: np.ndarray, scatter: np.ndarray, ring: np.ndarray
) -> np.ndarray:
    """All coordinates of a sorted set that is not empty, from just two permutations.

    The first scatters the set. Coordinate k is the shingle with the least value under the second, shifted
    round by k places, and the lesser shingle on a tie. An element's values for all k lie side by side, so
    they cost one read and no arithmetic.

    The value itself would not do as a coordinate: that of any long text is near 0, so unrelated ones would agree.
    """
    shifted = sliding_window_view(ring, len(ring) - len(scatter))
    least = shingles[:0]
    for at in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        rivals = np.concatenate([least, shingles[at : at + _SHINGLE_BATCH_SIZE]])
        least = rivals[shifted[scatter[(rivals >> 32) % len(scatter)]].argmin(axis=0)]
    return least[::-1]


def hash_bands(coordinates: np.ndarray, band_rows: int) -> np.ndarray:
    """One hash for each band of a signature, made from the band's number and its coordinates."""
    hashes = np.arange(len(coordinates) // band_rows, dtype=np.uint64)
    for row in coordinates.view(np.uint64).reshape(band_rows, -1):
        hashes = hashes * _HASH_MULTIPLIER + row
    return hashes.view(np.int64)
