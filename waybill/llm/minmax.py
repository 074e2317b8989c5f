"""Shingle sets and their min-max hash signatures (Ji et al., 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity, and the same holds for the maximum. Keeping both needs half as many permutations as
MinHash, and since the two are negatively correlated, the estimate has slightly lower variance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from waybill.llm.hashing import ngram_hashes, mix64, word_hashes
from waybill.llm.ragged import RaggedArray


def shingle_sets(texts: pa.Array, n_words: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than `n_words` words has one shingle, and a text without words has none.
    """
    shingles = ngram_hashes(word_hashes(texts), n_words)
    for row in shingles.rows():
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    np.not_equal(shingles.values[1:], shingles.values[:-1], out=is_first[1:-1])
    is_first[shingles.offsets] = True
    return RaggedArray(
        shingles.values[is_first[:-1]],
        RaggedArray(is_first[:-1], shingles.counts).sums(),
    )


def compute_signatures(sets: RaggedArray, n_permutations: int) -> np.ndarray:
    """Return one signature column per set, with its minimum and maximum under each permutation.

    Empty sets get all zeros. The elements are already well-mixed hashes, so multiplying by an odd
    number is a sufficient permutation.
    """
    multipliers = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    elements = (sets.values >> 32).astype(np.uint32) | 1
    starts = sets.offsets[:-1][sets.counts > 0]
    extrema = np.empty((n_permutations, 2, len(starts)), np.uint32)
    permuted = np.empty_like(elements)
    for multiplier, (minima, maxima) in zip(multipliers, extrema):
        np.multiply(elements, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=minima)
        np.maximum.reduceat(permuted, starts, out=maxima)
    signatures = np.zeros((2 * n_permutations, len(sets.counts)), np.uint32)
    signatures[:, sets.counts > 0] = extrema.reshape(2 * n_permutations, len(starts))
    return signatures


def required_band_count(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the LSH band count for a false negative rate at most `miss_rate` at `similarity`."""
    return math.ceil(math.log(miss_rate, max(1 - similarity**rows_per_band, miss_rate)))


def band_keys(sets: RaggedArray, n_bands: int, rows_per_band: int) -> RaggedArray:
    """Return one 64-bit LSH bucket key per band of each set's signature."""
    signature_length = n_bands * rows_per_band
    signatures = compute_signatures(sets, (signature_length + 1) // 2)[
        :signature_length
    ]
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))[:, None]
    for band_rows in signatures.reshape(rows_per_band, n_bands, -1):
        keys = mix64(keys + band_rows)
    return RaggedArray(
        keys.T.ravel().view(np.int64), np.full(len(sets.counts), n_bands)
    )
