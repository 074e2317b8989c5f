"""Word hashes, rolling n-gram hashes and sliding-window minima (winnowing)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.ragged import RaggedArray, prefix_mask, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_SCRAMBLE_1 = 0xBF58476D1CE4E5B9
_SCRAMBLE_2 = 0x94D049BB133111EB
_LOW_32_BITS = np.uint64(2**32 - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with full avalanche."""
    values = values ^ (values >> 30)
    values *= _SCRAMBLE_1
    values ^= values >> 27
    values *= _SCRAMBLE_2
    values ^= values >> 31
    return values


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace (0x20, 0x09 to 0x0D) in unsigned bytes or code points."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def find_runs(texts: RaggedArray, mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets (grouped by text) and end offsets of maximal runs in `mask`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    ends = np.flatnonzero(mask > continues_run[1:]) + 1
    return RaggedArray(starts, np.diff(np.searchsorted(starts, texts.offsets))), ends


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = concat_ranges(starts, n_chunks, step=8)
    remaining = (np.repeat(ends, n_chunks) - chunk_offsets).view(np.uint64)
    chunks = uint64_view[chunk_offsets] << (64 - 8 * np.minimum(remaining, 8))
    return RaggedArray(mix64(chunks + remaining * _GOLDEN), n_chunks).reduce(np.add)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash each word of each text after ASCII lowercasing."""
    data = RaggedArray.of_bytes(pc.ascii_lower(texts))
    starts, ends = find_runs(data, ~is_whitespace(data.values))
    return RaggedArray(hash_spans(data.values, starts.values, ends), starts.counts)


def ngram_hashes(symbols: RaggedArray, k: int) -> RaggedArray:
    """Compute the rolling hash of every `k` consecutive symbols in each row.

    A non-empty row shorter than `k` yields a single hash of the whole row. The polynomial hash is
    computed as a difference of prefix sums, so its cost is independent of `k`. Symbols must be
    nonzero uint64 values.
    """
    n, offsets = len(symbols.values), symbols.offsets
    prefix_sums = np.zeros(n + k, np.uint64)
    np.cumsum(symbols.values * _powers(_GOLDEN, n), out=prefix_sums[1 : n + 1])
    sums = prefix_sums[k:] - prefix_sums[:n]
    short_rows = np.flatnonzero((symbols.counts > 0) & (symbols.counts < k))
    sums[offsets[short_rows]] = (
        prefix_sums[offsets[short_rows + 1]] - prefix_sums[offsets[short_rows]]
    )
    sums *= _powers(pow(_GOLDEN, -1, 2**64), n)
    ngram_counts = _count_windows(symbols.counts, k)
    return RaggedArray(
        mix64(sums[prefix_mask(symbols.counts, ngram_counts)]), ngram_counts
    )


def window_minima(hashes: RaggedArray, width: int) -> tuple[RaggedArray, np.ndarray]:
    """Return the sliding-window minima and their row positions, deduplicated by position.

    Hashes are compared by their upper 32 bits, and ties go to the rightmost. A row shorter than
    `width` is treated as a single window.
    """
    offsets = hashes.offsets
    keys = (hashes.values | _LOW_32_BITS) - np.arange(
        len(hashes.values), dtype=np.uint64
    )
    row_minima = RaggedArray(keys, hashes.counts).reduce(np.minimum)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys[:-step] = np.minimum(keys[:-step], keys[step:])
        current_width += step
    is_short = (hashes.counts > 0) & (hashes.counts < width)
    keys[offsets[:-1][is_short]] = row_minima[is_short]

    min_keys = keys[prefix_mask(hashes.counts, _count_windows(hashes.counts, width))]
    is_first = np.ones(len(min_keys), bool)
    np.not_equal(min_keys[1:], min_keys[:-1], out=is_first[1:])
    positions = (~min_keys[is_first] & _LOW_32_BITS).view(np.int64)
    counts = np.diff(np.searchsorted(positions, offsets))
    return RaggedArray(hashes.values[positions], counts), positions - np.repeat(
        offsets[:-1], counts
    )


def _powers(base: int, n: int) -> np.ndarray:
    low = np.cumprod(np.full(1024, base, np.uint64))
    high = np.cumprod(np.full(n // 1024 + 1, low[-1]))
    return np.outer(high, low).ravel()[:n]


def _count_windows(counts: np.ndarray, width: int) -> np.ndarray:
    return np.minimum(counts, np.maximum(counts - width + 1, 1))
