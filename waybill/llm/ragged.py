"""Variable-length rows in a flat NumPy array, for vectorized processing of document batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray(NamedTuple):
    """Variable-length rows stored as flattened `values` and per-row `counts`."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: str = "u1") -> RaggedArray:
        """View a string or binary column as `dtype` values. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, np.diff(offsets) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """View a numeric list column as a ragged array. The column must not contain nulls."""
        counts = pc.list_value_length(column).to_numpy().astype(np.int64)
        return cls(pc.list_flatten(column).to_numpy(), counts)

    @property
    def offsets(self) -> np.ndarray:
        return counts_to_offsets(self.counts)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        counts = self.counts[rows]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[rows], counts)], counts
        )

    def reduce(self, ufunc: np.ufunc, dtype: type | None = None) -> np.ndarray:
        """Reduce each row with `ufunc`, returning 0 for empty rows."""
        non_empty = self.counts > 0
        result = np.zeros(len(self.counts), dtype or self.values.dtype)
        result[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def sums(self) -> np.ndarray:
        return self.reduce(np.add, np.int64)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.counts), [None, offsets, data]
        )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate `range(start, start + count * step, step)` for each start and count."""
    offsets = counts_to_offsets(counts) * step
    return np.repeat(starts - offsets[:-1], counts) + np.arange(0, offsets[-1], step)


def prefix_mask(counts: np.ndarray, prefix_lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting the first `prefix_lengths[i]` values of each row `i`."""
    run_lengths = np.column_stack([prefix_lengths, counts - prefix_lengths]).ravel()
    return np.repeat(np.tile([True, False], len(counts)), run_lengths)


def split_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into contiguous slices of total weight at most `budget`, excluding the last row."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(weights)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )
