"""Length-limited canonical Huffman coding with independently decodable blocks."""

from __future__ import annotations

import numpy as np

from waybill.llm.ragged import RaggedArray, counts_to_offsets, concat_ranges

# A code plus its bit offset within its first byte must fit in 32 bits.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length for each id, up to `max_bits`; unused ids get length 0.

    Uses package-merge (Larmore and Hirschberg, 1990). Ties in count are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of up to {max_bits} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages = np.zeros(0, np.int64)
    levels = []
    for _ in range(max_bits):
        items = np.concatenate([counts[ids_by_count], packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(used_ids))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given code lengths, ordered by length and then by id.

    Each encoded row is byte-aligned and written most significant bit first. A checkpoint is the
    row-relative bit offset of a block of `block_ids` ids.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self._block_ids = block_ids
        self._lengths = lengths.astype(np.uint8)
        self._peek_bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._n_entries = 1 << (
            self._peek_bits - lengths[self._in_order].astype(np.int64)
        )
        table_offsets = counts_to_offsets(self._n_entries)[:-1].view(np.uint64)
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._in_order] = table_offsets << (64 - self._peek_bits)

    def encode(self, ids: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return the encoded bytes and checkpoints of each row. Rows must be non-empty."""
        widths = self._lengths.take(ids.values)
        n_bits = RaggedArray(widths, ids.counts).sums()
        widths[ids.offsets[1:] - 1] += (-n_bits % 8).astype(np.uint8)
        bit_offsets = counts_to_offsets(widths)[:-1]

        # Sum the codes that start in the same 32-bit word; some overflow into the next word.
        shifted = self._left_aligned.take(ids.values) >> (bit_offsets & 31).view(
            np.uint64
        )
        sums = np.add.reduceat(
            shifted, np.flatnonzero(np.diff(bit_offsets >> 5, prepend=-1))
        )
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> 32
        words[1:] |= sums.astype(np.uint32)
        n_bytes = (n_bits + 7) // 8
        encoded = RaggedArray(
            words.astype(">u4").view(np.uint8)[: n_bytes.sum()], n_bytes
        )

        n_blocks = -(-ids.counts // self._block_ids)
        block_offsets = bit_offsets[
            concat_ranges(ids.offsets[:-1], n_blocks, self._block_ids)
        ]
        return encoded, RaggedArray(
            block_offsets - np.repeat(8 * encoded.offsets[:-1], n_blocks), n_blocks
        )

    def decode(
        self, encoded: RaggedArray, checkpoints: RaggedArray, counts: np.ndarray
    ) -> RaggedArray:
        """Decode `counts` ids per row, vectorized across blocks with one table lookup per id."""
        id_table = np.repeat(self._in_order.astype(np.uint32), self._n_entries)
        width_table = self._lengths[id_table]
        padded = np.concatenate([encoded.values, np.zeros(4, np.uint8)])
        uint32_windows = np.ndarray(
            len(padded) - 3, ">u4", padded, strides=(1,)
        ).astype(np.uint32)

        bit_offsets = checkpoints.values + np.repeat(
            8 * encoded.offsets[:-1], checkpoints.counts
        )
        remaining = -concat_ranges(-counts, checkpoints.counts, self._block_ids)
        steps = np.arange(min(self._block_ids, counts.max()))
        ids = np.empty((len(steps), len(bit_offsets)), np.uint32)
        for step_ids in ids:
            lookahead = uint32_windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            table_indices = (lookahead >> (32 - self._peek_bits)).astype(np.intp)
            id_table.take(table_indices, mode="clip", out=step_ids)
            bit_offsets += width_table.take(table_indices, mode="clip")
        return RaggedArray(ids.T[steps < remaining[:, None]], counts)
