"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Documents are hash-partitioned by id into streams of bounded length, which also mixes their
sources. A single task tokenizes and packs each stream incrementally, so the texts are shuffled
only once and the result is independent of the input partitioning.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.corpus import (
    ddl_to_arrow_schema,
    slice_batches,
    compute_task_count,
    select_texts,
)
from waybill.llm.tokenizing import ENCODER_SLICE_BYTES, TextEncoder
from waybill.operators.frames import aggregate, project

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_ID_BYTES = 4
_PIECES_PER_BATCH = 1024
_STREAMS_PER_TASK = 32


class Piece(NamedTuple):
    """A slice of a document's token `ids` beginning at `start`, stored as little-endian uint32."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> Piece:
        ids = self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class SumOfSquaresPacker:
    """Online bin packer that tracks open context windows and their counts by fill level."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self.level_counts = np.zeros(capacity + 1, np.int64)

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding `length` ids minimizes the sum of squared counts.

        Level 0 opens a new window. Empty and full windows are not counted, and ties go to the
        highest level.
        """
        source_counts = self.level_counts[: self._capacity - length + 1]
        removal_cost = np.where(
            source_counts > 0, 1 - 2 * source_counts, np.iinfo(np.int32).max
        )
        insertion_cost = 1 + 2 * self.level_counts[length:]
        removal_cost[0] = insertion_cost[-1] = 0
        return (
            len(source_counts) - 1 - int((removal_cost + insertion_cost)[::-1].argmin())
        )

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece of at most `capacity` ids to a window, and return the window if now full."""
        level = self.best_level(piece.length)
        window = self._windows[level].pop() if level else []
        self.level_counts[level] -= level > 0
        window.append(piece)
        level += piece.length
        if level == self._capacity:
            return window
        self._windows[level].append(window)
        self.level_counts[level] += 1
        return None

    def close(self, max_padding: int) -> Iterator[list[Piece]]:
        """Flush the windows that are still open at the end of the stream.

        No more input will arrive, so gaps larger than `max_padding` ids are filled with pieces
        from the emptiest windows, splitting them if necessary.
        """
        windows = deque(window for level in self._windows for window in level)
        while windows:
            window = windows.pop()
            gap = self._capacity - sum(piece.length for piece in window)
            while gap > max_padding and windows:
                piece = windows[0].pop()
                if piece.length > gap:
                    windows[0].append(piece.part(gap, piece.length))
                elif not windows[0]:
                    windows.popleft()
                window.append(piece.part(0, gap))
                gap -= window[-1].length
            yield window


def pack_stream(
    documents: Iterable[Piece], capacity: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Pack documents into windows, splitting long ones into full windows plus a remainder."""
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if window := packer.place(document.part(start, start + capacity)):
                yield window
    yield from packer.close(max_padding)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: int = 16,
    documents_per_stream: int = 10_000,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` token ids, returning one row per piece.

    `doc_id`, `start` and `length` locate a piece within its document's `doc_tokens` ids, which end
    with `end_id`. `sequence_id` (unique but not consecutive) and `offset` locate it in the output.
    `ids` holds its token ids as little-endian uint32. `tokenizer` is a JSON definition.
    Setting `max_padding` to `capacity` never splits a document that fits in one sequence.

    A null or empty text yields only `end_id`. Duplicate rows are packed once per occurrence. Rows
    with a null id and extra columns are ignored, and an empty input yields no pieces.
    """
    schema = ddl_to_arrow_schema(_PIECES_SCHEMA)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Piece]]:
        encoder = None
        for batch in slice_batches(batches, budget=ENCODER_SLICE_BYTES):
            encoder = encoder or TextEncoder(tokenizer)
            rows = encoder.encode(batch["text"], end_id).rows()
            streams = batch["stream"].to_pylist()
            doc_ids = batch["doc_id"].to_pylist()
            for stream, doc_id, ids in zip(streams, doc_ids, rows):
                yield stream, Piece(doc_id, len(ids), 0, ids.astype("<u4").tobytes())

    def generate_piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for stream, stream_docs in groupby(tokenize_batches(batches), itemgetter(0)):
            windows = pack_stream(
                map(itemgetter(1), stream_docs), capacity, max_padding
            )
            for sequence_id, window in enumerate(windows, start=stream << 32):
                offset = 0
                for piece in window:
                    placement = {
                        "length": piece.length,
                        "sequence_id": sequence_id,
                        "offset": offset,
                    }
                    yield piece._asdict() | placement
                    offset += piece.length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_rows = generate_piece_rows(batches)
        while batch_rows := list(islice(piece_rows, _PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    texts = select_texts(documents)
    n_streams = texts.count() // documents_per_stream + 1
    with_stream = project(
        texts, "*", stream=f"int(pmod(xxhash64(doc_id), {n_streams}))"
    )
    n_tasks = compute_task_count(
        documents.sparkSession, n_streams, 1, _STREAMS_PER_TASK
    )
    partitioned = with_stream.repartitionById(n_tasks, "stream")
    sorted_texts = partitioned.sortWithinPartitions(
        "stream", F.xxhash64("doc_id"), "doc_id", "text"
    )
    return sorted_texts.mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with its `ids` and piece start `offsets`.

    Each sequence is padded to `capacity` unless `n_tokens` is a power of two.
    """
    sequences = aggregate(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="sort_array(collect_list(struct(offset, ids)))",
    )
    concatenated_ids = (
        "aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part))"
    )
    padded_length = f"if(bit_count(n_tokens) = 1, int(n_tokens), {capacity})"
    pad_hex = pad_id.to_bytes(_ID_BYTES, "little").hex()
    return project(
        sequences,
        "sequence_id",
        "n_tokens",
        offsets="parts.offset",
        ids=f"rpad({concatenated_ids}, {_ID_BYTES} * {padded_length}, X'{pad_hex}')",
    )
