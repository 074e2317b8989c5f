"""Compressed storage for token ids, sorted by document id.

A token folder holds two datasets. Both are Parquet, so any storage that Spark can write to is
supported:

- `code`, one row: the `lengths` of a canonical Huffman code, one byte per id, and `block_ids`.
- `data`, one row per document, sorted within and across files: `doc_id`, `start` (the total token
  count of all preceding documents), `n_tokens`, the encoded `bits`, and `checkpoints`, the bit
  offset of each block of `block_ids` tokens, which allows blocks to be decoded independently.

`code` is written last, so it also serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from waybill.llm.corpus import (
    slice_batches,
    map_slices,
    stored,
    compute_task_count,
    select_texts,
)
from waybill.llm.huffman import HuffmanCode, code_lengths
from waybill.llm.id_ranges import compute_range_bounds, long_array_literal, range_index
from waybill.llm.ragged import RaggedArray
from waybill.llm.tokenizing import (
    ENCODER_SLICE_BYTES,
    TextEncoder,
    load_tokenizer,
    get_smallest_id_dtype,
)
from waybill.operators.frames import aggregate, create_local_df, project

# Lower bound on the target file size, which is reduced when larger files would leave cores idle.
_MIN_IDS_PER_FILE = 2**24


def write_token_files(
    documents: DataFrame,
    tokenizer: str,
    folder: str,
    end_id: int,
    max_code_bits: int = 18,
    block_ids: int = 256,
    ids_per_file: int = 2**29,
) -> None:
    """Tokenize each document, append `end_id`, and write the result to `folder`, which must be new.

    `tokenizer` is a JSON definition. The Huffman code is built from corpus-wide token frequencies.
    Null or empty text produces only `end_id`. Duplicate rows are preserved, rows with a null id are
    dropped, and extra columns are ignored. Empty input still produces a readable folder.
    """
    spark = documents.sparkSession
    vocab_size = max(end_id, *load_tokenizer(tokenizer).get_vocab().values()) + 1
    id_dtype = get_smallest_id_dtype(vocab_size - 1)
    tokens_df = stored(_tokenize(select_texts(documents), tokenizer, end_id, id_dtype))
    counts = _count_ids(tokens_df, vocab_size, id_dtype)
    lengths = code_lengths(counts, max_code_bits)
    code = HuffmanCode(lengths, block_ids)

    def encode(batch: pa.RecordBatch) -> dict:
        bits, checkpoints = code.encode(RaggedArray.of_bytes(batch["ids"], id_dtype))
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": batch["n_tokens"],
            "checkpoints": checkpoints.to_lists(),
            "bits": bits.to_binary(),
        }

    schema = "doc_id long, n_tokens long, checkpoints array<long>, bits binary"
    encoded_df = map_slices(tokens_df, encode, schema, column="ids")
    n_files = compute_task_count(
        spark, int(counts.sum()), _MIN_IDS_PER_FILE, ids_per_file
    )
    _partition_by_file(encoded_df, tokens_df, n_files).write.parquet(
        f"{folder}/data", compression="none"
    )
    header = {"lengths": lengths.tobytes(), "block_ids": block_ids}
    header_df = create_local_df(spark, [header], "lengths binary, block_ids int")
    header_df.coalesce(1).write.parquet(f"{folder}/code")


def read_token_files(
    spark: SparkSession, folder: str, where: str = "true"
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens`, and the decoded `ids` as packed little-endian uint32.

    A `where` predicate on the first three columns is pushed down, skipping files and rows before
    decoding.
    """
    header = spark.read.parquet(f"{folder}/code").first()
    code = HuffmanCode(np.frombuffer(header.lengths, np.uint8), header.block_ids)

    def decode(batch: pa.RecordBatch) -> dict:
        bits = RaggedArray.of_bytes(batch["bits"])
        checkpoints = RaggedArray.of_lists(batch["checkpoints"])
        ids = code.decode(bits, checkpoints, batch["n_tokens"].to_numpy())
        index_columns = {name: batch[name] for name in ("doc_id", "start", "n_tokens")}
        return index_columns | {"ids": ids.to_binary()}

    encoded_df = spark.read.parquet(f"{folder}/data").filter(where)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_slices(encoded_df, decode, schema, column="bits", budget=2**19)


def _tokenize(
    texts: DataFrame, tokenizer: str, end_id: int, id_dtype: str
) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, budget=ENCODER_SLICE_BYTES):
            encoder = encoder or TextEncoder(tokenizer)
            ids, counts = encoder.encode(batch["text"], end_id)
            packed_ids = RaggedArray(ids.astype(id_dtype), counts).to_binary()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": counts, "ids": packed_ids}
            )

    return texts.mapInArrow(
        tokenize_partition, "doc_id long, n_tokens long, ids binary"
    )


def _count_ids(tokens_df: DataFrame, vocab_size: int, id_dtype: str) -> np.ndarray:
    """Count the occurrences of each token id, collecting at most `vocab_size` rows to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids", 2**21):
            counts += np.bincount(
                RaggedArray.of_bytes(batch["ids"], id_dtype).values,
                minlength=vocab_size,
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    partial_counts = tokens_df.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = aggregate(partial_counts, ["id"], total="sum(n)").toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["total"].to_numpy()
    return counts


def _partition_by_file(
    encoded_df: DataFrame, sizes_df: DataFrame, n_files: int
) -> DataFrame:
    """Range-partition into one sorted partition per file and add the global token offset `start`.

    `start` is the file's offset plus a running total within the file.
    """
    lower_bounds = compute_range_bounds(sizes_df, n_files)
    file_no = range_index(lower_bounds)
    sizes_with_file_no = project(sizes_df, "n_tokens", file_no=file_no)
    file_totals = aggregate(sizes_with_file_no, ["file_no"], n="sum(n_tokens)")
    file_offsets = long_array_literal(
        [0, *accumulate(n for _, n in sorted(file_totals.collect()))]
    )
    window_spec = "PARTITION BY file_no ORDER BY doc_id, bits"
    running_total = f"sum(n_tokens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    partitioned_df = project(encoded_df, "*", file_no=file_no).repartitionById(
        max(len(lower_bounds), 1), "file_no"
    )
    start = f"{file_offsets}[file_no] + {running_total} - n_tokens AS start"
    return partitioned_df.selectExpr("doc_id", start, "n_tokens", "checkpoints", "bits")
