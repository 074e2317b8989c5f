"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a join.

Tasks split the texts into words and group consecutive documents into *blocks*. Each block is
dictionary-encoded: it stores its distinct words once, plus the dictionary index (*slot*) of the
word at each position. Every distinct word in the corpus is tokenized once, and its token IDs are
joined back to the slots and then expanded to the positions. A word is therefore shuffled once per
block instead of once per occurrence, which also reduces skew from frequent words. Similarly,
decoding joins each ID to its token once per *bundle* of encoded documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import (
    SLICE_BYTES,
    ddl_to_arrow_schema,
    slice_batches,
    stored,
    select_texts,
)
from waybill.llm.hashing import is_whitespace
from waybill.llm.ragged import RaggedArray, counts_to_offsets, split_by_weight
from waybill.llm.tokenizing import (
    PUNCTUATION_MARKS,
    encode_each,
    load_tokenizer,
    get_smallest_id_dtype,
)
from waybill.operators.frames import aggregate, project
from waybill.operators.skew import salted_join

# Sample text and its words, used to check that a tokenizer encodes words independently.
_PROBE_TEXT = " One  two,\nthree's; 45.\tSix? (Seven!) eight: "
_PROBE_WORDS = "One two , three's ; 45. Six ? (Seven !) eight :".split()

_BLOCK_SCHEMA = "serial int, doc_ids array<long>, n_words array<int>, slots binary, words array<string>"
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_BUNDLE_SCHEMA = (
    "bundle array<struct<doc_id: long, ids: array<int>>>, used_ids array<int>"
)
_WORDS_PER_BATCH = 2**17


class WordIndex(NamedTuple):
    """A corpus's persisted `blocks` and a lookup `table` from `word` to `ids` of dtype `id_type`."""

    blocks: DataFrame
    table: DataFrame
    id_type: str

    def encode(
        self, part: int = 0, n_parts: int = 1, *, bundled: bool = False
    ) -> DataFrame:
        """Return `doc_id` and `ids` for the documents in one of `n_parts` parts of the corpus.

        Processing one part at a time proportionally reduces the disk space used by shuffle files.
        If `bundled`, each row holds a `bundle` of documents and their distinct `used_ids`.
        """
        id_type = self.id_type
        schema = ddl_to_arrow_schema(_BUNDLE_SCHEMA)

        def encode_block(block: pa.Table, slot_token_ids: pa.Table) -> pa.Table:
            pa.default_memory_pool().release_unused()
            bundles = _assemble_bundles(block, slot_token_ids, id_type)
            return pa.Table.from_batches(
                [pa.record_batch(row, schema) for row in bundles], schema
            )

        blocks = self.blocks.filter(f"turn % {n_parts} = {part}")
        slots = blocks.selectExpr(
            "block_id AS owner", "posexplode(words) AS (slot, word)"
        )
        joined = salted_join(slots, self.table, ["word"], sizes="n_blocks")
        ids_by_block = joined.select("owner", "slot", "ids").groupBy("owner")
        cogrouped = blocks.drop("words").groupBy("block_id").cogroup(ids_by_block)
        encoded = cogrouped.applyInArrow(encode_block, _BUNDLE_SCHEMA)
        return encoded if bundled else encoded.selectExpr("inline(bundle)")


def build_word_index(
    documents: DataFrame, tokenizer: str, block_words: int = 2**22
) -> WordIndex:
    """Split all texts and encode each distinct word once. `tokenizer` is a JSON definition.

    Raises:
        ValueError: if the tokenizer encodes whitespace, making a word's IDs depend on its context.
    """
    loaded_tokenizer = load_tokenizer(tokenizer)
    expected_ids = loaded_tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if encode_each(loaded_tokenizer, _PROBE_WORDS).values.tolist() != expected_ids:
        raise ValueError(
            "this tokenizer does not encode words independently of each other"
        )
    id_type = get_smallest_id_dtype(max(loaded_tokenizer.get_vocab().values()))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_tokenizer = None
        for batch in batches:
            task_tokenizer = task_tokenizer or load_tokenizer(tokenizer)
            ids, counts = encode_each(task_tokenizer, batch["word"].to_pylist())
            yield batch.append_column(
                "ids", RaggedArray(ids.astype(id_type), counts).to_binary()
            )

    blocks = stored(_blocks(select_texts(documents), block_words))
    words = aggregate(
        project(blocks, word="explode(words)"), ["word"], n_blocks="count(*)"
    )
    table = stored(
        words.mapInArrow(encode_words, "word string, n_blocks long, ids binary")
    )
    return WordIndex(blocks, table, id_type)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text, without adding special tokens.

    Null, empty and blank texts produce no token IDs. Duplicate rows are preserved. Rows with a null
    `doc_id` are dropped, and other columns are ignored.
    """
    return build_word_index(documents, tokenizer).encode()


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text`, including special tokens.

    Each row's distinct IDs are broadcast-joined to the vocabulary. This keeps a row's tokens
    adjacent, so they can be put in order without a shuffle. Null `ids` are treated as empty, and
    null or out-of-vocabulary IDs are skipped.

    Input rows are either single documents or bundles from `WordIndex.encode`, which make the join
    much smaller.
    """
    decoder = load_tokenizer(tokenizer).decoder

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_bundles(batches):
            documents = batch["bundle"].flatten()
            tokens = _lookup_tokens(documents.field("ids"), batch)
            texts = (
                pa.array(
                    [decoder.decode(row) for row in tokens.to_pylist()], pa.string()
                )
                if decoder
                else pc.binary_join(tokens, " ")
            )
            yield pa.RecordBatch.from_struct_array(documents).append_column(
                "text", texts
            )

    # A single generator emits one row for the bundle and one per ID, so the bundle is never copied.
    bundle_row = "array(named_struct('bundle', bundle, 'id', int(NULL)))"
    id_rows = "transform(used_ids, id -> named_struct('bundle', NULL, 'id', id))"
    exploded = _to_bundles(encoded).selectExpr(
        f"inline_outer(concat({bundle_row}, {id_rows}))"
    )
    joined = exploded.join(
        F.broadcast(_build_vocabulary(encoded.sparkSession, tokenizer)), "id", "left"
    )
    return joined.mapInArrow(decode_batches, f"{_ENCODED_SCHEMA}, text string")


def _to_bundles(encoded: DataFrame) -> DataFrame:
    if encoded.columns == ddl_to_arrow_schema(_BUNDLE_SCHEMA).names:
        return encoded
    typed = project(
        encoded.filter("doc_id IS NOT NULL"),
        doc_id="bigint(doc_id)",
        ids="coalesce(cast(ids AS array<int>), array())",
    )
    return project(
        typed, bundle="array(struct(doc_id, ids))", used_ids="array_distinct(ids)"
    )


def _blocks(texts: DataFrame, block_words: int) -> DataFrame:
    schema = ddl_to_arrow_schema(_BLOCK_SCHEMA)

    def build_block(block_index: int, buffer: list[tuple]) -> pa.RecordBatch:
        doc_ids, word_chunks, n_words = zip(*buffer)
        words, slots = _dictionary_encode_words(pa.chunked_array(word_chunks))
        block = {
            "serial": [block_index],
            "doc_ids": [np.concatenate(doc_ids)],
            "n_words": [np.concatenate(n_words)],
            "slots": [_compress_slots(slots)],
            "words": pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())),
        }
        return pa.record_batch(block, schema)

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_index, buffer, buffer_size = 0, [], 0
        for batch in slice_batches(batches, budget=min(block_words, SLICE_BYTES)):
            words, n_words = _split_words(batch["text"])
            buffer.append((batch["doc_id"].to_numpy().copy(), words, n_words))
            buffer_size += len(words) + len(batch)
            if buffer_size >= block_words:
                yield build_block(block_index, buffer)
                block_index = block_index + 1
                buffer = []
                buffer_size = 0
        if buffer:
            yield build_block(block_index, buffer)
        buffer.clear()
        pa.default_memory_pool().release_unused()

    return project(
        texts.mapInArrow(generate_blocks, _BLOCK_SCHEMA),
        "* EXCEPT (serial)",
        block_id="monotonically_increasing_id()",
        turn="spark_partition_id() + serial",
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the flattened words and the word count of each text.

    A word ends at ASCII whitespace, or where one of `PUNCTUATION_MARKS` follows an ASCII letter.
    """
    data = RaggedArray.of_bytes(texts)
    is_non_space = ~is_whitespace(data.values)
    is_letter = (data.values | 0x20) - ord("a") < 26
    is_punct = np.logical_or.reduce(
        [data.values == mark for mark in PUNCTUATION_MARKS.encode()]
    )
    is_boundary = np.ones(len(data.values) + 1, bool)
    is_boundary[1:-1] = ~is_non_space[:-1] | (is_letter[:-1] & is_punct[1:])
    is_boundary[data.offsets] = True
    is_word_start = is_boundary[:-1] & is_non_space
    n_words = np.diff(np.searchsorted(np.flatnonzero(is_word_start), data.offsets))
    non_space_idx = np.flatnonzero(is_non_space)
    word_lengths = np.diff(
        np.flatnonzero(is_word_start[non_space_idx]), append=len(non_space_idx)
    )
    return RaggedArray(
        data.values[non_space_idx], word_lengths
    ).to_binary(), n_words.astype(np.int32)


def _dictionary_encode_words(words: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and each occurrence's slot, ordered so that both compress well."""
    chunks = words.dictionary_encode().chunks or [words.chunk(0).dictionary_encode()]
    dictionary = chunks[0].dictionary
    codes = [chunk.indices.to_numpy() for chunk in chunks]
    counts = np.zeros(len(dictionary), np.int64)
    for chunk_codes in codes:
        np.add.at(counts, chunk_codes, 1)
    sort_keys = pa.table({"rarity": -np.log2(counts).astype(int), "word": dictionary})
    order = pc.sort_indices(sort_keys, [("rarity", "ascending"), ("word", "ascending")])
    code_to_slot = np.argsort(order.to_numpy()).astype(np.int32)
    return dictionary.take(order), np.concatenate(
        [code_to_slot[chunk_codes] for chunk_codes in codes]
    )


def _assemble_bundles(
    block: pa.Table, slot_token_ids: pa.Table, id_type: str
) -> Iterator[dict]:
    """Yield the columns of each bundle in a block, given the token `ids` for every `slot`."""
    ids_by_slot = (
        slot_token_ids["ids"]
        .take(pc.sort_indices(slot_token_ids["slot"]))
        .combine_chunks()
    )
    doc_ids = block["doc_ids"][0].values
    n_words = block["n_words"][0].values.to_numpy()
    word_offsets = counts_to_offsets(n_words)
    slots = _decompress_slots(block["slots"][0].as_buffer(), int(word_offsets[-1]))
    for doc_slice in split_by_weight(n_words + 1, _WORDS_PER_BATCH):
        encoded_words = ids_by_slot.take(
            slots[word_offsets[doc_slice.start] : word_offsets[doc_slice.stop]]
        )
        ids, ids_per_word = RaggedArray.of_bytes(encoded_words, id_type)
        ids_by_doc = RaggedArray(
            ids.astype(np.int32), RaggedArray(ids_per_word, n_words[doc_slice]).sums()
        )
        bundle = pa.StructArray.from_arrays(
            [doc_ids[doc_slice], ids_by_doc.to_lists()], ["doc_id", "ids"]
        )
        yield {
            "bundle": pa.ListArray.from_arrays([0, len(bundle)], bundle),
            "used_ids": [np.flatnonzero(np.bincount(ids)).astype(np.int32)],
        }


def _compress_slots(slots: np.ndarray) -> bytes:
    """Compress slots with zstd, split into byte planes because the high bytes are mostly zero."""
    byte_planes = slots.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_slots(compressed: pa.Buffer, n_slots: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 4 * n_slots, "zstd"), np.uint8
    )
    return np.frombuffer(byte_planes.reshape(4, -1).T.tobytes(), "<i4")


def _build_vocabulary(spark: SparkSession, tokenizer: str) -> DataFrame:
    vocab = load_tokenizer(tokenizer).get_vocab(with_added_tokens=True)
    columns = {
        "id": pa.array(vocab.values(), pa.int32()),
        "piece": pa.array(vocab.keys(), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def _align_batches_to_bundles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that every batch starts with a row whose `bundle` is not null."""
    buffer = []
    for batch in batches:
        bundle_starts = pc.indices_nonzero(batch["bundle"].is_valid())
        if buffer and len(bundle_starts):
            last_start = bundle_starts[-1].as_py()
            yield pa.concat_batches([*buffer, batch[:last_start]])
            buffer, batch = [], batch[last_start:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _lookup_tokens(ids: pa.Array, vocab_batch: pa.RecordBatch) -> pa.Array:
    tokens = vocab_batch["piece"].take(pc.index_in(ids.flatten(), vocab_batch["id"]))
    is_in_vocab = tokens.is_valid().to_numpy(zero_copy_only=False)
    offsets = counts_to_offsets(
        RaggedArray(is_in_vocab, pc.list_value_length(ids).to_numpy()).sums()
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens.drop_null())
