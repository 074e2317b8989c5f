"""Test Huffman codes and token files with round trips and against the reference tokenizer."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    NON_NULL_EDGE_CASE_ROWS,
    EDGE_CASE_ROWS,
    create_documents_df,
)
from waybill.llm import queries
from waybill.llm.huffman import HuffmanCode, code_lengths
from waybill.llm.ragged import RaggedArray
from waybill.llm.token_files import read_token_files, write_token_files
from waybill.llm.tokenizing import TextEncoder, load_tokenizer

EDGE_CASE_FRAGMENTS = [*"ab Z\n\n\t.,'!1é\xa0\x85 　語", "'s", "  ", "<|endoftext|>"]


def expected_rows(rows, tokenizer_definition):
    tokenizer = load_tokenizer(tokenizer_definition)
    start = 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
def test_word_cache_does_not_change_token_ids(request, name):
    tokenizer_definition = request.getfixturevalue(name)
    encoder = TextEncoder(tokenizer_definition)
    tokenizer = load_tokenizer(tokenizer_definition)

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
            | st.text()
        )
    )
    def check(texts):
        ids = encoder.encode(pa.array(texts, pa.string()), 7).rows()
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [row.tolist() for row in ids] == expected

    check()


@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 5, 8], [4] * 5, [1, 900], [1, 3, 9, 27, 81]]
)
@pytest.mark.parametrize("max_bits", [3, 5])
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits).tolist()
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, choice)
        for choice in candidates
        if sum(0.5**n for n in choice) <= 1
    )
    assert lengths[0] == 0 and max(lengths) <= max_bits
    assert (
        sum(0.5**n for n in lengths[1:]) == 1
        and np.dot(counts, lengths[1:]) == min_cost
    )


def test_code_lengths_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="5 ids"):
        code_lengths(np.ones(5, int), 2)


def test_huffman_code_is_canonical():
    code = HuffmanCode(np.array([3, 1, 3, 2]), block_ids=2)
    bits, checkpoints = code.encode(RaggedArray(np.arange(4), np.array([4])))
    assert (
        "".join(f"{byte:08b}" for byte in bits.values) == "110" "0" "111" "10" + "0" * 7
    )
    assert checkpoints.values.tolist() == [0, 4]


def test_blocks_decode_independently_from_checkpoints():
    ids = np.minimum(np.random.default_rng(0).zipf(1.2, 5000), 3000)
    code = HuffmanCode(code_lengths(np.bincount(ids), 11), block_ids=100)
    bits, checkpoints = code.encode(RaggedArray(ids, np.array([5000])))
    for block_index, bit_offset in enumerate(checkpoints.values):
        block = code.decode(
            bits, RaggedArray(np.array([bit_offset]), np.array([1])), np.array([100])
        )
        assert block.values.tolist() == ids[100 * block_index :][:100].tolist()


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None), (2, "")], []], ids=["odd", "ends", "empty"]
)
def test_token_files_contain_all_ids_in_order(spark, byte_tokenizer, tmp_path, rows):
    documents_df = create_documents_df(spark, rows)
    write_token_files(
        documents_df, byte_tokenizer, str(tmp_path), end_id=0, ids_per_file=40_000
    )
    rows_with_id = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    expected = list(expected_rows(rows_with_id, byte_tokenizer))
    assert (
        sorted(map(tuple, read_token_files(spark, str(tmp_path)).collect())) == expected
    )
    files = sorted(tmp_path.glob("data/*.parquet"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == [row[0] for row in expected]
    assert (len(files) > 1) == (rows_with_id == NON_NULL_EDGE_CASE_ROWS)


def test_token_file_index_returns_offsets_and_checksums(
    spark, byte_tokenizer, corpus_folder, corpus_rows
):
    encoded_rows = expected_rows(corpus_rows, byte_tokenizer)
    expected = [(*index_fields, zlib.crc32(ids)) for *index_fields, ids in encoded_rows]
    assert (
        sorted(map(tuple, queries.token_file_index(spark, corpus_folder).collect()))
        == expected
    )
