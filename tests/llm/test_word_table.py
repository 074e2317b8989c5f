"""Test word-table encoding and join-based decoding against the reference tokenizer."""

from __future__ import annotations

import hashlib

import pytest

from tests.llm.corpora import (
    NON_NULL_EDGE_CASE_ROWS,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    collect_sorted,
)
from waybill.llm import queries
from waybill.llm.tokenizing import load_tokenizer
from waybill.llm.word_table import decode_documents, encode_documents, build_word_index


def reference_round_trips(rows, tokenizer_definition):
    tokenizer = load_tokenizer(tokenizer_definition)
    for doc_id, text in rows:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_ids_and_decoded_text_match_tokenizer(harsh_spark, word_tokenizer):
    index = build_word_index(
        create_documents_df(harsh_spark, EDGE_CASE_ROWS), word_tokenizer, block_words=50
    )
    decoded_df = decode_documents(
        index.encode(0, 2).union(index.encode(1, 2)), word_tokenizer
    )
    assert collect_sorted(decoded_df) == sort_rows(
        reference_round_trips(NON_NULL_EDGE_CASE_ROWS, word_tokenizer)
    )
    assert index.table.count() == index.table.select("word").distinct().count()


def test_bundling_deduplicates_join_keys_and_decodes_identically(spark, word_tokenizer):
    same_text_rows = [
        (doc_id, "the same, few.words!again") for doc_id in range(100, 1100)
    ]
    index = build_word_index(
        create_documents_df(spark, EDGE_CASE_ROWS + same_text_rows), word_tokenizer
    )
    bundles_df = index.encode(bundled=True)
    id_counts_df = (
        bundles_df.selectExpr("explode(used_ids) AS id").groupBy("id").count()
    )
    assert id_counts_df.agg({"count": "max"}).first()[0] <= 3
    expected = sort_rows(
        reference_round_trips(NON_NULL_EDGE_CASE_ROWS + same_text_rows, word_tokenizer)
    )
    assert collect_sorted(decode_documents(bundles_df, word_tokenizer)) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["empty", "wordless"])
def test_table_without_words_has_no_token_ids(spark, word_tokenizer, rows):
    encoded_df = encode_documents(create_documents_df(spark, rows), word_tokenizer)
    assert collect_sorted(encoded_df) == [(doc_id, []) for doc_id, _ in rows]


def test_decode_uses_tokenizer_decoder_and_skips_unknown_ids(spark, byte_tokenizer):
    ids = load_tokenizer(byte_tokenizer).encode("Héllo,  wörld 😀").ids
    encoded_df = spark.createDataFrame(
        [(1, [*ids, 99_999]), (2, None)], "doc_id int, ids array<long>"
    )
    decoded_df = decode_documents(encoded_df, byte_tokenizer)
    assert collect_sorted(decoded_df) == [
        (1, [*ids, 99_999], "Héllo,  wörld 😀"),
        (2, [], ""),
    ]


def test_rejects_tokenizer_that_encodes_whitespace(spark, byte_tokenizer):
    with pytest.raises(ValueError, match="independently"):
        encode_documents(create_documents_df(spark, []), byte_tokenizer)


def test_round_trip_query_returns_id_and_text_digests(
    spark, word_tokenizer, corpus_folder, corpus_rows
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in reference_round_trips(corpus_rows, word_tokenizer)
    ]
    assert collect_sorted(
        queries.word_bpe_round_trip(spark, corpus_folder)
    ) == sort_rows(expected)
