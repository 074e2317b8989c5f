"""Tests for sum-of-squares bin packing: bin selection and exactly-once token placement."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from tests.llm.corpora import (
    NON_NULL_EDGE_CASE_ROWS,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    collect_sorted,
)
from waybill.llm import queries
from waybill.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    pack_stream,
)
from waybill.llm.tokenizing import load_tokenizer


def make_zero_piece(doc_id, length):
    return Piece(doc_id, length, 0, bytes(4 * length))


def sequence_lengths(pieces, capacity):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_each_placement_minimizes_sum_of_squares():
    rng, packer, level_counts = random.Random(0), SumOfSquaresPacker(20), Counter()

    def simulate_placement(level, length):
        new_counts = level_counts + Counter([level + length]) - Counter([level])
        return Counter(
            {fill_level: n for fill_level, n in new_counts.items() if fill_level < 20}
        )

    for doc_id in range(500):
        length = rng.randint(1, 20)
        candidates = [level for level in [0, *level_counts] if level + length <= 20]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best_level
        packer.place(make_zero_piece(doc_id, length))
        level_counts = simulate_placement(best_level, length)


def test_documents_within_capacity_are_not_split_when_padding_is_allowed():
    documents = [
        make_zero_piece(doc_id, random.Random(doc_id).randint(1, 100))
        for doc_id in range(10_000)
    ]
    sequences = list(pack_stream(documents, 100, max_padding=100))
    assert sorted(piece for sequence in sequences for piece in sequence) == documents
    assert sum(piece.length for piece in documents) > 0.97 * 100 * len(sequences)


def test_every_token_is_packed_exactly_once(spark, byte_tokenizer):
    options = {"end_id": 1, "capacity": 300, "documents_per_stream": 6}
    pieces = pack_documents(
        create_documents_df(spark, EDGE_CASE_ROWS), byte_tokenizer, **options
    ).collect()
    sequence_lengths(pieces, 300)
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + pos, token)
        for piece in pieces
        for pos, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    tokenizer = load_tokenizer(byte_tokenizer)
    expected = Counter()
    for doc_id, text in NON_NULL_EDGE_CASE_ROWS:
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(token_ids), pos, token) for pos, token in enumerate(token_ids)
        )
    assert actual == expected


def test_packing_is_independent_of_partitioning(spark, byte_tokenizer):
    rows = [(doc_id, random_text(doc_id, 5 + doc_id)) for doc_id in range(60)]
    options = {"end_id": 1, "capacity": 128, "documents_per_stream": 25}
    single_partition_df, multi_partition_df = (
        pack_documents(create_documents_df(spark, rows, n), byte_tokenizer, **options)
        for n in (1, 5)
    )
    assert collect_sorted(single_partition_df) == collect_sorted(multi_partition_df)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces_df = spark.createDataFrame(
        [
            (0, 2, 1, b"c\0\0\0"),
            (0, 0, 2, b"a\0\0\0b\0\0\0"),
            (1, 0, 2, b"d\0\0\0e\0\0\0"),
        ],
        "sequence_id long, offset long, length long, ids binary",
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=9, capacity=5)
        .orderBy("sequence_id")
        .collect()
    )
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert token_ids == [[97, 98, 99, 9, 9], [100, 101]] and sequences[0].offsets == [
        0,
        2,
    ]


def test_empty_input_returns_no_pieces(spark, byte_tokenizer):
    assert (
        pack_documents(create_documents_df(spark, []), byte_tokenizer, 1).collect()
        == []
    )


def test_query_has_low_padding_overhead(spark, corpus_folder):
    lengths = sequence_lengths(
        queries.packed_pieces(spark, corpus_folder).collect(), 2048
    )
    assert sum(lengths) > 0.995 * 2048 * len(lengths)
