"""Test winnowing against a brute-force loop over all windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    NON_NULL_EDGE_CASE_ROWS,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
)
from waybill.llm.hashing import ngram_hashes, window_minima
from waybill.llm.ragged import RaggedArray
from waybill.llm.winnowing import (
    GRAM,
    WINDOW,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)

COUNTS = np.array([0, 1, 3, 4, 0, 5, 40, 2000, 2, 0])


@pytest.mark.parametrize("width", [1, 4, 7, 3000])
def test_window_minima_selects_rightmost_minimum(width):
    values = (
        np.random.default_rng(width).integers(5, size=COUNTS.sum(), dtype=np.uint64)
        << 40
    )
    hashes = RaggedArray(values, COUNTS)
    minima, positions = window_minima(hashes, width)
    positions = RaggedArray(positions, minima.counts)
    for row, row_minima, row_positions in zip(
        hashes.rows(), minima.rows(), positions.rows()
    ):
        windows = [
            range(len(row))[i : i + width] for i in range(max(len(row) - width + 1, 1))
        ]
        expected = {
            min(window, key=lambda i: (row[i], -i)) for window in windows if window
        }
        assert (
            row_positions.tolist() == sorted(expected)
            and (row_minima == row[row_positions]).all()
        )


def test_rolling_hashes_are_equal_iff_ngrams_are_equal():
    symbols = RaggedArray(
        np.random.default_rng(0).integers(1, 4, COUNTS.sum(), np.uint64), COUNTS
    )
    pairs = {
        (tuple(row[i : i + 4]), value)
        for row, hashes in zip(symbols.rows(), ngram_hashes(symbols, 4).rows())
        for i, value in enumerate(hashes)
    }
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({value for _, value in pairs})
        > 81
    )


@pytest.mark.parametrize("segment_chars", [1, 7, 100])
def test_segment_size_does_not_change_fingerprints(segment_chars):
    texts = pa.array([random_text(n, n) for n in range(30)] + ["", "a" * 300])
    assert winnow(texts, 5, 9, segment_chars) == winnow(texts, 5, 9)


def test_every_window_has_a_fingerprint(spark):
    rows = (
        fingerprint_documents(create_documents_df(spark, EDGE_CASE_ROWS))
        .orderBy("doc_id")
        .collect()
    )
    for row, (doc_id, text) in zip(rows, sorted(NON_NULL_EDGE_CASE_ROWS), strict=True):
        hashes, positions = row.fingerprint
        assert (
            row.doc_id == doc_id
            and len(hashes) == len(positions)
            and bool(hashes) == bool(text)
        )
        assert np.diff([-1, *positions, max(len(text) - GRAM + 1, 1)]).max() <= WINDOW


def test_locates_shared_substring_at_guarantee_threshold(spark):
    substring = ("é😀" + random_text(0, 30))[: GRAM + WINDOW - 1]
    texts = {
        n: f"{random_text(n, n)}{substring}{random_text(100 + n, 20)}"
        for n in range(1, 40)
    }
    rows = fingerprint_documents(create_documents_df(spark, texts.items())).collect()
    shared_hashes = set.intersection(*(set(row.fingerprint.hashes) for row in rows))
    assert shared_hashes
    for row in rows:
        position = row.fingerprint.positions[
            row.fingerprint.hashes.index(min(shared_hashes))
        ]
        assert texts[row.doc_id][position : position + GRAM] in substring


def test_jaccard_similarity_measures_fingerprint_overlap(spark):
    text_a = random_text(1, 2000)
    text_b = random_text(2, 2000)
    pairs = [
        (text_a, text_a),
        (text_a, text_b),
        (text_a, text_a + text_b),
        (None, ""),
        ("", text_a),
    ]
    similarity = jaccard_similarity(fingerprint(F.col("a")), fingerprint(F.col("b")))
    rows = (
        spark.createDataFrame(pairs, "a string, b string").select(similarity).collect()
    )
    assert [row[0] for row in rows] == pytest.approx([1, 0, 0.5, 1, 0], abs=0.03)


def test_empty_table_has_no_fingerprints(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []
