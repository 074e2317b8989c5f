"""Language-agnostic byte, word and line statistics for text quality filtering."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waybill.llm.corpus import map_slices, select_texts
from waybill.llm.hashing import find_runs, ngram_hashes, hash_spans, is_whitespace
from waybill.llm.ragged import RaggedArray

STATISTICS = (
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "mean_line_bytes",
    "distinct_line_share",
    "ended_line_share",
)

# ASCII byte classes. Other ASCII bytes count as symbols, and non-ASCII bytes as lowercase letters.
_BYTE_CLASSES = {
    "small": string.ascii_lowercase,
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "white": string.whitespace,
    "punctuation": ".,;:!?'\"()-",
}
_SENTENCE_ENDS = list(b'.!?"')
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and a double column for each of `STATISTICS`, all 0 for null or empty text."""
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return map_slices(select_texts(documents), _compute_batch_statistics, schema)


def _compute_batch_statistics(batch: pa.RecordBatch) -> dict:
    texts = RaggedArray.of_bytes(batch["text"])
    return (
        {"doc_id": batch["doc_id"]}
        | _word_statistics(texts)
        | _byte_statistics(texts)
        | _line_statistics(texts)
    )


def _word_statistics(texts: RaggedArray) -> dict[str, np.ndarray]:
    (starts, n_words), ends = find_runs(texts, ~is_whitespace(texts.values))
    word_hashes = RaggedArray(hash_spans(texts.values, starts, ends), n_words)
    word_frequencies = _count_occurrences(word_hashes)
    trigrams = ngram_hashes(word_hashes, 3)
    return {
        "n_words": n_words.astype(float),
        "mean_word_bytes": _mean_per_row(ends - starts, n_words),
        "short_word_share": _mean_per_row(ends - starts <= _SHORT_WORD_BYTES, n_words),
        "long_word_share": _mean_per_row(ends - starts >= _LONG_WORD_BYTES, n_words),
        "distinct_word_share": _safe_ratio(word_frequencies.counts, n_words),
        "top_word_share": _safe_ratio(word_frequencies.reduce(np.maximum), n_words),
        "distinct_trigram_share": _safe_ratio(
            _count_occurrences(trigrams).counts, trigrams.counts
        ),
    }


def _byte_statistics(texts: RaggedArray) -> dict[str, np.ndarray]:
    histograms = np.array([np.bincount(text, minlength=256) for text in texts.rows()])
    class_counts = {
        name: histograms[:, list(chars.encode())].sum(axis=1)
        for name, chars in _BYTE_CLASSES.items()
    }
    class_counts["small"] += histograms[:, 128:].sum(axis=1)
    n_visible = texts.counts - class_counts["white"]
    n_letters = class_counts["small"] + class_counts["capital"]
    return {
        "letter_share": _safe_ratio(n_letters, n_visible),
        "capital_share": _safe_ratio(class_counts["capital"], n_letters),
        "digit_share": _safe_ratio(class_counts["digit"], n_visible),
        "punctuation_share": _safe_ratio(class_counts["punctuation"], n_visible),
        "symbol_share": _safe_ratio(
            texts.counts - sum(class_counts.values()), n_visible
        ),
    }


def _line_statistics(texts: RaggedArray) -> dict[str, np.ndarray]:
    in_line = (texts.values != ord("\n")) & (texts.values != ord("\r"))
    (starts, n_lines), ends = find_runs(texts, in_line)
    line_hashes = RaggedArray(hash_spans(texts.values, starts, ends), n_lines)
    return {
        "mean_line_bytes": _mean_per_row(ends - starts, n_lines),
        "distinct_line_share": _safe_ratio(
            _count_occurrences(line_hashes).counts, n_lines
        ),
        "ended_line_share": _mean_per_row(
            np.isin(texts.values[ends - 1], _SENTENCE_ENDS), n_lines
        ),
    }


def _count_occurrences(hashes: RaggedArray) -> RaggedArray:
    """Count the occurrences of each distinct hash within each row."""
    hash_bits = 64 - len(hashes.counts).bit_length()
    keys = (hashes.row_numbers.view(np.uint64) << hash_bits) | (
        hashes.values >> 64 - hash_bits
    )
    unique_keys, frequencies = np.unique(keys, return_counts=True)
    row_indices = (unique_keys >> hash_bits).view(np.int64)
    return RaggedArray(
        frequencies, np.bincount(row_indices, minlength=len(hashes.counts))
    )


def _mean_per_row(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _safe_ratio(RaggedArray(values, counts).sums(), counts)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
