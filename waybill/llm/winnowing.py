"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every k-gram of code points, and the minimum hash in each sliding
window is selected, with ties going to the rightmost. Two texts with a common substring of
`gram + window - 1` code points therefore share a fingerprint, whose positions locate the match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.corpus import make_text_udf, select_texts
from waybill.llm.hashing import ngram_hashes, window_minima
from waybill.llm.ragged import RaggedArray, split_by_weight

GRAM, WINDOW = 20, 31
# Longer texts are processed in overlapping segments to bound per-task memory usage.
SEGMENT_CHARS = 2**17


def fingerprint_documents(
    documents: DataFrame, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for each row with a non-null id, preserving duplicates."""
    fingerprint_col = fingerprint(F.col("text"), gram, window)
    return select_texts(documents).select(
        "doc_id", fingerprint_col.alias("fingerprint")
    )


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Return a struct of the selected `hashes` and the code point `positions` of their k-grams.

    Both arrays are empty for null or empty text. A text shorter than one k-gram or one window has
    a single fingerprint.
    """
    winnow_batch = partial(winnow, gram=gram, window=window)
    winnow_udf = make_text_udf(
        winnow_batch, "hashes array<long>, positions array<int>", budget=2**21
    )
    return winnow_udf(F.make_valid_utf8(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def winnow(
    texts: pa.Array, gram: int, window: int, segment_chars: int = SEGMENT_CHARS
) -> dict:
    """Compute the `hashes` and `positions` list arrays for a non-empty batch of texts."""
    overlap = gram + window - 2
    all_segments = [
        (row, start, text[start : start + segment_chars + overlap])
        for row, text in enumerate(texts.to_pylist())
        for start in range(0, max(len(text) - overlap, 1), segment_chars)
    ]
    batch_results = []
    for batch_slice in split_by_weight(
        np.array([len(segment) for *_, segment in all_segments]), segment_chars
    ):
        rows, starts, segments = zip(*all_segments[batch_slice])
        (hashes, counts), offsets = window_minima(
            ngram_hashes(_to_code_points(segments), gram), window
        )
        batch_results.append(
            (np.repeat(rows, counts), np.repeat(starts, counts) + offsets, hashes)
        )

    rows, positions, hashes = map(np.concatenate, zip(*batch_results))
    dedup_mask = (np.diff(rows, prepend=-1) != 0) | (
        np.diff(positions, prepend=-1) != 0
    )
    counts = np.bincount(rows[dedup_mask], minlength=len(texts))
    return {
        "hashes": RaggedArray(hashes[dedup_mask].view(np.int64), counts).to_lists(),
        "positions": RaggedArray(
            positions[dedup_mask].astype(np.int32), counts
        ).to_lists(),
    }


def _to_code_points(texts: Sequence[str]) -> RaggedArray:
    """Return code points plus 1, as the rolling hash cannot tell 0 from the end of a short text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return RaggedArray(
        code_points + np.uint64(1), np.array([len(text) for text in texts], np.int64)
    )
