"""Tests for near-duplicate connected components against a brute-force pairwise reference."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    sort_rows,
    random_text,
    collect_sorted,
    split_words,
)
from waybill.llm import minmax, queries
from waybill.llm.definitions import NEAR_DUPLICATES_SQL
from waybill.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_links,
)
from waybill.llm.ragged import RaggedArray


def reference_components(rows, n_words, min_percent):
    rows = [(doc_id, split_words(text)) for doc_id, text in rows if doc_id is not None]
    shingles = {
        doc_id: {
            tuple(words[pos : pos + n_words])
            for pos in range(max(len(words) - n_words + 1, 1))
        }
        - {()}
        for doc_id, words in rows
    }
    component = {doc_id: doc_id for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and 100 * len(a & b) >= min_percent * len(a | b):
            low, high = sorted([component[id_a], component[id_b]])
            component = {
                key: low if value == high else value for key, value in component.items()
            }
    return sort_rows(
        (i, len(shingles[i]), component[i], component[i] == i) for i, _ in rows
    )


def make_near_duplicate_rows():
    """Build variants above and below the threshold, a chain of edits, and templated texts."""
    base = random_text(1, 200)
    chain = [random_text(2, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 3, step))
    variants = [replace_random_words(base, 1 + seed % 6, seed) for seed in range(60)]
    templated = [
        f"{random_text(3, 150)} {random_text(100 + seed, 45)}" for seed in range(30)
    ]
    return [(1000 - 7 * n, text) for n, text in enumerate(variants + chain + templated)]


@pytest.mark.parametrize(
    "tile_shingles", [500_000, 3000], ids=["one tile", "many tiles"]
)
def test_components_match_brute_force_reference(spark, tile_shingles):
    rows = EDGE_CASE_ROWS + make_near_duplicate_rows()
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), tile_shingles=tile_shingles
    )
    assert collect_sorted(groups_df) == reference_components(rows, 5, 80)


def test_deduplicates_pair_at_threshold_and_preserves_columns(spark):
    words = random_text(4, 104).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, None),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert collect_sorted(deduplicated_df) == collect_sorted(
        documents_df.filter("doc_id != 2")
    )


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_cluster_of_n_documents_yields_n_minus_one_edges():
    texts = pa.array(
        [replace_random_words(random_text(5, 300), 1, seed) for seed in range(200)]
    )
    shingles = minmax.shingle_sets(texts, 5)
    assert len(spanning_links(shingles, np.arange(200), np.ones(200, bool), 80)) == 199


def test_minmax_signatures_give_unbiased_jaccard_estimate():
    rng = np.random.default_rng(0)
    elements = rng.integers(2**64, size=(2000, 10), dtype=np.uint64)
    signatures_a, signatures_b = (
        minmax.compute_signatures(RaggedArray(subset.ravel(), np.full(2000, 8)), 32)
        for subset in (elements[:, :8], elements[:, 2:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.6, abs=0.005)
    assert estimates.var() < 0.6 * 0.4 / 64


def test_query_matches_reference_sql(spark, corpus, corpus_folder):
    expected = sort_rows(corpus.sql(NEAR_DUPLICATES_SQL).fetchall())
    assert collect_sorted(queries.near_duplicates(spark, corpus_folder)) == expected
