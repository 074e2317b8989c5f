"""Tests for exact deduplication against a dict-based reference implementation."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    collect_sorted,
)
from waybill.llm import queries
from waybill.llm.definitions import EXACT_DUPLICATES_SQL
from waybill.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    sha256,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "École"),
    (21, "école"),
    *((100 + n, "A hot text") for n in range(300)),
]


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[(text or "").encode().lower()].append(doc_id)
    return [
        (i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    ]


@pytest.mark.parametrize(
    "digest", [sha256, lambda content: b"same"], ids=["sha256", "colliding"]
)
def test_groups_by_content_despite_hash_collisions(harsh_spark, digest):
    groups_df = exact_duplicate_groups(
        create_documents_df(harsh_spark, ROWS, 7), n_salts=3, digest=digest
    )
    assert collect_sorted(groups_df.drop("digest")) == sort_rows(
        reference_duplicate_groups(ROWS)
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    documents_df = create_documents_df(spark, ROWS)
    keep_ids = {keep_id for _, keep_id, _, _ in reference_duplicate_groups(ROWS)}
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = {tuple(row) for row in documents_df.collect() if row.doc_id in keep_ids}
    assert collect_sorted(deduplicated_df) == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus, corpus_folder):
    expected = sort_rows(corpus.sql(EXACT_DUPLICATES_SQL).fetchall())
    assert collect_sorted(queries.exact_duplicates(spark, corpus_folder)) == expected
