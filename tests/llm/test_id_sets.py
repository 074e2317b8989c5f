"""Tests for id bitmap membership against plain Python, with broadcast and shuffle joins."""

from __future__ import annotations

from functools import partial

import pytest

from tests.llm.corpora import create_documents_df, sort_rows, collect_sorted
from waybill.llm import id_sets
from waybill.llm.id_sets import IdSet, build_id_bitmaps
from waybill.operators.lookups import key_set

IDS = [-(2**63), 2**63 - 1, 2**63 - 2, 7, 9, None, *range(-130, 130)]
SELECTED_IDS = [-(2**63), 2**63 - 1, -65, -64, -1, 0, 7, 7, 31, 32, 63, 64, 5000, None]


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(2**20, "BroadcastHash"), (0, "SortMerge")]
)
def test_splits_rows_into_members_and_non_members(spark, monkeypatch, max_bytes, join):
    monkeypatch.setattr(
        id_sets, "key_set", partial(key_set, max_broadcast_bytes=max_bytes)
    )
    documents_df = create_documents_df(spark, [(doc_id, "text") for doc_id in IDS])
    documents_df = documents_df.selectExpr(
        "doc_id", "text AS id_block", "lang AS id_bits"
    )
    id_set = IdSet(
        create_documents_df(spark, [(doc_id, None) for doc_id in SELECTED_IDS])
    )
    rows = [(doc_id, "text", None) for doc_id in IDS if doc_id is not None]
    matched_df = id_set.members(documents_df)
    unmatched_df = id_set.others(documents_df)
    assert join in matched_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted(matched_df) == sort_rows(
        row for row in rows if row[0] in SELECTED_IDS
    )
    assert collect_sorted(unmatched_df) == sort_rows(
        row for row in rows if row[0] not in SELECTED_IDS
    )


def test_empty_set_has_no_members(spark):
    documents_df = create_documents_df(spark, [(1, "a"), (None, "b")])
    empty_set = IdSet(create_documents_df(spark, []))
    assert (
        empty_set.members(documents_df).count(),
        empty_set.others(documents_df).count(),
    ) == (0, 1)


def test_bitmaps_store_64_consecutive_ids_per_row(spark):
    assert build_id_bitmaps(spark.range(6400).toDF("doc_id")).count() == 100
