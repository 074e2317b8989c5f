"""Tests for text statistics, the rule ensemble and quality classifier accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    NON_NULL_EDGE_CASE_ROWS,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
)
from waybill.llm import queries
from waybill.llm.quality import score_quality
from waybill.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic
from waybill.llm.text_statistics import text_statistics

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    rows = [(1, "Go go go go.\n\n#1 x\n#1 x"), (2, None)]
    stats, null_text_stats = (
        text_statistics(create_documents_df(spark, rows, 1)).orderBy("doc_id").collect()
    )
    assert stats.asDict() == {
        "doc_id": 1,
        "n_words": 8,
        "mean_word_bytes": 15 / 8,
        "short_word_share": 1,
        "long_word_share": 0,
        "distinct_word_share": 5 / 8,
        "top_word_share": 2 / 8,
        "distinct_trigram_share": 1,
        "letter_share": 10 / 15,
        "capital_share": 1 / 10,
        "digit_share": 2 / 15,
        "punctuation_share": 1 / 15,
        "symbol_share": 2 / 15,
        "mean_line_bytes": 20 / 3,
        "distinct_line_share": 2 / 3,
        "ended_line_share": 1 / 3,
    }
    assert set(null_text_stats[1:]) == {0}


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = np.vstack([np.ones(3000), rng.random((30, 3000)) < 0.4])
    labels = rng.random(3000) < 1 / (
        1 + np.exp(1 - 3 * design_matrix[1] + 2 * design_matrix[2])
    )
    weights = fit_lasso_logistic(design_matrix, labels, 0.02)
    gradient = (
        design_matrix @ (1 / (1 + np.exp(-weights @ design_matrix)) - labels) / 3000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
        and np.abs(gradient[3:]).max() < 0.02
    )


def test_rule_ensemble_learns_interaction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(1)
    x_train, x_test = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))
    y_train, y_test = (
        ((x["a"] > 0.3) & (x["b"] <= 0.6)) | (x["c"] > 0.9) for x in (x_train, x_test)
    )
    model = fit_rule_ensemble(x_train, y_train ^ (rng.random(3000) < 0.05))
    logits = model.intercept + sum(
        weight * np.all([condition.holds(x_test) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    scores = (
        spark.createDataFrame(pa.table(x_test)).select(model.probability()).toArrow()[0]
    )
    assert scores.to_numpy() == pytest.approx(1 / (1 + np.exp(-logits)))
    assert np.mean((logits > 0) == y_test) > 0.98 and len(model.weights) < 60


def test_scoring_handles_edge_case_rows_and_invalid_labels(spark):
    good_rows = [(n, random_text(n, 60)) for n in range(100, 130)]
    spam_rows = [(n, "$$$ BUY!! " * (n - 190)) for n in range(200, 230)]
    labels = [(n, int(n < 200)) for n, _ in good_rows + spam_rows] + [
        (1, None),
        (None, 1),
        (2, 7),
        (999, 0),
    ]
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS + good_rows + spam_rows)
    predictions = score_quality(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    expected_ids = sorted(
        doc_id for doc_id, _ in NON_NULL_EDGE_CASE_ROWS + good_rows + spam_rows
    )
    assert sorted(row.doc_id for row in predictions) == expected_ids
    scores = {row.doc_id: row.score for row in predictions}
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())
    assert all(
        row.predicted == (row.doc_id < 200)
        for row in predictions
        if 100 <= row.doc_id < 230
    )


@pytest.mark.parametrize(
    ("rows", "labels", "expected"),
    [
        ([], [], []),
        ([(1, "a")], [], [0.5]),
        ([(1, "a"), (2, "b c")], [(1, 1), (2, 1)], [0.75] * 2),
    ],
    ids=["empty", "no labels", "one class"],
)
def test_score_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, rows, labels, expected
):
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    predictions = score_quality(create_documents_df(spark, rows), labels_df).collect()
    assert [row.score for row in predictions] == pytest.approx(expected)
    assert all(row.predicted == 1 for row in predictions)


def test_query_accuracy_on_holdout_set(spark, corpus, corpus_folder):
    labels = dict(corpus.sql("SELECT doc_id, quality FROM labels").fetchall())
    predictions = queries.quality_scores(spark, corpus_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    holdout_rows = [row for row in predictions if row.held_out and row.doc_id in labels]
    is_correct = [row.predicted == labels[row.doc_id] for row in holdout_rows]
    assert np.mean(is_correct) > 0.95
