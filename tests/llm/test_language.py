"""Tests for the byte-level GRU's gradients and language identification accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    NON_NULL_EDGE_CASE_ROWS,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    collect_sorted,
)
from waybill.llm import byte_gru, queries
from waybill.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from waybill.llm.ragged import RaggedArray

ALPHABETS = {"aa": "aeioubdgklmnrst", "bb": "aeyüßcfhwzqv", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 60, ALPHABETS[lang]), lang)
        for n, lang in enumerate(list(ALPHABETS) * 30, 100)
    ]
    invalid_rows = [(1, None, "dd"), (2, "123", "dd"), (3, "no label", None)]
    return train_language_model(
        create_documents_df(spark, rows + invalid_rows), steps_per_language=20
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = byte_gru.GruWeights(
        *(param.astype(float) for param in byte_gru.init_weights(3, 4, rng))
    )
    texts = RaggedArray(rng.integers(3, size=110), np.array([9, 70, 31]))
    windows, labels = byte_gru.split_into_windows(texts)
    non_pad_mask = windows != byte_gru.PAD_BYTE

    def compute_loss():
        probs = byte_gru.predict_positions(network, windows)[
            labels, :, np.arange(len(labels))
        ]
        return -np.log(probs[non_pad_mask]).mean()

    for weights, gradient in zip(
        network, byte_gru.compute_gradients(network, windows, labels)
    ):
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weights += delta


def test_edge_case_rows_get_known_or_undetermined_language(spark, model):
    predictions = (
        identify_languages(create_documents_df(spark, EDGE_CASE_ROWS), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == tuple(ALPHABETS)
    for row, (doc_id, text) in zip(
        predictions, sorted(NON_NULL_EDGE_CASE_ROWS), strict=True
    ):
        if any(map(str.isalpha, text)):
            assert row.lang_pred in ALPHABETS and 1 / 3 <= row.score <= 1
        else:
            assert tuple(row) == (doc_id, "und", 0)


def test_prediction_uses_full_text(spark, model):
    text = f"{random_text(1, 3000)} {random_text(2, 9000, ALPHABETS['bb'])}"
    [prediction] = identify_languages(
        create_documents_df(spark, [(1, text)]), model
    ).collect()
    assert prediction.lang_pred == "bb" and prediction.score == pytest.approx(
        0.77, abs=0.05
    )


def test_filters_out_mixed_language_and_non_alphabetic_texts(spark, model):
    segments = (
        random_text(1, 400, letters).encode()[:1000] for letters in ALPHABETS.values()
    )
    mixed_text = b" ".join(segments).decode(errors="ignore")
    rows = [(1, random_text(1, 50)), (2, mixed_text), (3, "42"), (4, None), (None, "a")]
    documents_df = create_documents_df(spark, rows)
    assert (
        filter_by_language_score(documents_df, model).collect()
        == documents_df.filter("doc_id = 1").collect()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words"), (2, None)]], ids=["empty", "unlabelled"]
)
def test_untrained_model_predicts_undetermined_and_keeps_alphabetic_texts(spark, rows):
    documents_df = create_documents_df(spark, rows)
    untrained_model = train_language_model(documents_df)
    assert collect_sorted(identify_languages(documents_df, untrained_model)) == [
        (n, "und", 0) for n, _ in rows
    ]
    assert filter_by_language_score(documents_df, untrained_model).count() == len(
        rows[:1]
    )


def test_query_accuracy_on_holdout_set(spark, corpus, corpus_folder):
    labels = dict(corpus.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = queries.language_predictions(spark, corpus_folder).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
