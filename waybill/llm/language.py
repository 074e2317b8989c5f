"""Language identification with a byte-level GRU whose predictions are mean-pooled per text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.sql import lookup
from waybill.llm import byte_gru
from waybill.llm.corpus import (
    make_text_udf,
    select_texts,
    collect_training_sample,
    sanitized_text,
)
from waybill.llm.ragged import RaggedArray
from waybill.operators.frames import aggregate

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in label order and the network weights, which are None if the model is empty."""

    languages: tuple[str, ...]
    network: byte_gru.GruWeights | None


def train_language_model(
    documents: DataFrame,
    max_examples: int = 6000,
    excerpt_chars: int = 256,
    n_hidden: int = 16,
    steps_per_language: int = 60,
) -> LanguageModel:
    """Train on the rows where `lang` is non-null and `text` contains a letter.

    The network is fitted on the driver, using at most `max_examples` distinct excerpts of
    `excerpt_chars` code points. Excerpts start at pseudorandom offsets and are sampled evenly
    across languages.
    """
    labeled = documents.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    counts_df = aggregate(labeled, ["lang"], n_rows="count(*)")
    lang_counts = dict(
        counts_df.orderBy(F.desc("n_rows"), "lang").limit(max_examples).collect()
    )
    if not lang_counts:
        return LanguageModel((), None)
    start = f"1 + pmod(hash(text), greatest(length(text) - {excerpt_chars}, 0) + 1)"
    excerpts = labeled.selectExpr(
        "lang", f"substring(text, {start}, {excerpt_chars}) AS text"
    )
    fraction = max_examples / len(lang_counts) / F.expr(lookup("lang", lang_counts))
    sample = collect_training_sample(excerpts, fraction, max_examples)
    sample = sample.filter(pc.match_substring_regex(sample["text"], _LETTER_PATTERN))
    if not sample.num_rows:
        return LanguageModel((), None)

    languages = sample["lang"].unique().sort()
    labels = pc.index_in(sample["lang"], languages).to_numpy()
    texts = _to_lowercase_bytes(sample["text"].combine_chunks())
    network = byte_gru.train(
        texts, labels, n_hidden, steps_per_language * len(languages)
    )
    return LanguageModel(tuple(languages.to_pylist()), network)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely language (`lang_pred`) and its mean probability (`score`).

    Null texts and texts without letters get `und` with a score of 0, as does every text if the
    model is empty. Ties go to the language that sorts first in byte order.
    """
    class_names = pa.array([UNDETERMINED, *model.languages])

    def predict_batch(texts: pa.Array) -> dict:
        probs = np.zeros((len(texts), len(class_names)))
        if model.network is not None:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            text_bytes = _to_lowercase_bytes(texts.filter(has_letter))
            row_mask = has_letter.to_numpy(zero_copy_only=False)
            probs[row_mask, 1:] = byte_gru.pooled_probabilities(
                model.network, text_bytes
            )
        return {
            "lang_pred": class_names.take(probs.argmax(axis=1)),
            "score": probs.max(axis=1),
        }

    return make_text_udf(
        predict_batch, "lang_pred string, score double", budget=2**21
    )(text)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row with an id, including duplicates."""
    prediction = predict_language(F.col("text"), model).alias("guess")
    return (
        select_texts(documents).select("doc_id", prediction).select("doc_id", "guess.*")
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose top language score is at least `min_score`, preserving all columns.

    `min_score` must be positive. An empty model cannot score texts, so it only rejects those
    without letters.
    """
    valid_docs = documents.filter("doc_id IS NOT NULL")
    if model.network is None:
        return valid_docs.filter(sanitized_text().rlike(_LETTER_PATTERN))
    return valid_docs.filter(
        predict_language(sanitized_text(), model)["score"] >= min_score
    )


def _to_lowercase_bytes(texts: pa.Array) -> RaggedArray:
    return RaggedArray.of_bytes(pc.utf8_lower(texts))
