"""Interpretable quality classifier built from weighted rules over text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.corpus import stored, collect_training_sample
from waybill.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from waybill.llm.text_statistics import STATISTICS, text_statistics

MAX_EXAMPLES = 20_000


def train_quality_model(
    statistics: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> RuleEnsemble:
    """Train a model to predict `labels.quality` from `text_statistics` rows joined on `doc_id`.

    The rules are fitted on the driver, using at most `max_examples` distinct rows of statistics.
    Labels other than 0 and 1, including nulls, are ignored.
    """
    valid_labels = labels.selectExpr("doc_id", "try_cast(quality AS double) AS label")
    valid_labels = valid_labels.filter("label IN (0, 1)")
    n_examples = statistics.select("doc_id").join(valid_labels, "doc_id").count()
    examples = statistics.join(valid_labels, "doc_id").select(*STATISTICS, "label")
    sample = collect_training_sample(
        examples, F.lit(max_examples / max(n_examples, 1)), max_examples
    )
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, sample["label"].to_numpy())


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train on `labels` and return each document's `doc_id`, `score` and `predicted` label.

    The score is the probability of label 1, and scores at or above `threshold` predict 1. The
    texts are scanned once. Null texts are scored as empty, and duplicate rows are preserved. Rows
    with a null id and extra columns are ignored. If there are no labels, every score is 0.5.
    """
    statistics = stored(text_statistics(documents))
    model = train_quality_model(statistics, labels, max_examples)
    scored = statistics.select("doc_id", model.probability().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
