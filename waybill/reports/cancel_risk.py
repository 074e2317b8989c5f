"""Predict shipment cancellation risk from completed and cancelled shipments.

The baseline is the smoothed cancellation rate per shipment type. The model is a logistic
regression on product features that uses the baseline log odds as an offset. This encodes the
type in a single column regardless of cardinality, and the model falls back to the baseline when
the product features carry no signal.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.frames import aggregate, project
from waybill.operators.skew import salted_join
from waybill.session import materialize

_SHIPMENT_KEY = "shipment_uuid"
_FEATURES = (
    "array(double(n_products = 0), log1p(n_products), log1p(total_qty), log1p(max_qty))"
)
# L2 regularization strength, in training rows; shrinks the product coefficients toward zero.
_PRIOR_WEIGHT = 10.0
_MIN_RISK = 1e-6


class LogLosses(NamedTuple):
    """Mean log losses (natural log) on the test split, or None if the split is empty."""

    n_test_rows: int
    model: float | None
    baseline: float | None


def score_shipments(
    headers: DataFrame, products: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return every shipment with its `label`, `split`, `risk` and `baseline_risk`.

    Labeled shipments whose key begins with 0 to 3 are held out as `test`; the others are `train`.
    """
    examples = materialize(
        _with_baseline_risk(materialize(_build_examples(headers, products, statuses)))
    )
    [(n_train, n_cancelled)] = (
        examples.filter("split = 'train'")
        .selectExpr("count(*)", "count_if(label = 1)")
        .collect()
    )
    if 0 < n_cancelled < n_train:
        features = examples.withColumn("features", array_to_vector(F.expr(_FEATURES)))
        regression = GeneralizedLinearRegression(
            family="binomial",
            offsetCol="baseline_log_odds",
            regParam=_PRIOR_WEIGHT / n_train,
            tol=1e-3,
        )
        scored = regression.fit(features.filter("split = 'train'")).transform(features)
    else:
        scored = project(examples, "*", prediction=f"{n_cancelled + 1} / {n_train + 2}")
    clipped_risk = f"least(greatest(prediction, {_MIN_RISK}), 1 - {_MIN_RISK})"
    return project(
        scored,
        _SHIPMENT_KEY,
        "label",
        "split",
        risk=clipped_risk,
        baseline_risk="baseline_risk",
    )


def compute_test_losses(scored: DataFrame) -> LogLosses:
    """Compute the model and baseline log losses on the test split."""
    loss_exprs = (
        f"avg(-ln(if(label = 1, {risk}, 1 - {risk})))"
        for risk in ("risk", "baseline_risk")
    )
    [row] = (
        scored.filter("split = 'test'").selectExpr("count(*)", *loss_exprs).collect()
    )
    return LogLosses(*row)


def _build_examples(
    headers: DataFrame, products: DataFrame, statuses: DataFrame
) -> DataFrame:
    label_expr = (
        "max(CASE shipment_status WHEN 'cancel' THEN 1 WHEN 'complete' THEN 0 END)"
    )
    product_stats = aggregate(
        products,
        [_SHIPMENT_KEY],
        n_products="count(*)",
        total_qty="sum(greatest(product_qty, 0))",
        max_qty="max(greatest(product_qty, 0))",
    )
    return project(
        headers.join(
            aggregate(statuses, [_SHIPMENT_KEY], label=label_expr),
            _SHIPMENT_KEY,
            "left",
        ).join(product_stats, _SHIPMENT_KEY, "left"),
        _SHIPMENT_KEY,
        "label",
        # Null-safe join key: a null shipment type is treated as a separate category.
        type_key="nvl(concat('=', shipment_type), '')",
        split=f"CASE WHEN label IS NULL THEN 'open' WHEN {_SHIPMENT_KEY} RLIKE '^[0-3]' THEN 'test'"
        " ELSE 'train' END",
        n_products="nvl(n_products, 0)",
        total_qty="nvl(total_qty, 0)",
        max_qty="nvl(max_qty, 0)",
    )


def _with_baseline_risk(examples: DataFrame) -> DataFrame:
    train = examples.filter("split = 'train'")
    rates = aggregate(train, ["type_key"], rate="(sum(label) + 1) / (count(*) + 2)")
    return project(
        salted_join(examples, rates, ["type_key"], "left"),
        "* EXCEPT (type_key, rate)",
        baseline_risk="nvl(rate, 0.5D)",
        baseline_log_odds="nvl(ln(rate / (1 - rate)), 0D)",
    )
