"""Test sketches against exact counts, and the risk model against its baseline on held-out shipments."""

from __future__ import annotations

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest
from pyarrow import parquet

from tests.awkward_tables import export_tables, key
from tests.messages import collect_rows
from waybill.queries import analytics, deliveries
from waybill.reports import cancel_risk
from waybill.sources.warehouse import open_tables
from waybill.streams import STREAMS
from waybill.tables import CUR_PRODUCT, CUR_SHIPMENT, CUR_STATUS, CURATED_TABLES


@pytest.fixture(scope="module", params=["exported", "awkward", "empty"])
def folder(request, data_folder, awkward_folder, tmp_path_factory):
    if request.param == "empty":
        return export_tables(tmp_path_factory.mktemp("empty"), {})
    return awkward_folder if request.param == "awkward" else data_folder / "sf0.1"


def read(folder, table):
    return parquet.read_table(folder / f"{table.name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def raw(folder):
    return [
        row
        | {"shipment": json.loads(row["payload"])["event_data"]["shipment_business_id"]}
        for stream in STREAMS
        for row in read(folder, stream.raw)
    ]


def test_distinct_counts_are_within_five_percent(harsh_spark, folder, raw):
    rows_by_period = defaultdict(list)
    for row in raw:
        for period in ("all", str(row["meta_insert_tmst"].date())):
            rows_by_period[row["event_type"], period].append(row)
    estimates = collect_rows(
        deliveries.approx_daily_distincts(harsh_spark, str(folder))
    )
    assert sorted(row[:2] for row in estimates) == sorted(rows_by_period)
    for event_type, period, n_rows, *approx_counts in estimates:
        rows = rows_by_period[event_type, period]
        exact_counts = [
            len({row[column] for row in rows}) for column in ("shipment", "event_id")
        ]
        assert n_rows == len(rows)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_lag_quantile_rank_error_is_within_half_a_percent(harsh_spark, folder, raw):
    lags_by_group = defaultdict(list)
    for row in raw:
        lag = (row["meta_insert_tmst"] - row["event_tmst"]) // timedelta(seconds=1)
        lags_by_group[row["event_type"], row["event_name"]].append(lag)
    estimates = sorted(
        collect_rows(deliveries.approx_lag_quantiles(harsh_spark, str(folder)))
    )
    assert [row[:3] for row in estimates] == [
        (*group, pct) for group in sorted(lags_by_group) for pct in (50, 90, 95, 99)
    ]
    assert estimates == sorted(estimates, key=lambda row: (*row[:2], row[4]))
    for event_type, event_name, pct, n_events, lag in estimates:
        lags = sorted(lags_by_group[event_type, event_name])
        target_rank = len(lags) * pct / 100
        tolerance = 0.005 * len(lags) + 1
        assert n_events == len(lags) and lag in lags
        assert bisect_left(lags, lag) <= target_rank + tolerance
        assert bisect_right(lags, lag) >= target_rank - tolerance


def test_hot_shipments_include_all_heavy_hitters_and_no_infrequent_keys(
    harsh_spark, folder, raw
):
    totals = Counter(row["event_type"] for row in raw)
    counts = Counter((row["event_type"], row["shipment"]) for row in raw)
    estimates = collect_rows(deliveries.approx_hot_shipments(harsh_spark, str(folder)))
    hot_keys = {
        group_key
        for group_key, count in counts.items()
        if count >= totals[group_key[0]] / 100
    }
    assert hot_keys <= {row[:2] for row in estimates}
    for event_type, shipment, estimate, total in estimates:
        assert total == totals[event_type]
        assert counts[event_type, shipment] >= total / 200
        assert abs(estimate - counts[event_type, shipment]) <= total / 200


def log_loss(labels_and_risks):
    return mean(
        -math.log(risk if label else 1 - risk) for label, risk in labels_and_risks
    )


def test_risk_scores_are_calibrated_and_no_worse_than_baseline(spark, folder):
    shipment_types = {
        row["shipment_uuid"]: row["shipment_type"] for row in read(folder, CUR_SHIPMENT)
    }
    statuses = {
        (row["shipment_uuid"], row["shipment_status"])
        for row in read(folder, CUR_STATUS)
    }
    scored_rows = collect_rows(analytics.learn_cancel_risk(spark, str(folder)))
    assert sorted(row[0] for row in scored_rows) == sorted(shipment_types)

    splits = defaultdict(list)
    for shipment, label, split, risk in scored_rows:
        label_if_not_cancelled = 0 if (shipment, "complete") in statuses else None
        assert label == (
            1 if (shipment, "cancel") in statuses else label_if_not_cancelled
        )
        assert split == (
            "open" if label is None else "test" if shipment[0] in "0123" else "train"
        )
        assert 0 < risk < 1
        splits[split].append((shipment_types[shipment], label, risk))

    if len(splits["train"]) >= 100:
        assert abs(mean(risk - label for _, label, risk in splits["train"])) <= 0.05
    if len(splits["test"]) >= 100:
        train_counts = Counter((kind, label) for kind, label, _ in splits["train"])
        baseline = [
            (
                label,
                (train_counts[kind, 1] + 1)
                / (train_counts[kind, 0] + train_counts[kind, 1] + 2),
            )
            for kind, label, _ in splits["test"]
        ]
        assert log_loss(row[1:] for row in splits["test"]) <= log_loss(baseline) + 0.015


def score_synthetic_shipments(spark, folder, is_cancelled, max_products=6):
    """Score 1500 synthetic shipments labeled by `is_cancelled(shipment, n_products, random_draw)`."""
    rng = random.Random(5)
    rows_by_table = defaultdict(list)
    for i in range(1500):
        shipment = key(str(i))
        n_products = rng.randint(0, max_products)
        status = (
            "cancel" if is_cancelled(shipment, n_products, rng.random()) else "complete"
        )
        parent_key = {"shipment_uuid": shipment}
        rows_by_table[CUR_SHIPMENT].append(
            parent_key | {"shipment_type": rng.choice(["return", None])}
        )
        rows_by_table[CUR_STATUS].append(
            parent_key | {"shipment_status_uuid": shipment, "shipment_status": status}
        )
        for line_number in range(n_products):
            product = {
                "shipment_product_uuid": f"{shipment}{line_number}",
                "product_qty": 1,
            }
            rows_by_table[CUR_PRODUCT].append(parent_key | product)
    tables = open_tables(spark, str(export_tables(folder, rows_by_table)))
    return cancel_risk.score_shipments(*map(tables.read, CURATED_TABLES))


def test_model_learns_from_product_features_without_test_label_leakage(
    spark, tmp_path_factory
):
    def is_cancelled(shipment, n_products, random_draw):
        return random_draw < n_products / 7

    def flip_test_labels(shipment, n_products, random_draw):
        return is_cancelled(shipment, n_products, random_draw) != (
            shipment[0] in "0123"
        )

    scored_df = score_synthetic_shipments(
        spark, tmp_path_factory.mktemp("plain"), is_cancelled
    )
    losses = cancel_risk.compute_test_losses(scored_df)
    assert losses.model < losses.baseline - 0.1
    flipped_df = score_synthetic_shipments(
        spark, tmp_path_factory.mktemp("flipped"), flip_test_labels
    )
    risks = [
        dict(collect_rows(df, "shipment_uuid", "risk"))
        for df in (scored_df, flipped_df)
    ]
    assert risks[0] == pytest.approx(risks[1])


@pytest.mark.parametrize("rate", [0, 0.002, 0.3, 1])
def test_model_handles_no_products_and_single_class_labels(spark, tmp_path, rate):
    scored_df = score_synthetic_shipments(
        spark, tmp_path, lambda shipment, n, draw: draw < rate, max_products=0
    )
    risks = [risk for (risk,) in collect_rows(scored_df, "risk")]
    assert all(0 < risk < 1 for risk in risks)
    assert mean(risks) == pytest.approx(rate, abs=0.05)
