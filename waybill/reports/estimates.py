"""Approximate raw log metrics using mergeable sketches: a single scan, no shuffle of raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from waybill.functions.payloads import BUSINESS_ID
from waybill.functions.times import utc_date, floor_to_seconds
from waybill.operators.frames import aggregate, project
from waybill.reports.deliveries import LAG_MICROS

# 2 ** 14 HyperLogLog registers have a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_ids_per_day(raw: DataFrame) -> DataFrame:
    """Estimate distinct shipments and event ids per stream and load date, plus an `all` rollup."""
    daily_sketches = aggregate(
        project(
            raw, "event_type", "event_id", "meta_insert_tmst", business_id=BUSINESS_ID
        ),
        ["event_type", f"{utc_date('meta_insert_tmst')} AS day"],
        n_rows="count(*)",
        # Hash the ids first because the sketch ignores empty strings.
        shipments=f"hll_sketch_agg(xxhash64(business_id), {_HLL_BITS})",
        events=f"hll_sketch_agg(xxhash64(event_id), {_HLL_BITS})",
    )
    return aggregate(
        project(daily_sketches, "*", load_period="explode(array(string(day), 'all'))"),
        ["event_type", "load_period"],
        n_rows="sum(n_rows)",
        approx_shipments="hll_sketch_estimate(hll_union_agg(shipments))",
        approx_events="hll_sketch_estimate(hll_union_agg(events))",
    )


def estimate_lag_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate quantiles of the event-to-load lag in seconds, per stream and event name."""
    lag_expr = floor_to_seconds(LAG_MICROS)
    probabilities = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    lag_stats = aggregate(
        raw,
        ["event_type", "event_name"],
        n_events="count(*)",
        pct=f"array({', '.join(map(str, percentiles))})",
        lag_seconds=f"percentile_approx({lag_expr}, array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    quantiles = project(
        lag_stats,
        "event_type",
        "event_name",
        "n_events",
        "inline(arrays_zip(pct, lag_seconds))",
    )
    return quantiles.select(
        "event_type", "event_name", "pct", "n_events", "lag_seconds"
    )


def find_hot_shipments(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find hot keys: business ids that account for at least `min_share` of a raw log.

    The frequent-items sketch is sized for an error below a tenth of `min_share`. The reporting
    threshold is three quarters of `min_share`, so ids below half of it are never returned.
    """
    top_ids_expr = (
        f"approx_top_k(business_id, {int(2 / min_share)}, {int(40 / min_share)})"
    )
    ids = project(raw, "event_type", business_id=BUSINESS_ID)
    stream_stats = aggregate(
        ids, ["event_type"], n_total="count(*)", top_ids=top_ids_expr
    )
    candidates = project(
        stream_stats,
        "event_type",
        "inline(top_ids) AS (shipment_business_id, approx_events)",
        "n_total",
    )
    return candidates.filter(f"approx_events >= {0.75 * min_share} * n_total")
