"""Shipment reports on the curated layer. Reports that count rows require deduplicated input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.sql import is_in
from waybill.functions.times import micros_between, utc_date
from waybill.operators.frames import aggregate, project
from waybill.operators.ordering import group_size, with_window_measures, preceding_sum
from waybill.operators.skew import salted_join
from waybill.session import materialize
from waybill.streams import SHIPMENT_STATUSES

_SHIPMENT_KEY = "shipment_uuid"
_TYPE_OR_UNKNOWN = "nvl(shipment_type, 'unknown') AS shipment_type"
_MICROS_PER_HOUR = 3_600_000_000


def compute_milestones(statuses: DataFrame) -> DataFrame:
    """Return the earliest start, completion and cancellation timestamps for each shipment."""
    earliest_time_expr = (
        "min(shipment_status_tmst) FILTER (WHERE shipment_status = '{}')".format
    )
    return aggregate(
        statuses.filter(f"{_SHIPMENT_KEY} IS NOT NULL"),
        [_SHIPMENT_KEY],
        started_at=earliest_time_expr("start"),
        completed_at=earliest_time_expr("complete"),
        cancelled_at=earliest_time_expr("cancel"),
    )


def build_current_state(
    headers: DataFrame, products: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return one denormalized row per shipment with its current status.

    Timestamp ties are resolved by status precedence: cancel, then complete, then start.
    """
    totals = aggregate(
        products, [_SHIPMENT_KEY], n_products="count(*)", total_qty="sum(product_qty)"
    )
    return project(
        headers.join(compute_milestones(statuses), _SHIPMENT_KEY, "left").join(
            totals, _SHIPMENT_KEY, "left"
        ),
        _SHIPMENT_KEY,
        "shipment_business_id",
        "shipment_type",
        "started_at",
        "completed_at",
        "cancelled_at",
        current_status="CASE greatest(started_at, completed_at, cancelled_at)"
        " WHEN cancelled_at THEN 'cancel' WHEN completed_at THEN 'complete'"
        " WHEN started_at THEN 'start' END",
        n_products="nvl(n_products, 0)",
        total_qty="nvl(total_qty, 0)",
    )


def count_statuses_per_day(headers: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count starts, completions and cancellations per UTC day and shipment type."""
    status_by_column = {
        "n_started": "start",
        "n_completed": "complete",
        "n_cancelled": "cancel",
    }
    per_shipment = aggregate(
        statuses.filter(
            f"shipment_status_tmst IS NOT NULL AND {is_in('shipment_status', SHIPMENT_STATUSES)}"
        ),
        [_SHIPMENT_KEY, f"{utc_date('shipment_status_tmst')} AS status_date"],
        **{
            name: f"count_if(shipment_status = '{status}')"
            for name, status in status_by_column.items()
        },
    )
    per_type = aggregate(
        per_shipment.join(headers, _SHIPMENT_KEY, "left"),
        ["status_date", _TYPE_OR_UNKNOWN],
        **{name: f"sum({name})" for name in status_by_column},
    )
    return project(
        per_type, "*", cancel_rate="try_divide(n_cancelled, n_completed + n_cancelled)"
    )


def compute_transit_times(headers: DataFrame, statuses: DataFrame) -> DataFrame:
    """Summarize transit hours by completion week and shipment type, with exact quantiles.

    Spark's `percentile` buffers all of a group's values in one task. To avoid that, this ranks the
    values in slices and interpolates between the two values adjacent to each quantile's position.
    """
    transits = project(
        compute_milestones(statuses)
        .filter("completed_at >= started_at")
        .join(headers, _SHIPMENT_KEY),
        _TYPE_OR_UNKNOWN,
        week_start=f"trunc({utc_date('completed_at')}, 'week')",
        hours=f"{micros_between('started_at', 'completed_at')} / {_MICROS_PER_HOUR}",
    )
    group_keys = ["week_start", "shipment_type"]
    ranked = with_window_measures(
        transits, group_keys, ["hours"], index=preceding_sum("1"), size=group_size()
    )

    def quantile_expr(quantile: float) -> str:
        position = f"{quantile}D * (size - 1)"
        lower = f"max(hours) FILTER (WHERE index = floor({position}))"
        upper = f"max(hours) FILTER (WHERE index = ceil({position}))"
        return f"{lower} + ({upper} - {lower}) * max({position} % 1)"

    return aggregate(
        ranked,
        group_keys,
        n_shipments="count(*)",
        mean_hours="avg(hours)",
        median_hours=quantile_expr(0.5),
        p95_hours=quantile_expr(0.95),
        max_hours="max(hours)",
    )


def count_open_shipments_per_day(statuses: DataFrame) -> DataFrame:
    """Count opened, closed and still-open shipments per day, including days with no events."""
    ended_at = "least(completed_at, cancelled_at)"
    closed_at = f"if({ended_at} < started_at, started_at, {ended_at})"
    open_event = f"{utc_date('started_at')}, 1, 0"
    close_event = f"{utc_date(closed_at)}, 0, 1"
    started = compute_milestones(statuses).filter("started_at IS NOT NULL")
    events = started.selectExpr(
        f"stack(2, {open_event}, {close_event}) AS (day, opened, closed)"
    )
    daily_counts = aggregate(
        events.filter("day IS NOT NULL"),
        ["day"],
        opened="sum(opened)",
        closed="sum(closed)",
    )
    # Unpartitioned windows are safe here: the input has at most one row per calendar day.
    date_ranges = project(
        daily_counts,
        "*",
        n_open="sum(opened - closed) OVER (ORDER BY day)",
        last_day="nvl(date_sub(lead(day) OVER (ORDER BY day), 1), day)",
    )
    return project(
        project(date_ranges, "*", status_date="explode(sequence(day, last_day))"),
        "status_date",
        n_opened="if(status_date = day, opened, 0)",
        n_closed="if(status_date = day, closed, 0)",
        n_open="n_open",
    )


def get_top_allocated_products(
    headers: DataFrame, products: DataFrame, statuses: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` products by quantity per shipment type, excluding cancelled shipments.

    Spark applies the rank limit in every task before the shuffle, so the final task for a shipment
    type receives only the top rows of each upstream partition.
    """
    cancelled = (
        statuses.filter("shipment_status = 'cancel'").select(_SHIPMENT_KEY).distinct()
    )
    not_cancelled = headers.filter("shipment_type IS NOT NULL").join(
        cancelled, _SHIPMENT_KEY, "left_anti"
    )
    line_items = products.select(_SHIPMENT_KEY, "product_id", "product_qty")
    allocated = line_items.filter("product_id IS NOT NULL AND product_qty > 0")
    totals = aggregate(
        salted_join(
            allocated,
            not_cancelled.select(_SHIPMENT_KEY, "shipment_type"),
            [_SHIPMENT_KEY],
        ),
        ["shipment_type", "product_id"],
        total_qty="sum(product_qty)",
        n_shipments=f"count(DISTINCT {_SHIPMENT_KEY})",
    )
    totals = materialize(totals)
    rank_expr = "row_number() OVER (PARTITION BY shipment_type ORDER BY total_qty DESC, product_id)"
    top_products = project(totals, "*", product_rank=rank_expr).filter(
        f"product_rank <= {top_n}"
    )
    return project(
        top_products.join(
            aggregate(totals, ["shipment_type"], type_qty="sum(total_qty)"),
            "shipment_type",
        ),
        "shipment_type",
        "product_id",
        "product_rank",
        "total_qty",
        "n_shipments",
        qty_share="total_qty / type_qty",
    )


def find_anomalies(
    headers: DataFrame,
    products: DataFrame,
    statuses: DataFrame,
    overdue_after_hours: int,
) -> DataFrame:
    """Return one row per shipment and lifecycle rule that it violates.

    The overdue check is relative to the status table's last update, so results are deterministic.
    """
    with_products = project(
        products.select(_SHIPMENT_KEY).distinct(), "*", has_products="true"
    )
    shipments = (
        compute_milestones(statuses)
        .join(headers, _SHIPMENT_KEY)
        .join(with_products, _SHIPMENT_KEY, "left")
        .withColumn("as_of", statuses.selectExpr("max(meta_update_tmst)").scalar())
    )
    conditions = {
        "complete_without_start": "completed_at IS NOT NULL AND started_at IS NULL",
        "complete_before_start": "completed_at < started_at",
        "complete_and_cancel": "completed_at IS NOT NULL AND cancelled_at IS NOT NULL",
        "started_without_products": "started_at IS NOT NULL AND has_products IS NULL",
        "overdue": "completed_at IS NULL AND cancelled_at IS NULL"
        f" AND {micros_between('started_at', 'as_of')} > {overdue_after_hours * _MICROS_PER_HOUR}",
    }
    checks = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    anomalies = project(
        shipments,
        _SHIPMENT_KEY,
        f"explode(array({checks})) AS anomaly",
        "shipment_business_id",
    )
    return anomalies.filter("anomaly IS NOT NULL")
