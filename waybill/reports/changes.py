"""Reconstruct from the raw logs the change history that the curated tables overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.json_values import to_exact_int
from waybill.functions.payloads import event_data
from waybill.functions.sql import literal
from waybill.operators.folding import get_latest_per_key
from waybill.operators.frames import project
from waybill.operators.ordering import (
    collapse_consecutive_rows,
    lag_measure,
    with_window_measures,
)
from waybill.streams import STATUS

_BUSINESS_KEY = "shipment_business_id"


def build_allocation_change_feed(raw_products: DataFrame) -> DataFrame:
    """Return the products each event added, removed or changed since the shipment's previous event.

    Lines with an unparseable quantity are ignored. Duplicate products keep their last line.
    """
    quantity_expr = to_exact_int("line.product_quantity")
    parse_line = f"(line, at) -> named_struct('product_id', line.product_id, 'at', at, 'qty', {quantity_expr})"
    parsed = project(
        project(
            raw_products,
            "offset_id",
            data=event_data("payload", _BUSINESS_KEY, "products"),
        ),
        "offset_id",
        f"data.{_BUSINESS_KEY}",
        lines=f"sort_array(filter(transform(data.products, {parse_line}), line -> line.qty IS NOT NULL))",
    )
    is_last = (
        "(line, index) -> NOT (line.product_id <=> get(lines, index + 1).product_id)"
    )
    entries_expr = f"transform(filter(lines, {is_last}), line -> struct(line.product_id, line.qty))"
    events = project(
        parsed, "offset_id", _BUSINESS_KEY, new=f"map_from_entries({entries_expr})"
    )
    with_previous = with_window_measures(
        events, [_BUSINESS_KEY], ["offset_id"], old=lag_measure("new")
    )
    zip_quantities = "(product, old_qty, new_qty) -> named_struct('old_qty', old_qty, 'new_qty', new_qty)"
    comparison_expr = f"explode(map_zip_with(nvl(old, map()), new, {zip_quantities})) AS (product_id, quantities)"
    products = project(
        with_previous, "offset_id", _BUSINESS_KEY, comparison_expr
    ).select("offset_id", "product_id", _BUSINESS_KEY, "quantities.*")
    return project(
        products.filter("NOT (old_qty <=> new_qty)"),
        "* EXCEPT (old_qty, new_qty)",
        "CASE WHEN old_qty IS NULL THEN 'added' WHEN new_qty IS NULL THEN 'removed'"
        " ELSE 'changed' END AS change_type",
        "old_qty",
        "new_qty",
    )


def build_header_versions(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each shipment's technical id and type, by event time."""
    deliveries = project(
        project(
            raw,
            "*",
            data=event_data("payload", _BUSINESS_KEY, "shipment_id", "shipment_type"),
        ),
        "event_id",
        "offset_id",
        "event_tmst",
        "data.*",
        is_status=f"event_type = {literal(STATUS.name)}",
    )
    events = get_latest_per_key(
        deliveries, ["is_status", "event_id"], ["offset_id"]
    ).drop("event_id")
    order_by = ["event_tmst", "is_status", "offset_id"]
    return project(
        collapse_consecutive_rows(
            events, [_BUSINESS_KEY], order_by, ["shipment_id", "shipment_type"]
        ),
        _BUSINESS_KEY,
        version_no="series_no",
        shipment_technical_id="first_row.shipment_id",
        shipment_type="first_row.shipment_type",
        n_events="n_rows",
        valid_from="first_row.event_tmst",
        valid_to="next_row.event_tmst",
    )
