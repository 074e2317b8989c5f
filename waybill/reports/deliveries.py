"""Event delivery reports: redeliveries, late arrivals, key collisions and reused event ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.keys import surrogate_key
from waybill.functions.payloads import BUSINESS_ID, event_data
from waybill.functions.sql import literal
from waybill.functions.times import micros_between, utc_date, floor_to_seconds
from waybill.operators.components import find_connected_components
from waybill.operators.folding import get_latest_per_key
from waybill.operators.frames import aggregate, project, union_all
from waybill.operators.ordering import preceding_max, with_window_measures
from waybill.operators.skew import salted_join
from waybill.reports.payloads import explode_raw_lines
from waybill.session import materialize
from waybill.streams import PRODUCTS, STATUS

LAG_MICROS = micros_between("event_tmst", "meta_insert_tmst")
_EVENT_KEYS = ["event_type", "event_id"]


def classify_redeliveries(raw: DataFrame) -> DataFrame:
    """Classify each redelivered event id as a `copy`, `changed`, or `moved` to another shipment.

    `winner_is_stale` is true if the delivery kept by cleansing does not have the latest event time.
    """
    duplicate_keys = (
        aggregate(raw, _EVENT_KEYS, n_rows="count(*)")
        .filter("n_rows > 1")
        .select(*_EVENT_KEYS)
    )
    deliveries = project(
        salted_join(raw, duplicate_keys, _EVENT_KEYS, "left_semi"),
        "*",
        business_id=BUSINESS_ID,
        digest="unhex(sha2(payload, 256))",
    )
    return aggregate(
        deliveries,
        _EVENT_KEYS,
        n_deliveries="count(*)",
        n_paths="count(DISTINCT meta_source_file_path)",
        n_shipments="count(DISTINCT business_id)",
        first_offset_id="min(offset_id)",
        last_offset_id="max(offset_id)",
        kind="CASE WHEN count(DISTINCT business_id) > 1 THEN 'moved'"
        " WHEN min(digest) != max(digest) THEN 'changed' ELSE 'copy' END",
        winner_is_stale="max_by(event_tmst, offset_id) < max(event_tmst)",
    )


def find_key_collisions(raw_products: DataFrame) -> DataFrame:
    """Find product keys that lose lines on upsert: duplicated in an event or shared by id pairs."""
    pair_counts = aggregate(
        explode_raw_lines(raw_products),
        ["shipment_business_id", "product_id"],
        n_lines="count(*)",
        n_events="count(DISTINCT offset_id)",
    )
    key_counts = aggregate(
        pair_counts,
        ["concat(shipment_business_id, product_id) AS key_text"],
        n_lines="sum(n_lines)",
        n_pairs="count(*)",
        n_repeated_lines="sum(n_lines - n_events)",
    )
    collisions = key_counts.filter("n_pairs > 1 OR n_repeated_lines > 0")
    return project(
        collisions, f"{surrogate_key('key_text')} AS shipment_product_uuid", "*"
    )


def compute_arrival_profile(raw: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Count late, early and out-of-order events per stream and load date."""
    events = project(
        raw,
        "event_type",
        "offset_id",
        "event_tmst",
        "meta_insert_tmst",
        business_id=BUSINESS_ID,
    )
    with_running_max = with_window_measures(
        materialize(events),
        ["event_type", "business_id"],
        ["offset_id"],
        latest_so_far=preceding_max("event_tmst"),
    )
    return aggregate(
        with_running_max,
        ["event_type", f"{utc_date('meta_insert_tmst')} AS load_date"],
        n_events="count(*)",
        n_late=f"count_if({LAG_MICROS} > {late_after_hours * 3_600_000_000})",
        n_early=f"count_if({LAG_MICROS} < 0)",
        n_out_of_order="count_if(event_tmst < latest_so_far)",
        max_lag_seconds=floor_to_seconds(f"max({LAG_MICROS})"),
    )


def find_rebuild_drift(raw: DataFrame) -> DataFrame:
    """Find curated facts that differ between a full rebuild and an incremental run per delivery.

    A rebuild sees only the last delivery of each event id; incremental runs see every delivery.
    """
    data_expr = event_data("payload", "shipment_business_id", "status", "products")
    deliveries = materialize(
        project(
            project(raw, *_EVENT_KEYS, "offset_id", data=data_expr),
            "* EXCEPT (data)",
            "data.shipment_business_id",
            status=f"if(event_type = {literal(STATUS.name)}, data.status, NULL)",
            products=f"if(event_type = {literal(PRODUCTS.name)}, data.products.product_id, NULL)",
        )
    )
    tagged_deliveries = union_all(
        [
            project(deliveries, "*", side="'incremental_only'"),
            project(
                get_latest_per_key(deliveries, _EVENT_KEYS, ["offset_id"]),
                "*",
                side="'rebuild_only'",
            ),
        ]
    )
    latest_state = aggregate(
        tagged_deliveries,
        ["side", "shipment_business_id", "status"],
        products="max_by(products, offset_id)",
    )
    details_expr = (
        "if(status IS NULL,"
        " transform(products, id -> named_struct('entity', 'product', 'detail', id)),"
        " array(named_struct('entity', 'status', 'detail', status)))"
    )
    facts = project(
        latest_state,
        "side",
        "shipment_business_id",
        f"inline(concat({details_expr}, array(named_struct('entity', 'shipment', 'detail', ''))))",
    )
    fact_keys = ["entity", "shipment_business_id", "detail"]
    comparison = aggregate(
        facts, fact_keys, side="if(min(side) = max(side), min(side), NULL)"
    )
    return comparison.filter("side IS NOT NULL")


def group_linked_shipments(raw: DataFrame) -> DataFrame:
    """Group shipments into connected components linked by reused event ids.

    A partial rebuild is only correct if it covers whole groups. Shipments that share an event id
    are each linked to their minimum business id, so the edge count is linear, not quadratic.
    """
    event_nodes = materialize(project(raw, *_EVENT_KEYS, node=BUSINESS_ID).distinct())
    events = aggregate(
        event_nodes, _EVENT_KEYS, least_node="min(node)", n_nodes="count(*)"
    )
    edges = salted_join(event_nodes, events.filter("n_nodes > 1"), _EVENT_KEYS).select(
        "node", "least_node"
    )
    parents = find_connected_components(edges)
    group_sizes = aggregate(parents, ["parent"], size="count(*) + 1")
    group_members = union_all(
        [
            salted_join(parents, group_sizes, ["parent"]),
            project(group_sizes, "*", node="parent"),
        ]
    )
    return project(
        event_nodes.select("node").distinct().join(group_members, "node", "left"),
        shipment_business_id="node",
        group_id="nvl(parent, node)",
        group_size="nvl(size, 1)",
    )
