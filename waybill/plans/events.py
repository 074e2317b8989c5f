"""Parse and stage typed events, the common input for all curated tables.

Cleansed payloads are parsed once, in this module. A *staged* event has the same schema as a typed
event: it is the latest event for its key and lists the source files of all events with that key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from waybill.functions.json_values import to_exact_int
from waybill.functions.keys import surrogate_key, surrogate_keys_with_prefix
from waybill.functions.lists import split_list, join_list, merge_lists
from waybill.functions.payloads import event_data, required_string
from waybill.functions.times import parse_timestamp
from waybill.operators.folding import reduce_per_key
from waybill.operators.frames import assign, project
from waybill.operators.upsert import upsert
from waybill.streams import PRODUCTS, STATUS, Stream
from waybill.tables import PATH_LIST, SOURCE_PATH

OFFSET_ORDER = ("raw_offset_id",)

_COMMON_FIELDS = (
    "shipment_uuid",
    "shipment_business_id",
    "shipment_id",
    "shipment_type",
)
_FIELDS_BY_STREAM = {
    STATUS.name: (
        *_COMMON_FIELDS,
        "shipment_status_uuid",
        "status",
        "status_timestamp",
    ),
    PRODUCTS.name: (*_COMMON_FIELDS, "products"),
}


def parse_cleansed_events(
    cleansed: DataFrame, stream: Stream, *extra_cols: str
) -> DataFrame:
    """Parse cleansed rows into typed events, passing `extra_cols` through.

    An unparsable status timestamp or quantity becomes null; the event is not dropped.
    """
    parsed = project(
        cleansed, "*", data=event_data("payload_cln", *_FIELDS_BY_STREAM[stream.name])
    )
    if stream.name == STATUS.name:
        detail_keys = "data.shipment_status_uuid"
    else:
        detail_keys = "data.products.shipment_product_uuid"
    return _to_typed_events(
        parsed, stream, "data.shipment_uuid", detail_keys, extra_cols
    )


def parse_raw_deliveries(raw: DataFrame, stream: Stream, *extra_cols: str) -> DataFrame:
    """Parse raw rows into typed events, one per delivery, without deduplicating by event id."""
    parsed = project(
        raw,
        "*",
        data=event_data("payload", *_FIELDS_BY_STREAM[stream.name]),
        raw_offset_id="offset_id",
        meta_source_file_path_lst=SOURCE_PATH,
    )
    business_id = "data.shipment_business_id"
    if stream.name == STATUS.name:
        detail_keys = surrogate_key(business_id, "data.status")
    else:
        detail_keys = surrogate_keys_with_prefix(
            business_id, "data.products.product_id"
        )
    return _to_typed_events(
        parsed, stream, surrogate_key(business_id), detail_keys, extra_cols
    )


def _to_typed_events(
    parsed: DataFrame,
    stream: Stream,
    shipment_key: str,
    detail_keys: str,
    extra_cols: Sequence[str],
) -> DataFrame:
    if stream.name == STATUS.name:
        detail_cols = {
            "shipment_status_uuid": required_string(detail_keys),
            "shipment_status": "data.status",
            "shipment_status_tmst": parse_timestamp("data.status_timestamp"),
        }
    else:
        line = (
            "named_struct('shipment_product_uuid', line_key, 'product_id', line.product_id,"
            f" 'product_qty', {to_exact_int('line.product_quantity')})"
        )
        detail_cols = {
            "lines": f"zip_with(data.products, {detail_keys}, (line, line_key) -> {line})"
        }
    return project(
        parsed,
        "event_name",
        "raw_offset_id",
        "event_tmst",
        PATH_LIST,
        *extra_cols,
        meta_root_business_key=required_string(shipment_key),
        meta_source_latest_file_path=SOURCE_PATH,
        meta_source_event_type_lst="event_type",
        shipment_business_id="data.shipment_business_id",
        shipment_technical_id="data.shipment_id",
        shipment_type="data.shipment_type",
        **detail_cols,
    )


def stage(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = OFFSET_ORDER,
    *,
    ascending: bool = False,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the latest event per key by `order`, with the source files of all the key's events."""
    with_paths = assign(events, **{PATH_LIST: split_list(PATH_LIST)})
    latest = reduce_per_key(
        with_paths, keys, order, sets=[PATH_LIST], ascending=ascending, totals=totals
    )
    return assign(latest, **{PATH_LIST: join_list(PATH_LIST)})


def stage_unique_events(events: DataFrame) -> DataFrame:
    """Like `stage`, but assumes unique keys and avoids the shuffle."""
    paths = f"sort_array(array_distinct({split_list(PATH_LIST)}), false)"
    return assign(events, **{PATH_LIST: join_list(paths)})


def merge_staged(
    stored: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = OFFSET_ORDER,
) -> DataFrame:
    """Merge two sets of staged events. The merge is idempotent and order-independent."""
    old_order, new_order = (
        ", ".join(f"{alias}.{name}" for name in order) for alias in ("old", "new")
    )
    paths = merge_lists(f"old.{PATH_LIST}", f"new.{PATH_LIST}", ascending=False)
    is_newer = f"struct({new_order}) > struct({old_order})"
    return upsert(stored, staged, keys, combine={PATH_LIST: paths}, replace_if=is_newer)
