"""Dry-run previews of changes to the curated layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.sql import literal
from waybill.operators.folding import get_latest_per_key
from waybill.operators.frames import aggregate, project, union_all
from waybill.operators.skew import salted_join
from waybill.plans.curated import EVENT_TIME_ORDER, PRODUCT_KEY
from waybill.plans.events import OFFSET_ORDER, parse_cleansed_events
from waybill.session import materialize
from waybill.streams import PRODUCTS, STATUS
from waybill.tables import EVENT_TYPE_LIST, HEADER_ATTRIBUTES, ROOT_KEY


def find_products_to_delete(
    cleansed_products: DataFrame, products: DataFrame
) -> DataFrame:
    """Find stored product rows that are absent from their shipment's latest event.

    `reason` is `emptied` if that event has no products, and `dropped` otherwise.
    """
    events = project(
        parse_cleansed_events(cleansed_products, PRODUCTS),
        ROOT_KEY,
        latest_offset_id="raw_offset_id",
        listed=f"lines.{PRODUCT_KEY}",
    )
    latest_events = materialize(
        get_latest_per_key(events, [ROOT_KEY], ["latest_offset_id"])
    )
    latest_product_keys = project(
        latest_events, ROOT_KEY, shipment_product_uuid="explode(listed)"
    )
    delete_reasons = project(
        latest_events,
        "* EXCEPT (listed)",
        reason="if(size(listed) = 0, 'emptied', 'dropped')",
    )
    stored = products.select(PRODUCT_KEY, ROOT_KEY, "product_id", "product_qty")
    unmatched = stored.join(latest_product_keys, [ROOT_KEY, PRODUCT_KEY], "left_anti")
    return salted_join(unmatched, delete_reasons, [ROOT_KEY]).select(
        PRODUCT_KEY, ROOT_KEY, "product_id", "product_qty", "latest_offset_id", "reason"
    )


def find_header_mismatches(
    cleansed_status: DataFrame, cleansed_products: DataFrame
) -> DataFrame:
    """Find shipments whose technical id or type differs between the batch and model rules."""
    columns = [EVENT_TYPE_LIST, "raw_offset_id", "event_tmst", *HEADER_ATTRIBUTES]
    candidates = union_all(
        get_latest_per_key(
            parse_cleansed_events(df, stream).select(*stream.staged.key, *columns),
            stream.staged.key,
            OFFSET_ORDER,
        )
        for stream, df in ((STATUS, cleansed_status), (PRODUCTS, cleansed_products))
    )
    header_struct = "struct(shipment_technical_id, shipment_type, event_tmst)"
    processing_order = f"{EVENT_TYPE_LIST} = {literal(PRODUCTS.name)}, raw_offset_id"
    latest_headers = aggregate(
        candidates,
        [f"{ROOT_KEY} AS shipment_uuid"],
        shipment_business_id="max(shipment_business_id)",
        batch=f"max_by({header_struct}, struct({processing_order}))",
        model=f"max_by({header_struct}, struct({', '.join(EVENT_TIME_ORDER)}))",
    )
    return project(
        latest_headers,
        "shipment_uuid",
        "shipment_business_id",
        batch_technical_id="batch.shipment_technical_id",
        batch_type="batch.shipment_type",
        batch_tmst="batch.event_tmst",
        model_technical_id="model.shipment_technical_id",
        model_type="model.shipment_type",
        model_tmst="model.event_tmst",
    ).filter("batch_technical_id != model_technical_id OR batch_type != model_type")
