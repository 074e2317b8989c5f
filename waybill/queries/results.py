"""Warehouse result views shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.payloads import event_data_string
from waybill.functions.sql import literal
from waybill.operators.frames import project, union_all
from waybill.sources.warehouse import Snapshot
from waybill.streams import STREAMS
from waybill.tables import (
    CUR_PRODUCT,
    CUR_SHIPMENT,
    CUR_STATUS,
    LATEST_PATH,
    LOAD_TABLES,
    QUARANTINE,
    SOURCE_PATH,
)


def read_file_outcomes(tables: Snapshot) -> DataFrame:
    """Return all raw and quarantine rows with `file_path` and `destination` columns."""
    return union_all(
        project(
            tables.read(table),
            "*",
            file_path=SOURCE_PATH,
            destination=literal("quarantine" if table is QUARANTINE else "raw"),
        )
        for table in LOAD_TABLES
    )


def read_cleansed_rows(tables: Snapshot) -> DataFrame:
    """Union both cleansed tables and extract `shipment_uuid` from each payload."""
    rows = union_all(tables.read(stream.cleansed) for stream in STREAMS)
    return project(
        rows, "*", shipment_uuid=event_data_string("payload_cln", "shipment_uuid")
    )


def read_curated_entities(tables: Snapshot) -> DataFrame:
    """Union all three curated tables, projected to a compact common schema."""
    entities = {
        CUR_SHIPMENT: ("shipment", "shipment_type", "int(NULL)"),
        CUR_PRODUCT: ("product", "product_id", "product_qty"),
        CUR_STATUS: ("status", "shipment_status", "int(NULL)"),
    }
    return union_all(
        project(
            tables.read_distinct(table),
            entity=literal(entity),
            row_uuid=table.key[0],
            shipment_uuid="shipment_uuid",
            label=label,
            product_qty=quantity,
            meta_source_latest_file_path=LATEST_PATH,
        )
        for table, (entity, label, quantity) in entities.items()
    )


def diff_entities(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two `read_curated_entities` results; return latest values and `change_type` per row."""
    join_keys = ["entity", "row_uuid"]
    value_struct = (
        f"struct({', '.join(name for name in before.columns if name not in join_keys)})"
    )
    joined = project(before, *join_keys, old=value_struct).join(
        project(after, *join_keys, new=value_struct), join_keys, "full"
    )
    change_type = (
        "CASE WHEN new IS NULL THEN 'removed' WHEN old IS NULL THEN 'restored'"
        " WHEN old = new THEN 'kept' ELSE 'changed' END"
    )
    classified = project(
        joined, *join_keys, change_type=change_type, last="coalesce(new, old)"
    )
    return classified.select(*join_keys, "change_type", "last.*")
