"""Table definitions for every layer: names, schemas and keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table.

    Attributes:
        name: the table name in a warehouse and in SQL.
        columns: ordered mapping of column names to Spark SQL types.
        key: the primary key columns.
        aged_by: a timestamp column. Large rewrites cluster rows by its date, so that later merges
            can skip old files.
        exported_with_copies: whether exports of the table may contain duplicate rows.
        repeats_lists: whether the same very long list may be duplicated across many rows.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    aged_by: str | None = None
    exported_with_copies: bool = False
    repeats_lists: bool = False

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


ROOT_KEY = "meta_root_business_key"
SOURCE_PATH = "meta_source_file_path"
LATEST_PATH = "meta_source_latest_file_path"
PATH_LIST = "meta_source_file_path_lst"
EVENT_TYPE_LIST = "meta_source_event_type_lst"

_EVENT_HEADER_COLUMNS = {
    "event_id": "string",
    "event_tmst": "timestamp",
    "event_name": "string",
}

LANDING_FILES = Table(
    "landing_files",
    {
        "file_path": "string",
        "event_type": "string",
        "dt": "date",
        "arrived_at": "timestamp",
        "content": "string",
    },
    key=("file_path",),
)

_RAW_COLUMNS = {
    "offset_id": "bigint",
    **_EVENT_HEADER_COLUMNS,
    "event_type": "string",
    "payload": "string",
    "meta_insert_tmst": "timestamp",
    SOURCE_PATH: "string",
}
RAW_STATUS = Table(
    "raw_shipment_status", _RAW_COLUMNS, ("offset_id",), "meta_insert_tmst"
)
RAW_PRODUCTS = Table(
    "raw_shipment_products", _RAW_COLUMNS, ("offset_id",), "meta_insert_tmst"
)

QUARANTINE = Table(
    "quarantine_log",
    {
        "quarantine_id": "bigint",
        "event_type": "string",
        **_EVENT_HEADER_COLUMNS,
        "payload": "string",
        "error_message": "string",
        "traceback_message": "string",
        "meta_insert_tmst": "timestamp",
        SOURCE_PATH: "string",
        "rules": "string",
    },
    key=("quarantine_id",),
    aged_by="meta_insert_tmst",
)

_CLEANSED_COLUMNS = {
    **_EVENT_HEADER_COLUMNS,
    "event_type": "string",
    "payload_cln": "string",
    "raw_offset_id": "bigint",
    "raw_offset_id_lst": "string",
    "meta_insert_tmst": "timestamp",
    "meta_update_tmst": "timestamp",
    SOURCE_PATH: "string",
    PATH_LIST: "string",
    # Populated only when a path contains a comma, so that the next merge does not split it.
    "meta_source_file_paths": "array<string>",
}
CLEANSED_STATUS = Table(
    "cln_shipment_status", _CLEANSED_COLUMNS, ("event_id",), "meta_insert_tmst"
)
CLEANSED_PRODUCTS = Table(
    "cln_shipment_products", _CLEANSED_COLUMNS, ("event_id",), "meta_insert_tmst"
)

HEADER_ATTRIBUTES = {
    "shipment_business_id": "string",
    "shipment_technical_id": "string",
    "shipment_type": "string",
}

# Typed event schema, stored in the staging tables and used to build all curated tables.
EVENT_COLUMNS = {
    ROOT_KEY: "string",
    "event_name": "string",
    "raw_offset_id": "bigint",
    "event_tmst": "timestamp",
    LATEST_PATH: "string",
    EVENT_TYPE_LIST: "string",
    PATH_LIST: "string",
    **HEADER_ATTRIBUTES,
}
STATUS_EVENT_COLUMNS = {
    **EVENT_COLUMNS,
    "shipment_status_uuid": "string",
    "shipment_status": "string",
    "shipment_status_tmst": "timestamp",
}
PRODUCTS_EVENT_COLUMNS = {
    **EVENT_COLUMNS,
    "lines": "array<struct<shipment_product_uuid:string,product_id:string,product_qty:int>>",
}
STAGED_STATUS = Table(
    "stg_ss",
    {**STATUS_EVENT_COLUMNS, "payload_cln": "string"},
    key=(ROOT_KEY, "event_name"),
    aged_by="event_tmst",
)
STAGED_PRODUCTS = Table(
    "stg_sp",
    {**PRODUCTS_EVENT_COLUMNS, "payload_cln": "string"},
    key=(ROOT_KEY,),
    aged_by="event_tmst",
)

_CURATED_META_COLUMNS = {
    LATEST_PATH: "string",
    EVENT_TYPE_LIST: "string",
    PATH_LIST: "string",
    ROOT_KEY: "string",
    "meta_source_tmst": "timestamp",
    "meta_insert_tmst": "timestamp",
    "meta_update_tmst": "timestamp",
}


def _make_curated_table(
    name: str,
    attributes: dict[str, str],
    offsets: list[str],
    repeats_lists: bool = False,
) -> Table:
    columns = attributes | _CURATED_META_COLUMNS | dict.fromkeys(offsets, "bigint")
    return Table(
        name,
        columns,
        key=(next(iter(attributes)),),
        aged_by="meta_insert_tmst",
        exported_with_copies=True,
        repeats_lists=repeats_lists,
    )


CUR_SHIPMENT = _make_curated_table(
    "cur_shipment",
    {"shipment_uuid": "string", **HEADER_ATTRIBUTES},
    offsets=["meta_latest_sp_offset_id", "meta_latest_ss_offset_id"],
)
CUR_PRODUCT = _make_curated_table(
    "cur_shipment_product",
    {
        "shipment_product_uuid": "string",
        "shipment_uuid": "string",
        "product_id": "string",
        "product_qty": "int",
    },
    offsets=["meta_raw_offset_id"],
    repeats_lists=True,
)
CUR_STATUS = _make_curated_table(
    "cur_shipment_status",
    {
        "shipment_status_uuid": "string",
        "shipment_uuid": "string",
        "shipment_status": "string",
        "shipment_status_tmst": "timestamp",
    },
    offsets=["meta_raw_offset_id"],
)
CURATED_TABLES = (CUR_SHIPMENT, CUR_PRODUCT, CUR_STATUS)

# Shipments with too many source files for an inline list, and their lineage stored as rows.
UNLISTED_SHIPMENTS = Table(
    "unlisted_shipments", {"shipment_business_id": "string"}, ("shipment_business_id",)
)
_LINEAGE_COLUMNS = {
    ROOT_KEY: "string",
    "raw_offset_id": "bigint",
    SOURCE_PATH: "string",
    "series": "string",
}
LINEAGE_STATUS = Table(
    "lineage_shipment_status", _LINEAGE_COLUMNS, ("raw_offset_id", SOURCE_PATH)
)
LINEAGE_PRODUCTS = Table(
    "lineage_shipment_products", _LINEAGE_COLUMNS, ("raw_offset_id", SOURCE_PATH)
)

RUN_STATUSES = ("success", "failed")
RUN_HISTORY = Table(
    "run_history",
    {
        "history_id": "bigint",
        "run_id": "bigint",
        "batch_id": "bigint",
        "job_name": "string",
        "status": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "starting_from_id_exclusive": "bigint",
        "from_id_exclusive": "bigint",
        "to_id_inclusive": "bigint",
        "rows_read": "bigint",
        "rows_written": "bigint",
        "error_message": "string",
        "traceback_message": "string",
        "meta_insert_tmst": "timestamp",
    },
    key=("history_id",),
)

MODEL_ATTRIBUTES = Table(
    "model_attributes",
    {
        "attribute_key": "string",
        "entity_name": "string",
        "attribute_name": "string",
        "attribute_order": "int",
        "data_type": "string",
        "mandatory": "boolean",
        "key_type": "string",
        "is_meta": "boolean",
        "source_mapping": "string",
    },
    key=("attribute_key",),
)

LOAD_TABLES = (RAW_STATUS, RAW_PRODUCTS, QUARANTINE)
LAYER_TABLES = (*LOAD_TABLES, CLEANSED_STATUS, CLEANSED_PRODUCTS, *CURATED_TABLES)
SYSTEM_TABLES = (
    *LAYER_TABLES,
    RUN_HISTORY,
    UNLISTED_SHIPMENTS,
    LINEAGE_STATUS,
    LINEAGE_PRODUCTS,
)
EXPORTED_TABLES = (LANDING_FILES, *LAYER_TABLES, RUN_HISTORY, MODEL_ATTRIBUTES)
