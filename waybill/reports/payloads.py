"""Payloads as columns: typed views of the raw logs, undeclared members, mapped attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from waybill.functions.json_values import (
    JsonValue,
    allow_duplicate_json_keys,
    to_exact_int,
)
from waybill.functions.keys import surrogate_key
from waybill.functions.payloads import event_data
from waybill.functions.sql import is_in, literal, lookup
from waybill.functions.times import parse_timestamp
from waybill.operators.frames import aggregate, project
from waybill.sources.data_model import Attribute
from waybill.streams import STREAMS, Stream

_MAPPED_ATTRIBUTES_SCHEMA = "array<struct<attribute_key:string,value_text:string,is_time:boolean,mandatory:boolean>>"


def parse_status_columns(raw_status: DataFrame) -> DataFrame:
    """Parse raw status rows into typed columns and surrogate keys; unparseable values are null."""
    data = JsonValue("document").member("event_data")
    extracted = project(
        _with_parsed_payload(raw_status, "payload"),
        "offset_id",
        "event_id",
        "event_tmst",
        shipment_business_id=data.member("shipment_business_id").converted("string"),
        shipment_technical_id=data.member("shipment_id").converted("string"),
        shipment_type=data.member("shipment_type").converted("string"),
        shipment_status=data.member("status").converted("string"),
        status_timestamp=data.member("status_timestamp").converted("string"),
        carrier=data.member("carrier_code").text,
    )
    return project(
        extracted,
        "* EXCEPT (status_timestamp, carrier)",
        shipment_status_tmst=parse_timestamp("status_timestamp"),
        carrier_code="carrier",
        shipment_uuid=surrogate_key("shipment_business_id"),
        shipment_status_uuid=surrogate_key("shipment_business_id", "shipment_status"),
    )


def explode_raw_lines(raw_products: DataFrame) -> DataFrame:
    """Explode raw products events into one row per product line, with a 1-based `line_no`."""
    data_expr = event_data("payload", "shipment_business_id", "products")
    lines = project(
        project(raw_products, "offset_id", "event_id", data=data_expr),
        "offset_id",
        "event_id",
        "data.shipment_business_id",
        "posexplode_outer(data.products) AS (index, line)",
    )
    return project(
        lines.filter("index IS NOT NULL"),
        "offset_id",
        "index + 1 AS line_no",
        "event_id",
        "shipment_business_id",
        "line.product_id",
        product_qty=to_exact_int("line.product_quantity"),
    )


def explode_keyed_lines(raw_products: DataFrame) -> DataFrame:
    """Return `explode_raw_lines` rows with shipment and product keys in place of the business id."""
    return project(
        explode_raw_lines(raw_products),
        "* EXCEPT (shipment_business_id)",
        shipment_uuid=surrogate_key("shipment_business_id"),
        shipment_product_uuid=surrogate_key("shipment_business_id", "product_id"),
    )


def find_undeclared_fields(raw: DataFrame) -> DataFrame:
    """Find payload fields not in the event schema, per stream, nesting level, name and JSON type."""
    fields_expr = lookup(
        "event_type",
        {stream.name: _undeclared_event_fields_expr(stream) for stream in STREAMS},
    )
    fields = project(
        _with_parsed_payload(raw, "payload"),
        "event_type",
        "offset_id",
        f"inline({fields_expr})",
    )
    return aggregate(
        fields,
        ["event_type", "json_level", "field", "json_type"],
        n_events="count(*)",
        first_offset_id="min(offset_id)",
        last_offset_id="max(offset_id)",
    )


def extract_mapped_attributes(
    cleansed: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Return one row per cleansed event and attribute, extracted by its `source_mapping` path."""
    attribute_structs = []
    for attribute in attributes:
        if attribute.source_mapping is not None:
            path_parts = attribute.source_mapping.split(".")
            value = reduce(JsonValue.member, path_parts, JsonValue("document"))
            is_timestamp = attribute.data_type == "TIMESTAMPTZ"
            key = literal(attribute.attribute_key)
            attribute_structs.append(
                f"struct({key}, {value.text}, {is_timestamp}, {attribute.mandatory})"
            )
    attributes_expr = f"inline(cast(array({', '.join(attribute_structs)}) AS {_MAPPED_ATTRIBUTES_SCHEMA}))"
    extracted = project(
        _with_parsed_payload(cleansed, "payload_cln"), "event_id", attributes_expr
    )
    return project(
        project(
            extracted,
            "*",
            value_tmst=f"if(is_time, {parse_timestamp('value_text')}, NULL)",
        ),
        "* EXCEPT (is_time, mandatory)",
        is_missing="mandatory AND if(is_time, value_tmst IS NULL, value_text IS NULL)",
    )


def _with_parsed_payload(rows: DataFrame, payload_column: str) -> DataFrame:
    allow_duplicate_json_keys(rows.sparkSession)
    return project(rows, "*", document=f"parse_json({payload_column})")


def _undeclared_event_fields_expr(stream: Stream) -> str:
    event = JsonValue("document")
    data = event.member("event_data")
    data_schema = stream.event_format["properties"]["event_data"]
    level_exprs = [
        _undeclared_fields_expr(event, stream.event_format, "event"),
        _undeclared_fields_expr(data, data_schema, "event_data"),
    ]
    if products_schema := data_schema["properties"].get("products"):
        line_expr = _undeclared_fields_expr(
            JsonValue("line"), products_schema["items"], "line"
        )
        all_lines_expr = f"flatten(transform({data.member('products').elements}, line -> {line_expr}))"
        level_exprs.append(f"array_distinct({all_lines_expr})")
    return f"concat({', '.join(level_exprs)})"


def _undeclared_fields_expr(
    value: JsonValue, schema: Mapping[str, Any], level: str
) -> str:
    is_declared = is_in("entry.key", schema["properties"])
    field_struct = (
        f"named_struct('json_level', '{level}', 'field', entry.key,"
        f" 'json_type', {JsonValue('entry.value').json_type})"
    )
    undeclared_entries = (
        f"filter(map_entries({value.members}), entry -> NOT {is_declared})"
    )
    return f"transform({undeclared_entries}, entry -> {field_struct})"
