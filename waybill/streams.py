"""Definitions of the two event streams: their message schemas and target tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from waybill import tables
from waybill.functions.schema_check import check_schema
from waybill.tables import Table

# Allowed enum values in the event schema.
SHIPMENT_TYPES = ("ecommerce", "wholesale", "return")
SHIPMENT_STATUSES = ("start", "complete", "cancel")

_STRING_SCHEMA = {"type": "string"}
_DATETIME_SCHEMA = {"type": "string", "format": "date-time"}
_QUANTITY_SCHEMA = {"type": "integer", "format": "int32"}


def _object_schema(**members: Mapping[str, Any]) -> dict[str, Any]:
    """Build an object JSON Schema that requires all `members` and allows additional properties."""
    return {"type": "object", "properties": members, "required": list(members)}


def _event_schema(**detail_fields: Mapping[str, Any]) -> dict[str, Any]:
    event_data = _object_schema(
        shipment_id=_STRING_SCHEMA,
        shipment_business_id=_STRING_SCHEMA,
        shipment_type={**_STRING_SCHEMA, "enum": list(SHIPMENT_TYPES)},
        **detail_fields,
    )
    return _object_schema(
        event_name=_STRING_SCHEMA,
        event_timestamp=_DATETIME_SCHEMA,
        event_id=_STRING_SCHEMA,
        event_data=event_data,
    )


def _minimal_event_schema(**detail_fields: Mapping[str, Any]) -> dict[str, Any]:
    """Build the minimal schema for any event format: the event header and the key fields."""
    event_data = _object_schema(shipment_business_id=_STRING_SCHEMA, **detail_fields)
    return _object_schema(
        event_name=_STRING_SCHEMA,
        event_timestamp=_DATETIME_SCHEMA,
        event_id=_STRING_SCHEMA,
        event_data=event_data,
    )


@dataclass(frozen=True, eq=False)
class Stream:
    """An event type, with its schema and its tables in each layer.

    Attributes:
        name: the `event_type` of its rows and the name of its landing directory.
        event_format: the JSON Schema that a file must satisfy to be accepted.
        essentials: the subset of that schema required by downstream layers.
        raw, cleansed, staged: the stream's table in each layer.
        detail: the curated table it populates in addition to the shipment header.
        lineage: the table for source file lineage stored as rows instead of inline lists.
        header_offset: the header column holding the highest offset consumed from this stream.
    """

    name: str
    event_format: Mapping[str, Any]
    essentials: Mapping[str, Any]
    raw: Table
    cleansed: Table
    staged: Table
    detail: Table
    lineage: Table
    header_offset: str

    def tightened(self, schema: Mapping[str, Any]) -> Stream:
        """Return a copy of this stream whose files must also satisfy the given JSON Schema."""
        return replace(self, event_format=_combine_schemas(self.event_format, schema))

    def reformatted(self, schema: Mapping[str, Any]) -> Stream:
        """Return a copy of this stream with `schema` as its format, still enforcing `essentials`.

        Raises:
            SchemaError: if the schema is invalid or cannot be fully enforced.
        """
        check_schema(schema)
        return replace(self, event_format=_combine_schemas(self.essentials, schema))


def _combine_schemas(
    base_schema: Mapping[str, Any], schema: Mapping[str, Any]
) -> dict[str, Any]:
    """Combine two schemas with `allOf`, keeping `schema` as the root so its references resolve."""
    return {**schema, "allOf": [base_schema, *schema.get("allOf", [])]}


STATUS = Stream(
    name="shipment_status",
    event_format=_event_schema(
        status={**_STRING_SCHEMA, "enum": list(SHIPMENT_STATUSES)},
        status_timestamp=_DATETIME_SCHEMA,
    ),
    essentials=_minimal_event_schema(status=_STRING_SCHEMA),
    raw=tables.RAW_STATUS,
    cleansed=tables.CLEANSED_STATUS,
    staged=tables.STAGED_STATUS,
    detail=tables.CUR_STATUS,
    lineage=tables.LINEAGE_STATUS,
    header_offset="meta_latest_ss_offset_id",
)
PRODUCTS = Stream(
    name="shipment_products",
    event_format=_event_schema(
        products={
            "type": "array",
            "items": _object_schema(
                product_id=_STRING_SCHEMA, product_quantity=_QUANTITY_SCHEMA
            ),
        }
    ),
    essentials=_minimal_event_schema(
        products={"type": "array", "items": _object_schema(product_id=_STRING_SCHEMA)}
    ),
    raw=tables.RAW_PRODUCTS,
    cleansed=tables.CLEANSED_PRODUCTS,
    staged=tables.STAGED_PRODUCTS,
    detail=tables.CUR_PRODUCT,
    lineage=tables.LINEAGE_PRODUCTS,
    header_offset="meta_latest_sp_offset_id",
)

# In processing order: when both streams describe a shipment, products take precedence.
STREAMS = (STATUS, PRODUCTS)


def resolve_streams(streams: Iterable[Stream | str]) -> tuple[Stream, ...]:
    """Resolve streams or their names in processing order. Raise ValueError for unknown streams."""
    known_streams = {stream.name: stream for stream in STREAMS}
    selected = {}
    for stream in streams:
        name = stream if isinstance(stream, str) else stream.name
        if name not in known_streams:
            raise ValueError(
                f"unknown stream {name!r}; choose from {list(known_streams)}"
            )
        selected[name] = known_streams[name] if isinstance(stream, str) else stream
    return tuple(selected[name] for name in known_streams if name in selected)
