"""Extract fields from validated payloads without materializing the whole JSON document."""

from __future__ import annotations

from waybill.functions.json_values import UNLIMITED_LENGTH_OPTIONS, truncate_long_keys

# Read quantities as doubles, which represent every 32-bit integer exactly and also accept 4.0.
_PRODUCT_LINES_SCHEMA = "array<struct<product_id:string,product_quantity:double,shipment_product_uuid:string>>"


def event_data(payload: str, *field_names: str) -> str:
    """Extract the given `event_data` fields as a struct. All fields except `products` are strings."""
    fields_ddl = ",".join(
        f"{name}:{_PRODUCT_LINES_SCHEMA if name == 'products' else 'string'}"
        for name in field_names
    )
    schema = f"'event_data struct<{fields_ddl}>'"
    return f"from_json({truncate_long_keys(payload)}, {schema}, {UNLIMITED_LENGTH_OPTIONS}).event_data"


def required_string(field: str) -> str:
    """Make a string field non-nullable when validation already guarantees it is present.

    Spark pushes an IS NOT NULL filter down to the scan for every nullable join key, which would
    parse each payload a second time.
    """
    return f"coalesce({field}, '')"


def event_data_string(payload: str, field_name: str) -> str:
    """Extract a required string field from the payload's `event_data`."""
    return required_string(f"{event_data(payload, field_name)}.{field_name}")


# Expression that extracts the shipment business ID from a raw row's `payload` column.
BUSINESS_ID = event_data_string("payload", "shipment_business_id")
