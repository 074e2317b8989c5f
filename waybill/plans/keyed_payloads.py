"""Add deterministic surrogate keys to a JSON payload, preserving the rest of its content.

Reserializing a parsed document is always correct, but costs several times as much as parsing it.
When the insertion points are unambiguous, the keys are therefore inserted directly into the text:
the shipment key before the business id, and each line key before its product id.

Parsing would round extreme numbers, corrupt unpaired surrogates and reject very long strings, so
these values are replaced with placeholders during reserialization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.json_values import (
    JsonValue,
    allow_duplicate_json_keys,
    set_variant_fields,
)
from waybill.functions.keys import surrogate_key, surrogate_keys_with_prefix
from waybill.functions.payloads import event_data
from waybill.functions.sql import literal
from waybill.operators.frames import project
from waybill.streams import STATUS, Stream

_BUSINESS_ID = literal('"shipment_business_id"')
_PRODUCT_ID = literal('"product_id"')
# Producer-supplied key fields, and Unicode escapes that could encode part of a field name.
_KEY_NAMES = ('"shipment_uuid"', '"shipment_status_uuid"', '"shipment_product_uuid"')
_AMBIGUOUS_SUBSTRINGS = (*_KEY_NAMES, r"\u005", r"\u006", r"\u007")

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER_PATTERN = literal(
    rf'\G((?:[^"0-9-]++|{_JSON_STRING_PATTERN})*+)([0-9.eE+-]++)'
)
_SURROGATE_PREFIX = literal(r"\ud")
_UNSAFE_STRINGS = (
    f"filter(regexp_extract_all(payload, {literal(_JSON_STRING_PATTERN)}, 0),"
    f" text -> octet_length(text) > 10000 OR contains(lower(text), {_SURROGATE_PREFIX}))"
)


def with_keyed_payload(rows: DataFrame, stream: Stream) -> DataFrame:
    """Add `payload_cln`: the validated `payload` plus its shipment key and status or line keys."""
    allow_duplicate_json_keys(rows.sparkSession)
    has_lines = stream.name != STATUS.name
    business_id = "data.shipment_business_id"
    key_exprs = {"shipment_uuid": surrogate_key(business_id)}
    line_exprs = {}
    if has_lines:
        line_exprs["line_keys"] = surrogate_keys_with_prefix(
            business_id, "data.products.product_id"
        )
        line_exprs["pieces"] = f"split(payload, {_PRODUCT_ID})"
    else:
        key_exprs["shipment_status_uuid"] = surrogate_key(business_id, "data.status")

    data = event_data(
        "payload", "shipment_business_id", "products" if has_lines else "status"
    )
    keyed = project(project(rows, "*", data=data), "*", **key_exprs, **line_exprs)
    document = f"if({_is_simple_payload(has_lines)}, NULL, parse_json({_insert_placeholders()}))"
    key_names = list(key_exprs)
    reserialized = _restore_placeholders(
        _add_keys_by_reserializing(key_names, has_lines)
    )
    payload = f"if(document IS NULL, {_add_keys_by_text_replace(key_names, has_lines)}, {reserialized})"
    return project(
        project(keyed, "*", document=document), *rows.columns, payload_cln=payload
    )


def _insert_placeholders() -> str:
    """Build SQL that hashes unsafe strings and quotes numbers with the payload hash as a prefix."""
    mask_lambda = (
        """(json, text) -> replace(json, text, concat('"', sha1(text), '"'))"""
    )
    masked_json = f"aggregate({_UNSAFE_STRINGS}, payload, {mask_lambda})"
    prefix, suffix = literal('$1"'), literal('$2"')
    replacement = f"concat({prefix}, sha1(payload), {suffix})"
    return f"regexp_replace({masked_json}, {_NEXT_NUMBER_PATTERN}, {replacement})"


def _restore_placeholders(json_expr: str) -> str:
    placeholder_pattern = """concat('"', sha1(payload), '([^"]*)"')"""
    with_numbers = (
        f"regexp_replace({json_expr}, {placeholder_pattern}, {literal('$1')})"
    )
    unmask_lambda = (
        """(json, text) -> replace(json, concat('"', sha1(text), '"'), text)"""
    )
    return f"aggregate(reverse({_UNSAFE_STRINGS}), {with_numbers}, {unmask_lambda})"


def _is_simple_payload(has_lines: bool) -> str:
    """Build a predicate that checks field names occur exactly as often as the schema expects."""
    conditions = [
        f"NOT contains(payload, {literal(substring)})"
        for substring in _AMBIGUOUS_SUBSTRINGS
    ]
    conditions.append(f"substring_index(payload, {_BUSINESS_ID}, 2) = payload")
    if has_lines:
        conditions.append("size(pieces) = size(line_keys) + 1")
    return " AND ".join(conditions)


def _add_keys_by_text_replace(key_names: list[str], has_lines: bool) -> str:
    def format_field(name: str, value: str) -> str:
        return f"""'"{name}": "', {value}, '", '"""

    json_expr = "payload"
    if has_lines:
        line_start = f"concat({format_field('shipment_product_uuid', 'line_key')}, {_PRODUCT_ID})"
        append_key_lambda = f"(piece, line_key) -> concat_ws('', piece, {line_start})"
        json_expr = f"array_join(zip_with(pieces, line_keys, {append_key_lambda}), '')"
    key_fields = ", ".join(format_field(name, name) for name in key_names)
    return f"replace({json_expr}, {_BUSINESS_ID}, concat({key_fields}, {_BUSINESS_ID}))"


def _add_keys_by_reserializing(key_names: list[str], has_lines: bool) -> str:
    event = JsonValue("document")
    data = event.member("event_data")
    updates = {name: f"cast({name} AS variant)" for name in key_names}
    if has_lines:
        line = set_variant_fields(
            JsonValue("line").members, shipment_product_uuid="cast(line_key AS variant)"
        )
        elements = data.member("products").elements
        lines = f"zip_with({elements}, line_keys, (line, line_key) -> {line})"
        updates["products"] = f"to_variant_object({lines})"
    return f"to_json({set_variant_fields(event.members, event_data=set_variant_fields(data.members, **updates))})"
