"""Test that keyed payloads equal the original JSON plus surrogate keys. All payloads are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from tests.awkward_tables import key
from tests.messages import collect_rows
from waybill.operators.frames import create_local_df
from waybill.plans.keyed_payloads import with_keyed_payload
from waybill.sources.warehouse import open_tables
from waybill.streams import STATUS, STREAMS

LINE = '{"product_id": "p1", "product_quantity": 4.0}'
DATA = (
    f'"shipment_business_id": "s\\"1", "status": "start", "products": [{LINE}, {LINE}]'
)

EXTREME_FIELDS = f'"trace_uuid": "-1", "big": {"1234567" * 6}8, "far": [1e400, -1E-400], "half": "\\ud800"'
OVERSIZED_FIELDS = f'"digits": {"7" * 1001}, "{"n" * 60_000}": "{"v" * 60_000}"'

EDGE_CASE_PAYLOADS = [
    '{"event_data": {%s}}' % DATA,
    '{"event_data":{"products":[],"status":"cancel","shipment_business_id"\n:""}}',
    '{"event_data": {%s}, "origin": {"shipment_business_id": "other", "product_id": 1}}'
    % DATA,
    '{"note": "\\"shipment_business_id", "tag": "product_id", "event_data": {%s}}'
    % DATA,
    '{"event_data": {%s}, "origin": {"shipment_business_id": 1}}'
    % DATA.replace("_b", "\\u005fb"),
    '{"event_data": {%s}, "origin": {"product_id": 1}}'
    % DATA.replace("t_id", "t_\\u0069d", 1),
    '{"event_data": {%s, "shipment_uuid": "forged", "shipment_status_uuid": null}}'
    % DATA,
    '{"event_data": {%s}}'
    % DATA.replace("4.0", '4, "shipment_product_uuid": "forged"'),
    '{"event_data": {"shipment_business_id": "first", %s}}' % DATA,
    '{"event_data": {"products": [%s]}, "event_data": {%s}}' % (LINE, DATA),
    '{"event_data": [1, {"status": 2}], "event_data": {"products": {"a": [1]}, %s}}'
    % DATA,
    '{"event_data": {"products": [7, [8]], "status": {"status": 1}, %s}}' % DATA,
    '{"event_data": {%s}}'
    % DATA.replace('{"p', '{"product_quantity": {"product_id": "x"}, "p'),
    '{"event_data": {%s}}' % DATA.replace('{"p', '{"product_quantity": "many", "p'),
    '{"event_data": {%s, "deep": [{"a.b": null, "": [1.5, 12345678901234567890123]}]}}'
    % DATA,
    *(
        '{%s, "event_data": {%s%s, %s}}'
        % (unknown_fields, existing_key, DATA, unknown_fields)
        for unknown_fields in (EXTREME_FIELDS, OVERSIZED_FIELDS)
        for existing_key in ("", '"shipment_uuid": "forged", ')
    ),
]


def parse_with_decimals(payload: str) -> dict:
    return json.loads(payload, parse_float=Decimal)


def reference_keyed_payload(payload: str, stream) -> dict:
    event = parse_with_decimals(payload)
    data = event["event_data"]
    data["shipment_uuid"] = key(data["shipment_business_id"])
    if stream is STATUS:
        data["shipment_status_uuid"] = key(data["shipment_business_id"], data["status"])
    else:
        for line_item in data["products"]:
            line_item["shipment_product_uuid"] = key(
                data["shipment_business_id"], line_item["product_id"]
            )
    return event


def assert_keyed_payloads_match(rows, stream):
    for payload, keyed_payload in collect_rows(
        with_keyed_payload(rows, stream), "payload", "payload_cln"
    ):
        assert parse_with_decimals(keyed_payload) == reference_keyed_payload(
            payload, stream
        )


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.name)
def test_adds_keys_to_edge_case_payloads(spark, stream):
    records = [{"payload": payload} for payload in EDGE_CASE_PAYLOADS]
    assert_keyed_payloads_match(
        create_local_df(spark, records, "payload string").repartition(2), stream
    )


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.name)
def test_adds_keys_to_stored_raw_payloads(spark, data_folder, awkward_folder, stream):
    for folder in (data_folder / "sf0.01", awkward_folder):
        assert_keyed_payloads_match(
            open_tables(spark, str(folder)).read(stream.raw), stream
        )
