"""Test the SQL helpers for keys, timestamps, lists and literals against plain Python."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from tests.awkward_tables import EDGE_CASE_BUSINESS_IDS, key
from waybill.functions.keys import surrogate_key, surrogate_keys_with_prefix
from waybill.functions.lists import split_list, merge_lists
from waybill.functions.sql import quote_identifier, is_in, literal
from waybill.functions.times import (
    parse_timestamp,
    utc_date,
    truncate_to_utc_hour,
    floor_to_seconds,
)


@pytest.fixture
def evaluate(harsh_spark):
    def evaluate_expressions(*expressions):
        table = harsh_spark.range(1).selectExpr(*expressions).toArrow()
        return [column[0].as_py() for column in table.columns]

    return evaluate_expressions


def test_surrogate_keys_are_uuid5(evaluate):
    texts = [*EDGE_CASE_BUSINESS_IDS, *(f"sh_{n}" for n in range(60)), "x" * 5000]
    assert evaluate(*(surrogate_key(literal(text)) for text in texts)) == [
        key(text) for text in texts
    ]


def test_surrogate_keys_are_stable_for_known_shipments(evaluate):
    assert evaluate(surrogate_key("'sh_1'"), surrogate_key("'sh_1'", "'complete'")) == [
        "000c5072-3be5-5372-b45d-460c9004b242",
        "080b9e36-5326-5cd6-950e-6a1ea5d12864",
    ]


def test_surrogate_keys_with_prefix_returns_key_per_array_element(evaluate):
    [keys] = evaluate(surrogate_keys_with_prefix("'a'", "array('bc', '', 'bc')"))
    assert keys == [key("ab", "c"), key("a"), key("abc")]


def test_literals_and_identifiers_round_trip_through_sql_parser(evaluate):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "\n\t\0",
        "\\u0041",
        "\U0001f4e6",
        "%_",
        "",
    ]
    values += [
        True,
        -3,
        0.1,
        None,
        date(2026, 1, 2),
        datetime(2026, 1, 2, 3, 4, 5, 6, UTC),
    ]
    assert evaluate(*map(literal, values)) == values
    assert evaluate(f"1 AS {quote_identifier('a `b`.c')}", is_in("'a'", [])) == [
        1,
        False,
    ]


def test_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        literal(datetime(2026, 1, 1))


def test_parse_timestamp_accepts_valid_input(evaluate):
    texts = [
        "2026-04-04T10:00:00Z",
        "2024-02-29T23:59:59.5-00:30",
        "2026-04-04T10:00:00.1234569+05:30",
        "2026-04-04T10:00:00.25+23:59",
        "2026-04-04T10:00:00-19:00",
        "1500-01-01T00:00:00Z",
    ]
    expected = [datetime.fromisoformat(text) for text in texts]
    assert evaluate(*(parse_timestamp(literal(text)) for text in texts)) == expected


def test_parse_timestamp_returns_null_for_invalid_input(evaluate):
    texts = [
        "",
        "2026-04-04",
        "2026-04-04T10:00:00",
        "2026-04-04 10:00:00Z",
        "2026-04-04t10:00:00z",
        "2026-4-4T10:00:00Z",
        "2026-02-29T10:00:00Z",
        "2026-04-04T24:00:00Z",
        "2026-04-04T23:59:60Z",
        "2026-04-04T10:00:00.Z",
        "2026-04-04T10:00:00+0530",
        "2026-04-04T10:00:00+24:00",
        "2026-04-04T10:00:00Z\n",
        " 2026-04-04T10:00:00Z",
        "0000-01-01T00:00:00Z",
        "\u0662026-04-04T10:00:00Z",
    ]
    assert evaluate(*(parse_timestamp(literal(text)) for text in texts)) == [
        None
    ] * len(texts)


def test_utc_date_and_hour_ignore_session_time_zone(evaluate):
    before_epoch = literal(datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC))
    assert evaluate(utc_date(before_epoch), truncate_to_utc_hour(before_epoch)) == [
        date(1969, 12, 31),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]


def test_floor_to_seconds_rounds_toward_negative_infinity(evaluate):
    micros = [-1_000_001, -1_000_000, -1, 0, 999_999, 10**17 - 1]
    assert evaluate(*(floor_to_seconds(str(n)) for n in micros)) == [
        n // 10**6 for n in micros
    ]


def test_split_and_merge_lists(evaluate):
    assert evaluate(
        split_list("NULL"),
        split_list("',a,, b,'"),
        merge_lists("'1,2,3'", "'2,3,4,5'", ascending=False),
        merge_lists("NULL", "'b,a,b'", ascending=True),
    ) == [[], ["a", " b"], "5,4,3,2,1", "a,b"]
