"""Tests for JSON Schema checks and validation. All inputs are synthetic, many deliberately malformed."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pytest
from pyarrow import parquet

from tests.messages import (
    create_files_df,
    landing_file,
    make_products_file,
    collect_rows,
    make_status_file,
)
from waybill.functions.schema_check import SchemaError, check_schema
from waybill.plans import validation
from waybill.queries.payloads import validate_with_supplied_schema
from waybill.streams import PRODUCTS, STATUS, STREAMS

# Each case is a schema and a mapping from input text to the rules it violates.
CASES = {
    "exactly one value": (
        True,
        {
            **dict.fromkeys(
                ["null", " 1\r\n", '"a"', '{"a":1,"a":2}', "[[1],[2]]"], ""
            ),
            **dict.fromkeys(
                ["", " ", "{} {}", "{}x", "{}]", "{},", "1,2", "[1", '"a'], "parse"
            ),
            **dict.fromkeys(
                ["NaN", "{'a':1}", '{"a":1,}', "01", '"\t"', "\ufeff{}"], "parse"
            ),
        },
    ),
    "integer": (
        {"type": "integer", "format": "int32"},
        {
            **dict.fromkeys(
                ["4", "4.0", "100.0", "1E2", "-0.0", "-2147483648", "2147483647"], ""
            ),
            **dict.fromkeys(
                ['"4"', "true", "null", "2.5", "2147483648", "1e400"], "type"
            ),
            "4.00000000000000000001": "type",
        },
    ),
    "several types": (
        {"type": ["boolean", "null", "array"]},
        {
            "false": "",
            "null": "",
            "[1]": "",
            '"true"': "type",
            "{}": "type",
            "0": "type",
        },
    ),
    "enum": (
        {"enum": ["a", 1, None, True, {"x": [1], "y": 2}]},
        {
            **dict.fromkeys(['"a"', "1.0", "null", "true", '{"y":2,"x":[1.0]}'], ""),
            **dict.fromkeys(['"A"', '"1"', '"null"', "false", "{}"], "enum"),
        },
    ),
    "strings": (
        {"minLength": 2, "maxLength": 3, "pattern": "^a'?", "format": "email"},
        {
            '"a\U0001f4e6b"': "",
            "5": "",
            '"a"': "minLength",
            '"bbbb"': "maxLength,pattern",
        },
    ),
    "numbers": (
        {"minimum": 0, "exclusiveMaximum": 1, "multipleOf": 0.01},
        {
            "0": "",
            "0.07": "",
            '"7"': "",
            "-1": "minimum",
            "1": "exclusiveMaximum",
            "0.075": "multipleOf",
        },
    ),
    "other bounds": (
        {"exclusiveMinimum": 0, "maximum": 1},
        {"1": "", "0": "exclusiveMinimum", "1.5": "maximum"},
    ),
    "arrays": (
        {"minItems": 1, "maxItems": 2, "uniqueItems": True, "contains": {"const": 1}},
        {
            '[1,"1"]': "",
            "{}": "",
            "[]": "contains,minItems",
            "[1,2,1.0]": "maxItems,uniqueItems",
        },
    ),
    "counted matches": (
        {"contains": {"const": 1}, "minContains": 2, "maxContains": 3},
        {"[1,0,1]": "", "{}": "", "[1,0]": "minContains", "[1,1,1,1]": "maxContains"},
    ),
    "no match needed": ({"contains": {"const": 1}, "minContains": 0}, {"[]": ""}),
    "names": (
        {"propertyNames": {"maxLength": 2}},
        {'{"ab":{"abc":1}}': "", '["abc"]': "", '{"a":1,"abc":1}': "propertyNames"},
    ),
    "dependent schemas": (
        {"dependentSchemas": {"a": {"required": ["b"]}}},
        {'{"a":1,"b":1}': "", '{"c":1}': "", '["a"]': "", '{"a":null}': "required"},
    ),
    "elements": (
        {"prefixItems": [{"type": "string"}], "items": {"items": {"type": "number"}}},
        {"[]": "", '["a",[1],2]': "", "[1]": "type", '["a",[1,null]]': "type"},
    ),
    "members": (
        {
            "required": ["a.b", "it's"],
            "properties": {"a.b": {"type": "string"}},
            "maxProperties": 2,
        },
        {
            '{"a.b":1,"a.b":"last","it\'s":null}': "",
            "[]": "",
            '{"a":{"b":"x"},"it\'s":1}': "required",
            '{"a.b":"first","a.b":null,"it\'s":1,"c":1}': "maxProperties,type",
        },
    ),
    "undeclared members": (
        {
            "properties": {"a": True},
            "patternProperties": {"^x": {"type": "number"}},
            "additionalProperties": False,
            "dependentRequired": {"x2": ["a"]},
            "minProperties": 1,
        },
        {
            '{"a":[],"x2":1}': "",
            '{"x1":"1"}': "type",
            '{"A":1}': "forbidden",
            '{"x2":1}': "dependentRequired",
            "{}": "minProperties",
        },
    ),
    "combinations": (
        {
            "$defs": {"small": {"maximum": 5}},
            "oneOf": [{"$ref": "#/$defs/small"}, {"multipleOf": 2}],
            "anyOf": [{"type": "integer"}, {"minimum": 3}],
            "allOf": [{"not": {"const": 3}}],
        },
        {"1": "", "8": "", "4": "oneOf", "7": "oneOf", "0.5": "anyOf", "3": "not"},
    ),
    "condition": (
        {
            "if": {"type": "string"},
            "then": {"format": "date-time"},
            "else": {"type": "null"},
        },
        {'"2026-01-01T00:00:00Z"': "", "null": "", '"soon"': "timestamp", "1": "type"},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_schema_keywords(spark, case):
    schema, expected = CASES[case]
    files = [
        landing_file("new_stream", str(n), text) for n, text in enumerate(expected)
    ]
    results_df = validation.verdicts(
        create_files_df(spark, files), "new_stream", schema
    )
    rules_by_path = dict(collect_rows(results_df, "file_path", "rules"))
    assert {
        file["content"]: rules_by_path[file["file_path"]] for file in files
    } == expected


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ([], "object or a boolean"),
        ({"type": "text"}, "no valid value of type"),
        ({"properties": {"a": {"required": "b"}}}, "#/properties/a: .* required"),
        ({"items": {"pattern": "("}}, "#/items: .* pattern"),
        ({"anyOf": []}, "anyOf"),
        ({"minLength": -1}, "minLength"),
        ({"unevaluatedProperties": False}, "not supported"),
        ({"$ref": "#/$defs/none"}, "leads nowhere"),
        ({"$ref": "other.json"}, "same document"),
        ({"items": {"$ref": "#"}}, "recursive"),
    ],
)
def test_rejects_invalid_schemas(schema, complaint):
    with pytest.raises(SchemaError, match=complaint):
        check_schema(schema)


def test_builtin_stream_schemas_are_valid():
    for stream in STREAMS:
        check_schema(stream.event_format)


def test_type_mismatch_skips_nested_field_validation(spark):
    event = json.loads(make_status_file("a", "e1", "s1")["content"]) | {
        "event_data": [],
        "event_id": 1,
    }
    files_df = create_files_df(
        spark, [landing_file(STATUS.name, "a", json.dumps(event))]
    )
    errors_df = validation.get_field_errors(files_df)
    assert collect_rows(errors_df, "field", "rule") == [
        ("event_data", "type"),
        ("event_id", "type"),
    ]


def test_invalid_utf8_is_a_parse_error(spark):
    files_df = spark.range(1).selectExpr(
        "'f' AS file_path", "'s' AS event_type", "string(X'22ff22') AS content"
    )
    assert collect_rows(validation.verdicts(files_df, "s", True), "rules") == [
        ("parse",)
    ]


def test_additional_schema_preserves_original_stream_rules(spark):
    stream = PRODUCTS.tightened({"properties": {"event_id": {"pattern": "^e"}}})
    files = [
        make_products_file("a", "e1", "s1", {"p": 1}),
        make_products_file("b", "x1", "s1", {"p": 1}),
        make_products_file("c", "e1", "s1", {"p": 2**31}),
    ]
    validated_df = validation.with_validation_errors(
        create_files_df(spark, files), [stream]
    )
    assert collect_rows(validated_df, validation.BROKEN_RULES) == [
        ("",),
        ("pattern",),
        ("type",),
    ]


def matches_strict_schema(text: str) -> bool:
    """Validate the text against the example schema using a pure Python reference implementation."""

    def is_valid_id(value):
        return isinstance(value, str) and re.fullmatch(r"\S{1,64}", value, re.ASCII)

    def is_positive_int(value, max_value):
        return (
            type(value) in (int, float)
            and value == int(value)
            and 1 <= value <= max_value
        )

    def is_valid_product_line(line):
        return (
            len(line) == 2
            and is_valid_id(line["product_id"])
            and is_positive_int(line["product_quantity"], 1e5)
        )

    try:
        event = json.loads(text)
        data = event["event_data"]
        return bool(
            is_valid_id(event["event_id"])
            and datetime.fromisoformat(event["event_timestamp"]).tzinfo
            and is_positive_int(event.get("schema_version", 1), 1e300)
            and is_valid_id(data["shipment_business_id"])
            and data["shipment_business_id"] != "sh_unassigned"
            and isinstance(data.get("carrier_code"), str | None)
            and isinstance(data["products"], list)
            and data["products"]
            and all(map(is_valid_product_line, data["products"]))
        )
    except (KeyError, TypeError, ValueError):
        return False


def test_supplied_schema_validation_matches_python_reference(spark, data_folder):
    folder = data_folder / "sf0.01"
    expected = {
        file["file_path"]: matches_strict_schema(file["content"])
        for file in parquet.read_table(folder / "landing_files.parquet").to_pylist()
        if file["event_type"] == PRODUCTS.name
    }
    results_df = validate_with_supplied_schema(spark, str(folder))
    assert dict(collect_rows(results_df, "file_path", "is_valid")) == expected
    assert set(expected.values()) == {True, False}
