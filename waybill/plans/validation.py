"""Validate landing files against the event schemas or an arbitrary JSON Schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from waybill.functions.json_values import (
    JsonValue,
    allow_duplicate_json_keys,
    is_single_json_value,
    parse_with_sentinel,
)
from waybill.functions.schema_check import Schema
from waybill.functions.schema_rules import schema_violations
from waybill.functions.sql import is_in, literal, lookup
from waybill.functions.times import parse_timestamp
from waybill.operators.frames import project
from waybill.streams import PRODUCTS, STREAMS, Stream

IS_VALID = "(size(faults) = 0)"
IS_UNPARSABLE = "array_contains(faults.rule, 'parse')"
BROKEN_RULES = "array_join(sort_array(array_distinct(faults.rule)), ',')"
_ERROR_MESSAGES = (
    "transform(faults, fault -> concat(fault.field, ' breaks the rule ', fault.rule))"
)
ERROR_TEXT = f"array_join(sort_array(array_distinct({_ERROR_MESSAGES})), chr(10))"

_DOCUMENT = JsonValue("sealed").element(0)
_LINE_FIELD_PATTERN = literal(r"^event_data\.products\[(\d+)\]\.?(.*)$")


def filter_by_streams(
    files: DataFrame, streams: Sequence[Stream] = STREAMS
) -> DataFrame:
    """Keep only the files in the given streams' folders."""
    return files.filter(is_in("event_type", (stream.name for stream in streams)))


def with_validation_errors(
    files: DataFrame, streams: Sequence[Stream] = STREAMS, text: str = "content"
) -> DataFrame:
    """Parse the `text` column and add `faults`, its violations of the row's `event_type` schema.

    Filtering directly on `faults` would make Spark repeat the parsing and validation for each
    reference to the column; aggregate, explode or checkpoint first.
    """
    return _validate_against_schemas(
        files, {stream.name: stream.event_format for stream in streams}, text
    )


def with_event_header(validated: DataFrame) -> DataFrame:
    """Add the event id, name and timestamp, where parsable, to `with_validation_errors` output."""
    header_fields = ("event_id", "event_name", "event_timestamp")
    header_exprs = {
        name: f"if(is_parsed, {_DOCUMENT.member(name).text}, NULL)"
        for name in header_fields
    }
    with_header = project(validated, "* EXCEPT (sealed, is_parsed)", **header_exprs)
    return project(
        with_header,
        "* EXCEPT (event_timestamp)",
        event_tmst=parse_timestamp("event_timestamp"),
    )


def get_field_errors(files: DataFrame) -> DataFrame:
    """Return one row per file and invalid field, excluding the elements of `products`."""
    errors = project(
        with_validation_errors(filter_by_streams(files)),
        "file_path",
        "event_type",
        "inline_outer(faults)",
    )
    field_errors = errors.filter(f"field NOT RLIKE {_LINE_FIELD_PATTERN}")
    return field_errors.select("file_path", "field", "event_type", "rule")


def get_line_errors(files: DataFrame) -> DataFrame:
    """Return one row per products file, line and invalid field.

    Errors on the array element itself are reported under the field name `line`.
    """
    validated = with_validation_errors(filter_by_streams(files, [PRODUCTS]), [PRODUCTS])
    errors = project(validated, "file_path", "inline_outer(faults)")
    return project(
        errors.filter(f"field RLIKE {_LINE_FIELD_PATTERN}"),
        "file_path",
        line_no=f"int(regexp_extract(field, {_LINE_FIELD_PATTERN}, 1))",
        field=f"coalesce(nullif(regexp_extract(field, {_LINE_FIELD_PATTERN}, 2), ''), 'line')",
        rule="rule",
    )


def verdicts(files: DataFrame, event_type: str, schema: Schema) -> DataFrame:
    """Validate every file in a stream folder against a JSON Schema, even for an unknown stream.

    The schema itself is validated first, so `SchemaError` is raised before any file is read.
    """
    stream_files = files.filter(f"event_type = {literal(event_type)}")
    return project(
        _validate_against_schemas(stream_files, {event_type: schema}, "content"),
        "file_path",
        "event_type",
        is_valid=IS_VALID,
        n_faults="size(faults)",
        rules=BROKEN_RULES,
        error_message=f"if({IS_VALID}, NULL, {ERROR_TEXT})",
    )


def _validate_against_schemas(
    files: DataFrame, schemas: Mapping[str, Schema], text: str
) -> DataFrame:
    allow_duplicate_json_keys(files.sparkSession)
    error_exprs = {
        name: schema_violations(_DOCUMENT, schema, "is_parsed")
        for name, schema in schemas.items()
    }
    with_sentinel = project(files, "*", sealed=parse_with_sentinel(text))
    parsed = project(with_sentinel, "*", is_parsed=is_single_json_value(text, "sealed"))
    return project(parsed, "*", faults=lookup("event_type", error_exprs))
