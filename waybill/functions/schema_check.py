"""Check that a JSON Schema document is well formed and uses only supported keywords."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

from waybill.functions.json_values import JSON_TYPES

Schema = Mapping[str, Any] | bool


class SchemaError(ValueError):
    """Raised when a JSON Schema document is malformed or uses an unsupported feature."""


def _is_number(value: Any) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _is_non_negative_int(value: Any) -> bool:
    return _is_number(value) and value >= 0 and value == int(value)


def _is_unique_string_list(value: Any) -> bool:
    if not isinstance(value, list) or not all(isinstance(name, str) for name in value):
        return False
    return len(set(value)) == len(value)


def _is_valid_type(value: Any) -> bool:
    names = [value] if isinstance(value, str) else value
    return (
        _is_unique_string_list(names)
        and bool(names)
        and set(names) <= {*JSON_TYPES, "integer"}
    )


def _is_valid_pattern(value: Any) -> bool:
    try:
        re.compile(value)
    except (re.error, TypeError):
        return False
    return True


_SINGLE_SCHEMA_KEYWORDS = (
    "items",
    "contains",
    "additionalProperties",
    "propertyNames",
    "not",
    "if",
    "then",
    "else",
)
_SCHEMA_LIST_KEYWORDS = ("prefixItems", "allOf", "anyOf", "oneOf")
_SCHEMA_MAP_KEYWORDS = (
    "properties",
    "patternProperties",
    "dependentSchemas",
    "$defs",
    "definitions",
)
_COUNT_KEYWORDS = [
    prefix + suffix
    for suffix in ("Length", "Items", "Contains", "Properties")
    for prefix in ("min", "max")
]
_BOUND_KEYWORDS = ("minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum")

_KEYWORD_VALIDATORS: dict[str, Callable[[Any], bool]] = {
    **dict.fromkeys(
        _SCHEMA_LIST_KEYWORDS, lambda value: isinstance(value, list) and bool(value)
    ),
    **dict.fromkeys(_SCHEMA_MAP_KEYWORDS, lambda value: isinstance(value, Mapping)),
    **dict.fromkeys(_COUNT_KEYWORDS, _is_non_negative_int),
    **dict.fromkeys(_BOUND_KEYWORDS, _is_number),
    "patternProperties": lambda value: isinstance(value, Mapping)
    and all(map(_is_valid_pattern, value)),
    "dependentRequired": lambda value: (
        isinstance(value, Mapping) and all(map(_is_unique_string_list, value.values()))
    ),
    "type": _is_valid_type,
    "required": _is_unique_string_list,
    "enum": lambda value: isinstance(value, list),
    "pattern": _is_valid_pattern,
    "format": lambda value: isinstance(value, str),
    "multipleOf": lambda value: _is_number(value) and value > 0,
    "uniqueItems": lambda value: isinstance(value, bool),
    "$ref": lambda value: isinstance(value, str),
}

# Standard validation keywords that are not implemented. Schemas that use them are rejected, since
# ignoring them would let invalid files through. Other unknown keywords are treated as annotations.
_UNSUPPORTED_KEYWORDS = (
    "$dynamicRef",
    "$recursiveRef",
    "additionalItems",
    "dependencies",
    "unevaluatedItems",
    "unevaluatedProperties",
)


def check_schema(root_schema: Schema) -> None:
    """Raise `SchemaError` with the error location if the schema is malformed or unsupported."""
    _check_subschema(root_schema, root_schema, "#", ())


def resolve_ref(root_schema: Schema, pointer: str) -> Schema:
    """Return the subschema that a local `$ref` such as `#/$defs/line` points to."""
    anchor, *segments = pointer.split("/")
    if anchor != "#":
        raise SchemaError(f"$ref {pointer!r} is no pointer into the same document")
    target: Any = root_schema
    for segment in segments:
        name = segment.replace("~1", "/").replace("~0", "~")
        if not isinstance(target, Mapping) or name not in target:
            raise SchemaError(f"$ref {pointer!r} leads nowhere")
        target = target[name]
    return target


def _check_subschema(
    root_schema: Schema, schema: Any, path: str, seen_refs: tuple[str, ...]
) -> None:
    if isinstance(schema, bool):
        return
    if not isinstance(schema, Mapping):
        raise SchemaError(f"{path}: a schema must be an object or a boolean")
    for keyword, value in schema.items():
        if keyword in _UNSUPPORTED_KEYWORDS:
            raise SchemaError(f"{path}: the keyword {keyword} is not supported")
        if keyword in _KEYWORD_VALIDATORS and not _KEYWORD_VALIDATORS[keyword](value):
            raise SchemaError(f"{path}: {value!r} is no valid value of {keyword}")
    for subpath, subschema in _iter_subschemas(schema):
        _check_subschema(root_schema, subschema, f"{path}/{subpath}", seen_refs)
    if (pointer := schema.get("$ref")) is not None:
        if pointer in seen_refs:
            raise SchemaError(
                f"{path}: the recursive $ref {pointer!r} is not supported"
            )
        _check_subschema(
            root_schema,
            resolve_ref(root_schema, pointer),
            pointer,
            (*seen_refs, pointer),
        )


def _iter_subschemas(schema: Mapping[str, Any]) -> Iterator[tuple[str, Any]]:
    for keyword, value in schema.items():
        if keyword in _SINGLE_SCHEMA_KEYWORDS:
            yield keyword, value
        elif keyword in _SCHEMA_LIST_KEYWORDS:
            yield from (
                (f"{keyword}/{index}", item) for index, item in enumerate(value)
            )
        elif keyword in _SCHEMA_MAP_KEYWORDS:
            yield from ((f"{keyword}/{name}", item) for name, item in value.items())
