"""A JSON Schema as one native expression that lists every fault of a document.

A fault is a `struct<field, rule>`. The field is `$` for the whole document, else a dotted name
with array positions counted from 1, such as `event_data.products[2].product_id`. The rule is
`parse`, `timestamp` (the format `date-time`) or the keyword that was broken; the format `int32`
counts as `type`. Nothing inside an absent or mistyped value is checked.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any

from waybill.functions.json_values import JsonValue
from waybill.functions.schema_check import Schema, check_schema, resolve_ref
from waybill.functions.sql import is_in, literal
from waybill.functions.times import parse_timestamp

NO_VIOLATIONS = "cast(array() AS array<struct<field:string,rule:string>>)"
_ROOT_PATH = "'$'"


def schema_violations(document: JsonValue, schema: Schema, is_parsed: str) -> str:
    """The array of a document's faults. Unless it `is_parsed`, that is its only fault."""
    check_schema(schema)
    root = _ValidationContext(document, _ROOT_PATH, schema)
    return f"if({is_parsed}, {_value_violations(root, schema)}, {root.fault('parse')})"


@dataclass(frozen=True)
class _ValidationContext:
    """A value being checked, the expression of its field name, and the schema it belongs to."""

    value: JsonValue
    field: str
    whole_schema: Schema
    depth: int = 0

    def fault(self, rule: str) -> str:
        return f"array(named_struct('field', {self.field}, 'rule', '{rule}'))"

    def fault_if(self, broken: str, rule: str) -> str:
        return _violations_if(broken, self.fault(rule))

    def member(self, name: str) -> _ValidationContext:
        return self.any_member(literal(name), self.value.member(name))

    def any_member(self, name: str, value: JsonValue) -> _ValidationContext:
        field = (
            name if self.field == _ROOT_PATH else f"concat({self.field}, '.', {name})"
        )
        return replace(self, value=value, field=field, depth=self.depth + 1)

    def element(self, index: str | int, value: JsonValue) -> _ValidationContext:
        field = f"concat({self.field}, '[', string({index} + 1), ']')"
        return replace(self, value=value, field=field, depth=self.depth + 1)


def _violations_if(condition: str, faults: str) -> str:
    return f"if({condition}, {faults}, {NO_VIOLATIONS})"


def _concat_violations(fault_arrays: Iterable[str]) -> str:
    listed = ", ".join(fault_arrays)
    return f"concat({listed})" if listed else NO_VIOLATIONS


def _is_valid(place: _ValidationContext, schema: Schema) -> str:
    return f"(size({_value_violations(place, schema)}) = 0)"


def _value_violations(
    place: _ValidationContext, schema: Schema, if_absent: str | None = None
) -> str:
    """The faults of a value; it must be present unless `if_absent` gives those of its absence."""

    def if_present(faults: str) -> str:
        return (
            f"if({place.value.is_present}, {faults}, {if_absent})"
            if if_absent
            else faults
        )

    if isinstance(schema, bool):
        return if_present(NO_VIOLATIONS if schema else place.fault("forbidden"))
    groups = (
        _keyword_violations,
        _property_violations,
        _item_violations,
        _combinator_violations,
    )
    found = _concat_violations(
        faults for group in groups for faults in group(place, schema)
    )
    if type_test := _type_condition(place.value, schema):
        return f"if({type_test}, {found}, {if_present(place.fault('type'))})"
    return if_present(found)


def _type_condition(value: JsonValue, schema: Mapping[str, Any]) -> str:
    tests = []
    if "type" in schema:
        allowed = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        tests.append(" OR ".join(map(value.is_a, allowed)))
    if schema.get("format") == "int32":
        tests.append(
            f"{value.converted('int')} IS NOT NULL OR NOT {value.is_a('number')}"
        )
    return " AND ".join(f"({test})" for test in tests)


def _is_not_in_enum(value: JsonValue, options: list[Any]) -> str:
    tests = [
        is_in(value.text, [option for option in options if isinstance(option, str)])
    ]
    for option in options:
        if isinstance(option, (int, float)) and not isinstance(option, bool):
            tests.append(f"{value.number} = {literal(float(option))}")
        elif not isinstance(option, str):
            expected = f"to_json(parse_json({literal(json.dumps(option))}))"
            tests.append(f"to_json({value.variant}) = {expected}")
    return f"({' OR '.join(tests)}) IS NOT TRUE"


def _is_not_multiple_of(value: JsonValue, factor: float) -> str:
    decimal = "decimal(38,18)"
    exact = (
        f"try_mod({value.converted(decimal)}, try_cast('{factor!r}' AS {decimal})) != 0"
    )
    approximate = f"{value.number} % {literal(float(factor))} != 0"
    return f"{value.is_a('number')} AND coalesce({exact}, {approximate})"


def _has_duplicate_items(value: JsonValue, forbidden: bool) -> str:
    texts = f"transform({value.elements}, item -> to_json(item))"
    return f"{forbidden} AND array_size(array_distinct({texts})) < array_size({value.elements})"


# For each keyword, when a value breaks it. The condition is null for values of other types.
_VIOLATION_CONDITIONS: dict[str, Callable[[JsonValue, Any], str]] = {
    "enum": _is_not_in_enum,
    "const": lambda value, constant: _is_not_in_enum(value, [constant]),
    "minLength": lambda value, n: f"length({value.text}) < {n}",
    "maxLength": lambda value, n: f"length({value.text}) > {n}",
    "pattern": lambda value, pattern: f"{value.text} NOT RLIKE {literal(pattern)}",
    "minimum": lambda value, n: f"{value.number} < {literal(float(n))}",
    "maximum": lambda value, n: f"{value.number} > {literal(float(n))}",
    "exclusiveMinimum": lambda value, n: f"{value.number} <= {literal(float(n))}",
    "exclusiveMaximum": lambda value, n: f"{value.number} >= {literal(float(n))}",
    "multipleOf": _is_not_multiple_of,
    "minItems": lambda value, n: f"array_size({value.elements}) < {n}",
    "maxItems": lambda value, n: f"array_size({value.elements}) > {n}",
    "uniqueItems": _has_duplicate_items,
    "minProperties": lambda value, n: f"array_size(map_keys({value.members})) < {n}",
    "maxProperties": lambda value, n: f"array_size(map_keys({value.members})) > {n}",
}


def _keyword_violations(
    place: _ValidationContext, schema: Mapping[str, Any]
) -> Iterator[str]:
    value = place.value
    for keyword, is_broken in _VIOLATION_CONDITIONS.items():
        if keyword in schema:
            yield place.fault_if(is_broken(value, schema[keyword]), keyword)
    if schema.get("format") == "date-time":
        unreadable = f"{parse_timestamp(value.converted('string'))} IS NULL AND {value.is_a('string')}"
        yield place.fault_if(unreadable, "timestamp")


def _property_violations(
    place: _ValidationContext, schema: Mapping[str, Any]
) -> Iterator[str]:
    declared = schema.get("properties", {})
    required = schema.get("required", [])
    is_object = "true" if schema.get("type") == "object" else place.value.is_a("object")
    for name in dict.fromkeys([*declared, *required]):
        member = place.member(name)
        if_absent = (
            member.fault_if(is_object, "required")
            if name in required
            else NO_VIOLATIONS
        )
        yield _value_violations(member, declared.get(name, True), if_absent)
    for name, dependents in schema.get("dependentRequired", {}).items():
        for member in map(place.member, dependents):
            missing = f"{place.value.member(name).is_present} AND NOT {member.value.is_present}"
            yield member.fault_if(missing, "dependentRequired")
    for name, subschema in schema.get("dependentSchemas", {}).items():
        yield _violations_if(
            place.value.member(name).is_present, _value_violations(place, subschema)
        )
    if "propertyNames" in schema:
        yield _property_name_violations(place, schema["propertyNames"])
    if "patternProperties" in schema or "additionalProperties" in schema:
        yield _additional_property_violations(place, schema)


def _property_name_violations(place: _ValidationContext, schema: Schema) -> str:
    name = f"name{place.depth}"
    as_value = place.any_member(name, JsonValue(f"cast({name} AS variant)"))
    fault = as_value.fault_if(f"NOT {_is_valid(as_value, schema)}", "propertyNames")
    return _flat_map_violations(f"map_keys({place.value.members})", name, fault)


def _additional_property_violations(
    place: _ValidationContext, schema: Mapping[str, Any]
) -> str:
    entry = f"entry{place.depth}"
    member = place.any_member(f"{entry}.key", JsonValue(f"{entry}.value"))
    covered = [is_in(f"{entry}.key", schema.get("properties", {}))]
    faults = []
    for pattern, subschema in schema.get("patternProperties", {}).items():
        covered.append(f"{entry}.key RLIKE {literal(pattern)}")
        faults.append(_violations_if(covered[-1], _value_violations(member, subschema)))
    additional = _value_violations(member, schema.get("additionalProperties", True))
    faults.append(_violations_if(f"NOT ({' OR '.join(covered)})", additional))
    return _flat_map_violations(
        f"map_entries({place.value.members})", entry, _concat_violations(faults)
    )


def _item_violations(
    place: _ValidationContext, schema: Mapping[str, Any]
) -> Iterator[str]:
    prefix = schema.get("prefixItems", [])
    for position, subschema in enumerate(prefix):
        yield _value_violations(
            place.element(position, place.value.element(position)),
            subschema,
            NO_VIOLATIONS,
        )
    item = f"item{place.depth}"
    index = f"index{place.depth}"
    element = place.element(index, JsonValue(item))
    if "items" in schema:
        faults = _violations_if(
            f"{index} >= {len(prefix)}", _value_violations(element, schema["items"])
        )
        yield _flat_map_violations(place.value.elements, f"({item}, {index})", faults)
    if "contains" in schema:
        matches = _is_valid(element, schema["contains"])
        count = f"array_size(filter({place.value.elements}, ({item}, {index}) -> {matches}))"
        too_few = "minContains" if "minContains" in schema else "contains"
        yield place.fault_if(f"{count} < {schema.get('minContains', 1)}", too_few)
        if "maxContains" in schema:
            yield place.fault_if(f"{count} > {schema['maxContains']}", "maxContains")


def _flat_map_violations(array: str, variables: str, faults: str) -> str:
    return f"coalesce(flatten(transform({array}, {variables} -> {faults})), {NO_VIOLATIONS})"


def _combinator_violations(
    place: _ValidationContext, schema: Mapping[str, Any]
) -> Iterator[str]:
    if "$ref" in schema:
        yield _value_violations(place, resolve_ref(place.whole_schema, schema["$ref"]))
    for subschema in schema.get("allOf", []):
        yield _value_violations(place, subschema)
    for keyword, is_wrong_count in (("anyOf", "= 0"), ("oneOf", "!= 1")):
        if keyword in schema:
            n_passed = " + ".join(
                f"int({_is_valid(place, option)})" for option in schema[keyword]
            )
            yield place.fault_if(f"{n_passed} {is_wrong_count}", keyword)
    if "not" in schema:
        yield place.fault_if(_is_valid(place, schema["not"]), "not")
    if "if" in schema:
        branches = (
            _value_violations(place, schema.get(branch, True))
            for branch in ("then", "else")
        )
        yield f"if({_is_valid(place, schema['if'])}, {', '.join(branches)})"
