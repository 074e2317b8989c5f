"""Helpers for escaping Python values and column names in Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime

_NEEDS_ESCAPE = re.compile(r"[\x00-\x1f'\\$]")


def literal(value: str | bool | int | float | date | datetime | None) -> str:
    """Format a value as a SQL literal. Datetimes must be timezone-aware."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(f"{value} has no time zone")
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return str(value)


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an `IN` predicate for the expression, or `false` if there are no values."""
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def lookup(expression: str, mapping: Mapping[str, str | int]) -> str:
    """Build a `CASE` that maps values to SQL expressions or numbers; unmapped values give null."""
    branches = " ".join(
        f"WHEN {literal(value)} THEN {result}" for value, result in mapping.items()
    )
    return f"CASE {expression} {branches} END"
