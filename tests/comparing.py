"""Helpers for comparing query results against their reference SQL."""

from __future__ import annotations

from pathlib import Path
from typing import Any

import duckdb
import pyarrow
import pytest

from waybill.tables import EXPORTED_TABLES


def run_sql(sql: str, folder: Path | str) -> pyarrow.Table:
    """Run a SQL statement in an in-process DuckDB against the tables exported to `folder`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in EXPORTED_TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        return pyarrow.table(connection.sql(sql))


def assert_same_rows(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }


def _column_types(table: pyarrow.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pyarrow.Table) -> list[dict[str, Any]]:
    sort_keys = [
        field.name
        for field in table.schema
        if not pyarrow.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys]).to_pylist()


def _approx_if_float(value: Any) -> Any:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
