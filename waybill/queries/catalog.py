"""Discover queries and their SQL definitions by name."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

import waybill.queries

# A directive such as `-- with: deliveries, watermarks` includes shared CTEs from `subqueries/`.
_WITH_DIRECTIVE_PATTERN = re.compile(r"^-- with: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all query packages, keyed by name."""
    queries = {}
    for package in pkgutil.iter_modules(waybill.queries.__path__, "waybill.queries."):
        if package.ispkg:
            for name, function in inspect.getmembers(
                import_module(package.name), inspect.isfunction
            ):
                if function.__module__ == package.name and not name.startswith("_"):
                    queries[name] = function
    return queries


def load_sql_definitions() -> dict[str, str]:
    """Load the DuckDB SQL for each query that has it. The SQL reads the exported tables."""
    definitions = {}
    for name, function in discover_queries().items():
        sql_file = files(function.__module__) / f"{name}.sql"
        if sql_file.is_file():
            definitions[name] = prepend_shared_ctes(sql_file.read_text())
    return definitions


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that the statement depends on."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for directive in _WITH_DIRECTIVE_PATTERN.findall(statement):
            for name in directive.split(", "):
                body = (
                    files(waybill.queries) / "subqueries" / f"{name}.sql"
                ).read_text()
                collect_dependencies(body)
                ctes.setdefault(name, body)

    collect_dependencies(sql)
    if not ctes:
        return sql
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"
