"""Generic data quality checks: not-null, uniqueness and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from waybill.functions.sql import quote_identifier, literal
from waybill.operators.frames import aggregate, project, union_all
from waybill.operators.skew import salted_join


@dataclass(frozen=True)
class TableChecks:
    """A named table and the columns that each type of test applies to."""

    table_name: str
    rows: DataFrame
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    relationships: Sequence[str] = ()


def count_values(table_name: str, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count `n_rows` per `column_name` and non-null `value` (cast to string) in a single scan."""
    stack_args = ", ".join(
        f"{literal(name)}, string({quote_identifier(name)})" for name in columns
    )
    unpivoted = rows.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    keys = [f"{literal(table_name)} AS table_name", "column_name", "value"]
    return aggregate(unpivoted.filter("value IS NOT NULL"), keys, n_rows="count(*)")


def find_orphan_rows(rows: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Return rows whose `column` is not null and is missing from the single-column `parent_keys`."""
    distinct_keys = parent_keys.toDF(column).distinct()
    return salted_join(
        rows.filter(f"{column} IS NOT NULL"), distinct_keys, [column], "left_anti"
    )


def run_checks(
    tables: Sequence[TableChecks], parent_keys: DataFrame | None = None
) -> DataFrame:
    """Return `n_failures` and `n_rows` for each `table_name`, `column_name` and `test`.

    Failures are rows with a null (`not_null`), duplicated values (`unique`), and rows whose value
    is missing from `parent_keys` (`relationships`). Passing tests are included in the result.
    """
    test_rows = union_all(map(_build_test_rows, tables))
    failures = []
    for table in tables:
        if table.unique:
            duplicates = count_values(
                table.table_name, table.rows, table.unique
            ).filter("n_rows > 1")
            failures.append(_to_failure_rows(duplicates, "unique", "1L"))
        if table.relationships:
            foreign_key_counts = count_values(
                table.table_name, table.rows, table.relationships
            )
            orphans = find_orphan_rows(foreign_key_counts, "value", parent_keys)
            failures.append(_to_failure_rows(orphans, "relationships", "n_rows"))
    if not failures:
        return test_rows
    return aggregate(
        union_all([test_rows, *failures]),
        ["table_name", "column_name", "test"],
        n_failures="sum(n_failures)",
        n_rows="max(n_rows)",
    )


def _to_failure_rows(failed_values: DataFrame, test: str, n_failures: str) -> DataFrame:
    return project(
        failed_values,
        "table_name",
        "column_name",
        test=literal(test),
        n_failures=n_failures,
    )


def _build_test_rows(table: TableChecks) -> DataFrame:
    """Build one row per test on the table, computing all null counts in the same pass."""
    tests = [
        (name, "not_null", f"count_if({quote_identifier(name)} IS NULL)")
        for name in table.not_null
    ]
    tests += [(name, "unique", "0L") for name in table.unique]
    tests += [(name, "relationships", "0L") for name in table.relationships]
    result_structs = ", ".join(
        f"struct({literal(name)}, '{test}', {count_expr})"
        for name, test, count_expr in tests
    )
    result_type = "struct<column_name:string,test:string,n_failures:bigint>"
    results_expr = f"cast(array({result_structs}) AS array<{result_type}>)"
    totals = project(table.rows, results=results_expr, n_rows="count(*)")
    return project(
        totals,
        f"{literal(table.table_name)} AS table_name",
        "inline(results)",
        "n_rows",
    )
