"""Helpers for building DataFrames from named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def project(rows: DataFrame, /, *kept: str, **named_exprs: str) -> DataFrame:
    """Select the `kept` columns, followed by one column per named expression."""
    return rows.selectExpr(
        *kept, *(f"{sql} AS {name}" for name, sql in named_exprs.items())
    )


def assign(rows: DataFrame, /, **named_exprs: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in named_exprs.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the key columns or expressions and compute the named aggregates."""
    columns = (F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    return rows.groupBy(*map(F.expr, keys)).agg(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame whose size is known to the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    table = pyarrow.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)
