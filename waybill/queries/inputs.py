"""Helpers for reading query inputs and creating scratch warehouses."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.frames import union_all
from waybill.session import new_scratch_folder
from waybill.sources.warehouse import Warehouse, open_tables
from waybill.streams import STREAMS
from waybill.tables import LANDING_FILES, Table

# Jobs on a working copy write a fixed timestamp to keep query results deterministic.
RUN_TIME = datetime(2026, 11, 1, tzinfo=UTC)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, new_scratch_folder(spark, "warehouse"))


def create_working_copy(
    spark: SparkSession, folder: str, tables: Iterable[Table]
) -> Warehouse:
    """Create a scratch warehouse seeded with only the given tables from `folder`."""
    warehouse = create_empty_warehouse(spark)
    warehouse.adopt(open_tables(spark, folder), tables)
    return warehouse


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return open_tables(spark, folder).read(table)


def read_for_parsing(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table, partitioned across all cores to parallelize JSON parsing."""
    return open_tables(spark, folder).read_spread(table)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING_FILES)


def read_raw_logs(
    spark: SparkSession, folder: str, *, for_parsing: bool = False
) -> DataFrame:
    """Return the union of both raw logs."""
    tables = open_tables(spark, folder)
    read = tables.read_spread if for_parsing else tables.read
    return union_all(read(stream.raw) for stream in STREAMS)
