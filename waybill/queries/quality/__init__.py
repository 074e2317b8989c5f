"""Data quality checks, lineage reports and previews of changes to the curated tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs.lineage_rows import read_lineage_rows
from waybill.reports import lineage, previews, quality
from waybill.sources.data_model import read_attributes
from waybill.sources.warehouse import open_tables
from waybill.tables import (
    CLEANSED_PRODUCTS,
    CLEANSED_STATUS,
    CUR_PRODUCT,
    CURATED_TABLES,
    LAYER_TABLES,
    MODEL_ATTRIBUTES,
    Table,
)


def layer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Register every layer's tables as SQL views, and return their sizes and time ranges."""
    open_tables(spark, folder).register_views(LAYER_TABLES)
    return quality.summarize_tables(
        {table: spark.table(table.name) for table in LAYER_TABLES}
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in every required curated column."""
    return quality.count_nulls(_read_tables(spark, folder, CURATED_TABLES))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate values in curated columns that must be unique."""
    return quality.find_duplicate_values(_read_tables(spark, folder, CURATED_TABLES))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """List the product and status rows whose shipment has no header."""
    return quality.find_orphan_children(_read_tables(spark, folder, CURATED_TABLES))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values of each enum column, and flag those outside the accepted set."""
    return quality.count_enum_values(
        _read_tables(spark, folder, quality.ACCEPTED_VALUES)
    )


def check_table_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the curated tables with the model: columns, types, nulls, keys and relationships."""
    tables = open_tables(spark, folder)
    attributes = read_attributes(tables.read(MODEL_ATTRIBUTES), quality.ENTITIES)
    stored = {table: tables.read_as_stored(table) for table in CURATED_TABLES}
    return quality.compare_tables_to_model(stored, attributes)


def lineage_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count the curated rows derived from each source file, to assess the impact of a bad file."""
    tables = open_tables(spark, folder)
    curated = {table: tables.read_distinct(table) for table in CURATED_TABLES}
    return lineage.count_rows_by_source_file(curated, read_lineage_rows(tables))


def merge_lineage_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the lineage of a shipment's header, products and statuses into one pair of lists."""
    tables = open_tables(spark, folder)
    curated = {table: tables.read_distinct(table) for table in CURATED_TABLES}
    return lineage.aggregate_lineage_by_shipment(curated, read_lineage_rows(tables))


def orphan_products(spark: SparkSession, folder: str) -> DataFrame:
    """Preview an orphan delete: stored products missing from their shipment's latest event."""
    tables = open_tables(spark, folder)
    cleansed = tables.read_spread(CLEANSED_PRODUCTS)
    return previews.find_products_to_delete(cleansed, tables.read_distinct(CUR_PRODUCT))


def header_rule_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Find shipments for which the curate job and the model produce different headers."""
    tables = open_tables(spark, folder)
    return previews.find_header_mismatches(
        tables.read_spread(CLEANSED_STATUS), tables.read_spread(CLEANSED_PRODUCTS)
    )


def _read_tables(
    spark: SparkSession, folder: str, tables_to_read: Iterable[Table]
) -> dict[Table, DataFrame]:
    tables = open_tables(spark, folder)
    return {table: tables.read(table) for table in tables_to_read}
