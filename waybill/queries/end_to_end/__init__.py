"""End-to-end runs of the batch pipeline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.sql import literal
from waybill.jobs.backlog import RunOptions
from waybill.jobs.pipeline import run_pipeline
from waybill.jobs.retract import retract_files
from waybill.queries import inputs, results
from waybill.tables import PATH_LIST, SOURCE_PATH, SYSTEM_TABLES

_RUN_OPTIONS = RunOptions(inputs.RUN_TIME)


def ingest_and_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and cleanse all landing files from an empty state; return both cleansed tables."""
    warehouse = inputs.create_empty_warehouse(spark)
    files = inputs.landing_files(spark, folder)
    run_pipeline(warehouse, files, stages=["ingest", "cleanse"], options=_RUN_OPTIONS)
    return results.read_cleansed_rows(warehouse).select(
        "event_type",
        "event_id",
        "raw_offset_id",
        "event_name",
        "event_tmst",
        "shipment_uuid",
        SOURCE_PATH,
        "raw_offset_id_lst",
        PATH_LIST,
    )


def rebuild_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every layer from the landing files alone, and return all curated rows."""
    warehouse = inputs.create_working_copy(spark, folder, SYSTEM_TABLES)
    run_pipeline(
        warehouse,
        inputs.landing_files(spark, folder),
        options=_RUN_OPTIONS,
        from_empty=True,
    )
    return results.read_curated_entities(warehouse)


def increment_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally process new files and every layer's backlog, and return all curated rows."""
    warehouse = inputs.create_working_copy(spark, folder, SYSTEM_TABLES)
    run_pipeline(warehouse, inputs.landing_files(spark, folder), options=_RUN_OPTIONS)
    return results.read_curated_entities(warehouse)


def retract_source_files(
    spark: SparkSession, folder: str, day: date = date(2026, 10, 7)
) -> DataFrame:
    """Build every layer, retract one day's files, and diff the curated rows before and after."""
    warehouse = inputs.create_empty_warehouse(spark)
    files = inputs.landing_files(spark, folder)
    run_pipeline(warehouse, files, options=_RUN_OPTIONS)
    before = results.read_curated_entities(warehouse)
    retract_files(warehouse, files.filter(f"dt = {literal(day)}"), inputs.RUN_TIME)
    return results.diff_entities(before, results.read_curated_entities(warehouse))
