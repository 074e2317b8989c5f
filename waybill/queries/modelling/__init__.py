"""Curated layer models: staging tables, full refreshes, incremental merges and data tests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.sql import literal
from waybill.jobs.models import (
    build_models,
    run_model_tests,
    high_water_marks,
    summarize_pending_rows,
)
from waybill.operators.frames import project, union_all
from waybill.queries import inputs
from waybill.queries.inputs import RUN_TIME
from waybill.session import run_concurrently
from waybill.sources.warehouse import open_tables
from waybill.streams import PRODUCTS, STATUS, STREAMS, Stream
from waybill.tables import (
    CUR_SHIPMENT,
    CURATED_TABLES,
    EVENT_TYPE_LIST,
    LATEST_PATH,
    PATH_LIST,
    ROOT_KEY,
    STAGED_PRODUCTS,
    STAGED_STATUS,
)

_SOURCE_TABLES = tuple(stream.cleansed for stream in STREAMS)
_AUDIT_TIMESTAMP_COLUMNS = ("meta_insert_tmst", "meta_update_tmst")
_STAGED_EVENT_COLUMNS = (
    "event_tmst",
    "payload_cln",
    LATEST_PATH,
    EVENT_TYPE_LIST,
    PATH_LIST,
)


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each shipment's latest products event in two runs, and return the staging table."""
    staged = _stage_in_two_runs(spark, folder, PRODUCTS)
    return staged.select(
        ROOT_KEY, "raw_offset_id", "event_name", *_STAGED_EVENT_COLUMNS
    )


def stage_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest status event per shipment and name in two runs, and return the table."""
    staged = _stage_in_two_runs(spark, folder, STATUS)
    return staged.select(
        ROOT_KEY, "event_name", "raw_offset_id", *_STAGED_EVENT_COLUMNS
    )


def model_shipment_header(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh the header from both streams, resolving conflicts by latest event time."""
    warehouse = inputs.create_working_copy(spark, folder, _SOURCE_TABLES)
    models = [STAGED_STATUS, STAGED_PRODUCTS, CUR_SHIPMENT]
    build_models(warehouse, RUN_TIME, models, full_refresh=True)
    return warehouse.read(CUR_SHIPMENT).drop(ROOT_KEY, *_AUDIT_TIMESTAMP_COLUMNS)


def model_shipment_products(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh the product table from the lines of each shipment's latest products event."""
    return _build_detail_model(spark, folder, PRODUCTS, full_refresh=True).drop(
        *_AUDIT_TIMESTAMP_COLUMNS
    )


def model_shipment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh the status table from the staged status events."""
    return _build_detail_model(spark, folder, STATUS, full_refresh=True).drop(
        *_AUDIT_TIMESTAMP_COLUMNS
    )


def merge_header_model(spark: SparkSession, folder: str) -> DataFrame:
    """Merge rows above each stream's high-water mark into the stored header, and return it."""
    warehouse = inputs.create_working_copy(
        spark, folder, [*_SOURCE_TABLES, CUR_SHIPMENT]
    )
    build_models(warehouse, RUN_TIME, [CUR_SHIPMENT])
    return _move_audit_columns_last(warehouse.read(CUR_SHIPMENT)).drop(
        ROOT_KEY, "meta_update_tmst"
    )


def merge_products_model(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly staged lines into the stored product table, delete orphans, and return it."""
    return _build_detail_model(spark, folder, PRODUCTS, full_refresh=False)


def merge_status_model(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly staged events into the stored status table, and return it."""
    return _build_detail_model(spark, folder, STATUS, full_refresh=False)


def build_and_test_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build all five models from scratch, and return the result of each data test."""
    warehouse = inputs.create_working_copy(spark, folder, _SOURCE_TABLES)
    build_models(warehouse, RUN_TIME)
    return run_model_tests(warehouse).outcomes


def model_backlogs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each curated model's high-water mark and pending cleansed row count per stream."""
    tables = open_tables(spark, folder)
    watermarks = run_concurrently(
        spark, (partial(high_water_marks, tables, table) for table in CURATED_TABLES)
    )
    return union_all(
        project(
            summarize_pending_rows(tables, table, stream, watermark),
            model=literal(table.name),
            event_type=literal(stream.name),
            high_water_mark=f"bigint({watermark})",
            n_remaining="nvl(sum(n_rows), 0)",
            last_offset_id="max(last_offset)",
        )
        for table, watermarks_by_stream in zip(CURATED_TABLES, watermarks)
        for stream, watermark in watermarks_by_stream.items()
    )


def _stage_in_two_runs(spark: SparkSession, folder: str, stream: Stream) -> DataFrame:
    warehouse = inputs.create_working_copy(spark, folder, [stream.cleansed])
    [last_offset] = warehouse.greatest(stream.cleansed, "raw_offset_id")
    build_models(warehouse, RUN_TIME, [stream.staged], up_to_offset=last_offset // 2)
    build_models(warehouse, RUN_TIME, [stream.staged])
    return warehouse.read(stream.staged)


def _build_detail_model(
    spark: SparkSession, folder: str, stream: Stream, full_refresh: bool
) -> DataFrame:
    warehouse = inputs.create_working_copy(
        spark, folder, [stream.cleansed, stream.detail]
    )
    build_models(
        warehouse, RUN_TIME, [stream.staged, stream.detail], full_refresh=full_refresh
    )
    return _move_audit_columns_last(warehouse.read(stream.detail)).drop(
        EVENT_TYPE_LIST, ROOT_KEY
    )


def _move_audit_columns_last(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        f"* EXCEPT ({', '.join(_AUDIT_TIMESTAMP_COLUMNS)})", *_AUDIT_TIMESTAMP_COLUMNS
    )
