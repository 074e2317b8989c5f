"""Run the streaming jobs by replaying full tables in micro-batches, with a stop and restart."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waybill.queries import inputs, results
from waybill.session import run_concurrently
from waybill.sources.warehouse import Warehouse
from waybill.streaming.cleanse import cleanse_job
from waybill.streaming.curate import header_job, products_job, status_job
from waybill.streaming.feeds import TableReplay, replay_with_restart
from waybill.streaming.ingest import REJECT_RATES, ingest_job, reject_rates_job
from waybill.streaming.pipeline import all_layers_job
from waybill.streaming.runner import StreamingJob
from waybill.tables import (
    CLEANSED_PRODUCTS,
    CLEANSED_STATUS,
    CUR_PRODUCT,
    CUR_SHIPMENT,
    CUR_STATUS,
    EVENT_TYPE_LIST,
    LANDING_FILES,
    PATH_LIST,
    RAW_PRODUCTS,
    RAW_STATUS,
    ROOT_KEY,
    SOURCE_PATH,
    Table,
)

_METADATA_COLUMNS = (ROOT_KEY, "meta_insert_tmst", "meta_update_tmst")


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landing files as they arrive, and return each file's destination."""
    outcomes = results.read_file_outcomes(
        _replay_stream(spark, folder, ingest_job(), LANDING_FILES)
    )
    return outcomes.select(
        "file_path", "event_type", "destination", "event_id", "event_tmst", "offset_id"
    )


def stream_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse both raw logs, read out of order, and return both cleansed tables."""
    warehouse = _replay_stream(spark, folder, cleanse_job(), RAW_STATUS, RAW_PRODUCTS)
    return results.read_cleansed_rows(warehouse).select(
        "event_type",
        "event_id",
        "raw_offset_id",
        "event_tmst",
        "event_name",
        "shipment_uuid",
        SOURCE_PATH,
        "raw_offset_id_lst",
        PATH_LIST,
    )


def stream_curate_header(spark: SparkSession, folder: str) -> DataFrame:
    """Update the header table from two streams that advance independently, and return it."""
    warehouse = _replay_stream(
        spark, folder, header_job(), CLEANSED_STATUS, CLEANSED_PRODUCTS
    )
    return warehouse.read(CUR_SHIPMENT).drop(*_METADATA_COLUMNS)


def stream_curate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Apply streaming upserts and deletes to the product table, and return it."""
    warehouse = _replay_stream(spark, folder, products_job(), CLEANSED_PRODUCTS)
    return warehouse.read(CUR_PRODUCT).drop(EVENT_TYPE_LIST, *_METADATA_COLUMNS)


def stream_curate_status(spark: SparkSession, folder: str) -> DataFrame:
    """Apply streaming upserts to the status table, and return it."""
    warehouse = _replay_stream(spark, folder, status_job(), CLEANSED_STATUS)
    return warehouse.read(CUR_STATUS).drop(EVENT_TYPE_LIST, *_METADATA_COLUMNS)


def stream_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Process landing files through all layers as they arrive, and return all curated rows."""
    return results.read_curated_entities(
        _replay_stream(spark, folder, all_layers_job(), LANDING_FILES)
    )


def stream_reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the file rejection rate per stream and hour, and return the final counts."""
    return _replay_stream(spark, folder, reject_rates_job(), LANDING_FILES).read(
        REJECT_RATES
    )


def _replay_stream(
    spark: SparkSession, folder: str, job: StreamingJob, *tables: Table
) -> Warehouse:
    def create_replay(table: Table) -> TableReplay:
        arrival_col = "arrived_at" if table is LANDING_FILES else None
        return TableReplay(
            inputs.read_for_parsing(spark, folder, table), table, arrival_col
        )

    replays = run_concurrently(
        spark, (partial(create_replay, table) for table in tables)
    )
    return replay_with_restart(job, inputs.create_empty_warehouse(spark), replays)
