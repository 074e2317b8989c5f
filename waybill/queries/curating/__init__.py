"""Queries that curate the cleansed backlogs in batches, where the last processed event wins."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.sql import literal
from waybill.jobs.backlog import RunOptions
from waybill.jobs.drills import InjectedFailure, FaultInjectingWarehouse
from waybill.jobs.lineage_rows import enable_row_lineage
from waybill.jobs.pipeline import run_pipeline
from waybill.jobs.run_log import read_progress
from waybill.operators.frames import aggregate, create_local_df, project, union_all
from waybill.plans.batches import Job
from waybill.queries import inputs
from waybill.queries.inputs import RUN_TIME
from waybill.reports import estimates, lineage
from waybill.sources.warehouse import Snapshot, Warehouse
from waybill.streams import PRODUCTS, STATUS, STREAMS, Stream
from waybill.tables import (
    CUR_PRODUCT,
    CUR_SHIPMENT,
    EVENT_TYPE_LIST,
    ROOT_KEY,
    RUN_HISTORY,
    SYSTEM_TABLES,
)

_SNAPSHOT_METRICS = (
    "n_shipments",
    "n_products",
    "total_qty",
    "watermark",
    "n_remaining",
    "n_failed",
)


def curate_shipment_header(spark: SparkSession, folder: str) -> DataFrame:
    """Run the status job and then the products job, and return the shipment header."""
    warehouse = inputs.create_working_copy(spark, folder, SYSTEM_TABLES)
    _run_curate_stage(warehouse, STREAMS)
    offset_columns = (stream.header_offset for stream in STREAMS)
    return warehouse.read_distinct(CUR_SHIPMENT).drop(ROOT_KEY, *offset_columns)


def curate_status(spark: SparkSession, folder: str) -> DataFrame:
    """Run the status job, and return every status that a shipment has reached."""
    return _curate_detail(spark, folder, STATUS)


def curate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Run the products job, and return each shipment's current products."""
    return _curate_detail(spark, folder, PRODUCTS)


def curate_and_check(spark: SparkSession, folder: str) -> DataFrame:
    """Curate both backlogs, and report curated rows missing a required value or a header."""
    warehouse = inputs.create_working_copy(spark, folder, SYSTEM_TABLES)
    return run_pipeline(warehouse, stages=["curate"], check=True).check.breaches


def curate_with_lineage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Curate both backlogs, storing the file lineage of hot shipments as rows instead of arrays.

    Returns the full lineage after the run, one row per shipment and file.
    """
    warehouse = inputs.create_working_copy(spark, folder, SYSTEM_TABLES)
    hot_shipments = estimates.find_hot_shipments(
        inputs.read_raw_logs(spark, folder, for_parsing=True)
    )
    enable_row_lineage(warehouse, hot_shipments)
    _run_curate_stage(warehouse, STREAMS)
    lineage_rows = union_all(warehouse.read(stream.lineage) for stream in STREAMS)
    return lineage.list_files_by_shipment(warehouse.read(CUR_SHIPMENT), lineage_rows)


def curate_atomic_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a products job failing between writes; return snapshot metrics for each attempt.

    Attempt 1 fails after writing the header, attempt 2 succeeds, and attempt 3 has no backlog.
    """
    root = inputs.create_working_copy(spark, folder, SYSTEM_TABLES).root
    with suppress(InjectedFailure):
        _run_curate_stage(
            FaultInjectingWarehouse(spark, root, before=CUR_PRODUCT), [PRODUCTS]
        )
    metrics = [_collect_snapshot_metrics(1, Warehouse(spark, root))]
    for attempt in (2, 3):
        _run_curate_stage(Warehouse(spark, root), [PRODUCTS])
        metrics.append(_collect_snapshot_metrics(attempt, Warehouse(spark, root)))
    totals = {name: f"nvl(sum({name}), 0)" for name in _SNAPSHOT_METRICS}
    return aggregate(union_all(metrics), ["attempt"], **totals)


def _run_curate_stage(warehouse: Warehouse, streams: Sequence[Stream]) -> None:
    run_pipeline(
        warehouse, stages=["curate"], streams=streams, options=RunOptions(RUN_TIME)
    )


def _curate_detail(spark: SparkSession, folder: str, stream: Stream) -> DataFrame:
    warehouse = inputs.create_working_copy(spark, folder, SYSTEM_TABLES)
    _run_curate_stage(warehouse, [stream])
    rows = warehouse.read_distinct(stream.detail)
    return rows.drop(EVENT_TYPE_LIST, ROOT_KEY, "meta_raw_offset_id")


def _collect_snapshot_metrics(attempt: int, tables: Snapshot) -> DataFrame:
    """Return unaggregated rows that sum to the metrics in `_SNAPSHOT_METRICS`."""
    job = Job("curate", PRODUCTS)
    watermark = read_progress(tables, [job.name]).watermarks[job.name]
    is_failure = f"job_name = {literal(job.name)} AND status = 'failed'"
    metric_dfs = [
        create_local_df(tables.spark, [{"watermark": watermark}], "watermark bigint"),
        project(tables.read_distinct(CUR_SHIPMENT), n_shipments="1"),
        project(
            tables.read_distinct(CUR_PRODUCT), n_products="1", total_qty="product_qty"
        ),
        project(job.rows_between(tables.read(job.source), watermark), n_remaining="1"),
        project(tables.read(RUN_HISTORY).filter(is_failure), n_failed="1"),
    ]
    return project(union_all(metric_dfs), "*", attempt=str(attempt))
