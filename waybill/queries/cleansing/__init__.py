"""Cleanse the raw logs: deduplicate by event id, then add surrogate keys and delivery lineage."""

from __future__ import annotations

import math
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.payloads import event_data
from waybill.jobs.backlog import RunOptions
from waybill.jobs.cleanse import cleanse
from waybill.jobs.drills import InjectedFailure, FaultInjectingRunLog
from waybill.jobs.pipeline import run_pipeline
from waybill.jobs.repairs import cleanse_missed_rows
from waybill.jobs.run_log import RunLog
from waybill.operators.frames import project, union_all
from waybill.operators.lookups import semi_join
from waybill.plans.batches import Job, get_jobs
from waybill.queries import inputs, results
from waybill.queries.inputs import RUN_TIME
from waybill.session import run_concurrently
from waybill.sources.warehouse import Warehouse
from waybill.streams import PRODUCTS, STATUS, Stream
from waybill.tables import PATH_LIST, RUN_HISTORY, SOURCE_PATH, SYSTEM_TABLES


def cleanse_status(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw status backlog into the cleansed table, and return that table with its keys."""
    return _cleanse_stream(spark, folder, STATUS, "data.shipment_status_uuid")


def cleanse_products(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw products backlog into the cleansed table, and return it with its keys."""
    line_keys = "array_join(data.products.shipment_product_uuid, ',') AS product_uuids"
    return _cleanse_stream(spark, folder, PRODUCTS, line_keys)


def cleanse_resume_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild in three batches, inject a failure in the second, resume and return the result."""
    jobs = get_jobs("cleanse")
    job_names = [job.name for job in jobs]
    warehouse = inputs.create_working_copy(spark, folder, (job.source for job in jobs))
    failing_log = FaultInjectingRunLog(warehouse, job_names, batch_id=2)

    def run_until_failure(job: Job) -> RunOptions:
        batch_size = math.ceil(warehouse.read(job.source).count() / 3)
        options = RunOptions(RUN_TIME, batch_size=max(batch_size, 1))
        with suppress(InjectedFailure):
            cleanse(failing_log, job, options)
        return options

    options = run_concurrently(spark, (partial(run_until_failure, job) for job in jobs))
    resumed_log = RunLog(Warehouse(spark, warehouse.root), job_names)
    run_concurrently(
        spark, (partial(cleanse, resumed_log, *args) for args in zip(jobs, options))
    )
    return results.read_cleansed_rows(resumed_log.warehouse).select(
        "event_type",
        "event_id",
        "raw_offset_id",
        "event_tmst",
        "shipment_uuid",
        "raw_offset_id_lst",
        PATH_LIST,
    )


def recleanse_lost_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill raw rows that cleansing missed, and return the cleansed rows for their events."""
    warehouse = inputs.create_working_copy(spark, folder, SYSTEM_TABLES)

    def backfill(job: Job) -> DataFrame:
        missed_rows = cleanse_missed_rows(warehouse, job, RUN_TIME)
        return semi_join(
            warehouse.read(job.stream.cleansed), missed_rows.select("event_id")
        )

    backfilled = run_concurrently(
        spark, (partial(backfill, job) for job in get_jobs("cleanse"))
    )
    return union_all(backfilled).select(
        "event_type",
        "event_id",
        "raw_offset_id",
        SOURCE_PATH,
        "raw_offset_id_lst",
        PATH_LIST,
    )


def _cleanse_stream(
    spark: SparkSession, folder: str, stream: Stream, keys: str
) -> DataFrame:
    warehouse = inputs.create_working_copy(
        spark, folder, [stream.raw, stream.cleansed, RUN_HISTORY]
    )
    run_pipeline(
        warehouse, stages=["cleanse"], streams=[stream], options=RunOptions(RUN_TIME)
    )
    data = event_data(
        "payload_cln", "shipment_uuid", "shipment_status_uuid", "products"
    )
    return project(warehouse.read(stream.cleansed), "*", data=data).selectExpr(
        "event_id",
        "event_tmst",
        "event_name",
        "data.shipment_uuid",
        keys,
        "raw_offset_id",
        "raw_offset_id_lst",
        SOURCE_PATH,
        PATH_LIST,
        "meta_insert_tmst",
        "meta_update_tmst",
    )
