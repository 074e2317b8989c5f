"""Shipment reports for consumers of the curated layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from waybill.reports import cancel_risk, shipments
from waybill.sources.warehouse import open_tables
from waybill.tables import CUR_PRODUCT, CUR_SHIPMENT, CUR_STATUS

logger = logging.getLogger(__name__)


def shipment_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return one wide row per shipment: header, current status, milestones and product totals."""
    return shipments.build_current_state(*_read_curated_tables(spark, folder))


def daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count starts, completions and cancellations per day and type, with the cancellation rate."""
    read = open_tables(spark, folder).read_distinct
    return shipments.count_statuses_per_day(read(CUR_SHIPMENT), read(CUR_STATUS))


def shipment_transit_times(spark: SparkSession, folder: str) -> DataFrame:
    """Report the time from start to completion per week and type, with exact quantiles."""
    tables = open_tables(spark, folder)
    return shipments.compute_transit_times(
        tables.read_distinct(CUR_SHIPMENT), tables.read(CUR_STATUS)
    )


def open_shipments_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count open shipments at the end of each day."""
    return shipments.count_open_shipments_per_day(
        open_tables(spark, folder).read(CUR_STATUS)
    )


def top_products(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Rank the most allocated products per shipment type, excluding cancelled shipments."""
    return shipments.get_top_allocated_products(
        *_read_curated_tables(spark, folder), top
    )


def lifecycle_anomalies(
    spark: SparkSession, folder: str, overdue_hours: int = 336
) -> DataFrame:
    """List shipments that are overdue or have inconsistent statuses or products."""
    return shipments.find_anomalies(*_read_curated_tables(spark, folder), overdue_hours)


def learn_cancel_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Train a cancellation risk model on closed shipments, then score both open and closed ones."""
    scored = cancel_risk.score_shipments(*_read_curated_tables(spark, folder))
    losses = cancel_risk.compute_test_losses(scored)
    logger.info("log loss on %d test rows: model %s, baseline %s", *losses)
    return scored.drop("baseline_risk")


def _read_curated_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the header, product and status tables.

    Statuses are not deduplicated because none of the calling reports counts them.
    """
    tables = open_tables(spark, folder)
    headers = tables.read_distinct(CUR_SHIPMENT)
    products = tables.read_distinct(CUR_PRODUCT)
    return headers, products, tables.read(CUR_STATUS)
