"""Raw log queries for redeliveries, delays, changes and hot keys not visible in later layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.queries.inputs import read_raw_logs, read_for_parsing
from waybill.reports import changes, deliveries, estimates
from waybill.tables import RAW_PRODUCTS


def redelivered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Classify event ids delivered more than once as copied, changed or moved."""
    return deliveries.classify_redeliveries(
        read_raw_logs(spark, folder, for_parsing=True)
    )


def product_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find product key collisions that cause an upsert to drop lines."""
    return deliveries.find_key_collisions(read_for_parsing(spark, folder, RAW_PRODUCTS))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Measure ingestion lag and the frequency of out-of-order events per stream and day."""
    return deliveries.compute_arrival_profile(
        read_raw_logs(spark, folder, for_parsing=True)
    )


def incremental_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Show what a full rebuild would drop or add because event ids were reused."""
    return deliveries.find_rebuild_drift(read_raw_logs(spark, folder, for_parsing=True))


def linked_shipment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the shipments that share event ids and so must be reprocessed together."""
    return deliveries.group_linked_shipments(
        read_raw_logs(spark, folder, for_parsing=True)
    )


def allocation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build a change feed of what each products event added, removed or changed."""
    return changes.build_allocation_change_feed(
        read_for_parsing(spark, folder, RAW_PRODUCTS)
    )


def shipment_header_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the history of each shipment's technical id and type, which the header overwrites."""
    return changes.build_header_versions(read_raw_logs(spark, folder, for_parsing=True))


def approx_daily_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct shipments and event ids per stream, for each load day and overall."""
    return estimates.estimate_distinct_ids_per_day(
        read_raw_logs(spark, folder, for_parsing=True)
    )


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of event-to-load lag, to size the lookback window for reprocessing."""
    return estimates.estimate_lag_quantiles(read_raw_logs(spark, folder))


def approx_hot_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Find business ids that are hot keys in a raw log and so have very long lineage lists."""
    return estimates.find_hot_shipments(read_raw_logs(spark, folder, for_parsing=True))
