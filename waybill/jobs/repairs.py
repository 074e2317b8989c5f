"""Repair jobs: roll back loads, retry quarantined files and cleanse missed rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from waybill.functions.sql import literal
from waybill.jobs.cleanse import cleanse_batch
from waybill.jobs.ingest import append_with_ids, destination_table
from waybill.jobs.run_log import read_progress
from waybill.operators.folding import get_latest_per_key
from waybill.operators.frames import project, union_all
from waybill.operators.lookups import key_set, semi_join, anti_join_existing
from waybill.operators.ordering import number_rows
from waybill.plans import validation
from waybill.plans.batches import Job
from waybill.plans.cleansed import merge_in_any_order
from waybill.reports.lineage import find_rows_lost_in_cleansing
from waybill.session import materialize
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.streams import STREAMS, Stream
from waybill.tables import LOAD_TABLES, QUARANTINE, SOURCE_PATH, Table

logger = logging.getLogger(__name__)


def roll_back_files(warehouse: Warehouse, files: DataFrame) -> dict[str, int]:
    """Delete all raw and quarantine rows of the given files so the next load re-ingests them.

    Returns the number of deleted rows per table. Deleted ids are not reused.
    """
    paths = key_set(project(files, meta_source_file_path="file_path"))
    with warehouse.transaction() as transaction:
        deleted_counts = delete_loaded_rows(transaction, paths)
    logger.info("rolled back %d rows: %s", sum(deleted_counts.values()), deleted_counts)
    return deleted_counts


def delete_loaded_rows(transaction: Transaction, paths: DataFrame) -> dict[str, int]:
    """Delete raw and quarantine rows for a `key_set` of source paths; return counts per table."""

    def delete_from(table: Table) -> tuple[str, int]:
        n_rows = transaction.read_matching(table, paths).count()
        if n_rows:
            transaction.delete_from_log(table, paths)
        return table.name, n_rows

    return dict(
        transaction.together(partial(delete_from, table) for table in LOAD_TABLES)
    )


def release_dead_letters(
    warehouse: Warehouse, run_time: datetime, streams: Sequence[Stream] = STREAMS
) -> DataFrame:
    """Run `retry_dead_letters` and return only the rows released from quarantine."""
    return retry_dead_letters(warehouse, run_time, streams).filter(
        "offset_id IS NOT NULL"
    )


def retry_dead_letters(
    warehouse: Warehouse, run_time: datetime, streams: Sequence[Stream] = STREAMS
) -> DataFrame:
    """Revalidate quarantined files and move the valid ones into the raw tables.

    Only the latest rejection of each file is retried, and files already in raw are skipped.
    Returns the retried quarantine rows with their new `offset_id`, or null if they still fail.
    """
    file_key = ["event_type", SOURCE_PATH]
    rejections_df = validation.filter_by_streams(warehouse.read(QUARANTINE), streams)
    latest_rejections_df = get_latest_per_key(
        rejections_df.drop(
            "error_message", "traceback_message", "rules", "meta_insert_tmst"
        ),
        file_key,
        QUARANTINE.key,
    )
    ingested_keys = union_all(
        warehouse.read(stream.raw).select(*file_key) for stream in streams
    )
    pending_df = anti_join_existing(latest_rejections_df, ingested_keys)

    def validate_and_route(df: DataFrame) -> DataFrame:
        return project(
            validation.with_validation_errors(df, streams, text="payload"),
            *df.columns,
            table_name=destination_table(streams),
            meta_insert_tmst=literal(run_time),
        )

    validated = number_rows(
        pending_df, QUARANTINE.key, "table_name", validate_and_route
    )
    with warehouse.transaction() as transaction:
        load_result = append_with_ids(
            transaction, validated, [stream.raw for stream in streams]
        )
        released_df = project(load_result.rows, *pending_df.columns, offset_id="row_id")
        if load_result.n_accepted:
            transaction.delete_from_log(QUARANTINE, released_df.select(*QUARANTINE.key))
    logger.info(
        "released %d files; %d still fail",
        load_result.n_accepted,
        validated.sizes[QUARANTINE.name],
    )
    invalid_df = validated.rows.filter(f"table_name = {literal(QUARANTINE.name)}")
    return union_all([released_df, invalid_df.select(*pending_df.columns)])


def cleanse_missed_rows(
    warehouse: Warehouse, job: Job, run_time: datetime
) -> DataFrame:
    """Cleanse raw rows at or below a cleanse job's watermark that were never processed.

    A missed row is applied only if no later delivery of its event has been cleansed. The operation
    is idempotent and leaves watermarks unchanged. If the curate watermark has also passed the
    row's offset, the row only reaches the curated layer after a full refresh of the models.
    Returns the `offset_id` and `event_id` of the missed rows.
    """
    watermark = read_progress(warehouse, [job.name]).watermarks[job.name]
    consumed_df = warehouse.read(job.source).filter(f"{job.offset} <= {watermark}")
    lost_df = find_rows_lost_in_cleansing(
        job, consumed_df, warehouse.read(job.stream.cleansed)
    )
    batch_df = materialize(semi_join(consumed_df, key_set(lost_df.select("offset_id"))))
    with warehouse.transaction() as transaction:
        counts = cleanse_batch(
            transaction, batch_df, job.stream, run_time, merge_in_any_order
        )
    logger.info("%s: cleansed %d lost rows", job.name, counts.rows_read)
    return batch_df.select("offset_id", "event_id")
