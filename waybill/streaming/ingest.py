"""Streaming ingestion and reject rate monitoring for landing files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from waybill.functions.times import truncate_to_utc_hour
from waybill.jobs.ingest import load_files, filter_unloaded_files
from waybill.jobs.run_log import Batch
from waybill.operators.frames import aggregate, project
from waybill.operators.upsert import upsert
from waybill.plans import validation
from waybill.session import materialize
from waybill.streaming.runner import StreamingJob
from waybill.streams import STREAMS, Stream
from waybill.tables import Table

REJECT_RATES = Table(
    "reject_rates",
    {
        "event_type": "string",
        "hour_start": "timestamp",
        "n_files": "bigint",
        "n_rejected": "bigint",
        "n_unparsable": "bigint",
        "reject_rate": "double",
    },
    key=("event_type", "hour_start"),
)


def ingest_job(streams: Sequence[Stream] = STREAMS) -> StreamingJob:
    """Build a job that loads landing files into the raw and quarantine tables, once per path."""
    return StreamingJob("ingest", partial(_ingest_batch, streams))


def hourly_reject_rates(
    files: DataFrame, streams: Sequence[Stream] = STREAMS
) -> DataFrame:
    """Count files and rejections per event type and UTC arrival hour, in streaming or batch mode.

    State is one small row per event type and hour, so it is never evicted and late files count.
    """
    counts = aggregate(
        validation.with_validation_errors(
            validation.filter_by_streams(files, streams), streams
        ),
        ["event_type", f"{truncate_to_utc_hour('arrived_at')} AS hour_start"],
        n_files="count(*)",
        n_rejected=f"count_if(NOT {validation.IS_VALID})",
        n_unparsable=f"count_if({validation.IS_UNPARSABLE})",
    )
    return project(counts, "*", reject_rate="n_rejected / n_files")


def reject_rates_job(streams: Sequence[Stream] = STREAMS) -> StreamingJob:
    """Build a job that updates the `reject_rates` table from a stream of landing files."""
    compute_rates = partial(hourly_reject_rates, streams=streams)
    return StreamingJob(
        "reject_rates",
        _upsert_reject_rates,
        transform=compute_rates,
        state_partitions=2,
    )


def _ingest_batch(
    streams: Sequence[Stream], batch: Batch, files: DataFrame, run_time: datetime
) -> None:
    load_files(
        batch.transaction,
        filter_unloaded_files(batch.transaction, files),
        run_time,
        streams,
    )


def _upsert_reject_rates(
    batch: Batch, updated_rates: DataFrame, run_time: datetime
) -> None:
    updates = materialize(updated_rates)
    key_columns = REJECT_RATES.key
    batch.transaction.rewrite(
        REJECT_RATES,
        lambda existing: upsert(existing, updates, key_columns),
        updates.select(*key_columns),
    )
