"""Streaming cleanse job that handles late, out-of-order and duplicate raw rows."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from waybill.jobs.cleanse import cleanse_batch
from waybill.jobs.run_log import Batch
from waybill.plans.batches import DEFAULT_ENVIRONMENT
from waybill.plans.cleansed import merge_in_any_order
from waybill.plans.validation import filter_by_streams
from waybill.streaming.runner import StreamingJob
from waybill.streams import STREAMS, Stream


def cleanse_job(environment: str = DEFAULT_ENVIRONMENT) -> StreamingJob:
    """Build a streaming job that merges raw rows of either event type into the cleansed tables.

    A micro-batch does not cover a contiguous offset range, so it is logged under a separate job
    name and never advances the batch job's watermark.
    """
    job_names = {
        stream: f"stream_cleanse_{stream.name}_{environment}" for stream in STREAMS
    }

    def process_batch(batch: Batch, raw_df: DataFrame, run_time: datetime) -> None:
        def cleanse_stream(stream: Stream) -> None:
            batch.counts[job_names[stream]] = cleanse_batch(
                batch.transaction,
                filter_by_streams(raw_df, [stream]),
                stream,
                run_time,
                merge_in_any_order,
            )

        batch.transaction.together(
            partial(cleanse_stream, stream) for stream in STREAMS
        )

    return StreamingJob("cleanse", process_batch, logged_jobs=list(job_names.values()))
