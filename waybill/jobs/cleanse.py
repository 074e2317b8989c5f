"""Raw to cleansed: keep the latest delivery per event id and add deterministic keys to its payload."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from waybill.jobs.backlog import RunOptions, collect_counts, process_backlog
from waybill.jobs.run_log import BatchCounts, RunLog
from waybill.operators.sizing import is_small, coalesce_if_small
from waybill.operators.upsert import upsert_with_key_pruning
from waybill.plans.batches import (
    Job,
    compute_cleanse_counts,
    count_deliveries_per_event,
)
from waybill.plans.cleansed import (
    cleanse_deliveries,
    cleanse_unique_deliveries,
    merge_newer,
)
from waybill.session import materialize_as_parquet
from waybill.sources.warehouse import Transaction
from waybill.streams import Stream


def cleanse(run_log: RunLog, job: Job, options: RunOptions) -> BatchCounts:
    """Merge a stream's raw backlog into its cleansed table. A run always ends with an empty batch."""
    apply_batch = partial(cleanse_batch, stream=job.stream, run_time=options.run_time)
    totals = process_backlog(
        run_log,
        job,
        run_log.warehouse.read(job.source),
        apply_batch,
        options.batch_size,
    )
    if totals.rows_read:
        with run_log.batch(job.name) as final_batch:
            final_batch.counts[job.name] = BatchCounts()
    return totals


def cleanse_batch(
    transaction: Transaction,
    raw: DataFrame,
    stream: Stream,
    run_time: datetime,
    merge: Callable[[DataFrame, DataFrame], DataFrame] = merge_newer,
) -> BatchCounts:
    """Upsert a batch of a stream's raw rows into its cleansed table.

    A single column-pruned scan provides the counts, affected keys and hot keys. For large batches,
    payloads are shuffled only for event ids that are duplicated or already in the target table; the
    rest are inserted directly.
    """

    def merge_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return merge(
            target_df,
            cleanse_deliveries(source_df, stream, run_time, key_sizes=key_counts_df),
        )

    def build_inserts(source_df: DataFrame) -> DataFrame:
        return cleanse_unique_deliveries(source_df, stream, run_time)

    def upsert(target_df: DataFrame) -> DataFrame:
        return upsert_with_key_pruning(
            target_df, raw, ["event_id"], merge_rows, build_inserts
        )

    key_counts_df = count_deliveries_per_event(coalesce_if_small(raw))
    if not is_small(raw):
        key_counts_df = materialize_as_parquet(key_counts_df)
    counts = collect_counts(compute_cleanse_counts(key_counts_df))
    if counts.rows_read:
        transaction.rewrite(stream.cleansed, upsert, key_counts_df.select("event_id"))
    return counts
