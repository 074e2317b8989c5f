"""Process a job's backlog (all source rows above its watermark) in one or more batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from waybill.jobs.run_log import BatchCounts, RunLog
from waybill.plans.batches import DEFAULT_ENVIRONMENT, Job, assign_backlog_batches
from waybill.sources.warehouse import Transaction


@dataclass(frozen=True)
class RunOptions:
    """Options for a job run.

    Attributes:
        run_time: audit timestamp for inserted and updated rows.
        batch_size: source rows per commit. By default the whole backlog is one batch, which is
            fastest; setting a size limits the work lost on failure.
        environment: suffix of the job name. Each environment has its own watermarks.
    """

    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    batch_size: int | None = None
    environment: str = DEFAULT_ENVIRONMENT


def process_backlog(
    run_log: RunLog,
    job: Job,
    source_df: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], BatchCounts],
    batch_size: int | None,
) -> BatchCounts:
    """Apply, commit and log the job's backlog in offset order, and return the run's totals.

    If there is no backlog, a single empty batch is logged.
    """
    backlog_df = job.rows_between(source_df, run_log.watermarks[job.name])
    rows_read = rows_written = 0
    for end_offset in _batch_end_offsets(job, backlog_df, batch_size):
        with run_log.batch(job.name) as batch:
            batch_df = job.rows_between(
                source_df, run_log.watermarks[job.name], end_offset
            )
            counts = batch.counts[job.name] = apply_batch(batch.transaction, batch_df)
        rows_read += counts.rows_read
        rows_written += counts.rows_written
    return BatchCounts(run_log.watermarks[job.name], rows_read, rows_written)


def collect_counts(counts_df: DataFrame) -> BatchCounts:
    """Collect the single-row result of `compute_cleanse_counts` or `compute_curate_counts`."""
    [row] = counts_df.collect()
    return BatchCounts() if row.to_id_inclusive is None else BatchCounts(**row.asDict())


def _batch_end_offsets(
    job: Job, backlog_df: DataFrame, batch_size: int | None
) -> Iterator[int | None]:
    """Yield the end offset of each batch, with None for the unbounded last batch."""
    if batch_size is not None:
        numbered = assign_backlog_batches(
            {job: backlog_df.select(job.offset)}, batch_size
        )
        is_batch_end = f"position = batch_id * {batch_size} AND position < {numbered.sizes[job.name]}"
        offsets_df = (
            numbered.rows.filter(is_batch_end).select("offset_id").orderBy("offset_id")
        )
        yield from (row.offset_id for row in offsets_df.toLocalIterator())
    yield None
