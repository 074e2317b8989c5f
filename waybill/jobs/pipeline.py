"""Pipeline entry point that runs the ingest, cleanse and curate stages."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from waybill.jobs.backlog import RunOptions
from waybill.jobs.cleanse import cleanse
from waybill.jobs.curate import curate
from waybill.jobs.ingest import ContentReader, LoadResult, ingest
from waybill.jobs.run_log import BatchCounts, RunLog
from waybill.plans.batches import Job
from waybill.reports.quality import breaches
from waybill.session import run_concurrently, materialize
from waybill.sources.warehouse import Warehouse
from waybill.streams import STREAMS, Stream, resolve_streams
from waybill.tables import CURATED_TABLES, UNLISTED_SHIPMENTS

logger = logging.getLogger(__name__)

STAGES = ("ingest", "cleanse", "curate")


@dataclass(frozen=True)
class PipelineReport:
    """Summary of a run: totals by job name, plus the load and check results if those steps ran."""

    load: LoadResult | None
    jobs: dict[str, BatchCounts]
    check: OutputCheckResult | None = None


class OutputCheckResult(NamedTuple):
    """Pass/fail status of the curated data quality checks, with one row per violation."""

    passed: bool
    breaches: DataFrame


def run_pipeline(
    warehouse: Warehouse,
    files: DataFrame | None = None,
    *,
    stages: Sequence[str] = STAGES,
    streams: Iterable[Stream | str] = STREAMS,
    options: RunOptions | None = None,
    from_empty: bool = False,
    read_content: ContentReader | None = None,
    check: bool = False,
) -> PipelineReport:
    """Run the selected stages for the selected streams, layer by layer, status before products.

    Each stage determines its pending work from the stored tables alone. After an interruption,
    the same call resumes from the last commit without reprocessing any data.

    Args:
        files: Landing files, required for the `ingest` stage.
        from_empty: Reset the tables and run history before starting.
        read_content: Function that adds the `content` column if `files` is only a file listing.
        check: Run data quality checks on the curated tables at the end. Violations do not remove
            rows or fail any job.
    """
    if unknown := set(stages).difference(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown)}; choose from {list(STAGES)}"
        )
    if "ingest" in stages and files is None:
        raise ValueError("the stage ingest needs landing files")
    selected_streams = resolve_streams(streams)
    options = options or RunOptions()

    if from_empty:
        warehouse.reset(keep=[UNLISTED_SHIPMENTS])
    load_result = None
    if "ingest" in stages:
        load_result = ingest(
            warehouse, files, options.run_time, selected_streams, read_content
        )

    cleanse_jobs, curate_jobs = (
        [
            Job(stage, stream, options.environment)
            for stream in selected_streams
            if stage in stages
        ]
        for stage in ("cleanse", "curate")
    )
    job_names = [job.name for job in cleanse_jobs + curate_jobs]
    run_log = RunLog(warehouse, job_names)
    # Cleanse jobs share no tables and can run concurrently. Curate jobs both write the header
    # table, so they run sequentially.
    cleanse_tasks = (partial(cleanse, run_log, job, options) for job in cleanse_jobs)
    totals = run_concurrently(warehouse.spark, cleanse_tasks, warehouse.parallel_writes)
    totals += [curate(run_log, job, options) for job in curate_jobs]
    check_result = check_output(warehouse, options.run_time) if check else None
    return PipelineReport(load_result, dict(zip(job_names, totals)), check_result)


def check_output(warehouse: Warehouse, run_time: datetime) -> OutputCheckResult:
    """Check required values and foreign keys in the curated tables after the run at `run_time`."""
    violations_df = materialize(
        breaches({table: warehouse.read(table) for table in CURATED_TABLES}, run_time)
    )
    [[n_violations, n_in_run]] = violations_df.selectExpr(
        "count(*)", "count_if(touched)"
    ).collect()
    if n_violations:
        logger.warning(
            "the output has %d breaches, %d in rows of this run", n_violations, n_in_run
        )
    else:
        logger.info("the output passed its checks")
    return OutputCheckResult(n_violations == 0, violations_df)
