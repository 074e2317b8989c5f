"""Operational queries: watermarks, backlogs, planned batches, failures and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs.run_log import read_progress
from waybill.operators.frames import union_all
from waybill.plans.batches import JobProgress, get_jobs
from waybill.queries import inputs
from waybill.reports import backlogs, lineage, runs
from waybill.reports.backlogs import JobSources
from waybill.sources.warehouse import Snapshot, open_tables
from waybill.tables import CUR_SHIPMENT, RUN_HISTORY


def job_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's watermark, latest outcome and next run id."""
    return runs.get_job_states(inputs.read_table(spark, folder, RUN_HISTORY))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run from its batches: outcome, volume, progress and throughput."""
    return runs.summarize_runs(inputs.read_table(spark, folder, RUN_HISTORY))


def failure_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Find each streak of failed batches, and how long its job took to recover."""
    return runs.find_failure_streaks(inputs.read_table(spark, folder, RUN_HISTORY))


def remaining_work(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backlog size and oldest pending insert time for each cleanse and curate job."""
    return backlogs.compute_backlog_sizes(
        *_load_sources_and_progress(open_tables(spark, folder), "cleanse", "curate")
    )


def next_offset_batch(
    spark: SparkSession, folder: str, batch_size: int = 200
) -> DataFrame:
    """Fetch each job's next batch in offset order, so that no row can be skipped."""
    sources, progress = _load_sources_and_progress(
        open_tables(spark, folder), "cleanse", "curate"
    )
    return backlogs.get_next_batches(sources, progress, batch_size)


def cleanse_batch_history(
    spark: SparkSession, folder: str, batch_size: int = 200
) -> DataFrame:
    """Split the raw backlogs into batches, and return the expected cleanse run history."""
    sources, progress = _load_sources_and_progress(
        open_tables(spark, folder), "cleanse"
    )
    return backlogs.planned_cleanse_batches(sources, progress, batch_size)


def curate_batch_history(
    spark: SparkSession, folder: str, batch_size: int = 200
) -> DataFrame:
    """Split the cleansed backlogs into batches, and return the expected curate run history."""
    sources, progress = _load_sources_and_progress(open_tables(spark, folder), "curate")
    return backlogs.planned_curate_batches(sources, progress, batch_size)


def batch_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count source rows by logged batch coverage: processed once, repeated, missed or pending."""
    tables = open_tables(spark, folder)
    return backlogs.compute_batch_coverage(
        *_load_sources_and_progress(tables, "cleanse", "curate"),
        tables.read(RUN_HISTORY),
    )


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows at or below a job's watermark that are missing from the next layer's lineage."""
    tables = open_tables(spark, folder)
    sources, progress = _load_sources_and_progress(tables, "cleanse", "curate")
    missing_dfs = []
    for job, rows in sources.items():
        processed = rows.filter(f"{job.offset} <= {progress.watermarks[job.name]}")
        if job.stage == "cleanse":
            missing_dfs.append(
                lineage.find_rows_lost_in_cleansing(
                    job, processed, tables.read(job.stream.cleansed)
                )
            )
        else:
            headers = tables.read(CUR_SHIPMENT)
            lineage_rows = tables.read(job.stream.lineage)
            missing_dfs.append(
                lineage.find_rows_lost_in_curating(
                    job, processed, headers, lineage_rows
                )
            )
    return union_all(missing_dfs)


def _load_sources_and_progress(
    tables: Snapshot, *stages: str
) -> tuple[JobSources, JobProgress]:
    jobs = get_jobs(*stages)
    progress = read_progress(tables, [job.name for job in jobs])
    return {job: tables.read(job.source) for job in jobs}, progress
