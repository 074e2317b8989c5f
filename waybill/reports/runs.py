"""Run history reports: job watermarks, run summaries and failure recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.times import seconds_between
from waybill.operators.frames import aggregate, project
from waybill.operators.ordering import collapse_consecutive_rows

_SUCCESS_FILTER = "FILTER (WHERE status = 'success')"


def get_job_states(history: DataFrame) -> DataFrame:
    """Return each job's watermark, success and failure counts, latest status and the next run id."""
    jobs = aggregate(
        history,
        ["job_name"],
        watermark=f"nvl(max(to_id_inclusive) {_SUCCESS_FILTER}, 0)",
        n_successes="count_if(status = 'success')",
        n_failures="count_if(status = 'failed')",
        last_run_id="max(run_id)",
        last_status="max_by(status, struct(finished_at, history_id))",
    )
    return jobs.withColumn(
        "next_run_id", history.selectExpr("max(run_id) + 1").scalar()
    )


def summarize_runs(history: DataFrame) -> DataFrame:
    """Return each run's outcome, offset range, row counts and throughput.

    Failed batches are excluded from the row counts.
    """
    runs = aggregate(
        history,
        ["run_id", "job_name"],
        n_batches="count(*)",
        outcome="if(any(status = 'failed'), 'failed', 'success')",
        started_at="min(started_at)",
        finished_at="max(finished_at)",
        from_id_exclusive="min(starting_from_id_exclusive)",
        to_id_inclusive=f"max(to_id_inclusive) {_SUCCESS_FILTER}",
        rows_read=f"nvl(sum(rows_read) {_SUCCESS_FILTER}, 0)",
        rows_written=f"nvl(sum(rows_written) {_SUCCESS_FILTER}, 0)",
    )
    duration_seconds = seconds_between("started_at", "finished_at")
    return project(
        runs,
        "*",
        rows_per_second=f"if({duration_seconds} > 0, rows_read / {duration_seconds}, NULL)",
    )


def find_failure_streaks(history: DataFrame) -> DataFrame:
    """Find each job's streaks of consecutive failed batches and their time to recovery."""
    batches = history.select(
        "job_name", "started_at", "history_id", "status", "finished_at", "error_message"
    )
    streaks = collapse_consecutive_rows(
        batches, ["job_name"], ["started_at", "history_id"], ["status"]
    )
    return project(
        streaks.filter("first_row.status = 'failed'"),
        "first_row.history_id AS first_history_id",
        "job_name",
        n_failures="n_rows",
        failed_at="first_row.finished_at",
        last_error="last_row.error_message",
        recovered_at="next_row.finished_at",
        recovery_seconds=seconds_between(
            "first_row.finished_at", "next_row.finished_at"
        ),
    )
