"""Backlog and batch coverage reports for incremental jobs, computed from their source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from waybill.functions.sql import is_in, literal, lookup
from waybill.functions.times import utc_date
from waybill.operators.folding import get_latest_per_key
from waybill.operators.frames import aggregate, create_local_df, project, union_all
from waybill.operators.ordering import with_window_measures, preceding_sum
from waybill.plans.batches import (
    Job,
    JobProgress,
    compute_cleanse_counts,
    compute_curate_counts,
    count_deliveries_per_event,
    assign_backlog_batches,
)
from waybill.plans.events import OFFSET_ORDER, parse_cleansed_events
from waybill.streams import PRODUCTS
from waybill.tables import ROOT_KEY, SOURCE_PATH

JobSources = Mapping[Job, DataFrame]

_BATCH_KEYS = ["job_name", "batch_id"]
# Each bucket spans 1,024 offsets, so it holds at most 1,024 rows and 1,024 range boundaries.
_OFFSET_BUCKET = "shiftright(offset_id, 10) AS bucket"


def compute_backlog_sizes(sources: JobSources, progress: JobProgress) -> DataFrame:
    """Return the row count, offset range and oldest insert time of each job's backlog."""
    return union_all(
        project(
            rows,
            job_name=literal(job.name),
            watermark=f"bigint({progress.watermarks[job.name]})",
            n_remaining="count(*)",
            next_offset_id=f"min({job.offset})",
            last_offset_id=f"max({job.offset})",
            waiting_since="min(meta_insert_tmst)",
        )
        for job, rows in _get_backlogs(sources, progress).items()
    )


def get_next_batches(
    sources: JobSources, progress: JobProgress, batch_size: int
) -> DataFrame:
    """Return the `batch_size` pending rows with the lowest offsets for each job."""
    batches = union_all(
        project(
            rows.orderBy(job.offset).limit(batch_size),
            "event_id",
            "event_tmst",
            SOURCE_PATH,
            job_name=literal(job.name),
            offset_id=job.offset,
        )
        for job, rows in _get_backlogs(sources, progress).items()
    )
    rank = "row_number() OVER (PARTITION BY job_name ORDER BY offset_id) AS batch_rank"
    return project(
        batches, "job_name", "offset_id", rank, "event_id", "event_tmst", SOURCE_PATH
    )


def planned_cleanse_batches(
    sources: JobSources, progress: JobProgress, batch_size: int
) -> DataFrame:
    """Return the history rows each cleanse job will log next, including the final empty batch."""
    backlogs = {
        job: rows.select(job.offset, "event_id")
        for job, rows in _get_backlogs(sources, progress).items()
    }
    events = count_deliveries_per_event(
        assign_backlog_batches(backlogs, batch_size).rows, _BATCH_KEYS
    )
    return _to_history_rows(compute_cleanse_counts(events, _BATCH_KEYS), progress)


def planned_curate_batches(
    sources: JobSources, progress: JobProgress, batch_size: int
) -> DataFrame:
    """Return the history rows each curate job will log next, with the backlog after each batch."""
    backlogs = _get_backlogs(sources, progress)
    batched = assign_backlog_batches(
        {job: rows.select(job.offset) for job, rows in backlogs.items()}, batch_size
    )
    counts = []
    for job, rows in backlogs.items():
        offsets = batched.rows.filter(f"job_name = {literal(job.name)}")
        batch_assignments = project(offsets, *_BATCH_KEYS, raw_offset_id="offset_id")
        events = parse_cleansed_events(rows, job.stream).join(
            batch_assignments, "raw_offset_id"
        )
        if job.stream.name == PRODUCTS.name:
            lines = events.select(*_BATCH_KEYS, ROOT_KEY, *OFFSET_ORDER, "lines")
            events = get_latest_per_key(lines, [*_BATCH_KEYS, ROOT_KEY], OFFSET_ORDER)
        counts.append(compute_curate_counts(events, job.stream, _BATCH_KEYS))
    batches = _to_history_rows(union_all(counts), progress).filter(
        "rows_read > 0 OR batch_id = 1"
    )
    backlog_size = lookup(
        "job_name", {job.name: batched.sizes[job.name] for job in backlogs}
    )
    return project(
        batches,
        "*",
        n_remaining=f"greatest({backlog_size} - batch_id * {batch_size}, 0)",
    )


def compute_batch_coverage(
    sources: JobSources, progress: JobProgress, history: DataFrame
) -> DataFrame:
    """Count source rows by how many successful batches cover their offset, per job and load day.

    Uses a sweep line to avoid a range join or ranking rows. Each range contributes +1 just after
    its lower bound and -1 just after its upper bound. A running sum over offset buckets gives each
    bucket's initial coverage, and each row adds the deltas at lower offsets in its own bucket.
    """
    ranges = history.filter(
        f"{is_in('job_name', progress.watermarks)} AND status = 'success'"
        " AND to_id_inclusive > from_id_exclusive"
    )
    deltas = project(
        ranges,
        "job_name",
        "stack(2, from_id_exclusive, 1, to_id_inclusive, -1) AS (offset_id, step)",
    )
    bounds = aggregate(deltas, ["job_name", "offset_id"], step="sum(step)").filter(
        "step != 0"
    )
    rows = union_all(
        project(
            source,
            job_name=literal(job.name),
            offset_id=job.offset,
            load_date=utc_date("meta_insert_tmst"),
        )
        for job, source in sources.items()
    )
    buckets = aggregate(
        union_all([bounds, rows.drop("load_date")]),
        ["job_name", _OFFSET_BUCKET],
        change="sum(step)",
        steps="collect_list(struct(offset_id, step)) FILTER (WHERE step IS NOT NULL)",
    )
    bucket_coverage = with_window_measures(
        buckets, ["job_name"], ["bucket"], opening=preceding_sum("change")
    )
    preceding_deltas = "filter(steps, bound -> bound.offset_id < offset_id)"
    row_coverage = project(
        project(rows, "*", _OFFSET_BUCKET).join(
            bucket_coverage, ["job_name", "bucket"]
        ),
        *rows.columns,
        cover=f"aggregate({preceding_deltas}, opening, (total, bound) -> total + bound.step)",
    )
    coverage_label = (
        "CASE WHEN cover = 1 THEN 'once' WHEN cover > 1 THEN 'repeated'"
        f" WHEN offset_id <= {lookup('job_name', progress.watermarks)} THEN 'missed'"
        " ELSE 'waiting' END AS coverage"
    )
    return aggregate(
        row_coverage,
        ["job_name", "load_date", coverage_label],
        n_rows="count(*)",
        first_offset_id="min(offset_id)",
        last_offset_id="max(offset_id)",
    )


def _get_backlogs(sources: JobSources, progress: JobProgress) -> dict[Job, DataFrame]:
    return {
        job: job.rows_between(rows, progress.watermarks[job.name])
        for job, rows in sources.items()
    }


def _to_history_rows(counts: DataFrame, progress: JobProgress) -> DataFrame:
    """Build history rows with contiguous offset ranges, ending each job with an empty batch."""
    initial_bounds = [
        {"job_name": name, "batch_id": 1, "from_id_exclusive": watermark}
        for name, watermark in progress.watermarks.items()
    ]
    schema = "job_name string, batch_id bigint, from_id_exclusive bigint"
    current_and_next_batches = project(
        counts,
        "job_name",
        "stack(2, batch_id, NULL, to_id_inclusive, rows_read, rows_written,"
        " batch_id + 1, to_id_inclusive, NULL, NULL, NULL)"
        " AS (batch_id, from_id_exclusive, to_id_inclusive, rows_read, rows_written)",
    )
    return aggregate(
        union_all(
            [
                current_and_next_batches,
                create_local_df(counts.sparkSession, initial_bounds, schema),
            ]
        ),
        _BATCH_KEYS,
        run_id=f"bigint({lookup('job_name', progress.next_run_ids)})",
        starting_from_id_exclusive=f"bigint({lookup('job_name', progress.watermarks)})",
        from_id_exclusive="max(from_id_exclusive)",
        to_id_inclusive="coalesce(max(to_id_inclusive), max(from_id_exclusive))",
        rows_read="nvl(max(rows_read), 0)",
        rows_written="nvl(max(rows_written), 0)",
    )
