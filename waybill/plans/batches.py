"""Incremental job definitions, backlog batching and per-batch row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from waybill.functions.sql import literal
from waybill.operators.frames import aggregate, project, union_all
from waybill.operators.ordering import NumberedRows, number_rows
from waybill.streams import STATUS, STREAMS, Stream
from waybill.tables import ROOT_KEY, Table

DEFAULT_ENVIRONMENT = "dev"


@dataclass(frozen=True)
class Job:
    """A `cleanse` or `curate` job that loads one stream from one layer into the next."""

    stage: str
    stream: Stream
    environment: str = DEFAULT_ENVIRONMENT

    @property
    def name(self) -> str:
        """The `job_name` recorded in the run history."""
        return f"{self.stage}_{self.stream.name}_{self.environment}"

    @property
    def source(self) -> Table:
        return self.stream.raw if self.stage == "cleanse" else self.stream.cleansed

    @property
    def offset(self) -> str:
        """The source offset column tracked by the job's watermark."""
        return "offset_id" if self.stage == "cleanse" else "raw_offset_id"

    def rows_between(
        self, source: DataFrame, after: int, up_to: int | None = None
    ) -> DataFrame:
        """Filter the source to an offset range, using literal bounds to enable data skipping."""
        upper_bound = "true" if up_to is None else f"{self.offset} <= {up_to}"
        return source.filter(f"{self.offset} > {after} AND {upper_bound}")


class JobProgress(NamedTuple):
    """The highest ids in the run history, and watermarks keyed by job name.

    A job's watermark is the highest offset processed by a successful batch, or 0 if there is none.
    """

    last_history_id: int
    last_run_id: int
    watermarks: dict[str, int]

    @property
    def next_run_ids(self) -> dict[str, int]:
        """The next run id for each job, assuming the jobs start in `watermarks` order."""
        return {name: self.last_run_id + n for n, name in enumerate(self.watermarks, 1)}


def get_jobs(*stages: str, environment: str = DEFAULT_ENVIRONMENT) -> list[Job]:
    """Return both streams' jobs for the given stages, in execution order."""
    return [Job(stage, stream, environment) for stage in stages for stream in STREAMS]


def assign_backlog_batches(
    backlogs: Mapping[Job, DataFrame], batch_size: int
) -> NumberedRows:
    """Union the backlogs and add `job_name`, `offset_id`, `position` and `batch_id`.

    Batches are assigned by row position, so offset gaps don't reduce the batch size.
    """
    if batch_size < 1:
        raise ValueError(f"a batch holds at least one row, not {batch_size}")
    tagged = (
        project(
            rows,
            f"* EXCEPT ({job.offset})",
            offset_id=job.offset,
            job_name=literal(job.name),
        )
        for job, rows in backlogs.items()
    )
    numbered = number_rows(union_all(tagged), ["offset_id"], "job_name")
    batched = project(
        numbered.rows, "*", batch_id=f"(position - 1) DIV {batch_size} + 1"
    )
    return NumberedRows(batched, numbered.sizes)


def count_deliveries_per_event(
    raw: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the delivery count (`n_rows`) and highest offset (`last_offset`) per event id."""
    return aggregate(
        raw, [*group_cols, "event_id"], last_offset="max(offset_id)", n_rows="count(*)"
    )


def compute_cleanse_counts(
    events: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute a cleanse batch's run metrics from the output of `count_deliveries_per_event`.

    A cleanse batch writes one row per event id.
    """
    return aggregate(
        events,
        group_cols,
        to_id_inclusive="max(last_offset)",
        rows_read="sum(n_rows)",
        rows_written="count(*)",
    )


def compute_curate_counts(
    events: DataFrame, stream: Stream, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute a curate batch's run metrics: staged events read, header and detail rows written.

    Products events must already be deduplicated to the latest per shipment in the batch.
    """
    if stream.name == STATUS.name:
        staged_name = "event_name"
        detail_keys = "array(shipment_status_uuid)"
    else:
        staged_name = "''"
        detail_keys = "lines.shipment_product_uuid"

    # Count distinct header and detail keys in one pass. Each distinct name under a header key
    # corresponds to one staged event.
    keys = (
        f"concat(array(named_struct('is_header', true, 'id', {ROOT_KEY})),"
        f" transform({detail_keys}, id -> named_struct('is_header', false, 'id', id)))"
    )
    exploded = project(
        events, *group_cols, "raw_offset_id", f"inline({keys})", staged_name=staged_name
    )
    per_key = aggregate(
        exploded,
        [*group_cols, "is_header", "id"],
        last_offset="max(raw_offset_id)",
        n_staged="size(collect_set(if(is_header, staged_name, NULL)))",
    )
    return aggregate(
        per_key,
        group_cols,
        to_id_inclusive="max(last_offset)",
        rows_read="nvl(sum(n_staged), 0)",
        rows_written="count(*)",
    )
