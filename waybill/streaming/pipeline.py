"""Streaming pipeline from landing files through the raw, cleansed and curated layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from waybill.functions.sql import literal
from waybill.jobs.backlog import RunOptions, collect_counts
from waybill.jobs.cleanse import cleanse_batch
from waybill.jobs.curate import upsert_adding_lineage
from waybill.jobs.ingest import LoadResult, load_files, filter_unloaded_files
from waybill.jobs.lineage_rows import offload_lineage
from waybill.jobs.pipeline import run_pipeline
from waybill.jobs.run_log import Batch, read_progress
from waybill.operators.frames import project, union_all
from waybill.operators.lookups import key_set
from waybill.plans import curated
from waybill.plans.batches import (
    DEFAULT_ENVIRONMENT,
    Job,
    compute_curate_counts,
    get_jobs,
)
from waybill.plans.events import parse_raw_deliveries
from waybill.session import materialize
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.streaming.latest_events import LatestEvents, refresh_products
from waybill.streaming.runner import StreamingJob
from waybill.streams import PRODUCTS, STATUS, STREAMS, Stream
from waybill.tables import (
    CUR_SHIPMENT,
    CUR_STATUS,
    LATEST_PATH,
    PRODUCTS_EVENT_COLUMNS,
    ROOT_KEY,
    STATUS_EVENT_COLUMNS,
    Table,
)

_ARRIVAL_ORDER = ("arrived_at", LATEST_PATH)


def _make_arrival_state_table(
    name: str, columns: dict[str, str], key_columns: tuple[str, ...]
) -> LatestEvents:
    table = Table(
        name, columns | {"arrived_at": "timestamp"}, key_columns, aged_by="arrived_at"
    )
    return LatestEvents(table, _ARRIVAL_ORDER)


_LATEST_ARRIVALS = {
    STATUS: _make_arrival_state_table(
        "latest_status_arrivals", STATUS_EVENT_COLUMNS, CUR_STATUS.key
    ),
    PRODUCTS: _make_arrival_state_table(
        "latest_products_arrivals", PRODUCTS_EVENT_COLUMNS, (ROOT_KEY,)
    ),
}


def all_layers_job(
    environment: str = DEFAULT_ENVIRONMENT, streams: Sequence[Stream] = STREAMS
) -> StreamingJob:
    """Build a job that updates every layer as if the pipeline ran after each landing file.

    The curated tables therefore reflect every delivery, even if its event id is redelivered in
    the same micro-batch, and the last file to arrive wins regardless of read order. Each
    micro-batch is one commit, logged under the batch job names so they can take over at any time.
    """
    cleanse_jobs = get_jobs("cleanse", environment=environment)
    curate_jobs = get_jobs("curate", environment=environment)
    return StreamingJob(
        "all_layers",
        partial(_run_pipeline_batch, streams, cleanse_jobs, curate_jobs),
        logged_jobs=[job.name for job in cleanse_jobs + curate_jobs],
        prepare=partial(_process_backlogs, environment),
    )


def _process_backlogs(environment: str, warehouse: Warehouse) -> None:
    """Process rows from earlier loads before micro-batches advance the watermarks past them."""
    jobs = get_jobs("cleanse", "curate", environment=environment)
    watermarks = read_progress(warehouse, [job.name for job in jobs]).watermarks
    if any(
        warehouse.has_files(job.source)
        and watermarks[job.name] != warehouse.marks.get(job.stream.raw.name)
        for job in jobs
    ):
        options = RunOptions(environment=environment)
        run_pipeline(warehouse, stages=["cleanse", "curate"], options=options)


def _run_pipeline_batch(
    streams: Sequence[Stream],
    cleanse_jobs: Sequence[Job],
    curate_jobs: Sequence[Job],
    batch: Batch,
    files: DataFrame,
    run_time: datetime,
) -> None:
    transaction = batch.transaction
    new_files = filter_unloaded_files(transaction, files)
    load = load_files(
        transaction, new_files, run_time, streams, order=["arrived_at", "file_path"]
    )

    def run_cleanse(job: Job) -> None:
        raw_rows = _select_raw_rows(load, job).select(*job.source.columns)
        batch.counts[job.name] = cleanse_batch(
            transaction, raw_rows, job.stream, run_time
        )

    cleanse_tasks = [partial(run_cleanse, job) for job in cleanse_jobs]
    transaction.together(
        [*cleanse_tasks, partial(_curate_batch, batch, curate_jobs, load, run_time)]
    )


def _select_raw_rows(load: LoadResult, job: Job) -> DataFrame:
    accepted_rows = load.rows.filter(f"table_name = {literal(job.stream.raw.name)}")
    return project(accepted_rows, "*", offset_id="row_id")


def _curate_batch(
    batch: Batch, jobs: Sequence[Job], load: LoadResult, run_time: datetime
) -> None:
    """Curate from the raw deliveries, since the cleansed tables are deduplicated by event id."""
    transaction = batch.transaction

    def update_state(job: Job) -> tuple[Stream, DataFrame]:
        deliveries = parse_raw_deliveries(
            _select_raw_rows(load, job), job.stream, "arrived_at"
        )
        events = materialize(offload_lineage(transaction, deliveries, job.stream))
        _LATEST_ARRIVALS[job.stream].add(transaction, events)
        return job.stream, events

    events_by_stream = dict(
        transaction.together(partial(update_state, job) for job in jobs)
    )

    def record_counts(job: Job) -> None:
        batch.counts[job.name] = collect_counts(
            compute_curate_counts(events_by_stream[job.stream], job.stream)
        )

    transaction.together(
        [
            partial(
                _refresh_headers,
                transaction,
                union_all(events_by_stream.values()),
                run_time,
            ),
            partial(_refresh_statuses, transaction, events_by_stream[STATUS], run_time),
            partial(
                _refresh_products, transaction, events_by_stream[PRODUCTS], run_time
            ),
            *(partial(record_counts, job) for job in jobs),
        ]
    )


def _refresh_headers(
    transaction: Transaction, events: DataFrame, run_time: datetime
) -> None:
    shipment_keys = key_set(events.select(ROOT_KEY))
    latest_events = [
        state.of(transaction, shipment_keys) for state in _LATEST_ARRIVALS.values()
    ]
    updates = curated.build_header_rows(latest_events, run_time, _ARRIVAL_ORDER)
    upsert_adding_lineage(transaction, CUR_SHIPMENT, updates)


def _refresh_statuses(
    transaction: Transaction, events: DataFrame, run_time: datetime
) -> None:
    latest_events = _LATEST_ARRIVALS[STATUS].of(
        transaction, key_set(events.select(*CUR_STATUS.key))
    )
    upsert_adding_lineage(
        transaction, CUR_STATUS, curated.build_status_rows(latest_events, run_time)
    )


def _refresh_products(
    transaction: Transaction, events: DataFrame, run_time: datetime
) -> None:
    state = _LATEST_ARRIVALS[PRODUCTS]
    refresh_products(transaction, state, events, run_time, curated.merge_adding_lineage)
