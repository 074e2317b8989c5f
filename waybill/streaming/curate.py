"""Streaming jobs that update the curated tables from cleansed rows, regardless of read order.

The header and products jobs derive their output from their own event state, so their source
must contain the full history of cleansed rows.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from waybill.jobs.lineage_rows import offload_lineage
from waybill.jobs.run_log import Batch
from waybill.operators.frames import union_all
from waybill.operators.lookups import key_set
from waybill.operators.sizing import reusable
from waybill.plans import curated
from waybill.plans.events import stage, parse_cleansed_events
from waybill.plans.validation import filter_by_streams
from waybill.session import materialize
from waybill.streaming.latest_events import LatestEvents, refresh_products
from waybill.streaming.runner import StreamingJob
from waybill.streams import PRODUCTS, STATUS, STREAMS, Stream
from waybill.tables import CUR_SHIPMENT, CUR_STATUS, ROOT_KEY


def _make_state_table(name: str, stream: Stream) -> LatestEvents:
    """Define a job-specific state table with the stream's staging schema, minus the payload."""
    columns = {
        column: sql_type
        for column, sql_type in stream.staged.columns.items()
        if column != "payload_cln"
    }
    return LatestEvents(replace(stream.staged, name=name, columns=columns))


_HEADER_CANDIDATES = {
    stream: _make_state_table(f"header_candidates_{stream.name}", stream)
    for stream in STREAMS
}
_LATEST_ALLOCATIONS = _make_state_table("latest_allocations", PRODUCTS)


def header_job() -> StreamingJob:
    """Build a job that updates `cur_shipment` from both cleansed streams using the model rule."""
    return StreamingJob("curate_header", _update_headers)


def products_job() -> StreamingJob:
    """Build a job that syncs `cur_shipment_product` with each shipment's highest-offset event."""
    return StreamingJob("curate_products", _update_products)


def status_job() -> StreamingJob:
    """Keep `cur_shipment_status` current; each key's highest-offset event wins."""
    return StreamingJob("curate_status", _update_statuses)


def _extract_events(batch: Batch, cleansed: DataFrame, stream: Stream) -> DataFrame:
    events = parse_cleansed_events(filter_by_streams(cleansed, [stream]), stream)
    return offload_lineage(batch.transaction, events, stream)


def _update_headers(batch: Batch, cleansed: DataFrame, run_time: datetime) -> None:
    transaction = batch.transaction

    def update_state(stream: Stream) -> DataFrame:
        events = materialize(_extract_events(batch, cleansed, stream))
        _HEADER_CANDIDATES[stream].add(transaction, events)
        return events.select(ROOT_KEY)

    shipment_keys = key_set(
        union_all(transaction.together(partial(update_state, s) for s in STREAMS))
    )
    candidates = [
        state.of(transaction, shipment_keys) for state in _HEADER_CANDIDATES.values()
    ]
    updates = curated.build_model_header_rows(candidates, run_time)
    transaction.rewrite(
        CUR_SHIPMENT,
        lambda existing: curated.merge_replacing(CUR_SHIPMENT, existing, updates),
        shipment_keys.toDF(*CUR_SHIPMENT.key),
    )


def _update_products(batch: Batch, cleansed: DataFrame, run_time: datetime) -> None:
    events = materialize(_extract_events(batch, cleansed, PRODUCTS))
    _LATEST_ALLOCATIONS.add(batch.transaction, events)
    refresh_products(batch.transaction, _LATEST_ALLOCATIONS, events, run_time)


def _update_statuses(batch: Batch, cleansed: DataFrame, run_time: datetime) -> None:
    events = reusable(_extract_events(batch, cleansed, STATUS))
    updates = curated.build_status_rows(stage(events, CUR_STATUS.key), run_time)
    is_newer = "new.meta_raw_offset_id > nvl(old.meta_raw_offset_id, 0)"
    batch.transaction.rewrite(
        CUR_STATUS,
        lambda existing: curated.merge_adding_lineage(
            CUR_STATUS, existing, updates, replace_if=is_newer
        ),
        events.select(*CUR_STATUS.key),
    )
