"""Cleansed to curated, with batch semantics: upsert the last processed event and accumulate lineage."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from waybill.jobs.backlog import RunOptions, collect_counts, process_backlog
from waybill.jobs.lineage_rows import offload_lineage
from waybill.jobs.run_log import BatchCounts, RunLog
from waybill.operators.sizing import reusable, coalesce_if_small
from waybill.operators.upsert import upsert_with_key_pruning
from waybill.plans import curated
from waybill.plans.batches import Job, compute_curate_counts
from waybill.plans.curated import PRODUCT_KEY
from waybill.plans.events import stage, stage_unique_events, parse_cleansed_events
from waybill.session import materialize
from waybill.sources.warehouse import Transaction
from waybill.streams import STATUS, Stream
from waybill.tables import CUR_PRODUCT, CUR_SHIPMENT, CUR_STATUS, ROOT_KEY, Table


def curate(run_log: RunLog, job: Job, options: RunOptions) -> BatchCounts:
    """Merge a stream's cleansed backlog into the header table and the stream's detail table."""
    apply_batch = partial(_curate_batch, stream=job.stream, run_time=options.run_time)
    source_df = run_log.warehouse.read_spread(job.source)
    return process_backlog(run_log, job, source_df, apply_batch, options.batch_size)


def upsert_adding_lineage(
    transaction: Transaction, table: Table, rows: DataFrame
) -> None:
    """Upsert rows into a curated table, adding their lineage to that of the existing rows."""
    transaction.rewrite(
        table,
        lambda target_df: curated.merge_adding_lineage(table, target_df, rows),
        rows.select(*table.key),
    )


def _curate_batch(
    transaction: Transaction, cleansed: DataFrame, stream: Stream, run_time: datetime
) -> BatchCounts:
    events = offload_lineage(
        transaction, parse_cleansed_events(cleansed, stream), stream
    )
    if stream.name == STATUS.name:
        events, update_detail = materialize(events), _upsert_statuses
        headers_df = curated.build_header_rows([events], run_time)
    else:
        events, update_detail = (
            materialize(stage(reusable(events), [ROOT_KEY])),
            _replace_products,
        )
        headers_df = curated.build_staged_header_rows(events, run_time)
    if events.isEmpty():
        return BatchCounts()
    counts, *_ = transaction.together(
        [
            lambda: collect_counts(
                compute_curate_counts(coalesce_if_small(events), stream)
            ),
            partial(upsert_adding_lineage, transaction, CUR_SHIPMENT, headers_df),
            partial(update_detail, transaction, events, run_time),
        ]
    )
    return counts


def _upsert_statuses(
    transaction: Transaction, events: DataFrame, run_time: datetime
) -> None:
    def merge_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        updates_df = curated.build_status_rows(
            stage(source_df, CUR_STATUS.key), run_time
        )
        return curated.merge_adding_lineage(CUR_STATUS, target_df, updates_df)

    def build_inserts(source_df: DataFrame) -> DataFrame:
        return curated.build_status_rows(stage_unique_events(source_df), run_time)

    def upsert(target_df: DataFrame) -> DataFrame:
        return upsert_with_key_pruning(
            target_df, events, CUR_STATUS.key, merge_rows, build_inserts
        )

    transaction.rewrite(CUR_STATUS, upsert, events.select(*CUR_STATUS.key))


def _replace_products(
    transaction: Transaction, latest: DataFrame, run_time: datetime
) -> None:
    """Upsert each shipment's products and delete any missing from its latest event, a full snapshot."""
    updates_df = curated.build_product_updates(latest, run_time)
    shipment_keys_df = latest.select(ROOT_KEY)
    merge = partial(
        curated.merge_adding_lineage,
        CUR_PRODUCT,
        rows=updates_df,
        delete_unmatched=shipment_keys_df,
    )
    product_keys_df = curated.extract_product_keys(latest).select(PRODUCT_KEY)
    transaction.rewrite(CUR_PRODUCT, merge, product_keys_df, shipment_keys_df)
