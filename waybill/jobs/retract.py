"""Retract a bad delivery from every layer and restore the records it superseded."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from waybill.jobs.lineage_rows import offload_lineage
from waybill.jobs.repairs import delete_loaded_rows
from waybill.jobs.run_log import read_progress
from waybill.operators.frames import project, union_all
from waybill.operators.lookups import key_set, bloom_semi_join
from waybill.operators.upsert import upsert
from waybill.plans import curated
from waybill.plans.batches import DEFAULT_ENVIRONMENT, Job, get_jobs
from waybill.plans.cleansed import cleanse_deliveries
from waybill.plans.curated import PRODUCT_KEY, extract_product_keys
from waybill.plans.events import stage, parse_raw_deliveries, parse_cleansed_events
from waybill.session import materialize
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.streams import PRODUCTS, STATUS, STREAMS, Stream
from waybill.tables import CUR_PRODUCT, CUR_SHIPMENT, CUR_STATUS, ROOT_KEY, Table

logger = logging.getLogger(__name__)


def retract_files(
    warehouse: Warehouse,
    files: DataFrame,
    run_time: datetime,
    environment: str = DEFAULT_ENVIRONMENT,
) -> dict[str, int]:
    """Retract the files listed in `file_path` from all layers, as if they were never ingested.

    Deletes their raw and quarantine rows, re-cleanses the affected event ids from the remaining
    raw rows, and rebuilds the affected shipments from all their cleansed rows using the batch
    merge rule. Offsets, watermarks and the backlog are unchanged. The operation is atomic and
    idempotent. Returns the number of deleted rows per table.

    If the curated layer is built by the models, run a full refresh afterwards.
    """
    paths = key_set(project(files, meta_source_file_path="file_path"))
    jobs = get_jobs("cleanse", "curate", environment=environment)
    watermarks = read_progress(warehouse, [job.name for job in jobs]).watermarks

    with warehouse.transaction() as transaction:

        def read_processed_rows(stage_name: str, stream: Stream) -> DataFrame:
            job = Job(stage_name, stream, environment)
            return job.rows_between(
                transaction.read(job.source), 0, watermarks[job.name]
            )

        def recleanse_events(stream: Stream) -> DataFrame:
            """Re-cleanse affected events; return each delivery's shipment key, retracted or not."""
            event_ids = key_set(
                warehouse.read_matching(stream.raw, paths).select("event_id")
            )
            cleansed_df = cleanse_deliveries(
                bloom_semi_join(read_processed_rows("cleanse", stream), event_ids),
                stream,
                run_time,
            )
            _replace(transaction, stream.cleansed, cleansed_df, event_ids)
            deliveries_df = warehouse.read_matching(stream.raw, event_ids)
            return parse_raw_deliveries(deliveries_df, stream).select(ROOT_KEY)

        deleted_counts = delete_loaded_rows(transaction, paths)
        if any(deleted_counts[stream.raw.name] for stream in STREAMS):
            affected_keys = transaction.together(
                partial(recleanse_events, s) for s in STREAMS
            )
            events = {
                stream: parse_cleansed_events(
                    read_processed_rows("curate", stream), stream
                )
                for stream in STREAMS
            }
            _rebuild_curated(
                transaction, events, key_set(union_all(affected_keys)), run_time
            )
    logger.info("withdrew %d rows: %s", sum(deleted_counts.values()), deleted_counts)
    return deleted_counts


def _rebuild_curated(
    transaction: Transaction,
    all_events: Mapping[Stream, DataFrame],
    shipment_keys: DataFrame,
    run_time: datetime,
) -> None:
    def load_events(stream: Stream, keys: DataFrame) -> DataFrame:
        matched_df = bloom_semi_join(all_events[stream], keys)
        return materialize(offload_lineage(transaction, matched_df, stream))

    def reset_lineage_and_load(stream: Stream) -> DataFrame:
        if transaction.has_files(stream.lineage):
            transaction.delete(stream.lineage, shipment_keys)
        return load_events(stream, shipment_keys)

    events = dict(
        zip(
            STREAMS,
            transaction.together(partial(reset_lineage_and_load, s) for s in STREAMS),
        )
    )

    def replace_products() -> None:
        """Rebuild the shipments' old and new product keys, which may belong to other shipments."""
        existing_keys = transaction.read_matching(CUR_PRODUCT, shipment_keys).select(
            PRODUCT_KEY
        )
        affected_keys = key_set(
            existing_keys.union(
                extract_product_keys(events[PRODUCTS]).select(PRODUCT_KEY)
            )
        )
        candidates_df = bloom_semi_join(
            extract_product_keys(all_events[PRODUCTS]), affected_keys
        )
        latest_df = stage(
            load_events(PRODUCTS, key_set(candidates_df.select(ROOT_KEY))), [ROOT_KEY]
        )
        products_df = curated.build_product_rows(
            materialize(latest_df), run_time, keys=affected_keys
        )
        _replace(transaction, CUR_PRODUCT, products_df, affected_keys)

    headers_df = curated.build_header_rows(
        list(events.values()), run_time, curated.PROCESSING_ORDER
    )
    statuses_df = curated.build_status_rows(
        stage(events[STATUS], CUR_STATUS.key), run_time
    )
    transaction.together(
        [
            partial(_replace, transaction, CUR_SHIPMENT, headers_df, shipment_keys),
            partial(_replace, transaction, CUR_STATUS, statuses_df, shipment_keys),
            replace_products,
        ]
    )


def _replace(
    transaction: Transaction, table: Table, rows: DataFrame, scope: DataFrame
) -> None:
    """Replace the rows matching the `scope` key set. Existing keys keep their insert timestamp."""
    merge_exprs = {"meta_insert_tmst": "old.meta_insert_tmst"}
    merge_fn = partial(
        upsert,
        updates=rows,
        keys=table.key,
        combine=merge_exprs,
        delete_unmatched=scope,
    )
    transaction.rewrite(table, merge_fn, scope)
