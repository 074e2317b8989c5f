"""Build the curated layer as five models: two staging tables and three tables derived from them.

Unlike the curate job, models keep no run history. Each model's high-water mark is the maximum
offset in its own table, so it can be fully refreshed at any time. Header rows use the
model-specific merge rule.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from waybill.jobs.lineage_rows import offload_lineage
from waybill.operators.folding import get_latest_per_key
from waybill.operators.frames import aggregate, create_local_df, project
from waybill.operators.sizing import reusable
from waybill.plans import curated
from waybill.plans.events import (
    OFFSET_ORDER,
    merge_staged,
    stage,
    parse_cleansed_events,
)
from waybill.reports.quality import model_tests
from waybill.sources.warehouse import Snapshot, Transaction, Warehouse
from waybill.streams import PRODUCTS, STATUS, STREAMS, Stream
from waybill.tables import (
    CUR_PRODUCT,
    CUR_SHIPMENT,
    CUR_STATUS,
    CURATED_TABLES,
    ROOT_KEY,
    STAGED_PRODUCTS,
    STAGED_STATUS,
    Table,
)

logger = logging.getLogger(__name__)

STAGING_MODELS = (STAGED_PRODUCTS, STAGED_STATUS)
MODELS = (*STAGING_MODELS, *CURATED_TABLES)


class ModelTestResult(NamedTuple):
    """Overall pass/fail status of the model data tests, with one result row per test."""

    passed: bool
    outcomes: DataFrame


@dataclass(frozen=True)
class _BuildContext:
    """Transaction and options shared by all models in a build."""

    transaction: Transaction
    run_time: datetime
    full_refresh: bool
    up_to_offset: int | None

    def is_incremental(self, table: Table) -> bool:
        return not self.full_refresh and self.transaction.has_files(table)

    def staged_above(
        self, stream: Stream, watermark: int, *extra_columns: str
    ) -> DataFrame:
        """Build staging rows from the cleansed rows above a high-water mark."""
        upper_bound = (
            "true"
            if self.up_to_offset is None
            else f"raw_offset_id <= {self.up_to_offset}"
        )
        cleansed_df = self.transaction.read_spread(stream.cleansed)
        new_df = cleansed_df.filter(f"raw_offset_id > {watermark} AND {upper_bound}")
        events_df = offload_lineage(
            self.transaction,
            parse_cleansed_events(new_df, stream, *extra_columns),
            stream,
        )
        return stage(reusable(events_df), stream.staged.key)

    def staged_news(self, stream: Stream) -> DataFrame:
        """Return the stream's staging rows that are not yet loaded into its detail table."""
        staged_df = self.transaction.read(stream.staged)
        if not self.is_incremental(stream.detail):
            return staged_df
        watermark = high_water_marks(self.transaction, stream.detail)[stream]
        return staged_df.filter(f"raw_offset_id > {watermark}")

    def store(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *extra_keys: DataFrame,
    ) -> None:
        """Overwrite the table with `rows`, or merge them into it in an incremental run."""
        if self.is_incremental(table):
            affected_keys = (rows.select(*table.key), *extra_keys)
            self.transaction.rewrite(
                table, lambda existing_df: merge_fn(existing_df, rows), *affected_keys
            )
        else:
            self.transaction.replace(table, rows)


def build_models(
    warehouse: Warehouse,
    run_time: datetime,
    models: Iterable[Table] = MODELS,
    *,
    full_refresh: bool = False,
    up_to_offset: int | None = None,
) -> None:
    """Build the selected models in a single transaction, staging models first.

    Args:
        full_refresh: Rebuild from scratch instead of merging rows above the high-water marks.
        up_to_offset: Maximum cleansed offset to read, for backfilling a long history in steps.
    """
    selected_models = set(models)
    if unknown := selected_models.difference(MODELS):
        raise ValueError(f"no models: {sorted(table.name for table in unknown)}")
    with warehouse.transaction() as transaction:
        if full_refresh and selected_models == set(MODELS):
            for stream in STREAMS:
                transaction.clear(stream.lineage)
        context = _BuildContext(transaction, run_time, full_refresh, up_to_offset)
        for layer in (STAGING_MODELS, CURATED_TABLES):
            transaction.together(
                partial(_BUILDERS[t], context) for t in layer if t in selected_models
            )


def high_water_marks(tables: Snapshot, model: Table) -> dict[Stream, int]:
    """Return the maximum offset a curated model has loaded from each of its source streams."""
    if model is CUR_SHIPMENT:
        offset_columns = {stream: stream.header_offset for stream in STREAMS}
    else:
        offset_columns = {
            stream: "meta_raw_offset_id" for stream in STREAMS if stream.detail is model
        }
    return dict(zip(offset_columns, tables.greatest(model, *offset_columns.values())))


def summarize_pending_rows(
    tables: Snapshot, model: Table, stream: Stream, watermark: int
) -> DataFrame:
    """Return `n_rows` and `last_offset` for each group of cleansed rows pending the next build.

    An event that removes all lines from a shipment leaves no product row to record its offset.
    A shipment is therefore not counted as pending if it has no lines in its latest event and no
    rows in the product table.
    """
    new_df = tables.read(stream.cleansed).filter(f"raw_offset_id > {watermark}")
    if model is not CUR_PRODUCT:
        return project(new_df, n_rows="1L", last_offset="raw_offset_id")
    shipments_df = aggregate(
        parse_cleansed_events(new_df, stream),
        [ROOT_KEY],
        n_rows="count(*)",
        last_offset="max(raw_offset_id)",
        has_lines="max_by(size(lines) > 0, raw_offset_id)",
    )
    existing_df = project(
        tables.read(model).select(ROOT_KEY).distinct(), "*", has_rows="true"
    )
    joined_df = shipments_df.join(existing_df, ROOT_KEY, "left")
    return joined_df.filter("has_lines OR has_rows").select("n_rows", "last_offset")


def run_model_tests(tables: Snapshot) -> ModelTestResult:
    """Run the data tests of all five models. A failing test doesn't stop the others."""
    tests_df = model_tests({table: tables.read(table) for table in MODELS})
    outcomes = [row.asDict() for row in tests_df.collect()]
    n_failed = sum(outcome["n_failures"] > 0 for outcome in outcomes)
    if n_failed:
        logger.warning("the build failed %d of its %d tests", n_failed, len(outcomes))
    else:
        logger.info("the build passed its %d tests", len(outcomes))
    return ModelTestResult(
        n_failed == 0, create_local_df(tables.spark, outcomes, tests_df.schema.toDDL())
    )


def _build_staging(stream: Stream, context: _BuildContext) -> None:
    table, watermark = stream.staged, 0
    if context.is_incremental(table):
        [watermark] = context.transaction.greatest(table, "raw_offset_id")
    staged_df = context.staged_above(stream, watermark, "payload_cln")
    context.store(table, staged_df, partial(merge_staged, keys=table.key))


def _build_headers(context: _BuildContext) -> None:
    if context.is_incremental(CUR_SHIPMENT):
        watermarks = high_water_marks(context.transaction, CUR_SHIPMENT)
        staged_dfs = [
            context.staged_above(stream, watermark)
            for stream, watermark in watermarks.items()
        ]
        staged_dfs = context.transaction.together(
            partial(reusable, df) for df in staged_dfs
        )
    else:
        staged_dfs = [context.transaction.read(stream.staged) for stream in STREAMS]
    headers_df = curated.build_model_header_rows(staged_dfs, context.run_time)
    context.store(CUR_SHIPMENT, headers_df, curated.merge_model_headers)


def _build_statuses(context: _BuildContext) -> None:
    latest_df = get_latest_per_key(
        context.staged_news(STATUS), CUR_STATUS.key, OFFSET_ORDER
    )
    statuses_df = curated.build_status_rows(latest_df, context.run_time)
    context.store(CUR_STATUS, statuses_df, partial(curated.merge_replacing, CUR_STATUS))


def _build_products(context: _BuildContext) -> None:
    """Build products, deleting orphans of every staged shipment, even those from earlier runs."""
    products_df = curated.build_product_rows(
        context.staged_news(PRODUCTS), context.run_time
    )
    if not context.is_incremental(CUR_PRODUCT):
        context.transaction.replace(CUR_PRODUCT, products_df)
        return
    read_distinct = context.transaction.read_distinct
    orphan_keys = curated.find_orphan_keys(
        read_distinct(CUR_PRODUCT), read_distinct(STAGED_PRODUCTS)
    )
    merge_fn = partial(
        curated.merge_replacing, CUR_PRODUCT, delete_unmatched=orphan_keys
    )
    context.store(CUR_PRODUCT, products_df, merge_fn, orphan_keys)


_BUILDERS: dict[Table, Callable[[_BuildContext], None]] = {
    STAGED_PRODUCTS: partial(_build_staging, PRODUCTS),
    STAGED_STATUS: partial(_build_staging, STATUS),
    CUR_SHIPMENT: _build_headers,
    CUR_PRODUCT: _build_products,
    CUR_STATUS: _build_statuses,
}
