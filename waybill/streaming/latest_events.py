"""State for the streaming curate jobs: the latest event per key, regardless of read order.

The curated rows alone are not sufficient state. If a header's source event is superseded by one
with an earlier timestamp, or a shipment drops a product key it shared with another shipment, the
row must fall back to a previously replaced event.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from waybill.operators.lookups import key_set, bloom_semi_join
from waybill.operators.sizing import reusable
from waybill.plans import curated
from waybill.plans.curated import PRODUCT_KEY, extract_product_keys
from waybill.plans.events import OFFSET_ORDER, merge_staged, stage
from waybill.sources.warehouse import Transaction
from waybill.tables import CUR_PRODUCT, ROOT_KEY, Table


@dataclass(frozen=True)
class LatestEvents:
    """A state table of staged events and the ordering columns that determine the latest event."""

    table: Table
    order: Sequence[str] = OFFSET_ORDER

    def add(self, transaction: Transaction, events: DataFrame) -> None:
        """Upsert typed events. Events older than the stored ones only contribute lineage."""
        key_columns = self.table.key
        staged = stage(events, key_columns, self.order)
        transaction.rewrite(
            self.table,
            lambda existing: merge_staged(existing, staged, key_columns, self.order),
            events.select(*key_columns),
        )

    def of(self, transaction: Transaction, keys: DataFrame) -> DataFrame:
        """Return the stored events that match `keys`, a DataFrame built by `key_set`."""
        return transaction.read_matching(self.table, keys)


def refresh_products(
    transaction: Transaction,
    state: LatestEvents,
    events: DataFrame,
    run_time: datetime,
    merge_fn: Callable[..., DataFrame] = curated.merge_replacing,
) -> None:
    """Recompute the rows for all product keys in `events` or already stored for their shipments.

    Each key takes its latest current product line across all shipments, or is deleted if it has
    none. `events` must already be merged into `state`. Only keys are read for unrelated shipments.
    """
    existing_products = transaction.read_matching(
        CUR_PRODUCT, key_set(events.select(ROOT_KEY))
    )
    affected_keys = key_set(
        existing_products.select(PRODUCT_KEY).union(
            extract_product_keys(events).select(PRODUCT_KEY)
        )
    )
    matched_keys = bloom_semi_join(
        extract_product_keys(transaction.read(state.table)), affected_keys
    )
    candidate_events = reusable(
        state.of(transaction, key_set(matched_keys.select(ROOT_KEY)))
    )
    updates = curated.build_product_updates(
        candidate_events, run_time, state.order, affected_keys
    )
    apply_updates = partial(
        merge_fn, CUR_PRODUCT, rows=updates, delete_unmatched=affected_keys
    )
    transaction.rewrite(CUR_PRODUCT, apply_updates, affected_keys)
