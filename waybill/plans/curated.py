"""Curated layer: each shipment's header, current products and status history.

Two rules determine the source event for the header. The *batch rule* uses the last event
processed. The *model rule* uses the event with the latest event time, among the shipment's latest
products event and its latest status event for each event name.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from waybill.functions.lists import merge_lists
from waybill.functions.sql import literal
from waybill.operators.folding import get_latest_per_key
from waybill.operators.frames import project, union_all
from waybill.operators.lookups import semi_join
from waybill.operators.skew import salted_join
from waybill.operators.upsert import upsert
from waybill.plans.events import OFFSET_ORDER, stage
from waybill.streams import STATUS, STREAMS
from waybill.tables import (
    CUR_PRODUCT,
    CUR_SHIPMENT,
    CUR_STATUS,
    EVENT_COLUMNS,
    EVENT_TYPE_LIST,
    LATEST_PATH,
    PATH_LIST,
    ROOT_KEY,
    Table,
)

PRODUCT_KEY = "shipment_product_uuid"

# Batch rule ordering across both streams: products are processed after statuses.
PROCESSING_ORDER = (f"{EVENT_TYPE_LIST} != {literal(STATUS.name)}", "raw_offset_id")
# Model rule ordering: latest event time; ties prefer status over products, then the lowest offset.
EVENT_TIME_ORDER = (
    "event_tmst",
    f"{EVENT_TYPE_LIST} = {literal(STATUS.name)}",
    "-raw_offset_id",
)

_HEADER_OFFSET_COLUMNS = [stream.header_offset for stream in STREAMS]
# Target size of the product rows that a single task builds for one shipment.
BYTES_PER_SHARD = 32 * 2**20
# Up to this size, replicating a shipment's lineage list across its lines is cheaper than a join.
_MAX_INLINE_LINEAGE_BYTES = 2**16
_REPLICATED_LINEAGE_BYTES = f"nvl(bigint(size(lines)) * octet_length({PATH_LIST}), 0)"
_LINE_SOURCE_COLUMNS = (
    ROOT_KEY,
    LATEST_PATH,
    EVENT_TYPE_LIST,
    "event_tmst",
    *OFFSET_ORDER,
    "lines",
)
_AUDIT_TIMESTAMP_EXPRS = {
    "meta_insert_tmst": "old.meta_insert_tmst",
    "meta_update_tmst": "new.meta_update_tmst",
}


def build_header_rows(
    events: Sequence[DataFrame],
    run_time: datetime,
    order: Sequence[str] = OFFSET_ORDER,
    *,
    ascending: bool = False,
) -> DataFrame:
    """Build one header row per shipment from its latest event by `order`.

    Lineage lists (sorted according to `ascending`) and per-stream offsets cover all its events.
    The extra column `winning_status_offset` is null unless a status event was selected.
    """
    candidates = _build_header_candidates(
        union_all(events), rank=f"struct({', '.join(order)})"
    )
    offset_aggs = dict.fromkeys(_HEADER_OFFSET_COLUMNS, "max")
    latest = stage(
        candidates, [ROOT_KEY], ["rank"], ascending=ascending, totals=offset_aggs
    )
    return _to_header_rows(latest, run_time, ascending)


def build_staged_header_rows(latest: DataFrame, run_time: datetime) -> DataFrame:
    """Like `build_header_rows`, but skips aggregation for events already staged by shipment."""
    return _to_header_rows(_build_header_candidates(latest), run_time, ascending=False)


def _build_header_candidates(events: DataFrame, **extra_cols: str) -> DataFrame:
    offsets = {
        stream.header_offset: f"if({EVENT_TYPE_LIST} = {literal(stream.name)}, raw_offset_id, NULL)"
        for stream in STREAMS
    }
    status_offset = offsets[STATUS.header_offset]
    return project(
        events,
        *EVENT_COLUMNS,
        winning_status_offset=status_offset,
        **offsets,
        **extra_cols,
    )


def _to_header_rows(
    latest: DataFrame, run_time: datetime, ascending: bool
) -> DataFrame:
    event_type_exprs = ", ".join(
        f"nvl2({stream.header_offset}, {literal(stream.name)}, NULL)"
        for stream in sorted(
            STREAMS, key=lambda stream: stream.name, reverse=not ascending
        )
    )
    return _to_table_rows(
        CUR_SHIPMENT,
        latest,
        run_time,
        meta_source_event_type_lst=f"concat_ws(',', {event_type_exprs})",
        winning_status_offset="winning_status_offset",
    )


def build_model_header_rows(
    staged: Sequence[DataFrame], run_time: datetime
) -> DataFrame:
    """Build header rows from both streams' staged events using the model rule."""
    return build_header_rows(staged, run_time, EVENT_TIME_ORDER, ascending=True)


def build_status_rows(latest: DataFrame, run_time: datetime) -> DataFrame:
    """Build status rows from events already deduplicated by status key."""
    return _to_table_rows(CUR_STATUS, latest, run_time)


def explode_product_lines(events: DataFrame) -> DataFrame:
    """Explode products events into one row per line, with a zero-based `line_no`."""
    lines = project(
        events, "* EXCEPT (lines)", "posexplode_outer(lines) AS (line_no, line)"
    )
    return project(lines.filter("line_no IS NOT NULL"), "* EXCEPT (line)", "line.*")


def extract_product_keys(events: DataFrame) -> DataFrame:
    """Return the shipment key and product key of each line, without reading other columns."""
    product_keys = events.selectExpr(
        ROOT_KEY, f"explode_outer(lines.{PRODUCT_KEY}) AS {PRODUCT_KEY}"
    )
    return product_keys.filter(f"{PRODUCT_KEY} IS NOT NULL")


def build_product_rows(
    latest: DataFrame,
    run_time: datetime,
    order: Sequence[str] = OFFSET_ORDER,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Build product rows from each shipment's single `latest` event, optionally limited to `keys`.

    Duplicate keys resolve to the last line of the latest event. Every row repeats its shipment's
    full lineage list, so lines are deduplicated without the lists. The lists are joined back
    afterwards, sharded according to their total replicated size.
    """
    return _to_table_rows(
        CUR_PRODUCT, _deduplicate_lines(latest, order, keys), run_time
    )


def build_product_updates(
    latest: DataFrame,
    run_time: datetime,
    order: Sequence[str] = OFFSET_ORDER,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Like `build_product_rows`, but partitioned by product key to avoid a shuffle in the merge.

    Small lineage lists, the common case, stay inline through the partitioning shuffle. Lines with
    large lists are first deduplicated among themselves, then joined to their lists in shards.
    """
    sources = latest.select(*dict.fromkeys([*_LINE_SOURCE_COLUMNS, *order, PATH_LIST]))
    can_inline = f"{_REPLICATED_LINEAGE_BYTES} <= {min(_MAX_INLINE_LINEAGE_BYTES, BYTES_PER_SHARD)}"
    inlined = explode_product_lines(sources.filter(can_inline))
    sharded = _deduplicate_lines(sources.filter(f"NOT {can_inline}"), order).select(
        *inlined.columns
    )
    deduped = get_latest_per_key(
        inlined.union(sharded), [PRODUCT_KEY], [*order, "line_no"]
    )
    return _to_table_rows(
        CUR_PRODUCT, deduped if keys is None else semi_join(deduped, keys), run_time
    )


def _deduplicate_lines(
    latest: DataFrame, order: Sequence[str], keys: DataFrame | None = None
) -> DataFrame:
    sharded = project(
        latest,
        "*",
        n_shards=f"int({_REPLICATED_LINEAGE_BYTES} DIV {BYTES_PER_SHARD} + 1)",
    )
    lines = explode_product_lines(
        sharded.select(*dict.fromkeys([*_LINE_SOURCE_COLUMNS, *order, "n_shards"]))
    )
    candidates = lines if keys is None else semi_join(lines, keys)
    deduped = get_latest_per_key(candidates, [PRODUCT_KEY], [*order, "line_no"])
    lineage = project(
        sharded, ROOT_KEY, PATH_LIST, shard="explode(sequence(0, n_shards - 1))"
    )
    salted_lines = project(deduped, "*", shard="line_no % n_shards")
    return salted_lines.join(lineage.hint("merge"), [ROOT_KEY, "shard"])


def merge_adding_lineage(
    table: Table, stored: DataFrame, rows: DataFrame, **rules: Any
) -> DataFrame:
    """Upsert using the batch rule, accumulating lineage. `rules` are forwarded to `upsert`."""
    return upsert(
        stored,
        rows,
        table.key,
        combine=_build_lineage_merge_exprs(table, ascending=False),
        **rules,
    )


def merge_replacing(
    table: Table, stored: DataFrame, rows: DataFrame, **rules: Any
) -> DataFrame:
    """Upsert rows that have complete lineage, preserving only the stored insert timestamp."""
    return upsert(stored, rows, table.key, combine=_AUDIT_TIMESTAMP_EXPRS, **rules)


def merge_model_headers(stored: DataFrame, headers: DataFrame) -> DataFrame:
    """Upsert `build_model_header_rows` output without letting late events overwrite newer headers.

    The stored header is ranked by its event time and highest status offset. Nulls sort first in
    a struct, so a null time or status offset ranks lowest. On an exact tie, the new row is kept.
    """

    def rank_expr(time_col: str, status_offset_col: str) -> str:
        return (
            f"named_struct('time', {time_col}, 'lowest_offset', -{status_offset_col})"
        )

    new = rank_expr("new.meta_source_tmst", "new.winning_status_offset")
    old = rank_expr("old.meta_source_tmst", f"old.{STATUS.header_offset}")
    merge_exprs = _build_lineage_merge_exprs(CUR_SHIPMENT, ascending=True) | {
        ROOT_KEY: f"new.{ROOT_KEY}"
    }
    return upsert(
        stored,
        headers,
        CUR_SHIPMENT.key,
        combine=merge_exprs,
        replace_if=f"{new} >= {old}",
    )


def find_orphan_keys(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """For shipments in `latest`, return stored product keys that appear in no `latest` event."""
    keys = stored.select(PRODUCT_KEY, ROOT_KEY)
    shipments = latest.select(ROOT_KEY)
    candidate_keys = salted_join(keys, shipments, [ROOT_KEY], "left_semi")
    return candidate_keys.join(
        extract_product_keys(latest), PRODUCT_KEY, "left_anti"
    ).select(PRODUCT_KEY)


def _build_lineage_merge_exprs(table: Table, ascending: bool) -> dict[str, str]:
    is_header = table is CUR_SHIPMENT
    merge_exprs = dict(_AUDIT_TIMESTAMP_EXPRS)
    for name in [PATH_LIST, EVENT_TYPE_LIST] if is_header else [PATH_LIST]:
        merge_exprs[name] = merge_lists(
            f"old.{name}", f"new.{name}", ascending=ascending
        )
    if is_header:
        merge_exprs |= {
            name: f"greatest(old.{name}, new.{name})" for name in _HEADER_OFFSET_COLUMNS
        }
    return merge_exprs


def _to_table_rows(
    table: Table, rows: DataFrame, run_time: datetime, **overrides: str
) -> DataFrame:
    col_exprs = {
        "shipment_uuid": ROOT_KEY,
        "meta_source_tmst": "event_tmst",
        "meta_raw_offset_id": "raw_offset_id",
        **dict.fromkeys(_AUDIT_TIMESTAMP_EXPRS, literal(run_time)),
    }
    return project(
        rows,
        **({name: col_exprs.get(name, name) for name in table.columns} | overrides),
    )
