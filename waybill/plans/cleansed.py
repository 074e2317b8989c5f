"""Cleansed layer: one row per event id, with surrogate keys in the payload and delivery lineage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from waybill.functions.lists import split_list, join_list, sorted_union
from waybill.functions.sql import literal
from waybill.operators.folding import reduce_per_key
from waybill.operators.frames import project
from waybill.operators.upsert import upsert
from waybill.plans.keyed_payloads import with_keyed_payload
from waybill.streams import Stream
from waybill.tables import PATH_LIST, SOURCE_PATH


def cleanse_deliveries(
    raw: DataFrame,
    stream: Stream,
    run_time: datetime,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Cleanse raw rows, keeping the latest delivery per event id and the lineage of all of them.

    Pass `key_sizes` to reuse precomputed `n_rows` counts per event id.
    """
    events = reduce_per_key(
        _with_lineage_arrays(raw),
        ["event_id"],
        ["offset_id"],
        sets=["paths", "offsets"],
        ascending=False,
        key_sizes=key_sizes,
    )
    return _to_cleansed_rows(events, stream, run_time)


def cleanse_unique_deliveries(
    raw: DataFrame, stream: Stream, run_time: datetime
) -> DataFrame:
    """Like `cleanse_deliveries`, but assumes unique event ids and avoids the shuffle."""
    return _to_cleansed_rows(_with_lineage_arrays(raw), stream, run_time)


def _with_lineage_arrays(raw: DataFrame) -> DataFrame:
    return project(raw, "*", paths=f"array({SOURCE_PATH})", offsets="array(offset_id)")


def _to_cleansed_rows(
    events: DataFrame, stream: Stream, run_time: datetime
) -> DataFrame:
    return project(
        with_keyed_payload(events, stream),
        "event_id",
        "event_tmst",
        "event_name",
        "event_type",
        "payload_cln",
        SOURCE_PATH,
        raw_offset_id="offset_id",
        raw_offset_id_lst=join_list("offsets"),
        meta_insert_tmst=literal(run_time),
        meta_update_tmst=literal(run_time),
        **_build_path_columns("paths"),
    )


def merge_newer(stored: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Upsert rows known to be newer than the stored ones, prepending their offsets to the list."""
    offsets = "concat_ws(',', new.raw_offset_id_lst, nullif(old.raw_offset_id_lst, ''))"
    return upsert(stored, cleansed, ["event_id"], combine=_build_merge_exprs(offsets))


def merge_in_any_order(stored: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Upsert rows that may be late or replayed.

    The row with the higher offset is kept, and the offset list is deduplicated.
    """
    old_offsets, new_offsets = (
        f"cast({split_list(f'{alias}.raw_offset_id_lst')} AS array<bigint>)"
        for alias in ("old", "new")
    )
    return upsert(
        stored,
        cleansed,
        ["event_id"],
        combine=_build_merge_exprs(
            join_list(sorted_union(old_offsets, new_offsets, ascending=False))
        ),
        replace_if="new.raw_offset_id > old.raw_offset_id",
    )


def _build_merge_exprs(offset_list: str) -> dict[str, str]:
    old_paths, new_paths = (
        f"coalesce({alias}.meta_source_file_paths, {split_list(f'{alias}.{PATH_LIST}')})"
        for alias in ("old", "new")
    )
    return {
        "raw_offset_id_lst": offset_list,
        "meta_insert_tmst": "old.meta_insert_tmst",
        "meta_update_tmst": "new.meta_update_tmst",
        **_build_path_columns(sorted_union(old_paths, new_paths, ascending=False)),
    }


def _build_path_columns(paths: str) -> dict[str, str]:
    return {
        PATH_LIST: join_list(paths),
        "meta_source_file_paths": f"if(contains(array_join({paths}, ''), ','), {paths}, NULL)",
    }
