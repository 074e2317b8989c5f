"""Lineage reports: rows per source file, source files per shipment, and rows lost between layers.

If the warehouse stores separate lineage rows, pass them as `lineage_rows`. Results are the same
as if their file paths were stored inline in the lineage lists.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from waybill.functions.lists import split_list, join_list
from waybill.functions.payloads import event_data_string
from waybill.functions.sql import literal
from waybill.operators.folding import reduce_per_key
from waybill.operators.frames import aggregate, project, union_all
from waybill.operators.sizing import reusable
from waybill.operators.skew import salted_join
from waybill.plans.batches import Job
from waybill.plans.lineage_references import (
    direct_file_paths_expr,
    resolve_lineage_references,
)
from waybill.tables import (
    CUR_PRODUCT,
    CUR_SHIPMENT,
    CUR_STATUS,
    EVENT_TYPE_LIST,
    LATEST_PATH,
    PATH_LIST,
    ROOT_KEY,
    SOURCE_PATH,
    Table,
)

_IDENTIFYING_COLUMNS = ("event_id", SOURCE_PATH)


def count_rows_by_source_file(
    curated: Mapping[Table, DataFrame], lineage_rows: DataFrame | None = None
) -> DataFrame:
    """Count the curated rows that reference each file, and those with it as their latest source."""
    rows = union_all(
        project(
            df,
            LATEST_PATH,
            PATH_LIST,
            table_name=literal(table.name),
            row_uuid=table.key[0],
        )
        for table, df in curated.items()
    )
    file_path_expr = f"explode(array_union({_inline_files_expr(lineage_rows)}, array({LATEST_PATH})))"
    file_refs = project(rows, f"* EXCEPT ({PATH_LIST})", file_path=file_path_expr)
    if lineage_rows is not None:
        file_refs = file_refs.unionByName(
            resolve_lineage_references(rows, lineage_rows)
        ).distinct()
    return aggregate(
        file_refs.filter("file_path != ''"),
        ["file_path"],
        n_shipments=f"count_if(table_name = {literal(CUR_SHIPMENT.name)})",
        n_products=f"count_if(table_name = {literal(CUR_PRODUCT.name)})",
        n_statuses=f"count_if(table_name = {literal(CUR_STATUS.name)})",
        n_latest=f"count_if(file_path = {LATEST_PATH})",
    )


def aggregate_lineage_by_shipment(
    curated: Mapping[Table, DataFrame], lineage_rows: DataFrame | None = None
) -> DataFrame:
    """Collect each shipment's distinct event types and paths from header, product and status rows."""
    shipment_rows = union_all(curated.values()).filter(f"{ROOT_KEY} IS NOT NULL")
    rows = project(
        shipment_rows,
        ROOT_KEY,
        "meta_source_tmst",
        n_rows="1L",
        event_types=split_list(EVENT_TYPE_LIST),
        paths=_inline_files_expr(lineage_rows),
    )
    if lineage_rows is not None:
        resolved = resolve_lineage_references(
            shipment_rows.select(ROOT_KEY, PATH_LIST), lineage_rows
        )
        resolved_paths = project(
            resolved, ROOT_KEY, event_types="array()", paths="array(file_path)"
        )
        rows = union_all([rows, resolved_paths])
    aggregated = reduce_per_key(
        rows,
        [ROOT_KEY],
        ["meta_source_tmst"],
        sets=["event_types", "paths"],
        ascending=True,
        totals={"n_rows": "sum"},
    )
    return project(
        aggregated,
        ROOT_KEY,
        "n_rows",
        meta_source_event_type_lst=f"nullif({join_list('event_types')}, '')",
        meta_source_file_path_lst=f"nullif({join_list('paths')}, '')",
        n_paths="bigint(size(paths))",
        meta_source_tmst="meta_source_tmst",
    )


def list_files_by_shipment(headers: DataFrame, lineage_rows: DataFrame) -> DataFrame:
    """Return one row per shipment and source file, from both header lists and lineage rows."""
    inline_paths = project(
        headers,
        "shipment_uuid",
        file_path=f"explode({direct_file_paths_expr(PATH_LIST)})",
    )
    return inline_paths.union(lineage_rows.select(ROOT_KEY, SOURCE_PATH)).distinct()


def find_rows_lost_in_cleansing(
    job: Job, processed: DataFrame, cleansed: DataFrame
) -> DataFrame:
    """Find raw rows in `processed` whose offset is not in the lineage of any cleansed row."""
    sources = project(
        processed,
        "offset_id",
        *_IDENTIFYING_COLUMNS,
        target="event_id",
        trace="string(offset_id)",
    )
    lineage = project(
        cleansed, "event_id", f"explode({split_list('raw_offset_id_lst')})"
    )
    return _find_lost_rows(job, sources, cleansed.select("event_id"), lineage)


def find_rows_lost_in_curating(
    job: Job, processed: DataFrame, headers: DataFrame, lineage_rows: DataFrame
) -> DataFrame:
    """Find cleansed rows in `processed` whose source file is not in their shipment's lineage."""
    shipment_key = event_data_string("payload_cln", "shipment_uuid")
    sources = project(
        processed,
        "raw_offset_id",
        *_IDENTIFYING_COLUMNS,
        target=shipment_key,
        trace=SOURCE_PATH,
    )
    lineage = list_files_by_shipment(headers, lineage_rows)
    return _find_lost_rows(
        job, reusable(sources), headers.select("shipment_uuid").distinct(), lineage
    )


def _inline_files_expr(lineage_rows: DataFrame | None) -> str:
    return (
        split_list(PATH_LIST)
        if lineage_rows is None
        else direct_file_paths_expr(PATH_LIST)
    )


def _find_lost_rows(
    job: Job, sources: DataFrame, targets: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Find source rows that have no matching lineage entry.

    Joining on exploded entries avoids copying or scanning a hot shipment's long lineage list.
    An anti join would be pushed below the parsing of the target key, which would then run twice.
    """
    traced = project(lineage.toDF("target", "trace"), "*", is_traced="true")
    unmatched = sources.join(traced, ["target", "trace"], "left").filter(
        "is_traced IS NULL"
    )
    target_keys = project(targets.toDF("target"), "*", has_target="true")
    return project(
        salted_join(unmatched, target_keys, ["target"], "left"),
        f"{literal(job.name)} AS job_name",
        f"{job.offset} AS offset_id",
        *_IDENTIFYING_COLUMNS,
        reason="if(has_target, 'not_in_lineage', 'no_target')",
    )
