"""Row-based lineage for shipments with too many source files to store in a list column.

A lineage list is a single column value: it is limited to 2 GB and rewritten whenever it grows. That
is fine for a real shipment, but not for a hot key such as a placeholder id shared by many events.
Such shipments can be registered in the warehouse. Every curation job then appends their file paths
to the stream's lineage table and adds only a reference to those rows to the lists; see
`waybill.plans.lineage_references`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.lists import split_list
from waybill.functions.payloads import BUSINESS_ID
from waybill.operators.frames import aggregate, assign, project, union_all
from waybill.operators.lookups import key_set, anti_join_existing
from waybill.plans.lineage_references import build_lineage_references, series_expr
from waybill.session import materialize
from waybill.sources.warehouse import Snapshot, Transaction, Warehouse
from waybill.streams import STREAMS, Stream
from waybill.tables import PATH_LIST, UNLISTED_SHIPMENTS


def find_hot_shipments(snapshot: Snapshot, file_threshold: int) -> DataFrame:
    """Return the business ids with more than `file_threshold` files in the raw tables."""
    raw_df = union_all(snapshot.read_spread(stream.raw) for stream in STREAMS)
    counts_df = aggregate(
        raw_df, [f"{BUSINESS_ID} AS shipment_business_id"], n_files="count(*)"
    )
    return counts_df.filter(f"n_files > {file_threshold}")


def enable_row_lineage(warehouse: Warehouse, shipments_df: DataFrame) -> None:
    """From now on, record the files of these values of `shipment_business_id` as rows."""
    with warehouse.transaction() as transaction:
        registered_df = transaction.read(UNLISTED_SHIPMENTS)
        transaction.replace(
            UNLISTED_SHIPMENTS,
            registered_df.union(shipments_df.select(*registered_df.columns)).distinct(),
        )


def offload_lineage(
    transaction: Transaction, events_df: DataFrame, stream: Stream
) -> DataFrame:
    """Append the file paths of registered shipments to the lineage table, skipping existing rows.

    Returns all events, with the path list replaced by a reference for registered shipments.
    """
    if not transaction.has_files(UNLISTED_SHIPMENTS):
        return events_df
    registered_df = project(
        key_set(transaction.read(UNLISTED_SHIPMENTS)), "*", as_rows="true"
    )
    joined_df = events_df.join(registered_df, list(UNLISTED_SHIPMENTS.key), "left")
    flagged_df = materialize(
        project(
            joined_df,
            *events_df.columns,
            series=f"if(as_rows, {series_expr(stream)}, NULL)",
        )
    )
    offloaded_df = flagged_df.filter("series IS NOT NULL")
    path_expr = f"explode(array_distinct({split_list(PATH_LIST)}))"
    existing_keys_df = transaction.read(stream.lineage).select(*stream.lineage.key)
    new_df = anti_join_existing(
        project(offloaded_df, "*", meta_source_file_path=path_expr), existing_keys_df
    )
    transaction.append(stream.lineage, new_df)
    with_refs_df = flagged_df.join(
        key_set(build_lineage_references(offloaded_df)), "series", "left"
    )
    return assign(with_refs_df, **{PATH_LIST: f"nvl(reference, {PATH_LIST})"}).select(
        *events_df.columns
    )


def read_lineage_rows(snapshot: Snapshot) -> DataFrame | None:
    """Return the lineage rows of both streams, or None if both lineage tables are empty."""
    lineage_tables = [
        stream.lineage for stream in STREAMS if snapshot.has_files(stream.lineage)
    ]
    return union_all(map(snapshot.read, lineage_tables)) if lineage_tables else None
