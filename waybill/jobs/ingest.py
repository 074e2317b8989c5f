"""Landing to raw: validate each file once, append valid files to raw and quarantine the rest."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from waybill.functions.schema_check import check_schema
from waybill.functions.sql import literal, lookup
from waybill.operators.frames import aggregate, project, union_all
from waybill.operators.lookups import anti_join_existing
from waybill.operators.ordering import NumberedRows, number_rows
from waybill.operators.sizing import is_small, get_target_partition_count
from waybill.plans import validation
from waybill.sources.archive import Archive
from waybill.sources.landing import DAY_FOLDER_EXPR, get_read_task_count
from waybill.sources.warehouse import Snapshot, Transaction, Warehouse
from waybill.streams import STREAMS, Stream, resolve_streams
from waybill.tables import LANDING_FILES, QUARANTINE, SOURCE_PATH, Table

logger = logging.getLogger(__name__)

ContentReader = Callable[[DataFrame], DataFrame]

_MAX_PATH_RANGES = 32


@dataclass(frozen=True)
class LoadResult:
    """The rows appended by a load.

    Attributes:
        ids: the range of ids assigned to the new rows in each table.
        rows: the appended rows, each with its `table_name` and its id as `row_id`.
    """

    ids: dict[Table, range]
    rows: DataFrame

    @property
    def n_processed(self) -> int:
        return sum(map(len, self.ids.values()))

    @property
    def n_quarantined(self) -> int:
        return len(self.ids.get(QUARANTINE, ()))

    @property
    def n_accepted(self) -> int:
        return self.n_processed - self.n_quarantined

    def appended(self, snapshot: Snapshot, table: Table) -> DataFrame:
        """Read the rows that this load appended to `table`."""
        ids, [key] = self.ids[table], table.key
        return snapshot.read(table).filter(
            f"{key} >= {ids.start} AND {key} < {ids.stop}"
        )


def ingest(
    warehouse: Warehouse,
    files_df: DataFrame,
    run_time: datetime,
    streams: Iterable[Stream | str] = STREAMS,
    read_content: ContentReader | None = None,
) -> LoadResult:
    """Load the given streams' landing files that have not been loaded yet.

    Raw and quarantine rows are committed atomically, and those tables also record which files have
    been loaded, so the load is idempotent and can be restarted at any point.

    Args:
        files_df: rows with `file_path`, `event_type` and `content`.
        read_content: adds `content` if `files_df` is only a listing, so only new files are read.
    """
    selected_streams = resolve_streams(streams)
    with warehouse.transaction() as transaction:
        new_df = filter_unloaded_files(transaction, files_df, selected_streams)
        return load_files(
            transaction, new_df, run_time, selected_streams, read_content=read_content
        )


def reprocess_days(
    warehouse: Warehouse,
    files_df: DataFrame,
    start_date: date,
    end_date: date,
    run_time: datetime,
    streams: Sequence[Stream] = STREAMS,
) -> LoadResult:
    """Load all files in an inclusive range of date partitions, even if already loaded."""
    in_range_df = files_df.filter(
        f"dt BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )
    with warehouse.transaction() as transaction:
        return load_files(transaction, in_range_df, run_time, streams)


def archive_files(
    archive: Archive,
    files_df: DataFrame,
    streams: Sequence[Stream] = STREAMS,
    read_content: ContentReader | None = None,
) -> None:
    """Write the streams' valid files to the archive folders and invalid files to quarantine folders.

    Paths that are already stored are skipped, so an interrupted call is safe to retry.
    """
    new_df = anti_join_existing(
        validation.filter_by_streams(files_df, streams),
        archive.read().select("file_path"),
    )
    validated_df = validation.with_validation_errors(
        read_content(new_df) if read_content else new_df, streams
    )
    destination = f"if({validation.IS_VALID}, 'archive', 'quarantine')"
    archive.append(
        project(validated_df, *LANDING_FILES.columns, destination=destination)
    )


def get_loaded_paths(
    snapshot: Snapshot,
    streams: Sequence[Stream] = STREAMS,
    *,
    with_destination: bool = False,
) -> DataFrame:
    """Return each `event_type` paired with every `file_path` in its raw table or the quarantine.

    The optional `destination` column is `archive` for raw paths and `quarantine` for the others.
    """
    stream_names = ", ".join(literal(stream.name) for stream in streams)
    event_type_by_table = {QUARANTINE: f"explode(array({stream_names}))"}
    event_type_by_table |= {stream.raw: literal(stream.name) for stream in streams}
    paths_df = union_all(
        project(
            snapshot.read(table),
            event_type=event_type,
            file_path=SOURCE_PATH,
            destination=literal("quarantine" if table is QUARANTINE else "archive"),
        )
        for table, event_type in event_type_by_table.items()
    )
    return paths_df if with_destination else paths_df.drop("destination")


def filter_unloaded_files(
    snapshot: Snapshot, files_df: DataFrame, streams: Sequence[Stream] = STREAMS
) -> DataFrame:
    """Return the files that have not been loaded yet."""
    return anti_join_existing(
        files_df, prune_known_paths(files_df, get_loaded_paths(snapshot, streams))
    )


def prune_known_paths(files_df: DataFrame, known_paths_df: DataFrame) -> DataFrame:
    """Filter known paths to the path ranges that `files_df` spans in each date partition.

    The result may include paths outside those ranges. Tables are written in path order, so data
    skipping avoids scanning most of a long history.
    """
    if is_small(known_paths_df):
        return known_paths_df
    daily_ranges_df = aggregate(
        files_df, [DAY_FOLDER_EXPR], first="min(file_path)", last="max(file_path)"
    )
    daily_ranges = sorted(daily_ranges_df.select("first", "last").collect())
    chunk_size = len(daily_ranges) // _MAX_PATH_RANGES + 1
    chunks = (
        daily_ranges[start : start + chunk_size]
        for start in range(0, len(daily_ranges), chunk_size)
    )
    bounds = ((chunk[0].first, max(day.last for day in chunk)) for chunk in chunks)
    predicates = [
        f"file_path BETWEEN {literal(first)} AND {literal(last)}"
        for first, last in bounds
    ]
    return known_paths_df.filter(" OR ".join(predicates) or "false")


def load_files(
    transaction: Transaction,
    files_df: DataFrame,
    run_time: datetime,
    streams: Sequence[Stream] = STREAMS,
    order: Sequence[str] = ("file_path",),
    read_content: ContentReader | None = None,
) -> LoadResult:
    """Append the streams' files to their raw tables or the quarantine, assigning ids in `order`."""
    for stream in streams:
        check_schema(stream.event_format)

    def validate_and_route(listing_df: DataFrame) -> DataFrame:
        content_df = read_content(listing_df) if read_content else listing_df
        return project(
            validation.with_event_header(
                validation.with_validation_errors(content_df, streams)
            ),
            "* EXCEPT (content, faults)",
            payload="content",
            rules=validation.BROKEN_RULES,
            error_message=validation.ERROR_TEXT,
            table_name=destination_table(streams),
        )

    input_df = validation.filter_by_streams(files_df, streams)
    n_partitions = (
        get_read_task_count(input_df)
        if read_content
        else get_target_partition_count(input_df)
    )
    numbered = number_rows(
        input_df, order, "table_name", validate_and_route, n_partitions
    )
    output_df = project(
        numbered.rows,
        "*",
        meta_source_file_path="file_path",
        meta_insert_tmst=literal(run_time),
        traceback_message="NULL",
    )
    tables = [*(stream.raw for stream in streams), QUARANTINE]
    result = append_with_ids(
        transaction, NumberedRows(output_df, numbered.sizes), tables
    )
    logger.info(
        "processed %d files: %d accepted, %d quarantined",
        result.n_processed,
        result.n_accepted,
        result.n_quarantined,
    )
    return result


def destination_table(streams: Sequence[Stream]) -> str:
    """Build an expression for a row's target table name, based on `event_type` and `faults`."""
    raw_table = lookup(
        "event_type", {stream.name: literal(stream.raw.name) for stream in streams}
    )
    return f"if({validation.IS_VALID}, {raw_table}, {literal(QUARANTINE.name)})"


def append_with_ids(
    transaction: Transaction, numbered: NumberedRows, tables: Sequence[Table]
) -> LoadResult:
    """Append rows numbered per `table_name` to their tables, continuing each table's id sequence."""
    ids: dict[Table, range] = {}

    def append(table: Table) -> None:
        count, [key] = numbered.sizes[table.name], table.key
        last_id = transaction.reserve_ids(table, count)
        ids[table] = range(last_id + 1, last_id + count + 1)
        if count:
            table_df = numbered.rows.filter(f"table_name = {literal(table.name)}")
            transaction.append(
                table, project(table_df, "*", **{key: f"{last_id} + position"})
            )

    transaction.together(partial(append, table) for table in tables)
    last_id_expr = lookup(
        "table_name", {table.name: ids[table].start - 1 for table in tables}
    )
    with_ids_df = project(numbered.rows, "*", row_id=f"{last_id_expr} + position")
    return LoadResult(ids, with_ids_df.filter("row_id IS NOT NULL"))
