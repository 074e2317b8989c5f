"""Queries that ingest landing files into the raw logs and quarantine, and repair loads."""

from __future__ import annotations

import json
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.sql import literal
from waybill.jobs.drills import InjectedFailure, FaultInjectingWarehouse
from waybill.jobs.ingest import (
    archive_files,
    ingest,
    get_loaded_paths,
    reprocess_days,
    filter_unloaded_files,
)
from waybill.jobs.repairs import (
    release_dead_letters,
    retry_dead_letters,
    roll_back_files,
)
from waybill.operators.frames import aggregate, project, union_all
from waybill.plans import validation
from waybill.queries import inputs, results
from waybill.queries.inputs import RUN_TIME
from waybill.reports import loads
from waybill.session import new_scratch_folder
from waybill.sources.landing import PENDING_FOLDER, ScratchLanding, read_landing_folder
from waybill.sources.warehouse import Warehouse, open_tables
from waybill.streams import PRODUCTS, STATUS, STREAMS, Stream
from waybill.tables import LANDING_FILES, LOAD_TABLES, QUARANTINE, SOURCE_PATH


def ingest_status_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending status files, and return the rows appended to the raw log."""
    return _ingest_stream(spark, folder, STATUS)


def ingest_products_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending products files, and return the rows appended to the raw log."""
    return _ingest_stream(spark, folder, PRODUCTS)


def quarantine_invalid_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load both streams, and return the rejected files with the validation rules they failed."""
    warehouse = inputs.create_working_copy(spark, folder, LOAD_TABLES)
    load = ingest(warehouse, inputs.landing_files(spark, folder), RUN_TIME)
    header_columns = ["event_type", "event_id", "event_name", "event_tmst"]
    rejected = load.appended(warehouse, QUARANTINE)
    return rejected.select(
        SOURCE_PATH, *header_columns, "payload", "rules", "error_message"
    )


def ingest_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending files by expected load outcome, per stream and date partition (dry run)."""
    tables = open_tables(spark, folder)
    return loads.count_load_outcomes(
        tables.read_spread(LANDING_FILES), get_loaded_paths(tables)
    )


def ingest_restart_exactly_once(
    spark: SparkSession,
    folder: str,
    first_load_at: datetime = datetime(2026, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Simulate a load that fails between its raw and quarantine writes and is then restarted.

    An initial successful load ingests the files that arrived before `first_load_at`. Returns
    each file's destination and which of the two loads ingested it.
    """
    files = inputs.landing_files(spark, folder)
    warehouse = inputs.create_empty_warehouse(spark)
    ingest(
        warehouse, files.filter(f"arrived_at < {literal(first_load_at)}"), first_load_at
    )

    second_load_at = first_load_at + timedelta(days=1)
    with suppress(InjectedFailure):
        ingest(
            FaultInjectingWarehouse(spark, warehouse.root, before=QUARANTINE),
            files,
            second_load_at,
        )
    restarted = Warehouse(spark, warehouse.root)
    ingest(restarted, files, second_load_at)

    load_no = f"if(meta_insert_tmst = {literal(first_load_at)}, 1, 2) AS load_no"
    outcomes = results.read_file_outcomes(restarted)
    return project(
        outcomes, "file_path", "event_type", "destination", load_no, "offset_id"
    )


def rollback_unmoved_files(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the load of files that are still pending, and return the remaining rows."""
    warehouse = inputs.create_working_copy(spark, folder, LOAD_TABLES)
    roll_back_files(warehouse, inputs.landing_files(spark, folder))
    return union_all(
        warehouse.read(table).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{table.key[0]} AS row_id",
            "event_id",
            SOURCE_PATH,
        )
        for table in LOAD_TABLES
    )


def reprocess_archived_days(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2026, 9, 17),
    last_day: date = date(2026, 10, 7),
) -> DataFrame:
    """Reprocess a range of date partitions; return the new raw rows with prior load counts."""
    warehouse = inputs.create_working_copy(spark, folder, LOAD_TABLES)
    files = inputs.landing_files(spark, folder)
    load = reprocess_days(warehouse, files, first_day, last_day, RUN_TIME)
    appended = union_all(load.appended(warehouse, stream.raw) for stream in STREAMS)
    file_key = ["event_type", SOURCE_PATH]
    prior_load_counts = aggregate(
        inputs.read_raw_logs(spark, folder), file_key, n_loads="count(*)"
    )
    return project(
        appended.join(prior_load_counts, file_key, "left"),
        "event_type",
        "offset_id",
        "event_id",
        "event_tmst",
        SOURCE_PATH,
        n_earlier_loads="nvl(n_loads, 0)",
    )


def scan_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landing table out as a directory tree, and read back the non-empty files."""
    landing = ScratchLanding(spark)
    landing.deliver(inputs.landing_files(spark, folder))
    files = read_landing_folder(spark, landing.root).filter("n_bytes > 0")
    return files.select("file_path", "event_type", "dt", "n_bytes", "content")


def replace_stream_formats(
    spark: SparkSession, folder: str, schema_dir: Path = Path(__file__).parent
) -> DataFrame:
    """Replace both streams' schemas, retry the dead letters, then load the remaining files.

    `schema_dir` holds a `<stream>.schema.json` per stream. The bundled defaults allow express
    shipments and the delivered status, and are stricter about names, carriers and lines. Returns
    each processed file's destination and whether it was valid under the old schema.
    """
    streams = [
        stream.reformatted(
            json.loads((schema_dir / f"{stream.name}.schema.json").read_bytes())
        )
        for stream in STREAMS
    ]
    warehouse = inputs.create_working_copy(spark, folder, LOAD_TABLES)
    pending = filter_unloaded_files(warehouse, inputs.landing_files(spark, folder))
    retried = retry_dead_letters(warehouse, RUN_TIME, streams)
    loaded = ingest(warehouse, pending, RUN_TIME, streams).rows

    columns = ["event_type", SOURCE_PATH, "payload"]
    raw_offset = f"if(table_name = {literal(QUARANTINE.name)}, NULL, row_id)"
    processed = project(retried, *columns, "offset_id", origin="'quarantine'").union(
        project(loaded, *columns, offset_id=raw_offset, origin="'pending'")
    )
    return project(
        validation.with_validation_errors(processed, text="payload"),
        "event_type",
        SOURCE_PATH,
        "origin",
        destination="if(offset_id IS NULL, 'quarantine', 'raw')",
        was_valid=validation.IS_VALID,
        offset_id="offset_id",
    )


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Move dead letters that now pass validation into the raw logs, and return them."""
    released = release_dead_letters(
        inputs.create_working_copy(spark, folder, LOAD_TABLES), RUN_TIME
    )
    return released.select(
        "quarantine_id",
        "event_type",
        "offset_id",
        "event_id",
        "event_tmst",
        SOURCE_PATH,
    )


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored rejections per stream, day and reason, with that day's accepted file count."""
    quarantine = inputs.read_table(spark, folder, QUARANTINE)
    return loads.count_rejections_by_reason(
        quarantine, inputs.read_raw_logs(spark, folder)
    )


def unresolved_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """List rejected events that have no subsequent valid redelivery."""
    quarantine = inputs.read_table(spark, folder, QUARANTINE)
    return loads.find_unresolved_rejections(
        quarantine, inputs.read_raw_logs(spark, folder)
    )


def _ingest_stream(spark: SparkSession, folder: str, stream: Stream) -> DataFrame:
    warehouse = inputs.create_working_copy(spark, folder, [stream.raw, QUARANTINE])
    load = ingest(warehouse, inputs.landing_files(spark, folder), RUN_TIME, [stream])
    return load.appended(warehouse, stream.raw).drop("meta_insert_tmst")
