"""The command line: `python -m waybill <command>`, or the same arguments under spark-submit."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs.backlog import RunOptions
from waybill.jobs.ingest import archive_files, reprocess_days
from waybill.jobs.lineage_rows import enable_row_lineage, find_hot_shipments
from waybill.jobs.models import MODELS, STAGING_MODELS, build_models, run_model_tests
from waybill.jobs.pipeline import STAGES, run_pipeline
from waybill.jobs.repairs import (
    cleanse_missed_rows,
    release_dead_letters,
    roll_back_files,
)
from waybill.jobs.retire import retire_files
from waybill.jobs.retract import retract_files
from waybill.operators.frames import create_local_df
from waybill.plans import validation
from waybill.plans.batches import DEFAULT_ENVIRONMENT, get_jobs
from waybill.queries.catalog import discover_queries
from waybill.session import get_session
from waybill.sources import landing
from waybill.sources.archive import Archive
from waybill.sources.warehouse import Warehouse, open_tables
from waybill.streaming.cleanse import cleanse_job
from waybill.streaming.curate import header_job, products_job, status_job
from waybill.streaming.feeds import read_parquet_stream
from waybill.streaming.ingest import REJECT_RATES, ingest_job, reject_rates_job
from waybill.streaming.landing_feed import LandingFeed
from waybill.streaming.pipeline import all_layers_job
from waybill.streams import STREAMS, Stream, resolve_streams
from waybill.tables import CLEANSED_STATUS, LANDING_FILES, RAW_STATUS, SYSTEM_TABLES

Command = Callable[[SparkSession, Namespace], int | None]

_STREAM_NAMES = [stream.name for stream in STREAMS]
_MODELS = {model.name: model for model in MODELS}
_READABLE_TABLES = (*SYSTEM_TABLES, *STAGING_MODELS, REJECT_RATES)

# Each streaming job by environment and streams, and a table whose columns its feed has.
_STREAMING_JOBS = {
    "all_layers": (all_layers_job, LANDING_FILES),
    "ingest": (lambda _, streams: ingest_job(streams), LANDING_FILES),
    "reject_rates": (lambda _, streams: reject_rates_job(streams), LANDING_FILES),
    "cleanse": (lambda environment, _: cleanse_job(environment), RAW_STATUS),
    "curate_header": (lambda *_: header_job(), CLEANSED_STATUS),
    "curate_products": (lambda *_: products_job(), CLEANSED_STATUS),
    "curate_status": (lambda *_: status_job(), CLEANSED_STATUS),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    return args.command(get_session(), args) or 0


def _run(spark: SparkSession, args: Namespace) -> int:
    """Take new landing files and all backlogs through the layers."""
    streams = _resolve_streams(args.streams, args)
    files = landing.list_landing_files(spark, args.landing) if args.landing else None
    read_content = partial(landing.with_content, root=args.landing)
    options = RunOptions(batch_size=args.batch_size, environment=args.environment)
    warehouse = Warehouse(spark, args.warehouse)
    report = run_pipeline(
        warehouse,
        files,
        stages=args.stages,
        streams=streams,
        options=options,
        from_empty=args.from_empty,
        read_content=read_content,
        check=args.check,
    )
    if args.archive and files is not None:
        archive_files(Archive(spark, args.archive), files, streams, read_content)
    if args.retire and files is not None:
        retire_files(warehouse, files, args.landing, options.run_time, streams)
    if report.check and not report.check.passed:
        report.check.breaches.show(100, truncate=False)
        return 1
    return 0


def _models(spark: SparkSession, args: Namespace) -> int:
    """Build the staging and curated models and run their data tests."""
    warehouse = Warehouse(spark, args.warehouse)
    chosen = [_MODELS[name] for name in args.select]
    build_models(warehouse, datetime.now(UTC), chosen, full_refresh=args.full_refresh)
    passed, outcomes = run_model_tests(warehouse)
    if not passed:
        outcomes.filter("n_failures > 0").show(100, truncate=False)
    return 0 if passed else 1


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing folder, or on a folder that receives Parquet files."""
    make_job, source_table = _STREAMING_JOBS[args.job]
    job = make_job(args.environment, _resolve_streams(_STREAM_NAMES, args))
    warehouse = Warehouse(spark, args.warehouse)
    if args.feed:
        source = read_parquet_stream(
            spark, args.feed, source_table, args.max_bytes_per_batch
        )
        job.start(
            warehouse, source, until_caught_up=args.until_caught_up
        ).awaitTermination()
    elif source_table is LANDING_FILES:
        LandingFeed(warehouse, job, args.landing).follow(
            until_caught_up=args.until_caught_up,
            retire=args.retire,
            max_bytes_per_batch=args.max_bytes_per_batch,
        )
    else:
        raise ValueError(f"the job {args.job} reads no landing files; give it a --feed")


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Continue from the exported tables of an existing system."""
    Warehouse(spark, args.warehouse).adopt(
        open_tables(spark, args.exports), SYSTEM_TABLES
    )


def _reprocess(spark: SparkSession, args: Namespace) -> None:
    """Load a range of archived days again."""
    warehouse = Warehouse(spark, args.warehouse)
    files = Archive(spark, args.archive).read()
    streams = _resolve_streams(_STREAM_NAMES, args)
    reprocess_days(
        warehouse, files, args.first_day, args.last_day, datetime.now(UTC), streams
    )


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Put all archived files back into a landing folder."""
    landing.write_landing_folder(Archive(spark, args.archive).read(), args.landing)


def _release(spark: SparkSession, args: Namespace) -> None:
    """Move quarantined files that are valid by now into the raw logs."""
    streams = _resolve_streams(_STREAM_NAMES, args)
    release_dead_letters(Warehouse(spark, args.warehouse), datetime.now(UTC), streams)


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Delete the raw and quarantine rows of some files, so that they can be loaded again."""
    roll_back_files(
        Warehouse(spark, args.warehouse), _create_file_paths_df(spark, args)
    )


def _retract(spark: SparkSession, args: Namespace) -> None:
    """Withdraw some files from every layer, as if they had never arrived."""
    warehouse = Warehouse(spark, args.warehouse)
    files = _create_file_paths_df(spark, args)
    retract_files(warehouse, files, datetime.now(UTC), args.environment)


def _recleanse(spark: SparkSession, args: Namespace) -> None:
    """Cleanse raw rows that a watermark has passed without leaving a trace."""
    warehouse = Warehouse(spark, args.warehouse)
    for job in get_jobs("cleanse", environment=args.environment):
        cleanse_missed_rows(warehouse, job, datetime.now(UTC))


def _lineage_as_rows(spark: SparkSession, args: Namespace) -> None:
    """Keep the files of very hot shipments as rows from now on, and no longer in lists."""
    warehouse = Warehouse(spark, args.warehouse)
    enable_row_lineage(warehouse, find_hot_shipments(warehouse, args.above))


def _unused_files(spark: SparkSession, args: Namespace) -> None:
    """List the warehouse's files that no table uses any more."""
    for path in Warehouse(spark, args.warehouse).unused_files():
        print(path)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Judge the files of any stream folder by a JSON Schema, without loading them."""
    listed = landing.list_landing_files(spark, args.landing)
    files = landing.with_content(
        listed.filter(listed.event_type == args.stream), args.landing
    )
    _write_or_show(
        validation.verdicts(files, args.stream, _read_json(args.schema)), args
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named report, or try a job on a copy of the tables."""
    _write_or_show(discover_queries()[args.name](spark, args.tables), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the tables of all layers."""
    open_tables(spark, args.tables).register_views(_READABLE_TABLES)
    _write_or_show(spark.sql(args.statement), args)


def _resolve_streams(names: Sequence[str], args: Namespace) -> tuple[Stream, ...]:
    changed: dict[str, Stream] = {}
    changes = {Stream.reformatted: args.new_formats, Stream.tightened: args.formats}
    for change, formats in changes.items():
        for name, schema_file in formats:
            [stream] = resolve_streams([changed.get(name, name)])
            changed[name] = change(stream, _read_json(schema_file))
    return resolve_streams(changed.get(name, name) for name in names)


def _create_file_paths_df(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.path_list:
        return spark.read.text(args.path_list).toDF("file_path")
    return create_local_df(
        spark, [{"file_path": path} for path in args.paths], "file_path string"
    )


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="waybill", description="Shipment messages to layered tables."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    warehouse, environment, formats, paths, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument("warehouse", help="the folder of the tables")
    environment.add_argument(
        "--environment", default=DEFAULT_ENVIRONMENT, help="ends job names"
    )
    for flag, destination, purpose in (
        (
            "--format",
            "formats",
            "a JSON Schema that the stream's files must satisfy as well",
        ),
        (
            "--replace-format",
            "new_formats",
            "a JSON Schema in place of the stream's own",
        ),
    ):
        formats.add_argument(
            flag,
            dest=destination,
            nargs=2,
            action="append",
            default=[],
            metavar=("STREAM", "SCHEMA_FILE"),
            help=purpose,
        )
    named = paths.add_mutually_exclusive_group(required=True)
    named.add_argument(
        "--paths", nargs="+", help="files, as pending/<stream>/dt=<day>/<name>"
    )
    named.add_argument("--path-list", help="a text file with one such path per line")
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )

    def command(function: Command, *shared: ArgumentParser) -> ArgumentParser:
        name = function.__name__.strip("_").replace("_", "-")
        purpose = function.__doc__
        added = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        added.set_defaults(command=function)
        return added

    run = command(_run, warehouse, environment, formats)
    run.add_argument(
        "--landing", help="the folder that holds pending/<stream>/dt=<day>/"
    )
    run.add_argument("--archive", help="also keep the files in this archive")
    run.add_argument(
        "--check", action="store_true", help="test the curated tables at the end"
    )
    run.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    run.add_argument(
        "--streams", nargs="+", choices=_STREAM_NAMES, default=_STREAM_NAMES
    )
    run.add_argument("--batch-size", type=int, help="rows per commit; by default all")
    run.add_argument(
        "--from-empty", action="store_true", help="begin with empty tables"
    )

    models = command(_models, warehouse)
    models.add_argument("--select", nargs="+", choices=_MODELS, default=list(_MODELS))
    models.add_argument("--full-refresh", action="store_true")

    stream = command(_stream, warehouse, environment, formats)
    stream.add_argument("--job", choices=_STREAMING_JOBS, default="all_layers")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--landing", help="the folder that holds pending/<stream>/dt=<day>/"
    )
    source.add_argument(
        "--feed", help="a folder of Parquet files with the rows that the job reads"
    )
    stream.add_argument("--until-caught-up", action="store_true")
    stream.add_argument(
        "--max-bytes-per-batch", type=int, help="the rest waits for later batches"
    )
    for load in (run, stream):
        load.add_argument(
            "--retire", action="store_true", help="move loaded files out of pending"
        )

    command(_adopt, warehouse).add_argument("--exports", required=True)

    reprocess = command(_reprocess, warehouse, formats)
    reprocess.add_argument("--archive", required=True)
    reprocess.add_argument("--first-day", type=date.fromisoformat, required=True)
    reprocess.add_argument("--last-day", type=date.fromisoformat, required=True)

    restore = command(_restore)
    restore.add_argument("--archive", required=True)
    restore.add_argument("--landing", required=True)

    command(_release, warehouse, formats)
    command(_roll_back, warehouse, paths)
    command(_retract, warehouse, paths, environment)
    command(_recleanse, warehouse, environment)
    as_rows = command(_lineage_as_rows, warehouse)
    as_rows.add_argument(
        "--above", type=int, default=1_000_000, help="files in the raw logs"
    )
    command(_unused_files, warehouse)

    validate = command(_validate, output)
    validate.add_argument("--landing", required=True)
    validate.add_argument("--stream", required=True)
    validate.add_argument("--schema", required=True)

    query = command(_query, output)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("tables", help="a warehouse, or a folder of exports")

    sql = command(_sql, output)
    sql.add_argument("tables", help="a warehouse, or a folder of exports")
    sql.add_argument("statement")
    return parser
