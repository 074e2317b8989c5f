"""Batch pipeline and model tests: a synthetic scenario with hand-computed results, and invariants."""

from __future__ import annotations

import pytest

from tests.awkward_tables import key
from tests.messages import (
    create_files_df,
    at_hour,
    make_products_file,
    collect_rows,
    make_status_file,
)
from waybill.jobs.backlog import RunOptions
from waybill.jobs.cleanse import cleanse
from waybill.jobs.drills import InjectedFailure, FaultInjectingRunLog
from waybill.jobs.lineage_rows import enable_row_lineage
from waybill.jobs.models import MODELS, build_models, run_model_tests
from waybill.jobs.pipeline import STAGES, run_pipeline
from waybill.jobs.run_log import read_progress
from waybill.plans.batches import Job, get_jobs
from waybill.reports import backlogs
from waybill.sources.warehouse import Warehouse, open_tables
from waybill.streams import STATUS
from waybill.tables import (
    CLEANSED_PRODUCTS,
    CLEANSED_STATUS,
    CUR_PRODUCT,
    CUR_SHIPMENT,
    CUR_STATUS,
    LAYER_TABLES,
    PATH_LIST,
    RUN_HISTORY,
    SYSTEM_TABLES,
)

OPTIONS = RunOptions(at_hour(20))
INITIAL_LOAD = [
    make_products_file("1", "e1", "s1", {"p1": 1, "p2": 2}),
    make_products_file("2", "e2", "s1", {"p1": 5, "p3": 3}),
    make_products_file("3", "e3", "s2", {"p5": 1, "p6": 1}, hour=11),
    make_products_file("4", "e4", "s3", {"p5": 2}),
    make_status_file("1", "e1", "s1", "start", hour=1),
    make_status_file("2", "e2", "s2", "start", hour=2),
    make_status_file("3", "e2", "s2", "complete", hour=18),
]
# Event e4 moves from shipment s3 to s2, and all products are removed from s1.
INCREMENTAL_LOAD = [
    make_products_file("5", "e4", "s2", {"p6": 9, "p7": 1}),
    make_products_file("6", "e6", "s1", {}),
]
HISTORY_COLUMNS = [
    "job_name",
    "batch_id",
    "run_id",
    "starting_from_id_exclusive",
    "from_id_exclusive",
    "to_id_inclusive",
    "rows_read",
    "rows_written",
]


@pytest.fixture
def copy_of_awkward(spark, awkward_folder, tmp_path_factory):
    def make_copy(tables=SYSTEM_TABLES):
        copy = Warehouse(spark, str(tmp_path_factory.mktemp("copy")))
        copy.adopt(open_tables(spark, str(awkward_folder)), tables)
        return copy

    return make_copy


def products_by_shipment(warehouse):
    names_by_uuid = {key(name): name for name in ("s1", "s2", "s3")}
    rows = collect_rows(
        warehouse.read(CUR_PRODUCT), "shipment_uuid", "product_id", "product_qty"
    )
    return sorted(
        (names_by_uuid[shipment], product, quantity)
        for shipment, product, quantity in rows
    )


def snapshot_tables(warehouse, tables):
    return {table.name: collect_rows(warehouse.read(table)) for table in tables}


def test_initial_load_incremental_load_and_noop_run(spark, warehouse):
    run_pipeline(warehouse, create_files_df(spark, INITIAL_LOAD), options=OPTIONS)
    assert products_by_shipment(warehouse) == [
        ("s1", "p1", 5),
        ("s1", "p3", 3),
        ("s2", "p5", 1),
        ("s2", "p6", 1),
        ("s3", "p5", 2),
    ]
    assert collect_rows(warehouse.read(CUR_STATUS), "shipment_status") == [
        ("complete",),
        ("start",),
    ]

    files_df = create_files_df(spark, INITIAL_LOAD + INCREMENTAL_LOAD)
    run_pipeline(warehouse, files_df, options=RunOptions(at_hour(21)))
    assert products_by_shipment(warehouse) == [
        ("s2", "p6", 9),
        ("s2", "p7", 1),
        ("s3", "p5", 2),
    ]
    assert ("e4", "5,4") in collect_rows(
        warehouse.read(CLEANSED_PRODUCTS), "event_id", "raw_offset_id_lst"
    )
    timestamps = collect_rows(
        warehouse.read(CUR_PRODUCT),
        "product_id",
        "meta_insert_tmst",
        "meta_update_tmst",
    )
    assert timestamps == [
        ("p5", at_hour(20), at_hour(20)),
        ("p6", at_hour(20), at_hour(21)),
        ("p7", at_hour(21), at_hour(21)),
    ]

    before = snapshot_tables(warehouse, LAYER_TABLES)
    report = run_pipeline(
        Warehouse(spark, warehouse.root), files_df, options=RunOptions(at_hour(22))
    )
    reopened = Warehouse(spark, warehouse.root)
    assert snapshot_tables(reopened, LAYER_TABLES) == before
    assert report.load.n_processed == 0
    noop_runs_df = reopened.read(RUN_HISTORY).filter(
        "run_id > 8 AND from_id_exclusive = to_id_inclusive"
    )
    assert sorted(collect_rows(noop_runs_df, "run_id", "job_name", "rows_read")) == [
        (run_id, job.name, 0)
        for run_id, job in enumerate(get_jobs("cleanse", "curate"), 9)
    ]


def test_job_selects_header_by_processing_order_and_model_by_event_time(
    spark, warehouse
):
    def get_s2_shipment_type():
        return collect_rows(
            warehouse.read(CUR_SHIPMENT), "shipment_business_id", "shipment_type"
        )[1][1]

    run_pipeline(warehouse, create_files_df(spark, INITIAL_LOAD), options=OPTIONS)
    assert get_s2_shipment_type() == "ecommerce"
    build_models(warehouse, at_hour(21), full_refresh=True)
    assert get_s2_shipment_type() == "wholesale"
    assert run_model_tests(warehouse).passed


def test_rejects_unknown_stages_streams_and_models(warehouse):
    with pytest.raises(ValueError, match="unknown stages"):
        run_pipeline(warehouse, stages=["polish"])
    with pytest.raises(ValueError, match="unknown stream"):
        run_pipeline(
            warehouse, stages=["cleanse"], streams=["parcels"], from_empty=True
        )
    with pytest.raises(ValueError, match="needs landing files"):
        run_pipeline(warehouse)
    with pytest.raises(ValueError, match="no models"):
        build_models(warehouse, at_hour(1), [RUN_HISTORY])
    assert warehouse.version == 0


@pytest.mark.parametrize(
    ("stage", "plan", "tables"),
    [
        (
            "cleanse",
            backlogs.planned_cleanse_batches,
            [CLEANSED_STATUS, CLEANSED_PRODUCTS],
        ),
        ("curate", backlogs.planned_curate_batches, [CUR_SHIPMENT, CUR_STATUS]),
    ],
)
def test_batching_preserves_results_and_logs_planned_batches(
    copy_of_awkward, stage, plan, tables
):
    unbatched = copy_of_awkward()
    batched = copy_of_awkward()
    jobs = get_jobs(stage)
    progress = read_progress(batched, [job.name for job in jobs])
    planned_df = plan({job: batched.read(job.source) for job in jobs}, progress, 100)

    run_pipeline(unbatched, stages=[stage], options=OPTIONS)
    run_pipeline(
        batched, stages=[stage], options=RunOptions(OPTIONS.run_time, batch_size=100)
    )
    assert snapshot_tables(batched, tables) == snapshot_tables(unbatched, tables)
    history_df = batched.read(RUN_HISTORY)
    logged_df = history_df.filter(f"history_id > {progress.last_history_id}")
    assert collect_rows(logged_df, *HISTORY_COLUMNS) == collect_rows(
        planned_df, *HISTORY_COLUMNS
    )
    assert history_df.select("history_id").distinct().count() == history_df.count()


def test_failed_batch_is_logged_and_retried_by_next_run(spark, warehouse):
    run_pipeline(warehouse, create_files_df(spark, INITIAL_LOAD), stages=["ingest"])
    job = Job("cleanse", STATUS)
    options = RunOptions(batch_size=2)
    with pytest.raises(InjectedFailure):
        cleanse(FaultInjectingRunLog(warehouse, [job.name], batch_id=2), job, options)
    assert collect_rows(warehouse.read(CLEANSED_STATUS), "raw_offset_id_lst") == [
        ("1",),
        ("2",),
    ]

    resumed = Warehouse(spark, warehouse.root)
    run_pipeline(resumed, stages=["cleanse"], streams=[STATUS], options=options)
    assert collect_rows(resumed.read(CLEANSED_STATUS), "raw_offset_id_lst") == [
        ("1",),
        ("3,2",),
    ]
    log_columns = ["history_id", "run_id", "batch_id", "status", "to_id_inclusive"]
    has_error = "contains(traceback_message, error_message)"
    assert collect_rows(resumed.read(RUN_HISTORY), *log_columns, has_error) == [
        (1, 1, 1, "success", 2, None),
        (2, 1, 2, "failed", None, True),
        (3, 2, 1, "success", 3, None),
        (4, 2, 2, "success", 3, None),
    ]


@pytest.mark.parametrize("by_models", [False, True])
def test_selected_shipments_store_lineage_as_rows(spark, warehouse, by_models):
    enable_row_lineage(warehouse, spark.sql("SELECT 's2' AS shipment_business_id"))
    run_pipeline(
        warehouse,
        create_files_df(spark, INITIAL_LOAD),
        stages=STAGES[:2],
        from_empty=True,
    )
    if by_models:
        build_models(warehouse, at_hour(20))
    else:
        run_pipeline(warehouse, stages=["curate"])
    file_count_expr = f"regexp_count({PATH_LIST}, 'json')"
    headers = collect_rows(
        warehouse.read(CUR_SHIPMENT), "shipment_business_id", file_count_expr
    )
    assert headers == [("s1", 3), ("s2", 0), ("s3", 1)]
    assert collect_rows(warehouse.read(STATUS.lineage).drop("series")) == [
        (key("s2"), 3, file["file_path"]) for file in INITIAL_LOAD[-2:]
    ]


def test_model_rebuild_is_idempotent_without_new_data(copy_of_awkward):
    warehouse = copy_of_awkward()
    build_models(warehouse, at_hour(1))
    before = snapshot_tables(warehouse, MODELS)
    build_models(warehouse, at_hour(2))
    assert snapshot_tables(warehouse, MODELS) == before
    assert not run_model_tests(warehouse).passed
