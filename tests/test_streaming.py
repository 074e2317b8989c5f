"""Streaming job tests on synthetic files: replays, restarts and fallback to earlier events."""

from __future__ import annotations

import pytest

from tests.awkward_tables import key
from tests.messages import (
    create_files_df,
    at_hour,
    landing_file,
    make_products_file,
    collect_rows,
    make_status_file,
)
from waybill.jobs.ingest import ingest
from waybill.jobs.pipeline import run_pipeline
from waybill.queries.results import read_cleansed_rows
from waybill.sources.warehouse import Warehouse
from waybill.streaming.cleanse import cleanse_job
from waybill.streaming.curate import header_job, products_job
from waybill.streaming.feeds import read_parquet_stream
from waybill.streaming.ingest import REJECT_RATES, ingest_job, reject_rates_job
from waybill.streaming.pipeline import all_layers_job
from waybill.streams import STATUS
from waybill.tables import (
    CLEANSED_STATUS,
    CUR_PRODUCT,
    CUR_SHIPMENT,
    CUR_STATUS,
    LANDING_FILES,
    QUARANTINE,
    RAW_STATUS,
    RUN_HISTORY,
)


class MicroBatchDriver:
    """Run a streaming job one micro-batch at a time, restarting it for each batch."""

    def __init__(self, spark, folder, job, table):
        self._spark = spark
        self._folder = folder
        self._job = job
        self._table = table

    def feed(self, rows) -> Warehouse:
        rows.select(*self._table.columns).write.parquet(
            str(self._folder / "feed"), mode="append"
        )
        return self.catch_up()

    def catch_up(self) -> Warehouse:
        target = Warehouse(self._spark, str(self._folder / "target"))
        source = read_parquet_stream(
            self._spark, str(self._folder / "feed"), self._table
        )
        self._job.start(target, source, until_caught_up=True).awaitTermination()
        return target

    def forget_that_it_finished(self, batch_id):
        """Delete the batch's checkpoint commit to simulate a crash after the warehouse commit."""
        for commit_file in self._folder.glob(
            f"target/_streams/*/*/commits/*{batch_id}*"
        ):
            commit_file.unlink()


@pytest.fixture
def cleansed(spark, warehouse):
    def ingest_and_cleanse(files):
        run_pipeline(
            warehouse, create_files_df(spark, files), stages=["ingest", "cleanse"]
        )
        return read_cleansed_rows(warehouse)

    return ingest_and_cleanse


def test_offsets_increase_and_micro_batch_replay_is_idempotent(spark, tmp_path):
    driver = MicroBatchDriver(spark, tmp_path, ingest_job(), LANDING_FILES)
    first_batch = [
        make_status_file("b", "e1", "s1"),
        landing_file(STATUS.name, "bad", "["),
    ]
    version = driver.feed(create_files_df(spark, first_batch)).version
    driver.forget_that_it_finished(0)
    assert driver.catch_up().version == version

    target = driver.feed(
        create_files_df(spark, [*first_batch, make_status_file("a", "e2", "s1")])
    )
    assert collect_rows(target.read(RAW_STATUS), "offset_id", "event_id") == [
        (1, "e1"),
        (2, "e2"),
    ]
    assert collect_rows(target.read(QUARANTINE), "rules") == [("parse",)]


def test_hourly_counts_ignore_replays_and_include_late_files(spark, tmp_path):
    driver = MicroBatchDriver(spark, tmp_path, reject_rates_job(), LANDING_FILES)
    driver.feed(
        create_files_df(
            spark, [make_status_file(str(n), "e", "s", arrival=n) for n in (0.5, 5000)]
        )
    )
    driver.forget_that_it_finished(0)
    driver.catch_up()
    target = driver.feed(
        create_files_df(spark, [landing_file(STATUS.name, "late", "[", arrival=0)])
    )
    rates = collect_rows(
        target.read(REJECT_RATES), "hour_start", "n_files", "reject_rate"
    )
    assert sorted(rates) == [(at_hour(0), 2, 0.5), (at_hour(5000), 1, 0.0)]


def test_late_delivery_adds_lineage_and_is_logged(spark, warehouse, tmp_path):
    ingest(
        warehouse,
        create_files_df(spark, [make_status_file(name, "e1", name) for name in "ab"]),
        at_hour(1),
    )
    raw_df = warehouse.read(RAW_STATUS)
    driver = MicroBatchDriver(spark, tmp_path, cleanse_job(), RAW_STATUS)
    driver.feed(raw_df.filter("offset_id = 2"))
    target = driver.feed(raw_df)
    merged_rows = collect_rows(
        read_cleansed_rows(target), "shipment_uuid", "raw_offset_id_lst"
    )
    assert merged_rows == [(key("b"), "2,1")]
    history_df = target.read(RUN_HISTORY).filter(
        "job_name = 'stream_cleanse_shipment_status_dev'"
    )
    assert collect_rows(history_df, "rows_read") == [(1,), (2,)]


def test_header_falls_back_when_latest_event_is_superseded(spark, cleansed, tmp_path):
    cleansed_df = cleansed(
        [
            make_products_file("1", "e1", "s1", {}, hour=5, kind="ecommerce"),
            make_status_file("1", "e1", "s1", hour=9, kind="wholesale"),
            make_status_file("2", "e2", "s1", hour=1, kind="return"),
        ]
    )
    driver = MicroBatchDriver(spark, tmp_path, header_job(), CLEANSED_STATUS)
    for offset, expected_type in ((1, "wholesale"), (2, "ecommerce")):
        target = driver.feed(cleansed_df.filter(f"raw_offset_id = {offset}"))
        assert collect_rows(target.read(CUR_SHIPMENT), "shipment_type") == [
            (expected_type,)
        ]


def test_colliding_product_key_is_restored_and_stale_lines_are_ignored(
    spark, cleansed, tmp_path
):
    cleansed_df = cleansed(
        [
            make_products_file("1", "e1", "ab", {"old": 1}),
            make_products_file("2", "e2", "a", {"bc": 2}),
            make_products_file("3", "e3", "ab", {"c": 3, "d": 3}),
            make_products_file("4", "e4", "ab", {}),
        ]
    )
    driver = MicroBatchDriver(spark, tmp_path, products_job(), CLEANSED_STATUS)
    for offsets, expected_products in (
        ("2, 3", ["c", "d"]),
        ("4", ["bc"]),
        ("1, 3", ["bc"]),
    ):
        target = driver.feed(cleansed_df.filter(f"raw_offset_id IN ({offsets})"))
        actual = collect_rows(target.read(CUR_PRODUCT), "product_id")
        assert actual == [(product,) for product in expected_products]


def test_streaming_and_batch_runs_resume_from_each_other(spark, tmp_path):
    backlog_df = create_files_df(
        spark,
        [
            make_status_file("0", "e0", "s0"),
            make_products_file("0", "e0", "s0", {"p": 1}),
        ],
    )
    ingest(Warehouse(spark, str(tmp_path / "target")), backlog_df, at_hour(0))
    driver = MicroBatchDriver(spark, tmp_path, all_layers_job(), LANDING_FILES)
    driver.feed(
        create_files_df(
            spark,
            [make_status_file("1", "e1", "s1", "cancel", kind="return", arrival=9)],
        )
    )
    out_of_order_file = make_status_file("2", "e1", "s1", "start", arrival=1)
    target = driver.feed(
        create_files_df(
            spark, [out_of_order_file, make_products_file("3", "e3", "s0", {"p": 2})]
        )
    )

    headers = collect_rows(
        target.read(CUR_SHIPMENT), "shipment_business_id", "shipment_type"
    )
    assert headers == [("s0", "ecommerce"), ("s1", "return")]
    assert target.read(CUR_STATUS).count() == 3
    file_count_expr = "regexp_count(meta_source_file_path_lst, 'json')"
    assert collect_rows(target.read(CUR_PRODUCT), "product_qty", file_count_expr) == [
        (2, 2)
    ]
    report = run_pipeline(target, stages=["cleanse", "curate"])
    assert [totals.rows_read for totals in report.jobs.values()] == [0, 0, 0, 0]
