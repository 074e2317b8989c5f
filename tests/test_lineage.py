"""Lineage tests on synthetic files: row-based storage, long lists, lookups and retraction."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.messages import (
    create_files_df,
    at_hour,
    landing_file,
    make_products_file,
    collect_rows,
    make_status_file,
)
from waybill.jobs.backlog import RunOptions
from waybill.jobs.lineage_rows import enable_row_lineage
from waybill.jobs.models import build_models
from waybill.jobs.pipeline import STAGES, run_pipeline
from waybill.jobs.retract import retract_files
from waybill.operators import lookups, sizing
from waybill.operators.frames import project
from waybill.operators.lookups import key_set
from waybill.queries.quality import lineage_by_source_file, merge_lineage_lists
from waybill.session import run_concurrently
from waybill.sources.warehouse import Warehouse
from waybill.streams import STATUS, STREAMS
from waybill.tables import CUR_PRODUCT, LAYER_TABLES, PATH_LIST, QUARANTINE, ROOT_KEY

OPTIONS = RunOptions(at_hour(20))
LOADS = [
    [
        make_products_file("1", "e1", "hot", {"p1": 1}),
        make_status_file("1", "e1", "hot"),
        make_status_file("2", "e2", "hot", "complete"),
        make_status_file("3", "e3", "cold"),
    ],
    [
        make_products_file("2", "e2", "hot", {"p1": 1, "p2": 1}),
        make_status_file("4", "e4", "hot"),
    ],
]


def create_products_df(spark, n_rows, **columns):
    column_exprs = (
        dict.fromkeys(CUR_PRODUCT.columns, "NULL")
        | {ROOT_KEY: "md5(string(id))"}
        | columns
    )
    return project(spark.range(n_rows, numPartitions=1), **column_exprs)


@pytest.mark.parametrize("by_models", [False, True], ids=["batch jobs", "models"])
def test_reports_match_with_and_without_row_lineage(spark, tmp_path, by_models):
    def build_reports(lineage_mode):
        warehouse = Warehouse(spark, str(tmp_path / lineage_mode))
        if lineage_mode == "rows":
            enable_row_lineage(
                warehouse, spark.sql("SELECT 'hot' AS shipment_business_id")
            )
        for files in LOADS:
            run_pipeline(
                warehouse, create_files_df(spark, files), stages=STAGES[: 3 - by_models]
            )
            if by_models:
                build_models(warehouse, at_hour(20))
        queries = (lineage_by_source_file, merge_lineage_lists)
        reports = [collect_rows(query(spark, warehouse.root)) for query in queries]
        if by_models:
            build_models(warehouse, at_hour(21), [STATUS.staged], full_refresh=True)
        return reports, sum(
            warehouse.read(stream.lineage).count() for stream in STREAMS
        )

    as_lists, as_rows = run_concurrently(
        spark, [lambda: build_reports("lists"), lambda: build_reports("rows")]
    )
    n_hot_files = sum("hot" in file["content"] for files in LOADS for file in files)
    assert as_rows == (as_lists[0], n_hot_files)


def test_row_group_size_is_bounded_for_repeated_long_lists(spark, warehouse):
    with warehouse.transaction() as transaction:
        long_lists = {
            PATH_LIST: "if(id < 500, 'short', repeat('pending/a.json,', 60000))"
        }
        transaction.replace(CUR_PRODUCT, create_products_df(spark, 1000, **long_lists))
    [file] = warehouse.files_of(CUR_PRODUCT)
    footer = pq.read_metadata(file.path.removeprefix("file:"))
    uncompressed_sizes = [
        footer.row_group(n).total_byte_size for n in range(footer.num_row_groups)
    ]
    assert sum(uncompressed_sizes) > 450e6 and max(uncompressed_sizes) < 200e6


def test_shipment_lookup_bytes_read_grow_slowly_with_table_size(spark, warehouse):
    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counters.getBytesRead() for counters in statistics)

    # Disable vectored reads, which the Hadoop file system statistics do not count.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    shipment_keys = key_set(spark.sql(f"SELECT md5('7') AS {ROOT_KEY}"))
    lookup_bytes = []
    for n_files in (1, 9):
        for _ in range(n_files):
            unique_keys = {ROOT_KEY: f"md5(string(id + {warehouse.version * 2000}))"}
            padding = {
                PATH_LIST: "array_join(transform(sequence(1, 20), n -> md5(id || n)), ',')"
            }
            with warehouse.transaction() as transaction:
                transaction.append(
                    CUR_PRODUCT,
                    create_products_df(spark, 2000, **unique_keys, **padding),
                )
        bytes_before = get_bytes_read()
        assert len(warehouse.read_matching(CUR_PRODUCT, shipment_keys).collect()) == 1
        lookup_bytes.append(get_bytes_read() - bytes_before)
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")
    assert 1e6 < lookup_bytes[0] and lookup_bytes[1] < 1.5 * lookup_bytes[0]


def test_retraction_matches_run_without_retracted_files(spark, warehouse, tmp_path):
    good_files = [
        make_products_file("1", "e1", "a", {"bc": 2, "x": 1}),
        make_products_file("2", "e2", "moved", {"p": 1}),
        make_status_file("1", "e1", "moved", kind="return"),
    ]
    # The product key of (ab, c) collides with (a, bc), and event e2 moves to another shipment.
    bad_files = [
        make_products_file("3", "e3", "ab", {"c": 9}),
        make_products_file("4", "e2", "elsewhere", {"q": 1}),
        make_status_file("2", "e1", "moved", "cancel"),
        landing_file(STATUS.name, "3", "{"),
    ]
    baseline = Warehouse(spark, str(tmp_path / "clean"))
    run_pipeline(baseline, create_files_df(spark, good_files), options=OPTIONS)
    run_pipeline(
        warehouse, create_files_df(spark, good_files + bad_files), options=OPTIONS
    )

    for n_deleted, n_rejected in ((4, 1), (0, 0)):
        deleted_counts = retract_files(
            warehouse, create_files_df(spark, bad_files), OPTIONS.run_time
        )
        assert (sum(deleted_counts.values()), deleted_counts[QUARANTINE.name]) == (
            n_deleted,
            n_rejected,
        )
        for table in LAYER_TABLES:
            assert collect_rows(warehouse.read(table)) == collect_rows(
                baseline.read(table)
            ), table.name


def test_large_retraction_applies_bloom_filter_before_joins(
    spark, warehouse, monkeypatch
):
    def spy_candidates(key_filter, rows):
        filtered_columns.update(rows.columns)
        return original_candidates(key_filter, rows)

    good_file = make_products_file("1", "e1", "a", {"x": 1})
    bad_file = make_products_file("2", "e2", "a", {"y": 2})
    run_pipeline(
        warehouse, create_files_df(spark, [good_file, bad_file]), options=OPTIONS
    )
    filtered_columns = set()
    original_candidates = lookups.KeyBloomFilter.candidates
    monkeypatch.setattr(lookups.KeyBloomFilter, "candidates", spy_candidates)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    retract_files(warehouse, create_files_df(spark, [bad_file]), OPTIONS.run_time)
    assert collect_rows(warehouse.read(CUR_PRODUCT), "product_id", "product_qty") == [
        ("x", 1)
    ]
    assert {"payload", "lines", "shipment_product_uuid"} <= filtered_columns
