"""Ingest synthetic files from real landing folders with no loss, duplicates or overwrites."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.messages import (
    create_files_df,
    at_hour,
    deliver,
    landing_file,
    make_products_file,
    collect_rows,
    make_status_file,
)
from waybill.jobs.ingest import ingest, get_loaded_paths, prune_known_paths
from waybill.jobs.pipeline import run_pipeline
from waybill.operators import sizing
from waybill.queries.results import read_file_outcomes
from waybill.sources import landing
from waybill.sources.warehouse import Warehouse
from waybill.streaming.feeds import read_parquet_stream
from waybill.streaming.ingest import ingest_job
from waybill.streaming.landing_feed import LandingFeed
from waybill.streams import PRODUCTS, STATUS
from waybill.tables import CUR_PRODUCT, LANDING_FILES, QUARANTINE, RAW_STATUS

FIRST, OLD, *HIDDEN = (
    make_status_file(name, name, "s1") for name in ("first", "old", "_a", ".b")
)
EMPTY_FILE = landing_file(STATUS.name, "empty", "")


def backdate_one_month(path):
    os.utime(path, (time.time() - 30 * 86_400,) * 2)


def load_in_batch(warehouse, root):
    files_df = landing.list_landing_files(warehouse.spark, root)
    ingest(
        warehouse,
        files_df,
        at_hour(1),
        read_content=partial(landing.with_content, root=root),
    )


def load_as_stream(warehouse, root):
    LandingFeed(warehouse, ingest_job(), root).follow(until_caught_up=True)


@pytest.mark.parametrize("load", [load_in_batch, load_as_stream])
def test_ingests_files_exactly_once_regardless_of_name_age_or_size(
    spark, warehouse, tmp_path, load
):
    deliver(tmp_path, [FIRST])
    load(warehouse, str(tmp_path))
    deliver(tmp_path, [OLD, *HIDDEN, EMPTY_FILE])
    backdate_one_month(tmp_path / OLD["file_path"])
    for _ in range(2):
        load(Warehouse(spark, warehouse.root), str(tmp_path))

    outcomes = collect_rows(
        read_file_outcomes(Warehouse(spark, warehouse.root)), "file_path", "destination"
    )
    accepted = [(file["file_path"], "raw") for file in (FIRST, OLD, *HIDDEN)]
    assert sorted(outcomes) == sorted(
        [*accepted, (EMPTY_FILE["file_path"], "quarantine")]
    )


def test_running_stream_ingests_and_archives_new_files(spark, warehouse, tmp_path):
    feed = LandingFeed(warehouse, ingest_job([STATUS.reformatted({})]), str(tmp_path))
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(feed.follow, retire=True, poll_seconds=1)

        def wait_for(condition):
            deadline = time.monotonic() + 180
            while not (
                condition() or stream_future.done() or time.monotonic() > deadline
            ):
                time.sleep(0.1)

        wait_for(lambda: spark.streams.active)
        deliver(
            tmp_path / "outbox", [make_status_file("_late", "e1", "s1", kind="express")]
        )
        (tmp_path / "outbox" / "pending").rename(tmp_path / "pending")
        wait_for(lambda: not any(tmp_path.glob("pending/**/*.json")))
        for query in spark.streams.active:
            query.stop()
        stream_future.result()
    assert collect_rows(warehouse.read(RAW_STATUS), "event_id") == [("e1",)]
    assert [path.name for path in tmp_path.glob("archive/**/*.json")] == ["_late.json"]


def test_rate_limited_stream_defers_files_and_ingests_old_files(
    spark, warehouse, tmp_path
):
    def write_and_ingest(*files):
        for file in files:
            folder = tmp_path / "feed" / str(time.time_ns())
            create_files_df(spark, [file]).coalesce(1).write.parquet(str(folder))
            if file is OLD:
                backdate_one_month(next(folder.glob("*.parquet")))
        source = read_parquet_stream(
            spark, str(tmp_path / "feed"), LANDING_FILES, max_bytes_per_batch=1
        )
        ingest_job().start(warehouse, source, until_caught_up=True).awaitTermination()

    write_and_ingest(FIRST)
    write_and_ingest(OLD, HIDDEN[0])
    assert (warehouse.version, warehouse.read(RAW_STATUS).count()) == (3, 3)


def test_large_load_history_is_pruned_to_new_path_range(spark, warehouse, monkeypatch):
    ingest(warehouse, create_files_df(spark, [FIRST, OLD, *HIDDEN]), at_hour(1))
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    pruned_df = prune_known_paths(
        create_files_df(spark, [FIRST, EMPTY_FILE]), get_loaded_paths(warehouse)
    )
    assert (
        "GreaterThanOrEqual(meta_source"
        in pruned_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_rows(pruned_df, "file_path") == [(FIRST["file_path"],)]


def test_each_task_reads_contiguous_files_in_path_order(spark, tmp_path):
    deliver(
        tmp_path, [landing_file(f"stream{n % 6}", str(n), "{}") for n in range(120)]
    )
    files_df = landing.read_landing_folder(spark, str(tmp_path))
    paths, partition_ids = zip(
        *files_df.selectExpr("file_path", "spark_partition_id()").collect()
    )
    assert list(paths) == sorted(paths) and (len(paths), len(set(partition_ids))) == (
        120,
        3,
    )


def test_read_task_count_scales_with_total_file_size(spark):
    assert (
        landing.get_read_task_count(
            spark.range(1000).selectExpr("bigint(1e9) AS n_bytes")
        )
        > 7000
    )


def test_valid_files_exceeding_parser_limits_reach_curated_layer(spark, warehouse):
    long_name = "n" * 60_000
    long_note = "x" * 21_000_000
    long_number = "9" * 1001
    valid = {
        "note": f'"note": "{long_note}"',
        "number": f'"n": {long_number}',
        "name": f'"{long_name}": 1',
    }
    malformed = {
        "tab": f'"{long_name}\t": 1',
        "quotes": f"\"{long_name}\": 'x'",
        "nan": f'"{long_name}": NaN',
    }
    files = [
        make_products_file(kind, kind, kind, {kind: 1}) for kind in valid | malformed
    ]
    for file, member in zip(files, (valid | malformed).values()):
        file["content"] = f"{{{member}, {file['content'][1:]}"

    run_pipeline(warehouse, create_files_df(spark, files), streams=[PRODUCTS])
    assert collect_rows(warehouse.read(CUR_PRODUCT), "product_id") == [
        (kind,) for kind in sorted(valid)
    ]
    assert collect_rows(warehouse.read(QUARANTINE), "rules") == [("parse",)] * 3
    assert min(
        collect_rows(warehouse.read(PRODUCTS.cleansed), "length(payload_cln)")
    ) > (1001,)
