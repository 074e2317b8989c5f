"""Tests for reports and merges on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.awkward_tables import key
from tests.messages import (
    DAY,
    create_files_df,
    at_hour,
    make_products_file,
    collect_rows,
    make_status_file,
)
from waybill.jobs.models import build_models
from waybill.jobs.pipeline import STAGES, run_pipeline
from waybill.operators.frames import create_local_df
from waybill.queries import analytics, modelling, operations
from waybill.streams import STATUS
from waybill.tables import (
    CUR_PRODUCT,
    CUR_SHIPMENT,
    CUR_STATUS,
    RAW_STATUS,
    RUN_HISTORY,
)


def seed_table(warehouse, table, columns, rows):
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    with warehouse.transaction() as transaction:
        transaction.replace(
            table, create_local_df(warehouse.spark, records, table.schema)
        )


def seed_statuses(warehouse, rows, written_at=0):
    columns = "shipment_uuid shipment_status shipment_status_tmst meta_update_tmst"
    timestamped_rows = [
        (*row, None if hour is None else at_hour(hour), at_hour(written_at))
        for *row, hour in rows
    ]
    seed_table(warehouse, CUR_STATUS, columns, timestamped_rows)


def cleanse(warehouse, files):
    run_pipeline(warehouse, create_files_df(warehouse.spark, files), stages=STAGES[:2])


def test_header_merge_breaks_ties_between_existing_rows_and_new_events(
    spark, warehouse
):
    # Status offsets are 1 to 5. The stored high-water mark is 1, so the first event is skipped.
    status_shipment_ids = ["taken", "low offset", "no offset", "timeless", "two names"]
    product_shipment_ids = ["taken", "full tie", "two names"]
    cleanse(
        warehouse,
        [
            *(
                make_status_file(str(n), f"e{n}", name, hour=5)
                for n, name in enumerate(status_shipment_ids)
            ),
            make_status_file("5", "e5", "two names", "cancel", hour=5, kind="return"),
            *(
                make_products_file(name, name, name, {}, hour=5)
                for name in product_shipment_ids
            ),
        ],
    )
    existing_headers = [
        ("taken", 5, 1),
        ("low offset", 5, 1),
        ("no offset", 5, None),
        ("timeless", None, 1),
        ("full tie", 5, None),
    ]
    seed_table(
        warehouse,
        CUR_SHIPMENT,
        f"shipment_uuid shipment_business_id shipment_type meta_source_tmst {STATUS.header_offset}",
        [
            (key(name), name, "stored", hour and at_hour(hour), offset)
            for name, hour, offset in existing_headers
        ],
    )
    merged_df = modelling.merge_header_model(spark, warehouse.root)
    assert collect_rows(
        merged_df, "shipment_business_id", "shipment_type", "meta_latest_ss_offset_id"
    ) == [
        ("full tie", "ecommerce", None),
        ("low offset", "stored", 2),
        ("no offset", "wholesale", 3),
        ("taken", "stored", 1),
        ("timeless", "wholesale", 4),
        ("two names", "wholesale", 6),
    ]


def test_late_arriving_event_applies_only_after_full_refresh(warehouse):
    for name, hour, shipment_type in (("1", 9, "wholesale"), ("2", 1, "return")):
        cleanse(
            warehouse,
            [make_status_file(name, name, "s1", hour=hour, kind=shipment_type)],
        )
        build_models(warehouse, at_hour(20))
    assert collect_rows(warehouse.read(CUR_SHIPMENT), "shipment_type") == [
        ("wholesale",)
    ]
    build_models(warehouse, at_hour(21), full_refresh=True)
    assert collect_rows(warehouse.read(CUR_SHIPMENT), "shipment_type") == [("return",)]


def test_build_clears_backlog_when_last_event_has_no_products(spark, warehouse):
    def get_backlogs():
        backlogs_df = modelling.model_backlogs(spark, warehouse.root).filter(
            "n_remaining > 0"
        )
        return collect_rows(
            backlogs_df, "model", "high_water_mark", "n_remaining", "last_offset_id"
        )

    cleanse(warehouse, [make_products_file("1", "e1", "s1", {"p": 1})])
    build_models(warehouse, at_hour(20))
    cleanse(warehouse, [make_products_file("2", "e2", "s1", {})])
    assert get_backlogs() == [
        ("cur_shipment", 1, 1, 2),
        ("cur_shipment_product", 1, 1, 2),
    ]
    build_models(warehouse, at_hour(21))
    assert get_backlogs() == []


def test_failure_recovery_groups_consecutive_failures(spark, warehouse):
    batches = [
        (1, "a", "success", 0, None),
        (7, "a", "failed", 1, "first"),
        (2, "A", "success", 2, None),
        (3, "a", "failed", 3, None),
        (4, "a", "success", 3, None),
        (5, "a", "failed", 4, "open"),
    ]
    columns = "history_id job_name status started_at finished_at error_message"
    history_rows = [
        (*batch, at_hour(hour), at_hour(hour + 0.5), error)
        for *batch, hour, error in batches
    ]
    seed_table(warehouse, RUN_HISTORY, columns, history_rows)
    assert collect_rows(operations.failure_recovery(spark, warehouse.root)) == [
        (5, "a", 1, at_hour(4.5), "open", None, None),
        (7, "a", 2, at_hour(1.5), None, at_hour(3.5), 7200.0),
    ]


def test_batch_coverage_audit_classifies_source_rows(spark, warehouse):
    job_name = "cleanse_shipment_status_dev"
    seed_table(
        warehouse,
        RAW_STATUS,
        "offset_id meta_insert_tmst",
        [(n, at_hour(1)) for n in range(1, 11)],
    )
    offset_ranges = [(0, 3), (2, 4), (6, 8), (6, 5), (4, None)]
    batches = [(job_name, "success", *bounds) for bounds in offset_ranges]
    batches += [(job_name, "failed", 4, 10), ("other", "success", 0, 10)]
    seed_table(
        warehouse,
        RUN_HISTORY,
        "job_name status from_id_exclusive to_id_inclusive",
        batches,
    )
    assert collect_rows(operations.batch_coverage_audit(spark, warehouse.root)) == [
        (job_name, DAY, "missed", 2, 5, 6),
        (job_name, DAY, "once", 5, 1, 8),
        (job_name, DAY, "repeated", 1, 3, 3),
        (job_name, DAY, "waiting", 2, 9, 10),
    ]


def test_batch_coverage_audit_handles_sparse_offsets_and_wide_ranges(spark, warehouse):
    job_name = "cleanse_shipment_status_dev"
    offsets = [1023, 1024, 1025, 9000, 2**40, 2**61, 2**62]
    seed_table(
        warehouse,
        RAW_STATUS,
        "offset_id meta_insert_tmst",
        [(n, at_hour(1)) for n in offsets],
    )
    offset_ranges = [(0, 1023), (1024, 2**50), (5000, 20_000), (2**60, 2**61)]
    batches = [(job_name, "success", *bounds) for bounds in offset_ranges]
    seed_table(
        warehouse,
        RUN_HISTORY,
        "job_name status from_id_exclusive to_id_inclusive",
        batches,
    )
    assert collect_rows(operations.batch_coverage_audit(spark, warehouse.root)) == [
        (job_name, DAY, "missed", 1, 1024, 1024),
        (job_name, DAY, "once", 4, 1023, 2**61),
        (job_name, DAY, "repeated", 1, 9000, 9000),
        (job_name, DAY, "waiting", 1, 2**62, 2**62),
    ]


def test_weekly_transit_time_statistics(spark, warehouse):
    seed_table(warehouse, CUR_SHIPMENT, "shipment_uuid", [(name,) for name in "abcde"])
    completion_hours = {"a": 0, "b": 10, "c": 30, "d": -1, "e": None, "headless": 5}
    seed_statuses(
        warehouse,
        [
            *((name, "start", 0) for name in completion_hours),
            *((name, "complete", hour) for name, hour in completion_hours.items()),
            ("b", "complete", 20),
        ],
    )
    [row] = collect_rows(analytics.shipment_transit_times(spark, warehouse.root))
    assert row[:3] == (date(2026, 3, 30), "unknown", 3)
    assert row[3:] == pytest.approx((40 / 3, 10, 28, 30))


def test_detects_lifecycle_anomalies(spark, warehouse):
    lifecycles = {
        "normal": [("start", 1), ("complete", 1)],
        "unstarted": [("start", None), ("complete", 1), ("cancel", 2)],
        "reversed": [("start", 2), ("complete", 1)],
        "just in time": [("start", 64)],
        "late and bare": [("start", 63.5)],
    }
    seed_table(
        warehouse, CUR_SHIPMENT, "shipment_uuid", [(name,) for name in lifecycles]
    )
    seed_table(
        warehouse,
        CUR_PRODUCT,
        "shipment_uuid",
        [(name,) for name in list(lifecycles)[:-1]],
    )
    status_rows = [(name, *event) for name in lifecycles for event in lifecycles[name]]
    seed_statuses(warehouse, status_rows, written_at=400)
    anomalies_df = analytics.lifecycle_anomalies(spark, warehouse.root)
    assert collect_rows(anomalies_df, "shipment_uuid", "anomaly") == [
        ("late and bare", "overdue"),
        ("late and bare", "started_without_products"),
        ("reversed", "complete_before_start"),
        ("unstarted", "complete_and_cancel"),
        ("unstarted", "complete_without_start"),
    ]
