"""Test ingestion, archiving and repair jobs on synthetic landing files."""

from __future__ import annotations

from functools import partial

import pytest

from tests.messages import (
    DAY,
    create_files_df,
    at_hour,
    landing_file,
    make_products_file,
    collect_rows,
    make_status_file,
)
from waybill.functions.schema_check import SchemaError
from waybill.jobs.drills import InjectedFailure, FaultInjectingWarehouse
from waybill.jobs.ingest import ingest, reprocess_days
from waybill.jobs.repairs import release_dead_letters, roll_back_files
from waybill.sources import landing
from waybill.sources.warehouse import Warehouse
from waybill.streams import PRODUCTS, STATUS
from waybill.tables import QUARANTINE, RAW_PRODUCTS, RAW_STATUS

FILES = [
    make_status_file("b", "e1", "s1"),
    make_status_file("a", "e2", "s1"),
    make_products_file("a", "e1", "s1", {"p1": 1}),
    landing_file(STATUS.name, "cut off", '{"event_id": "e3"'),
    landing_file(PRODUCTS.name, "headless", '{"event_id": "e4", "event_name": 4}'),
    landing_file("retired_stream", "a", "{}"),
]


@pytest.fixture
def files(spark):
    return create_files_df(spark, FILES)


def test_ingest_reports_counts_adds_metadata_and_is_idempotent(spark, warehouse, files):
    result = ingest(warehouse, files, at_hour(1))
    assert (result.n_processed, result.n_accepted, result.n_quarantined) == (5, 3, 2)
    assert collect_rows(
        warehouse.read(QUARANTINE), "quarantine_id", "event_id", "rules"
    ) == [
        (1, "e4", "required,type"),
        (2, None, "parse"),
    ]
    assert ingest(warehouse, files, at_hour(2)).n_processed == 0

    with_late_file_df = create_files_df(
        spark, [*FILES, make_status_file("0 sorts first", "e1", "s1")]
    )
    assert (
        ingest(
            warehouse, with_late_file_df, at_hour(3), ["shipment_status"]
        ).n_processed
        == 1
    )
    assert collect_rows(
        warehouse.read(RAW_STATUS), "offset_id", "event_id", "meta_insert_tmst"
    ) == [
        (1, "e2", at_hour(1)),
        (2, "e1", at_hour(1)),
        (3, "e1", at_hour(3)),
    ]


def test_ingest_rejects_unknown_streams_and_invalid_schemas(warehouse, files):
    with pytest.raises(ValueError, match="unknown stream 'retired_stream'"):
        ingest(warehouse, files, at_hour(1), ["retired_stream"])
    with pytest.raises(SchemaError):
        ingest(warehouse, files, at_hour(1), [STATUS.tightened({"type": "record"})])
    assert warehouse.version == 0


def test_failure_between_writes_commits_nothing(spark, warehouse, files):
    with pytest.raises(InjectedFailure):
        ingest(
            FaultInjectingWarehouse(spark, warehouse.root, before=QUARANTINE),
            files,
            at_hour(1),
        )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert any(RAW_STATUS.name in path for path in reopened_warehouse.unused_files())
    assert reopened_warehouse.read(RAW_STATUS).isEmpty()
    assert ingest(reopened_warehouse, files, at_hour(2)).ids[RAW_STATUS] == range(1, 3)


def test_rolled_back_files_are_reingested_with_new_offsets(spark, warehouse, files):
    ingest(warehouse, files, at_hour(1))
    rollback_df = create_files_df(spark, [FILES[0], FILES[3]])
    deleted_counts = roll_back_files(warehouse, rollback_df)
    assert deleted_counts == {
        RAW_STATUS.name: 1,
        RAW_PRODUCTS.name: 0,
        QUARANTINE.name: 1,
    }
    assert sum(roll_back_files(warehouse, rollback_df).values()) == 0
    ingest(warehouse, files, at_hour(2))
    assert collect_rows(warehouse.read(RAW_STATUS), "offset_id", "event_id") == [
        (1, "e2"),
        (3, "e1"),
    ]


def test_reprocess_days_reingests_only_selected_date_range(warehouse, files):
    ingest(warehouse, files, at_hour(1))
    next_day = DAY.replace(day=DAY.day + 1)
    assert (
        reprocess_days(warehouse, files, next_day, next_day, at_hour(2)).n_processed
        == 0
    )
    result = reprocess_days(warehouse, files, DAY, DAY, at_hour(2))
    assert (result.ids[RAW_STATUS], result.ids[QUARANTINE]) == (
        range(3, 5),
        range(3, 5),
    )


def test_dead_letters_from_stricter_schema_are_released_once(warehouse, files):
    strict_stream = STATUS.tightened({"properties": {"event_id": {"const": "e1"}}})
    ingest(warehouse, files, at_hour(1), [strict_stream, PRODUCTS])
    released_df = release_dead_letters(warehouse, at_hour(2))
    assert collect_rows(released_df, "event_id", "offset_id") == [("e2", 2)]
    assert collect_rows(warehouse.read(RAW_STATUS), "offset_id", "payload")[1] == (
        2,
        FILES[1]["content"],
    )
    assert collect_rows(warehouse.read(QUARANTINE), "rules") == [
        ("parse",),
        ("required,type",),
    ]
    assert release_dead_letters(warehouse, at_hour(3)).isEmpty()


def test_reads_all_landing_files_recursively_and_verbatim(spark, warehouse, tmp_path):
    root = tmp_path / "landing zone"
    partition_dir = root / "pending" / STATUS.name / f"dt={DAY}"
    valid_content = FILES[0]["content"].replace("\n", "\r\n").encode()
    contents = {
        "_a%20.json": valid_content,
        "x/y/.b:c.json": valid_content,
        "empty.json": b"",
        "c.json.gz": b"\xff",
    }
    for name, content in contents.items():
        (partition_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (partition_dir / name).write_bytes(content)

    files_df = landing.read_landing_folder(spark, str(root))
    assert sorted(
        collect_rows(files_df, "file_path", "event_type", "dt", "binary(content)")
    ) == sorted(
        (str((partition_dir / name).relative_to(root)), STATUS.name, DAY, content)
        for name, content in contents.items()
    )
    listing_df = landing.list_landing_files(spark, str(root))
    result = ingest(
        warehouse,
        listing_df,
        at_hour(1),
        read_content=partial(landing.with_content, root=str(root)),
    )
    assert (result.n_accepted, result.n_quarantined) == (2, 2)


def test_missing_landing_folder_returns_empty_df(spark, tmp_path):
    assert landing.read_landing_folder(spark, str(tmp_path / "nothing")).isEmpty()
