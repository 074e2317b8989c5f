"""Tests that commits are atomic, detect write conflicts and rewrite only the necessary files."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.messages import collect_rows
from waybill.session import new_scratch_folder
from waybill.sources.warehouse import ConcurrentWriteError, Warehouse, open_tables
from waybill.tables import CUR_SHIPMENT, Table

FIRST_TABLE = Table("first", {"id": "bigint"}, ("id",))
SECOND_TABLE = Table("second", {"id": "bigint"}, ("id",))


def ids(tables, table=FIRST_TABLE):
    return sorted(row_id for (row_id,) in collect_rows(tables.read(table)))


def append(warehouse, start, stop, table=FIRST_TABLE):
    with warehouse.transaction() as transaction:
        transaction.append(table, warehouse.spark.range(start, stop, numPartitions=1))


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_multi_table_commit_is_atomic(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(FIRST_TABLE, spark.range(2))
        transaction.replace(SECOND_TABLE, transaction.read(FIRST_TABLE))
        assert ids(reopen_warehouse(warehouse)) == ids(warehouse) == []
    assert (
        ids(reopen_warehouse(warehouse))
        == ids(open_tables(spark, warehouse.root), SECOND_TABLE)
        == [0, 1]
    )


def test_failed_transaction_leaves_only_unreferenced_files(spark, warehouse):
    append(warehouse, 0, 2)
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.replace(FIRST_TABLE, spark.range(5, numPartitions=1))
        transaction.reserve_ids(FIRST_TABLE, 3)
        raise ZeroDivisionError
    assert ids(warehouse) == ids(reopen_warehouse(warehouse)) == [0, 1]
    assert warehouse.marks == {}
    assert len(list(warehouse.unused_files())) == 1


def test_reopening_loads_latest_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables [new]"))
    for version in range(1, 11):
        with warehouse.transaction() as transaction:
            transaction.marks["count"] = version
        assert reopen_warehouse(warehouse).marks == {"count": version}


def test_unreferenced_files_are_safe_to_delete(spark, warehouse, tmp_path):
    append(warehouse, 0, 2)
    with warehouse.transaction() as transaction:
        transaction.replace(FIRST_TABLE, spark.range(7, 8, numPartitions=1))
    unrelated_file = tmp_path / "warehouse" / "notes" / "2026" / "not ours.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.touch()
    unused_paths = [
        Path(path.removeprefix("file:")) for path in warehouse.unused_files()
    ]
    assert sorted(path.suffix for path in unused_paths) == [".json", ".parquet"]
    for path in unused_paths:
        path.unlink()
    assert ids(reopen_warehouse(warehouse)) == [7]


def test_rejects_concurrent_writer(warehouse):
    concurrent_writer = reopen_warehouse(warehouse)
    append(warehouse, 0, 1)
    with pytest.raises(ConcurrentWriteError):
        append(concurrent_writer, 1, 2)
    assert ids(reopen_warehouse(warehouse)) == [0]


def test_overlapping_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as outer:
        outer.append(FIRST_TABLE, spark.range(1))
        append(warehouse, 5, 6, SECOND_TABLE)
    assert (ids(warehouse), ids(warehouse, SECOND_TABLE)) == ([0], [5])
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as outer:
        outer.append(FIRST_TABLE, spark.range(1, 2))
        append(warehouse, 2, 3)
    assert ids(warehouse) == [0, 2]


def test_delete_rewrites_only_affected_files(spark, warehouse):
    warehouse.small_bytes = 0
    for start in (0, 10, 20):
        append(warehouse, start, start + 3)
    files_before = set(warehouse.files[FIRST_TABLE.name])
    with warehouse.transaction() as transaction:
        transaction.delete_from_log(FIRST_TABLE, spark.range(11, 15))
    assert ids(warehouse) == [0, 1, 2, 10, 20, 21, 22]
    assert len(files_before.intersection(warehouse.files[FIRST_TABLE.name])) == 2


def test_compacts_small_files_on_append(warehouse):
    warehouse.max_small_files = 2
    for start in range(7):
        append(warehouse, start, start + 1)
    assert ids(warehouse) == list(range(7))
    assert len(warehouse.files[FIRST_TABLE.name]) <= 3


def test_ids_of_deleted_rows_are_not_reused(spark, warehouse):
    append(warehouse, 1, 6)
    with warehouse.transaction() as transaction:
        transaction.delete_from_log(FIRST_TABLE, spark.range(4, 6))
    with reopen_warehouse(warehouse).transaction() as transaction:
        assert transaction.reserve_ids(FIRST_TABLE, 2) == 5


def test_rewrite_deduplicates_adopted_export_without_modifying_source(
    spark, warehouse, awkward_folder
):
    export_path = awkward_folder / "cur_shipment.parquet"
    original_bytes = export_path.read_bytes()
    warehouse.adopt(open_tables(spark, str(awkward_folder)), [CUR_SHIPMENT])
    distinct_rows = collect_rows(warehouse.read(CUR_SHIPMENT).distinct())
    assert len(distinct_rows) < warehouse.read(CUR_SHIPMENT).count()
    with warehouse.transaction() as transaction:
        transaction.rewrite(CUR_SHIPMENT, lambda df: df)
    assert collect_rows(warehouse.read(CUR_SHIPMENT)) == distinct_rows
    assert export_path.read_bytes() == original_bytes


def test_reset_clears_tables_and_streaming_checkpoints(warehouse):
    append(warehouse, 0, 2)
    checkpoint = warehouse.stream_checkpoint("job")
    warehouse.reset()
    assert ids(reopen_warehouse(warehouse)) == []
    assert reopen_warehouse(warehouse).stream_checkpoint("job") != checkpoint


def test_scratch_folders_are_under_checkpoint_dir(spark):
    folder = new_scratch_folder(spark, "purpose")
    assert folder.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in folder
    assert folder != new_scratch_folder(spark, "purpose")
