"""End-to-end CLI tests, from synthetic landing files on disk to curated tables."""

from __future__ import annotations

import json

import pytest

from tests.messages import (
    DAY,
    deliver,
    landing_file,
    make_products_file,
    collect_rows,
    make_status_file,
)
from waybill.cli import main
from waybill.queries.results import read_file_outcomes
from waybill.sources.warehouse import Warehouse
from waybill.streams import STATUS
from waybill.tables import (
    CUR_PRODUCT,
    CUR_STATUS,
    QUARANTINE,
    RAW_STATUS,
    UNLISTED_SHIPMENTS,
)

FILES = [
    make_status_file("a", "e1", "s1"),
    make_status_file("b, +%20 \u00e9[1]", "x2", "s1", "complete"),
    make_products_file("a", "e1", "s1", {"p1": 2}),
    landing_file(STATUS.name, "broken", "{"),
]


def waybill(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def landing(tmp_path):
    deliver(tmp_path / "landing", FILES)
    return tmp_path / "landing"


@pytest.fixture
def schema_file(tmp_path):
    path = tmp_path / "strict.json"
    path.write_text(json.dumps({"properties": {"event_id": {"pattern": "^e"}}}))
    return path


def test_run_release_rollback_reprocess_and_restore(
    spark, landing, schema_file, tmp_path, capsys
):
    root = tmp_path / "tables"
    archive = tmp_path / "archive"

    def count_rows(table):
        return Warehouse(spark, str(root)).read(table).count()

    strict_schema_args = ["--format", STATUS.name, schema_file]
    assert (
        waybill(
            "run", root, "--landing", landing, "--archive", archive, *strict_schema_args
        )
        == 0
    )
    assert [count_rows(table) for table in (CUR_STATUS, CUR_PRODUCT, QUARANTINE)] == [
        1,
        1,
        2,
    ]

    waybill("release", root)
    waybill("run", root, "--stages", "cleanse", "--streams", STATUS.name)
    assert waybill("models", root) == 0
    waybill(
        "sql", root, "SELECT concat('statuses=', count(*)) FROM cur_shipment_status"
    )
    assert "statuses=2" in capsys.readouterr().out

    waybill("roll-back", root, "--paths", FILES[0]["file_path"])
    assert count_rows(RAW_STATUS) == 1
    waybill(
        "reprocess", root, "--archive", archive, "--first-day", DAY, "--last-day", DAY
    )
    assert count_rows(RAW_STATUS) == 3

    waybill("restore", "--archive", archive, "--landing", tmp_path / "again")
    for file in FILES:
        assert (tmp_path / "again" / file["file_path"]).read_text() == file["content"]


def test_validate_checks_landing_folder_against_schema(
    spark, landing, schema_file, tmp_path
):
    output = tmp_path / "verdicts"
    options = ["--stream", STATUS.name, "--schema", schema_file, "--output", output]
    waybill("validate", "--landing", landing, *options)
    assert collect_rows(spark.read.parquet(str(output)), "rules") == [
        ("",),
        ("parse",),
        ("pattern",),
    ]


def test_streaming_ingest_records_same_file_paths_as_batch(spark, landing, tmp_path):
    root = tmp_path / "tables"
    waybill(
        "stream", root, "--job", "ingest", "--landing", landing, "--until-caught-up"
    )
    outcomes_df = read_file_outcomes(Warehouse(spark, str(root)))
    expected = sorted((file["file_path"], file["content"]) for file in FILES)
    assert sorted(collect_rows(outcomes_df, "file_path", "payload")) == expected


def test_adopt_exports_and_repair_with_recleanse(spark, awkward_folder, tmp_path):
    root = tmp_path / "tables"
    waybill("adopt", root, "--exports", awkward_folder)
    waybill("lineage-as-rows", root, "--above", 100)
    assert collect_rows(Warehouse(spark, str(root)).read(UNLISTED_SHIPMENTS)) == [
        ("hot",)
    ]
    waybill("recleanse", root)
    waybill("query", "reconcile_layers", root, "--output", tmp_path / "lost")
    stages_missing_rows = set(
        collect_rows(spark.read.parquet(str(tmp_path / "lost")), "left(job_name, 6)")
    )
    assert stages_missing_rows == {("curate",)}


def test_relaxed_schema_releases_quarantined_rows_and_check_validates_output(
    spark, tmp_path, capsys
):
    root = tmp_path / "tables"
    relaxed_schema_file = tmp_path / "looser.json"
    express_file = make_status_file("a", "e1", "s1", kind="express")
    null_type_file = make_status_file("b", "e2", "s2", kind=None)
    deliver(
        tmp_path,
        [express_file, null_type_file, landing_file(STATUS.name, "keyless", "{}")],
    )
    assert waybill("run", root, "--landing", tmp_path, "--retire", "--check") == 0
    assert not list(tmp_path.glob("pending/**/*.json"))

    relaxed_schema_file.write_text("{}")
    waybill("release", root, "--replace-format", STATUS.name, relaxed_schema_file)
    assert collect_rows(Warehouse(spark, str(root)).read(QUARANTINE), "payload") == [
        ("{}",)
    ]
    assert waybill("run", root, "--stages", "cleanse", "curate", "--check") == 1
    assert "shipment_type" in capsys.readouterr().out
    waybill("retract", root, "--paths", null_type_file["file_path"])
    assert waybill("run", root, "--stages", "curate", "--check") == 0
