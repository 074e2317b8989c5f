"""Check the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from tests.messages import at_hour, collect_rows
from waybill.plans import curated
from waybill.plans.batches import Job
from waybill.plans.cleansed import cleanse_deliveries, merge_newer
from waybill.plans.events import stage, parse_cleansed_events
from waybill.queries.catalog import discover_queries
from waybill.sources.warehouse import open_tables
from waybill.streams import PRODUCTS, STATUS
from waybill.tables import CUR_PRODUCT, CUR_STATUS, PATH_LIST, ROOT_KEY

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def folder(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled and untruncated plan output."""
    plan_session = spark.newSession()
    plan_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plan_session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return plan_session


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_json_parses(plan: str) -> int:
    """Count JSON parse calls, excluding the fallback that runs only when the first parse fails."""
    return len(re.findall(r"from_json\(StructField\((?!sealed)|\.parseJson\(", plan))


@pytest.mark.parametrize(
    ("name", "n_tables"),
    [
        ("validate_event_fields", 1),
        ("validate_product_lines", 1),
        ("validate_with_supplied_schema", 1),
        ("ingest_load_counts", 1),
        ("typed_status_events", 1),
        ("event_product_lines", 1),
        ("allocation_changes", 1),
        ("product_key_collisions", 1),
        ("map_payloads_by_model", 1),
        ("unknown_payload_fields", 2),
        ("header_rule_differences", 2),
        ("reconcile_layers", 2),
        ("curate_batch_history", 2),
        ("approx_daily_distincts", 2),
        ("approx_hot_shipments", 2),
    ],
)
def test_each_payload_is_parsed_once_in_the_jvm(session, folder, name, n_tables):
    plan = get_executed_plan(QUERIES[name](session, folder))
    assert count_json_parses(plan) == n_tables
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_cleanse_pushes_down_offset_filter_and_shuffles_each_side_once(session, folder):
    tables = open_tables(session, folder)
    backlog_df = Job("cleanse", PRODUCTS).rows_between(tables.read(PRODUCTS.raw), 50)
    cleansed_df = cleanse_deliveries(backlog_df, PRODUCTS, at_hour(0))
    plan = get_executed_plan(merge_newer(tables.read(PRODUCTS.cleansed), cleansed_df))
    assert "GreaterThan(offset_id,50)" in plan
    assert plan.count("Exchange") == 2


def test_curate_parses_once_and_shuffles_each_side_once(session, folder):
    tables = open_tables(session, folder)
    events_df = parse_cleansed_events(tables.read(STATUS.cleansed), STATUS)
    status_df = curated.build_status_rows(stage(events_df, CUR_STATUS.key), at_hour(0))
    plan = get_executed_plan(
        curated.merge_adding_lineage(
            CUR_STATUS, tables.read_distinct(CUR_STATUS), status_df
        )
    )
    assert (count_json_parses(plan), plan.count("Exchange")) == (1, 2)


@pytest.mark.parametrize(
    "name", ["remaining_work", "next_offset_batch", "quarantine_report"]
)
def test_operational_reports_prune_payload_columns(session, folder, name):
    assert "payload" not in get_executed_plan(QUERIES[name](session, folder))


def test_top_products_applies_group_limit_before_shuffle(session, folder):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(QUERIES["top_products"](session, folder)),
    )


def test_product_deduplication_excludes_lineage_lists(session, folder):
    events_df = parse_cleansed_events(
        open_tables(session, folder).read(PRODUCTS.cleansed), PRODUCTS
    )
    plan_nodes = get_executed_plan(
        curated.build_product_rows(events_df, at_hour(0))
    ).splitlines()
    line_item_nodes = [
        node for node in plan_nodes if "max_by" in node or "posexplode" in node
    ]
    assert line_item_nodes and not any(PATH_LIST in node for node in line_item_nodes)


def test_merging_product_updates_adds_one_shuffle(session, folder, monkeypatch):
    monkeypatch.setattr(curated, "BYTES_PER_SHARD", 200)
    tables = open_tables(session, folder)
    latest_df = stage(
        parse_cleansed_events(tables.read(PRODUCTS.cleansed), PRODUCTS), [ROOT_KEY]
    )
    updates_df = curated.build_product_updates(latest_df, at_hour(0))
    merged_df = curated.merge_replacing(
        CUR_PRODUCT, tables.read(CUR_PRODUCT), updates_df
    )
    assert (
        get_executed_plan(merged_df).count("Exchange")
        == get_executed_plan(updates_df).count("Exchange") + 1
    )
    assert collect_rows(updates_df) == collect_rows(
        curated.build_product_rows(latest_df, at_hour(0))
    )


def test_allocation_changes_does_not_shuffle_by_product(session, folder):
    plan = get_executed_plan(QUERIES["allocation_changes"](session, folder))
    assert not re.search("Exchange.*product_id", plan)
