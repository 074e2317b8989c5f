"""Compare generic operators with plain Python on skewed data (one key has a third of the rows)."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest

from tests.messages import collect_rows
from waybill.operators import folding, ordering, sizing, skew
from waybill.operators.components import find_connected_components
from waybill.operators.frames import create_local_df
from waybill.operators.lookups import (
    KeyBloomFilter,
    key_set,
    semi_join,
    anti_join_existing,
    bloom_semi_join,
)
from waybill.operators.upsert import upsert_with_key_pruning, upsert

SCHEMA = "key string, place bigint, value bigint, items array<string>"


@pytest.fixture(scope="module")
def records():
    rng = random.Random(7)
    return [
        {
            "key": rng.choice(
                ["hot", f"k{rng.randrange(9)}", f"k{rng.randrange(300)}"]
            ),
            "place": place,
            "value": rng.choice([-1, 2, 2, 2]),
            "items": [f"i{rng.randrange(200)}" for _ in range(rng.randrange(4))],
        }
        for place in rng.sample(range(10**12), 900)
    ]


@pytest.fixture(scope="module")
def groups(records):
    sorted_records = sorted(
        records, key=lambda record: (record["key"], record["place"])
    )
    return {
        key: list(group)
        for key, group in groupby(sorted_records, lambda record: record["key"])
    }


@pytest.fixture(scope="module")
def rows(spark, records):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return create_local_df(session, records, SCHEMA)


@pytest.fixture(params=[0, 100, 1000], ids=["many_hot", "one_hot", "none_hot"])
def hot_weight(request, monkeypatch):
    """Disable the small-input fast path and treat keys with over `request.param` rows as hot."""
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_WEIGHT", request.param)


def create_df(spark, schema, *tuples):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_local_df(
        spark, [dict(zip(column_names, values)) for values in tuples], schema
    )


def test_row_numbers_have_no_gaps(rows, groups):
    numbered = ordering.number_rows(
        rows.filter("length(key) < 3 OR key = 'hot'"), ["place"], "key"
    )
    expected = [
        (key, row["place"], position)
        for key, group in groups.items()
        for position, row in enumerate(group, 1)
        if len(key) < 3 or key == "hot"
    ]
    assert sorted(collect_rows(numbered.rows, "key", "place", "position")) == expected
    assert numbered.sizes == Counter(key for key, _, _ in expected)


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, rows):
    numbered_df = ordering.number_rows(
        rows.filter("key = 'hot'"), ["place"], "key"
    ).rows
    before = collect_rows(numbered_df, "place", "position")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_rows(numbered_df, "place", "position") == before


def test_window_measures_span_partition_boundaries(rows, groups, hot_weight):
    measures = {
        "before": ordering.lag_measure("place"),
        "after": ordering.lead_measure("place"),
        "highest": ordering.preceding_max("place % 1000"),
        "total": ordering.preceding_sum("value"),
        "size": ordering.group_size(),
    }
    windowed_df = ordering.with_window_measures(rows, ["key"], ["place"], **measures)
    expected = {
        (
            row["place"],
            group[n - 1]["place"] if n else None,
            group[n + 1]["place"] if n + 1 < len(group) else None,
            max((preceding["place"] % 1000 for preceding in group[:n]), default=None),
            sum(preceding["value"] for preceding in group[:n]),
            len(group),
        )
        for group in groups.values()
        for n, row in enumerate(group)
    }
    assert set(collect_rows(windowed_df, "place", *measures)) == expected


def test_window_measures_shuffle_once_without_hot_keys(rows):
    windowed_df = ordering.with_window_measures(
        rows, ["key"], ["place"], total=ordering.preceding_sum("value")
    )
    plan = windowed_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "ExistingRDD" not in plan


@pytest.mark.parametrize("hot_weight", [100], indirect=True)
def test_window_measures_split_hot_key_across_partitions(rows, hot_weight):
    windowed_df = ordering.with_window_measures(
        rows, ["key"], ["place"], total=ordering.preceding_sum("value")
    )
    row_partitions = collect_rows(windowed_df, "key", "total", "spark_partition_id()")
    assert (
        len({partition_id for key, _, partition_id in row_partitions if key == "hot"})
        > 2
    )


def test_collapses_consecutive_rows_across_partitions(rows, groups, hot_weight):
    collapsed_df = ordering.collapse_consecutive_rows(
        rows, ["key"], ["place"], ["value"]
    )
    expected = set()
    for key, group in groups.items():
        runs = [
            [row["place"] for row in run]
            for _, run in groupby(group, lambda row: row["value"])
        ]
        for series_no, (run, next_run) in enumerate(zip(runs, [*runs[1:], [None]]), 1):
            expected.add((key, series_no, len(run), run[0], run[-1], next_run[0]))
    place_exprs = (
        f"{column}.place AS {column}"
        for column in ("first_row", "last_row", "next_row")
    )
    assert (
        set(collect_rows(collapsed_df, "key", "series_no", "n_rows", *place_exprs))
        == expected
    )


@pytest.mark.parametrize("hot_key_elements", [0, 100, 10**6])
def test_reduce_per_key_is_independent_of_hot_key_threshold(
    rows, groups, monkeypatch, hot_key_elements
):
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_WEIGHT", hot_key_elements)
    reduced_df = folding.reduce_per_key(
        rows,
        ["key"],
        ["-place"],
        sets=["items"],
        ascending=False,
        totals={"value": "sum"},
    )
    assert sorted(collect_rows(reduced_df, "key", "place", "value", "items")) == [
        (
            key,
            group[0]["place"],
            sum(row["value"] for row in group),
            sorted({item for row in group for item in row["items"]}, reverse=True),
        )
        for key, group in groups.items()
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(
    harsh_spark, monkeypatch, how
):
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_WEIGHT", 100)
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    fact_df = harsh_spark.range(1200).selectExpr("id", key_expr)
    dim_df = harsh_spark.range(600).selectExpr("id AS key", "-id AS label")
    joined_df = skew.salted_join(fact_df, dim_df, ["key"], how)
    assert collect_rows(joined_df) == collect_rows(fact_df.join(dim_df, "key", how))
    key_partitions = set(collect_rows(joined_df, "key", "spark_partition_id()"))
    assert set(
        Counter(key for key, _ in key_partitions if key in (0, -1, None)).values()
    ) == {3}


def test_upsert_inserts_merges_retains_and_deletes(spark):
    schema = "id int, owner string, version int, seen int"
    target_df = create_df(
        spark, schema, (1, "a", 5, 1), (2, "a", 5, 1), (3, "a", 5, 1), (4, None, 5, 1)
    )
    updates_df = create_df(
        spark, schema, (1, None, 6, 1), (2, "b", 4, 1), (5, "b", 1, 1)
    )
    merged_df = upsert(
        target_df,
        updates_df,
        ["id"],
        combine={"seen": "old.seen + new.seen"},
        replace_if="new.version > old.version OR new.version IS NULL",
        delete_unmatched=create_df(spark, "owner string", ("a",), (None,)),
    )
    assert collect_rows(merged_df) == [
        (1, None, 6, 2),
        (2, "a", 5, 2),
        (4, None, 5, 1),
        (5, "b", 1, 1),
    ]


def test_key_pruning_merges_only_duplicate_keys(harsh_spark, monkeypatch):
    def merge(target_df, batch_df):
        return (
            target_df.union(batch_df)
            .groupBy("id")
            .count()
            .selectExpr("id", "int(count) AS n_merged")
        )

    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    target_df = harsh_spark.range(100).selectExpr("id", "0 AS n_merged")
    batch_df = harsh_spark.range(98, 202).selectExpr(
        "least(id, 199) AS id", "0 AS n_merged"
    )
    merged_df = upsert_with_key_pruning(
        target_df, batch_df, ["id"], merge, lambda df: df
    )
    assert sorted(collect_rows(merged_df)) == [
        (n, {98: 2, 99: 2, 199: 3}.get(n, 0)) for n in range(200)
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_key_set_is_broadcast_only_below_limit(spark, limit, is_broadcast):
    matched_df = semi_join(spark.range(1000), key_set(spark.range(990, 1010), limit))
    assert matched_df.count() == 10
    assert (
        "BroadcastHashJoin" in matched_df._jdf.queryExecution().toString()
    ) == is_broadcast


def test_large_key_set_avoids_broadcast_and_bloom_filter_limits_shuffle(
    harsh_spark, monkeypatch
):
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    df = harsh_spark.range(200_000).selectExpr("md5(string(id)) AS key", "id")
    keys = key_set(df.filter("id < 40000").select("key"))
    assert (
        "Broadcast"
        not in semi_join(df, keys)._jdf.queryExecution().executedPlan().toString()
    )
    assert KeyBloomFilter(keys).candidates(df).count() < 41_000
    assert collect_rows(bloom_semi_join(df, keys), "count(*)", "max(id)") == [
        (40_000, 39_999)
    ]


@pytest.mark.parametrize("small_bytes", [0, 2**30])
def test_anti_join_excludes_existing_rows(spark, monkeypatch, small_bytes):
    monkeypatch.setattr(sizing, "SMALL_BYTES", small_bytes)
    assert collect_rows(
        anti_join_existing(spark.range(998, 1002), spark.range(1000))
    ) == [(1000,), (1001,)]


def test_finds_connected_components_of_chain_star_and_cycle(harsh_spark, monkeypatch):
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_WEIGHT", 100)
    node_ids = [f"n{number}" for number in range(1200)] + ["", "\uffee", "\U0001f4e6"]
    random.Random(3).shuffle(node_ids)
    chain = node_ids[:700]
    star = node_ids[700:1190]
    cycle = node_ids[1190:]
    edges = [*zip(chain, chain[1:]), *((star[5], node) for node in star)]
    edges += [*zip(cycle, [*cycle[1:], cycle[0]])] * 2
    components_df = find_connected_components(
        create_df(harsh_spark, "one string, other string", *edges)
    )
    assert sorted(collect_rows(components_df)) == sorted(
        (node, min(nodes))
        for nodes in (chain, star, cycle)
        for node in nodes
        if node != min(nodes)
    )
