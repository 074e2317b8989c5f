"""Deduplication by key: keep the latest row and merge the lineage of all the key's rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from waybill.operators.frames import aggregate, project, union_all
from waybill.operators.lookups import semi_join
from waybill.operators.skew import find_hot_keys, shard_expr


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` expressions for each key.

    Uses an aggregation instead of a window, so each task shuffles only one row per key, even for
    hot keys.
    """
    latest_expr = f"max_by({_struct_excluding(rows, keys)}, struct({', '.join(order)}))"
    return aggregate(rows, keys, latest=latest_expr).selectExpr(*keys, "latest.*")


def reduce_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sets: Sequence[str],
    ascending: bool,
    totals: Mapping[str, str] | None = None,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Reduce `rows` to one row per key, with the same columns. Keys must not be null.

    Args:
        order: ordering expressions. The greatest row supplies all columns not in `sets` or `totals`.
        sets: array columns, each merged into the sorted, distinct elements of all the key's rows.
        ascending: the sort direction for `sets`.
        totals: columns to aggregate over all the key's rows, each mapped to `max`, `min` or `sum`.
        key_sizes: precomputed `n_rows` per key, if available.

    Regular keys need one shuffle. Hot keys are detected first, and their elements are salted by
    hash into shards that are deduplicated and sorted in parallel. The final task for a hot key
    then receives one candidate row per shard and only has to merge their disjoint, sorted runs.
    As a result, a large input is scanned up to three times.
    """
    totals = totals or {}
    candidates = project(
        rows,
        *keys,
        *sets,
        *totals,
        latest=_struct_excluding(rows, [*keys, *sets, *totals]),
        rank=f"struct({', '.join(order)})",
    )
    n_elements = " + ".join(f"size({name})" for name in sets)
    hot_keys = find_hot_keys(
        rows, keys, weight=f"greatest({n_elements}, 1)", sizes=key_sizes
    )
    merge_template = "array_distinct(flatten(collect_list({0})))"
    if hot_keys is not None:
        shards = _reduce_shards(semi_join(candidates, hot_keys), keys, sets, totals)
        candidates = union_all(
            [candidates.join(hot_keys, list(keys), "left_anti"), shards]
        )
        merge_template = (
            f"if(count(shard) > 0, flatten(collect_list({{0}})), {merge_template})"
        )
    reduced = aggregate(
        candidates,
        keys,
        latest="max_by(latest, rank)",
        **{
            name: f"sort_array({merge_template.format(name)}, {ascending})"
            for name in sets
        },
        **{name: f"{agg_func}({name})" for name, agg_func in totals.items()},
    )
    return reduced.selectExpr("* EXCEPT (latest)", "latest.*")


def _reduce_shards(
    candidates: DataFrame,
    keys: Sequence[str],
    sets: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Pre-aggregate to one candidate row per key and shard.

    A row contributes to `latest` and `totals` only in the shard of its first element.
    """
    tagged_arrays = []
    for set_col in sets:
        fields = ", ".join(
            f"'{name}', {'item' if name == set_col else 'NULL'}" for name in sets
        )
        tagged_arrays.append(f"transform({set_col}, item -> named_struct({fields}))")
    explode_expr = (
        f"posexplode_outer(concat({', '.join(tagged_arrays)})) AS (element_no, element)"
    )
    first_only_exprs = {
        name: f"if(element_no > 0, NULL, {name})"
        for name in ("latest", "rank", *totals)
    }
    return aggregate(
        project(
            project(candidates, "*", explode_expr), *keys, "element", **first_only_exprs
        ),
        [*keys, f"{shard_expr('element')} AS shard"],
        latest="max_by(latest, rank)",
        rank="max(rank)",
        **{name: f"sort_array(collect_set(element.{name}))" for name in sets},
        **{name: f"{agg_func}({name})" for name, agg_func in totals.items()},
    )


def _struct_excluding(rows: DataFrame, excluded: Sequence[str]) -> str:
    return f"struct({', '.join(name for name in rows.columns if name not in excluded)})"
