"""Upserts as DataFrame transformations, since plain Parquet tables do not support `MERGE`."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from waybill.operators.frames import project, union_all
from waybill.operators.lookups import KeyBloomFilter
from waybill.operators.sizing import is_small
from waybill.operators.skew import salted_join


def upsert(
    stored: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    *,
    combine: Mapping[str, str] | None = None,
    replace_if: str = "true",
    delete_unmatched: DataFrame | None = None,
) -> DataFrame:
    """Return `stored` with `updates` applied, inserting new keys and merging existing ones.

    Keys must be unique on both sides, so the join is not skewed. Expressions refer to the stored
    row as `old` and to the update as `new`.

    Args:
        combine: per-column merge expressions, used when a key exists on both sides.
        replace_if: the condition under which the update overwrites all other columns.
        delete_unmatched: distinct column values that define the scope of deletes. Stored rows that
            match these values but have no update are deleted.
    """
    combine = combine or {}
    old = project(stored, "*", is_stored="true")
    if delete_unmatched is not None:
        delete_scope = project(delete_unmatched, "*", needs_update="true")
        old = salted_join(old, delete_scope, delete_unmatched.columns, "left")
    new = project(updates, "*", is_update="true")
    joined = old.alias("old").join(new.alias("new"), list(keys), "full_outer")
    if delete_unmatched is not None:
        joined = joined.filter("needs_update IS NULL OR is_update")

    def build_merge_expr(name: str) -> str:
        expr = f"if(is_stored IS NULL OR (is_update AND ({replace_if})), new.{name}, old.{name})"
        if name in combine:
            expr = f"if(is_stored AND is_update, {combine[name]}, {expr})"
        return f"{expr} AS {name}"

    return joined.selectExpr(
        *(name if name in keys else build_merge_expr(name) for name in stored.columns)
    )


def upsert_with_key_pruning(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    insert: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute `merge(stored, batch)`, skipping the shuffle for rows whose key occurs only once.

    For those batch rows, `insert` must produce the same result as `merge`. Both inputs are scanned
    three times.
    """
    if is_small(batch):
        return merge(stored, batch)
    duplicate_filter = KeyBloomFilter(
        batch.select(*keys).union(stored.select(*keys)), at_least=2
    )
    merged = merge(
        duplicate_filter.candidates(stored), duplicate_filter.candidates(batch)
    )
    return union_all(
        [
            merged,
            duplicate_filter.others(stored),
            insert(duplicate_filter.others(batch)),
        ]
    )
