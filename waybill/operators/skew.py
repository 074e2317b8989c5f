"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from waybill.operators.frames import aggregate, project
from waybill.operators.lookups import MAX_BROADCAST_BYTES, key_set
from waybill.operators.sizing import is_small

# A key is hot if its total weight exceeds the threshold. Hot keys are salted into shards.
HOT_KEY_WEIGHT = 20_000
SHARDS_PER_HOT_KEY = 1024


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    weight: str = "1",
    sizes: DataFrame | None = None,
) -> DataFrame | None:
    """Return keys with multiple rows and a total weight above `HOT_KEY_WEIGHT`, or None if none.

    Scans the keys once, unless the input is small or `sizes` provides their `n_rows`.
    """
    if is_small(rows):
        return None
    if sizes is None:
        key_weights = aggregate(rows, keys, weight=f"sum({weight})", n_rows="count(*)")
    else:
        key_weights = project(sizes, *keys, "n_rows", weight="n_rows")
    over_threshold = key_weights.filter(f"weight > {HOT_KEY_WEIGHT} AND n_rows > 1")
    hot_keys = key_set(over_threshold.select(*keys), MAX_BROADCAST_BYTES)
    return None if hot_keys.isEmpty() else hot_keys


def shard_expr(*columns: str) -> str:
    """Return SQL for a row's shard (salt). It is hash-based, so task retries are deterministic."""
    return f"int(pmod(xxhash64({', '.join(columns)}), {SHARDS_PER_HOT_KEY}))"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: str | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` table with unique keys. `how` is inner or any left join type.

    Rows with a hot or null key are salted across shards, and the lookup row for each hot key is
    replicated to every shard. Adaptive query execution cannot handle this skew when the lookup is
    an aggregation on the join key, because there is no shuffle left for it to split.

    `sizes` optionally names a `lookup` column with each key's row count, to avoid recomputing it.
    """
    keys = list(keys)
    if sizes:
        hot_keys = find_hot_keys(rows, keys, sizes=project(lookup, *keys, n_rows=sizes))
    else:
        hot_keys = None if is_small(lookup) else find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(lookup, keys, how)
    hot_flags = project(hot_keys, "*", is_hot="true")
    needs_salt = " OR ".join(["is_hot", *(f"{key} IS NULL" for key in keys)])
    salt_expr = f"if({needs_salt}, {shard_expr(*rows.columns)}, 0)"
    all_salts_expr = f"explode(sequence(0, if(is_hot, {SHARDS_PER_HOT_KEY - 1}, 0)))"
    salted = project(rows.join(hot_flags, keys, "left"), *rows.columns, shard=salt_expr)
    replicated = project(
        lookup.join(hot_flags, keys, "left"), *lookup.columns, shard=all_salts_expr
    )
    return salted.join(replicated, [*keys, "shard"], how).drop("shard")
