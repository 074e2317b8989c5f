"""Range partitioning on document id with fixed bounds, for operations that need a global order.

Spark's built-in range partitioning resamples its bounds on every execution and computes its input
twice to do so. These bounds are sampled once, from the ids alone, so task retries are consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_SAMPLES_PER_RANGE = 40


def compute_range_bounds(rows: DataFrame, n_ranges: int) -> list[int]:
    """Return the lower `doc_id` bounds of up to `n_ranges` ranges with similar row counts."""
    ids = rows.select("doc_id")
    n_rows, min_id = ids.selectExpr("count(*)", "min(doc_id)").first()
    if not n_rows:
        return []
    sample = ids.sample(
        min(1.0, _SAMPLES_PER_RANGE * n_ranges / n_rows), seed=0
    ).toArrow()
    sorted_ids = sorted({min_id, *sample["doc_id"].to_pylist()})
    return sorted(
        {sorted_ids[i * len(sorted_ids) // n_ranges] for i in range(n_ranges)}
    )


def long_array_literal(values: list[int]) -> str:
    """Build a SQL array literal that stays a single plan node regardless of its length."""
    return f"from_json('{values}', 'array<bigint>')"


def range_index(lower_bounds: list[int]) -> str:
    """Build a SQL expression that finds the zero-based range index of `doc_id` by binary search."""
    steps = ", ".join(
        str(2**power) for power in range(len(lower_bounds).bit_length(), -1, -1)
    )
    condition = f"get({long_array_literal(lower_bounds)}, found + step) <= doc_id"
    return f"aggregate(array({steps}), 0, (found, step) -> if({condition}, found + step, found))"
