"""Row numbers, lag/lead and running totals over groups that are too large for one task.

A window function sends a whole group to one task. These operators instead range-partition the
rows into *slices* of similar size, so a hot group spans many slices. Each slice is processed
independently, and state is carried across slices by one summary row per group and slice.

Range bounds are sampled and differ between executions, so sliced rows are always checkpointed
before they are summarised.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from waybill.functions.sql import literal
from waybill.operators.frames import aggregate, project
from waybill.operators.lookups import semi_join
from waybill.operators.sizing import is_small, reusable
from waybill.operators.skew import find_hot_keys
from waybill.session import materialize_as_parquet, materialize


@dataclass(frozen=True)
class NumberedRows:
    """Rows with a 1-based `position` within their group, and the row count of each group."""

    rows: DataFrame
    sizes: Counter[str]


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    group_col: str,
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    n_slices: int | None = None,
) -> NumberedRows:
    """Number the rows by `order` within each of a small number of groups, using one shuffle.

    Args:
        order: columns that uniquely identify a row within its group.
        group_col: a string column whose values are defined in code, such as table or job names.
        derive: adds expensive columns, which may include `group_col`. It runs after the shuffle,
            so the work is evenly distributed and is not repeated when sampling the range bounds.
        n_slices: the number of range partitions; by default Spark decides.
    """
    partitioned = (
        rows.repartitionByRange(n_slices, *order)
        if n_slices
        else rows.repartitionByRange(*order)
    )
    sorted_rows = derive(partitioned).sortWithinPartitions(group_col, *order)
    with_ids = project(
        sorted_rows,
        "*",
        slice_no="spark_partition_id()",
        serial="monotonically_increasing_id()",
    )
    # Large results go to Parquet: the counts read only a few columns, and later reads are per group.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_large = not is_small(rows) or (n_slices or 0) > cores
    sliced = (
        materialize_as_parquet(with_ids, [group_col])
        if is_large
        else materialize(with_ids)
    )
    summaries = aggregate(
        sliced, [group_col, "slice_no"], size="count(*)", first="min(serial)"
    )

    # A group's `serial` values are consecutive within a slice, so one offset maps them to positions.
    sizes: Counter[str] = Counter()
    offsets: dict[str, list[int]] = defaultdict(list)
    for group, slice_no, size, first_serial in sorted(summaries.collect()):
        offsets[group] += [0] * (slice_no - len(offsets[group])) + [
            sizes[group] + 1 - first_serial
        ]
        sizes[group] += size
    offsets_expr = (
        f"from_json({literal(json.dumps(offsets))}, 'map<string,array<bigint>>')"
    )
    position = f"serial + {offsets_expr}[{group_col}][slice_no]"
    return NumberedRows(
        project(sliced, "* EXCEPT (slice_no, serial)", position=position), sizes
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into three steps so that it can be computed per slice.

    Attributes:
        value: the input expression, evaluated for each row.
        window: the window function template, with `{value}` and `{spec}` placeholders. It is
            applied to the rows of a slice, and again to the summaries of a group's slices.
        summary: the aggregate of `{value}` over a slice; `{rank}` is the row's sort key.
        combine: merges the within-slice result `{rows}` with the cross-slice result `{slices}`.
    """

    value: str
    window: str
    summary: str
    combine: str


_PRECEDING_FRAME = "{spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_COALESCE_TEMPLATE = "coalesce({rows}, {slices})"


def lag_measure(value: str) -> WindowMeasure:
    """Build a measure for the previous row's `value` (must be non-null); null for the first row."""
    return WindowMeasure(
        value,
        "lag({value}) OVER ({spec})",
        "max_by({value}, {rank})",
        _COALESCE_TEMPLATE,
    )


def lead_measure(value: str) -> WindowMeasure:
    """Build a measure for the next row's `value` (must be non-null); null for the last row."""
    return WindowMeasure(
        value,
        "lead({value}) OVER ({spec})",
        "min_by({value}, {rank})",
        _COALESCE_TEMPLATE,
    )


def preceding_max(value: str) -> WindowMeasure:
    """Build a measure for the maximum `value` in the group's preceding rows; null for the first."""
    window = f"max({{value}}) OVER ({_PRECEDING_FRAME})"
    return WindowMeasure(value, window, "max({value})", "greatest({rows}, {slices})")


def preceding_sum(value: str) -> WindowMeasure:
    """Build a measure for the sum of `value` over the group's preceding rows; 0 for the first."""
    window = f"sum({{value}}) OVER ({_PRECEDING_FRAME})"
    return WindowMeasure(
        value, window, "sum({value})", "nvl({rows}, 0) + nvl({slices}, 0)"
    )


def group_size() -> WindowMeasure:
    """Build a measure for the total number of rows in the group."""
    window = "sum({value}) OVER ({spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return WindowMeasure("1", window, "sum({value})", "coalesce({slices}, {rows})")


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add the named measures, equivalent to windows partitioned by `keys` and ordered by `order`.

    Keys must not be null. Ties in `order` are broken arbitrarily, so `lag_measure` and
    `lead_measure` require an ordering without ties.

    Regular groups need one shuffle. Only hot groups are split into slices, which needs a second.
    """
    rows = reusable(rows)
    hot_keys = find_hot_keys(rows, keys)
    spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    window_exprs = {
        name: measure.combine.format(
            rows=measure.window.format(value=measure.value, spec=spec), slices="NULL"
        )
        for name, measure in measures.items()
    }
    if hot_keys is None:
        return project(rows, *rows.columns, **window_exprs)
    regular_rows = project(
        rows.join(hot_keys, list(keys), "left_anti"), *rows.columns, **window_exprs
    )
    return regular_rows.unionByName(
        _compute_sliced_windows(semi_join(rows, hot_keys), keys, order, measures)
    )


def _compute_sliced_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    partitioned = rows.repartitionByRange(*keys, *order)
    sliced = materialize(project(partitioned, "*", slice_no="spark_partition_id()"))
    key_list = ", ".join(keys)
    order_list = ", ".join(order)
    cross_slice_spec = f"PARTITION BY {key_list} ORDER BY slice_no"
    within_slice_spec = f"PARTITION BY {key_list}, slice_no ORDER BY {order_list}"

    summary_exprs = {}
    carry_exprs = {}
    result_exprs = {}
    for name, measure in measures.items():
        summary_exprs[name] = measure.summary.format(
            value=measure.value, rank=f"struct({order_list})"
        )
        carry_exprs[f"carried_{name}"] = measure.window.format(
            value=name, spec=cross_slice_spec
        )
        within_slice_expr = measure.window.format(
            value=measure.value, spec=within_slice_spec
        )
        result_exprs[name] = measure.combine.format(
            rows=within_slice_expr, slices=f"carried_{name}"
        )

    slice_keys = [*keys, "slice_no"]
    n_slices = f"count(*) OVER (PARTITION BY {key_list})"
    summaries = aggregate(sliced, slice_keys, **summary_exprs)
    carryover = project(
        summaries, *slice_keys, n_slices=n_slices, **carry_exprs
    ).filter("n_slices > 1")
    return project(
        sliced.join(carryover, slice_keys, "left"), *rows.columns, **result_exprs
    )


def collapse_consecutive_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Collapse each run of consecutive rows with equal `values` in a group (gaps and islands).

    Returns the keys, a 1-based `series_no`, `n_rows`, and three structs of the non-key columns:
    the run's `first_row` and `last_row`, and the `next_row` after it, if any.
    """
    row_struct = (
        f"struct({', '.join(name for name in rows.columns if name not in keys)})"
    )
    current_values = f"struct({', '.join(values)})"
    next_values = f"struct({', '.join(f'next_row.{name}' for name in values)})"
    windowed = with_window_measures(
        rows,
        keys,
        order,
        previous_values=lag_measure(current_values),
        next_row=lead_measure(row_struct),
        rows_before=preceding_sum("1"),
    )
    boundaries = project(
        windowed,
        *keys,
        "rows_before",
        "next_row",
        this_row=row_struct,
        opens=f"NOT (previous_values <=> {current_values})",
        closes=f"next_row IS NULL OR NOT ({next_values} <=> {current_values})",
    ).filter("opens OR closes")
    numbered = with_window_measures(
        boundaries, keys, ["rows_before"], closed_before=preceding_sum("int(closes)")
    )
    return aggregate(
        numbered,
        [*keys, "closed_before + 1 AS series_no"],
        n_rows="max(rows_before) - min(rows_before) + 1",
        first_row="min_by(this_row, rows_before)",
        last_row="max_by(this_row, rows_before)",
        next_row="max_by(next_row, rows_before)",
    )
