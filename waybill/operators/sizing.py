"""Size-based execution heuristics. They affect performance only, never results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.session import materialize

# A single task can process an input of this size quickly, regardless of key skew.
SMALL_BYTES = 8 * 2**20

_MIN_REPARTITION_BYTES = 2**18
_BYTES_PER_CORE = 32 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and huge when unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) < SMALL_BYTES


def reusable(rows: DataFrame) -> DataFrame:
    """Checkpoint an expensive DataFrame that will be read several times, unless it is small."""
    return rows if is_small(rows) else materialize(rows)


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition so that aggregating it needs no shuffle."""
    return rows.coalesce(1) if is_small(rows) else rows


def get_target_partition_count(rows: DataFrame) -> int | None:
    """Return the number of cores if Spark would leave some idle on this input, otherwise None.

    Spark sizes tasks by compressed bytes and reads each Parquet row group in one task. JSON
    compresses so well that a few megabytes can take many seconds to parse on a single core.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = (
        _MIN_REPARTITION_BYTES < estimate_size_bytes(rows) < cores * _BYTES_PER_CORE
    )
    return cores if is_underpartitioned else None


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by `keys` across all cores if it is small and has very few files."""
    n_partitions = get_target_partition_count(scan)
    if n_partitions and 2 * len(scan.inputFiles()) <= n_partitions:
        return scan.repartition(n_partitions, *keys)
    return scan
