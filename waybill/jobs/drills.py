"""Fault injection for recovery drills: fail a real job mid-batch to test its restart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs.run_log import Batch, RunLog
from waybill.sources.warehouse import DataFile, Warehouse
from waybill.tables import RUN_HISTORY, Table


class InjectedFailure(RuntimeError):
    """Raised to simulate a job failure during a recovery drill."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that writes tables sequentially and fails once, instead of writing table `before`.

    If a batch does not write to that table, it fails before its success is logged.
    """

    parallel_writes = 1

    def __init__(self, spark: SparkSession, root: str, before: Table) -> None:
        super().__init__(spark, root)
        self._stops_at = {before, RUN_HISTORY}

    def write_files(self, table: Table, rows: DataFrame) -> list[DataFile]:
        if table in self._stops_at:
            self._stops_at.clear()
            raise InjectedFailure(f"drill: stopped before writing {table.name}")
        return super().write_files(table, rows)


class FaultInjectingRunLog(RunLog):
    """A run log that fails each job's batch `batch_id` after the merge, before success is logged."""

    def __init__(
        self, warehouse: Warehouse, job_names: Sequence[str], batch_id: int
    ) -> None:
        super().__init__(warehouse, job_names)
        self._batch_id = batch_id
        self._attempts: Counter[tuple[str, ...]] = Counter()

    @contextmanager
    def batch(self, *job_names: str) -> Iterator[Batch]:
        self._attempts[job_names] += 1
        with super().batch(*job_names) as batch:
            yield batch
            if self._attempts[job_names] == self._batch_id:
                raise InjectedFailure(
                    f"drill: stopped before logging batch {self._batch_id}"
                )
