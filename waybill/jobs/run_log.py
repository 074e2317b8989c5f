"""Run history: track each job's watermark and record one row per batch attempt."""

from __future__ import annotations

import logging
import traceback
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any, NamedTuple

from waybill.functions.sql import literal
from waybill.operators.frames import create_local_df
from waybill.plans.batches import JobProgress
from waybill.sources.warehouse import Snapshot, Transaction, Warehouse
from waybill.tables import RUN_HISTORY

logger = logging.getLogger(__name__)


def read_progress(tables: Snapshot, job_names: Sequence[str]) -> JobProgress:
    """Read the progress of the given jobs in a single scan of the run history."""
    watermark_exprs = (
        f"if(job_name = {literal(name)} AND status = 'success', to_id_inclusive, NULL)"
        for name in job_names
    )
    history_id, run_id, *watermarks = tables.greatest(
        RUN_HISTORY, "history_id", "run_id", *watermark_exprs
    )
    return JobProgress(history_id, run_id, dict(zip(job_names, watermarks)))


class BatchCounts(NamedTuple):
    """End offset and row counts of a batch. The offset is None for an empty batch."""

    to_id_inclusive: int | None = None
    rows_read: int = 0
    rows_written: int = 0


@dataclass
class _RunState:
    run_id: int
    started_after: int
    batches_done: int = 0


class Batch(NamedTuple):
    """A transaction and the counts reported by its participating jobs, keyed by job name."""

    transaction: Transaction
    counts: dict[str, BatchCounts]


class RunLog:
    """Track a new run for each job. Run ids are assigned in the order of `job_names`."""

    def __init__(self, warehouse: Warehouse, job_names: Sequence[str]) -> None:
        progress = (
            read_progress(warehouse, job_names) if job_names else JobProgress(0, 0, {})
        )
        self.warehouse = warehouse
        self.watermarks = progress.watermarks
        self._last_history_id = progress.last_history_id
        self._runs = {
            name: _RunState(run_id, progress.watermarks[name])
            for name, run_id in progress.next_run_ids.items()
        }

    @contextmanager
    def batch(self, *job_names: str) -> Iterator[Batch]:
        """Open a transaction for the next batch of the given jobs.

        Table changes and success rows are committed atomically, so watermarks stay consistent
        with the tables. On error, the batch is rolled back and only failure rows are written.
        """
        started_at = datetime.now(UTC)
        counts: dict[str, BatchCounts] = dict.fromkeys(job_names, BatchCounts())
        rows: list[dict[str, Any]] = []

        def log_success(transaction: Transaction) -> None:
            rows.extend(
                self._success_row(name, started_at, counts[name]) for name in job_names
            )
            self._append(rows, transaction)

        try:
            with self.warehouse.transaction(last_step=log_success) as transaction:
                yield Batch(transaction, counts)
        except Exception as error:
            self._log_failure(job_names, started_at, error)
            raise
        for name, row in zip(job_names, rows):
            self._runs[name].batches_done += 1
            self.watermarks[name] = max(self.watermarks[name], row["to_id_inclusive"])
            logger.info(
                "%(job_name)s: run %(run_id)d, batch %(batch_id)d read %(rows_read)d rows and wrote"
                " %(rows_written)d, up to offset %(to_id_inclusive)d",
                row,
            )

    def _row(self, job_name: str, started_at: datetime, status: str) -> dict[str, Any]:
        run, now = self._runs[job_name], datetime.now(UTC)
        return {
            "run_id": run.run_id,
            "batch_id": run.batches_done + 1,
            "job_name": job_name,
            "status": status,
            "started_at": started_at,
            "finished_at": now,
            "starting_from_id_exclusive": run.started_after,
            "from_id_exclusive": self.watermarks[job_name],
            "meta_insert_tmst": now,
        }

    def _success_row(
        self, job_name: str, started_at: datetime, counts: BatchCounts
    ) -> dict[str, Any]:
        if counts.to_id_inclusive is None:
            counts = BatchCounts(self.watermarks[job_name])
        return self._row(job_name, started_at, "success") | counts._asdict()

    def _log_failure(
        self, job_names: Sequence[str], started_at: datetime, error: Exception
    ) -> None:
        error_details = {
            "error_message": str(error) or type(error).__name__,
            "traceback_message": "".join(traceback.format_exception(error)),
        }
        rows = [
            self._row(name, started_at, "failed") | error_details for name in job_names
        ]
        try:
            with self.warehouse.transaction(last_step=partial(self._append, rows)):
                logger.warning("a batch of %s failed: %s", list(job_names), error)
        except Exception:
            logger.exception("the failure of %s could not be logged", list(job_names))

    def _append(self, rows: list[dict[str, Any]], transaction: Transaction) -> None:
        if not rows:
            return
        transaction.marks.setdefault(RUN_HISTORY.name, self._last_history_id)
        last_id = transaction.reserve_ids(RUN_HISTORY, len(rows))
        rows_with_ids = [
            row | {"history_id": last_id + i} for i, row in enumerate(rows, 1)
        ]
        history_df = create_local_df(
            transaction.spark, rows_with_ids, RUN_HISTORY.schema
        )
        transaction.append(RUN_HISTORY, history_df)
