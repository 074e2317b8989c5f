"""Streaming job runner that commits each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.json_values import allow_duplicate_json_keys
from waybill.jobs.run_log import Batch, RunLog
from waybill.session import session_settings
from waybill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamingJob:
    """A Structured Streaming job and its micro-batch handler.

    Attributes:
        name: identifies the job's checkpoint in a warehouse.
        apply: applies a micro-batch's changes, given the batch, its rows and the run timestamp.
        logged_jobs: the job names under which each micro-batch is logged in the run history.
        transform: streaming transformation applied to the source before `foreachBatch`.
        state_partitions: state store partitions for `transform`; defaults to the session setting.
        prepare: setup hook that runs before every start.
    """

    name: str
    apply: Callable[[Batch, DataFrame, datetime], None]
    logged_jobs: Sequence[str] = ()
    transform: Callable[[DataFrame], DataFrame] | None = None
    state_partitions: int | None = None
    prepare: Callable[[Warehouse], None] | None = None

    def start(
        self, warehouse: Warehouse, source: DataFrame, *, until_caught_up: bool = False
    ) -> StreamingQuery:
        """Start the job on a streaming DataFrame, resuming from its checkpoint if one exists.

        The query runs until stopped or, with `until_caught_up`, until all available data is read.
        """
        allow_duplicate_json_keys(warehouse.spark)
        if self.prepare:
            self.prepare(warehouse)
        run_log = RunLog(warehouse, self.logged_jobs)
        rows = self.transform(source) if self.transform else source
        writer = (
            rows.writeStream.outputMode("update")
            .option("checkpointLocation", warehouse.stream_checkpoint(self.name))
            .foreachBatch(partial(self._commit_once, run_log))
        )
        # A query copies the session config at startup, and its partition count is then fixed.
        shuffle_conf = {"spark.sql.shuffle.partitions": self.state_partitions}
        with session_settings(
            rows.sparkSession, shuffle_conf if self.state_partitions else {}
        ):
            return (
                writer.trigger(availableNow=True) if until_caught_up else writer
            ).start()

    def _commit_once(self, run_log: RunLog, rows: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch idempotently by storing its id together with its changes.

        Spark replays a micro-batch if the query stopped before checkpointing it. A replayed batch
        is still fully consumed, because stateful operators only commit their state at that point.
        """
        query_id = run_log.warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"micro_batch:{self.name}:{query_id}"
        if batch_id <= run_log.warehouse.marks.get(last_batch_key, -1):
            rows.write.format("noop").mode("append").save()
            return
        with run_log.batch(*self.logged_jobs) as batch:
            self.apply(batch, rows, datetime.now(UTC))
            batch.transaction.marks[last_batch_key] = batch_id
