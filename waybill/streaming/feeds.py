"""Streaming sources for reading Parquet directories and replaying stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.frames import project, union_all
from waybill.session import new_scratch_folder
from waybill.sources.storage import Storage
from waybill.sources.warehouse import Warehouse
from waybill.streaming.runner import StreamingJob
from waybill.tables import Table

NUM_REPLAY_CHUNKS = 3
# By default, Spark ignores files that are much older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "1000000d"


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under `path` as a stream, regardless of file age.

    Files that would push a micro-batch over `max_bytes_per_batch` are deferred to the next one.
    """
    reader = spark.readStream.schema(table.schema).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)


class TableReplay:
    """Simulates a live producer by publishing a stored table to a feed directory in chunks.

    Each row is published exactly once. If `arrival` names a timestamp column, chunks are ordered
    by it. Otherwise rows are hash-partitioned by key, so most arrive out of order.
    """

    def __init__(
        self, rows: DataFrame, table: Table, arrival: str | None = None
    ) -> None:
        spark = rows.sparkSession
        scratch_dir = new_scratch_folder(spark, f"replay-{table.name}")
        self._waiting = f"{scratch_dir}/waiting"
        self._feed = f"{scratch_dir}/feed"
        self._storage = Storage(spark, scratch_dir)
        self._storage.make_folder(self._feed)
        self._published = 0
        chunk_expr = (
            _chunk_expr_by_time(rows, arrival)
            if arrival
            else _chunk_expr_by_hash(table.key)
        )
        project(rows, "*", instalment=chunk_expr).write.partitionBy(
            "instalment"
        ).parquet(self._waiting)
        self.source = read_parquet_stream(spark, self._feed, table)

    def publish(self, num_chunks: int = 1) -> None:
        """Publish the next `num_chunks` chunks to the feed directory."""
        for chunk_id in range(self._published, self._published + num_chunks):
            chunk_path = f"{self._waiting}/instalment={chunk_id}"
            if self._storage.exists(chunk_path):
                self._storage.publish(chunk_path, f"{self._feed}/{chunk_id}")
        self._published += num_chunks


def replay_with_restart(
    job: StreamingJob, warehouse: Warehouse, replays: Sequence[TableReplay]
) -> Warehouse:
    """Replay tables through a job, stopping it partway and restarting it from its checkpoint.

    The first table is published ahead of the others, which catch up after the restart.
    Returns the reopened warehouse with the final tables.
    """
    source = union_all(replay.source for replay in replays)
    for replay in replays:
        replay.publish()
    query = job.start(warehouse, source)
    try:
        query.processAllAvailable()
        replays[0].publish()
        query.processAllAvailable()
    finally:
        query.stop()

    for replay in replays:
        replay.publish(NUM_REPLAY_CHUNKS)
    reopened_warehouse = Warehouse(warehouse.spark, warehouse.root)
    job.start(reopened_warehouse, source, until_caught_up=True).awaitTermination()
    return reopened_warehouse


def _chunk_expr_by_hash(key_columns: Sequence[str]) -> str:
    return f"pmod(xxhash64({', '.join(key_columns)}), {NUM_REPLAY_CHUNKS})"


def _chunk_expr_by_time(rows: DataFrame, arrival: str) -> str:
    micros_expr = f"unix_micros({arrival})"
    quantiles = ", ".join(
        f"{i} / {NUM_REPLAY_CHUNKS}" for i in range(1, NUM_REPLAY_CHUNKS)
    )
    [[boundaries]] = rows.selectExpr(
        f"percentile_approx({micros_expr}, array({quantiles}), 100)"
    ).collect()
    return " + ".join(
        f"int({micros_expr} > {boundary})" for boundary in boundaries or [0]
    )
