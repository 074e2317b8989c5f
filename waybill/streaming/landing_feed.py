"""Streaming source for a landing directory, supporting files of any name, age and size.

Spark's file source lists a directory on the driver and skips old files, empty files, and names
starting with an underscore or a dot. To avoid this, tasks list and read the directory as in a
batch load, then write new files to an intermediate Parquet feed that the streaming job reads.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from waybill.jobs.ingest import prune_known_paths
from waybill.jobs.retire import retire_files
from waybill.operators.lookups import anti_join_existing
from waybill.session import materialize
from waybill.sources import landing
from waybill.sources.storage import Storage
from waybill.sources.warehouse import Warehouse
from waybill.streaming.feeds import read_parquet_stream
from waybill.streaming.runner import StreamingJob
from waybill.tables import LANDING_FILES


class LandingFeed:
    """A Parquet feed of the landing files discovered so far, scoped to one job and warehouse."""

    def __init__(
        self, warehouse: Warehouse, job: StreamingJob, landing_root: str
    ) -> None:
        self._warehouse = warehouse
        self._job = job
        self._root = landing_root
        checkpoint_dir = warehouse.stream_checkpoint(f"{job.name}_landing")
        self._drafts = f"{checkpoint_dir}/drafts"
        self._feed = f"{checkpoint_dir}/feed"
        self._storage = Storage(warehouse.spark, checkpoint_dir)
        self._storage.make_folder(self._feed)

    def follow(
        self,
        *,
        until_caught_up: bool = False,
        retire: bool = False,
        poll_seconds: int = 10,
        max_bytes_per_batch: int | None = None,
    ) -> None:
        """Run the job until it fails, is stopped or, with `until_caught_up`, clears the backlog.

        With `retire`, files are moved out of the pending directory once their rows are committed.
        """
        spark = self._warehouse.spark

        def poll() -> None:
            listed_files = landing.list_landing_files(spark, self._root)
            self._add_new(listed_files)
            if retire:
                retire_files(
                    self._warehouse, listed_files, self._root, datetime.now(UTC)
                )

        poll()
        source = read_parquet_stream(
            spark, self._feed, LANDING_FILES, max_bytes_per_batch
        )
        query = self._job.start(
            self._warehouse, source, until_caught_up=until_caught_up
        )
        try:
            while not query.awaitTermination(poll_seconds):
                if not until_caught_up:
                    poll()
        finally:
            query.stop()
        if retire:
            poll()

    def _add_new(self, listed_files: DataFrame) -> None:
        """Atomically append the files that are not yet in the feed."""
        spark = self._warehouse.spark
        known_paths = spark.read.schema("file_path string").parquet(
            self._feed, recursiveFileLookup=True
        )
        new_files = materialize(
            anti_join_existing(
                listed_files, prune_known_paths(listed_files, known_paths)
            )
        )
        if new_files.isEmpty():
            return
        partitioned_files = new_files.repartitionByRange(
            landing.get_read_task_count(new_files), "file_path"
        )
        files = landing.with_content(partitioned_files, self._root).select(
            *LANDING_FILES.columns
        )
        chunk_id = uuid.uuid4().hex
        files.write.parquet(f"{self._drafts}/{chunk_id}")
        self._storage.publish(f"{self._drafts}/{chunk_id}", f"{self._feed}/{chunk_id}")
