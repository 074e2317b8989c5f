"""The landing zone: one JSON document per file, in `pending/<stream>/dt=<day>/<name>.json`.

Files are listed and read on the executors through `pyarrow.fs`. Spark's file sources would hold
the entire listing on the driver and skip names that start with an underscore or a dot. Producers
choose the file names here, and no file may be lost.

Functions that run on executors are nested and depend only on Arrow, so executors don't need this
package installed. On a cluster, a `file:` root must be mounted on every executor.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from waybill.operators.frames import create_local_df, project
from waybill.session import materialize, new_scratch_folder
from waybill.sources.storage import Storage

RecordBatches = Iterator[pyarrow.RecordBatch]

PENDING_FOLDER = "pending"

# Top-level, stream and day folders are each listed in a separate parallel stage.
_PARALLEL_LISTING_DEPTH = 3
_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, n_bytes bigint, modified_micros bigint"
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 2**20
_BYTES_PER_TASK = 128 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 4096
_DAY_FOLDER_PATTERN = "^[^/]*/[^/]*/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/"
_PARTITION_COLUMN_EXPRS = {
    "event_type": "split_part(file_path, '/', 2)",
    "dt": f"try_cast(regexp_extract(file_path, '{_DAY_FOLDER_PATTERN}') AS date)",
}
# Extracts the day folder from `file_path`, or an empty string if the file is not in one.
DAY_FOLDER_EXPR = f"regexp_extract(file_path, '{_DAY_FOLDER_PATTERN}', 0)"


def list_landing_files(
    spark: SparkSession, root: str, top_folders: Sequence[str] = (PENDING_FOLDER,)
) -> DataFrame:
    """Return a metadata row per file under `<root>/pending`, whatever its name, age, size or depth.

    Columns: `file_path` (relative to the root, exactly as on disk), `event_type` and `dt` (parsed
    from the folder names), `arrived_at` and `n_bytes`. The listing is materialized once, so files
    that arrive during a load are picked up by the next one.
    """
    top_entries = [{"file_path": name, "is_folder": True} for name in top_folders]
    entries = create_local_df(spark, top_entries, _ENTRY_SCHEMA)
    for level in range(1, _PARALLEL_LISTING_DEPTH + 1):
        entries = _expand_folders(
            entries, root, recursive=level == _PARALLEL_LISTING_DEPTH
        )
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    arrived_at = "timestamp_micros(modified_micros)"
    return materialize(
        project(
            entries,
            "file_path",
            "n_bytes",
            arrived_at=arrived_at,
            **_PARTITION_COLUMN_EXPRS,
        )
    )


def get_read_task_count(files: DataFrame) -> int:
    """Return the number of tasks for reading `files`: one per core, or more for large volumes."""
    [[n_bytes]] = files.selectExpr(
        f"nvl(sum(n_bytes + {_FILE_OPEN_COST_BYTES}), 0)"
    ).collect()
    return max(
        files.sparkSession.sparkContext.defaultParallelism,
        n_bytes // _BYTES_PER_TASK + 1,
    )


def range_partition_by_path(files: DataFrame) -> DataFrame:
    """Range-partition by `file_path` and sort within each partition.

    Each task then processes one folder at a time, which keeps its entries cached and avoids
    contention on folder locks. A large folder still spans several tasks.
    """
    n_partitions = files.sparkSession.sparkContext.defaultParallelism
    return files.repartitionByRange(n_partitions, "file_path").sortWithinPartitions(
        "file_path"
    )


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add a `content` column with the full text of each file, preserved byte for byte."""
    file_system, base = _resolve_arrow_path(files.sparkSession, root)
    is_local = isinstance(file_system, LocalFileSystem)
    open_file = (
        partial(open, mode="rb", buffering=0)
        if is_local
        else file_system.open_input_file
    )

    def read_partition(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            contents, n_bytes = [], 0
            for stop, path in enumerate(batch["file_path"].to_pylist(), 1):
                with open_file(f"{base}/{path}") as file:
                    contents.append(file.read())
                n_bytes += len(contents[-1])
                if n_bytes >= _BYTES_PER_BATCH or stop == len(batch):
                    chunk = batch[stop - len(contents) : stop]
                    yield chunk.append_column(
                        "bytes", pyarrow.array(contents, pyarrow.binary())
                    )
                    contents, n_bytes = [], 0

    sorted_files = files.sortWithinPartitions("file_path")
    files_with_bytes = sorted_files.mapInArrow(
        read_partition, f"{files.schema.toDDL()}, bytes binary"
    )
    return project(files_with_bytes, *files.columns, content="string(bytes)")


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return the output of `list_landing_files` with each file's `content` added."""
    return with_content(range_partition_by_path(list_landing_files(spark, root)), root)


def write_landing_folder(files: DataFrame, root: str) -> None:
    """Write each row's `content` to a file at `<root>/<file_path>`, as a producer would.

    Used to restore archived files to a pending folder. Task retries are idempotent.
    """
    file_system, base = _resolve_arrow_path(files.sparkSession, root)
    if isinstance(file_system, LocalFileSystem):
        create_file = partial(open, mode="wb", buffering=_FILE_OPEN_COST_BYTES)
    else:
        create_file = partial(file_system.open_output_stream, compression=None)

    def write_partition(batches: RecordBatches) -> RecordBatches:
        created_folders = set()
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["bytes"]):
                if ".." in path.split("/"):
                    raise ValueError(f"{path!r} leads out of the landing folder")
                folder = f"{base}/{path}".rpartition("/")[0]
                if folder not in created_folders:
                    file_system.create_dir(folder)
                    created_folders.add(folder)
                with create_file(f"{base}/{path}") as file:
                    file.write(content.as_buffer())
            yield batch.select(["file_path"])

    contents = project(files, "file_path", bytes="binary(content)")
    partitioned = range_partition_by_path(contents)
    partitioned.mapInArrow(write_partition, "file_path string").write.format(
        "noop"
    ).mode("append").save()


def move_files(moves: DataFrame, root: str) -> int:
    """Move each `file_path` under `root` to its `new_path` and return the number of moved files.

    Moves run on the executors and never overwrite: a file stays in place if its target exists.
    A retried task skips files that were already moved, but includes them in the count.
    """
    file_system, base = _resolve_arrow_path(moves.sparkSession, root)

    def remote_exists(path: str) -> bool:
        return file_system.get_file_info(path).type != FileType.NotFound

    if isinstance(file_system, LocalFileSystem):
        exists, rename = partial(os.access, mode=os.F_OK), os.rename
    else:
        exists, rename = remote_exists, file_system.move

    def move_partition(batches: RecordBatches) -> RecordBatches:
        created_folders = set()
        for batch in batches:
            moved_mask = []
            for paths in zip(*(column.to_pylist() for column in batch.columns)):
                source, target = (f"{base}/{path}" for path in paths)
                target_missing = not exists(target)
                if target_missing:
                    folder = target.rpartition("/")[0]
                    if folder not in created_folders:
                        file_system.create_dir(folder)
                        created_folders.add(folder)
                    rename(source, target)
                moved_mask.append(target_missing or not exists(source))
            yield batch.filter(pyarrow.array(moved_mask, pyarrow.bool_()))

    partitioned = range_partition_by_path(
        materialize(moves.select("file_path", "new_path"))
    )
    return partitioned.mapInArrow(move_partition, partitioned.schema).count()


class ScratchLanding:
    """A temporary landing folder on shared scratch storage, for testing jobs against real files."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.root = new_scratch_folder(spark, "landing")

    def deliver(self, files: DataFrame) -> None:
        write_landing_folder(files, self.root)

    def remove_emptied_days(self) -> None:
        """Delete empty day folders. All day folders here were created by `deliver`."""
        pending = self._spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.root}/{PENDING_FOLDER}"
        )
        file_system = pending.getFileSystem(self._spark._jsc.hadoopConfiguration())
        for stream in (
            file_system.listStatus(pending) if file_system.exists(pending) else []
        ):
            for day in file_system.listStatus(stream.getPath()):
                if (
                    day.isDirectory()
                    and not file_system.listStatusIterator(day.getPath()).hasNext()
                ):
                    file_system.delete(day.getPath(), False)


def _expand_folders(entries: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each folder entry with the entries it contains."""
    file_system, base = _resolve_arrow_path(entries.sparkSession, root)

    def list_local(folder: str) -> Iterator[tuple]:
        """Yield entries lazily, so memory use does not grow with the size of the folder."""
        if os.path.isdir(f"{base}/{folder}"):
            for entry in os.scandir(f"{base}/{folder}"):
                path = f"{folder}/{entry.name}"
                stat = entry.stat()
                if recursive and entry.is_dir():
                    yield from list_local(path)
                else:
                    yield path, entry.is_dir(), stat.st_size, stat.st_mtime_ns // 1000

    def list_remote(folder: str) -> Iterator[tuple]:
        selector = FileSelector(
            f"{base}/{folder}", allow_not_found=True, recursive=recursive
        )
        for entry in file_system.get_file_info(selector):
            if entry.is_file or not recursive:
                path = entry.path[len(base) + 1 :]
                yield path, not entry.is_file, entry.size, (entry.mtime_ns or 0) // 1000

    list_entries = (
        list_local if isinstance(file_system, LocalFileSystem) else list_remote
    )

    def expand_partition(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            yield batch.filter(
                [not is_folder for is_folder in batch["is_folder"].to_pylist()]
            )
            for folder in batch.filter(batch["is_folder"])["file_path"].to_pylist():
                children = list_entries(folder)
                while chunk := list(islice(children, _ENTRIES_PER_BATCH)):
                    yield pyarrow.record_batch(
                        list(map(list, zip(*chunk))), schema=batch.schema
                    )

    return entries.mapInArrow(expand_partition, _ENTRY_SCHEMA)


def _resolve_arrow_path(spark: SparkSession, root: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and path."""
    scheme, _, rest = Storage(spark, root).qualified(root).partition(":")
    if scheme == "file":
        return LocalFileSystem(), rest
    file_system, path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )
    return file_system, path.rstrip("/")
