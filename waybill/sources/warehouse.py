"""Parquet tables with atomic multi-table commits.

A batch updates several tables and the run history, but plain Parquet has no transactions. Jobs
therefore write ordinary Parquet files to new folders, then commit by publishing a small *manifest*
that lists every table's files. Readers use the latest manifest, so files from a job that failed
before committing are never visible. Files are never modified or deleted.

    <root>/<table>/<write id>/part-*.parquet
    <root>/_manifests/<version>.json
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.times import utc_date
from waybill.operators.frames import create_local_df, project, union_all
from waybill.operators.lookups import key_set, pushdown_semi_join, semi_join
from waybill.operators.sizing import is_small, repartition_small_scan, coalesce_if_small
from waybill.session import run_concurrently
from waybill.sources.file_layout import get_parquet_options
from waybill.sources.storage import Storage
from waybill.tables import EXPORTED_TABLES, Table

T = TypeVar("T")

MANIFEST_FOLDER = "_manifests"
_MANAGED_FOLDER_PATTERN = re.compile(f"/({MANIFEST_FOLDER}|[0-9a-f]{{32}})$")
_RESET_VERSION_KEY = "reset_at_version"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first; none of this transaction's changes are visible."""


class DataFile(NamedTuple):
    """A table's Parquet file. A size of None marks an export: an external file or folder."""

    path: str
    size: int | None = None

    @property
    def is_export(self) -> bool:
        return self.size is None


class Snapshot:
    """A point-in-time view of all tables.

    Attributes:
        files: data files by table name. A table without files is empty.
        marks: counters committed atomically with the tables, such as the last allocated offset.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: dict[str, list[DataFile]],
        marks: dict[str, int],
    ) -> None:
        self.spark = spark
        self.files = files
        self.marks = marks

    def files_of(self, table: Table) -> list[DataFile]:
        return self.files.get(table.name, [])

    def has_files(self, table: Table) -> bool:
        return bool(self.files_of(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table using its declared schema."""
        return self._scan(table, self.files_of(table))

    def read_spread(self, table: Table) -> DataFrame:
        """Like `read`, but repartition small tables so that JSON parsing uses all cores."""
        return repartition_small_scan(self.read(table), *table.key)

    def read_distinct(self, table: Table) -> DataFrame:
        """Like `read`, but deduplicate by key if the table's export may contain duplicates."""
        return self._scan_distinct(table, self.files_of(table))

    def read_matching(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read the rows matching a `key_set`, using predicate pushdown if there are few keys."""
        rows = self.read(table)
        return (
            semi_join(rows, keys) if is_small(rows) else pushdown_semi_join(rows, keys)
        )

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read the table using the schema stored in its files."""
        if not self.has_files(table):
            return self.read(table)
        return self.spark.read.parquet(*(file.path for file in self.files_of(table)))

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register each table as a temporary view of the same name for use in `spark.sql`."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def greatest(self, table: Table, *columns: str) -> tuple[int, ...]:
        """Return the maximum of each integer expression, or 0 if it has no non-null values."""
        if not self.has_files(table):
            return (0,) * len(columns)
        rows = coalesce_if_small(self.read(table))
        [max_values] = rows.selectExpr(
            *(f"nvl(max({column}), 0)" for column in columns)
        ).collect()
        return tuple(max_values)

    def _scan(self, table: Table, files: Sequence[DataFile]) -> DataFrame:
        if not files:
            return create_local_df(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *(file.path for file in files)
        )

    def _scan_distinct(self, table: Table, files: Sequence[DataFile]) -> DataFrame:
        rows = self._scan(table, files)
        if table.exported_with_copies and any(file.is_export for file in files):
            return rows.dropDuplicates(list(table.key))
        return rows


class Warehouse(Snapshot):
    """The tables under `root`, as of the latest manifest when it was opened or last written.

    Only one process may write at a time; a concurrent writer gets `ConcurrentWriteError`.

    Attributes:
        parallel_writes: maximum number of tables written concurrently in one transaction.
        small_bytes: total file size up to which rewriting is cheaper than searching for matches.
        max_small_files: number of small files above which an append triggers compaction.
    """

    parallel_writes = 8
    small_bytes = 128 * 2**20
    max_small_files = 24

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, {}, {})
        self._lock = threading.Lock()
        self._storage = Storage(spark, root)
        self.root = self._storage.qualified(root)
        latest_manifest_name = self._storage.last_name(
            f"{self.root}/{MANIFEST_FOLDER}", "*.json"
        )
        self.version = (
            int(latest_manifest_name.removesuffix(".json"))
            if latest_manifest_name
            else 0
        )
        if latest_manifest_name:
            manifest = json.loads(
                self._storage.read_text(self._manifest_path(self.version))
            )
            self.marks = manifest["marks"]
            for name, files in manifest["files"].items():
                self.files[name] = [DataFile(*file) for file in files]

    @contextmanager
    def transaction(
        self, last_step: Callable[[Transaction], None] | None = None
    ) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits without an error.

        Threads may run concurrent transactions if they modify different tables. Update shared
        tables, such as the run history, in `last_step`, which runs under the commit lock.
        """
        with self._lock:
            base_files, base_marks = self.files, self.marks
            transaction = Transaction(self)
        yield transaction
        with self._lock:
            transaction.files = _merge_disjoint_changes(
                base_files, transaction.files, self.files
            )
            transaction.marks = _merge_disjoint_changes(
                base_marks, transaction.marks, self.marks
            )
            if last_step:
                last_step(transaction)
            manifest = json.dumps(
                {"files": transaction.files, "marks": transaction.marks}
            )
            try:
                self._storage.publish_text(
                    self._manifest_path(self.version + 1), manifest
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.root} changed after it was read"
                ) from error
            self.files, self.marks = transaction.files, transaction.marks
            self.version += 1

    def adopt(self, source: Snapshot, tables: Iterable[Table]) -> None:
        """Shallow-clone tables from `source`, referencing its files in place."""
        with self.transaction() as transaction:
            for table in tables:
                transaction.files[table.name] = source.files_of(table)
                transaction.marks.pop(table.name, None)
                if table.name in source.marks:
                    transaction.marks[table.name] = source.marks[table.name]

    def reset(self, keep: Iterable[Table] = ()) -> None:
        """Truncate all tables except `keep` and reset the counters. Old files remain on storage."""
        with self.transaction() as transaction:
            transaction.files = {table.name: self.files_of(table) for table in keep}
            transaction.marks = {_RESET_VERSION_KEY: self.version}

    def stream_checkpoint(self, name: str) -> str:
        """Return a streaming job's checkpoint location. Each reset starts a new checkpoint."""
        return f"{self.root}/_streams/{self.marks.get(_RESET_VERSION_KEY, 0)}/{name}"

    def unused_files(self) -> Iterator[str]:
        """Yield the paths of data files and manifests that were superseded or never committed.

        They are safe to delete as long as no job is running and no clone references them.
        """
        referenced_paths = {
            file.path for files in self.files.values() for file in files
        }
        referenced_paths.add(self._manifest_path(self.version))
        list_entries = self._storage.sizes
        write_folders = [
            folder
            for table in list_entries(self.root)
            for folder in list_entries(table)
        ]
        for folder in (f"{self.root}/{MANIFEST_FOLDER}", *write_folders):
            if _MANAGED_FOLDER_PATTERN.search(folder):
                yield from (
                    path
                    for path in list_entries(folder)
                    if path not in referenced_paths
                )

    def write_files(self, table: Table, rows: DataFrame) -> list[DataFile]:
        """Write rows to a new folder under the table. They are not visible until committed."""
        folder = f"{self.root}/{table.name}/{uuid.uuid4().hex}"
        cast_exprs = (
            f"cast({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
        rows.selectExpr(*cast_exprs).write.options(
            **get_parquet_options(table)
        ).parquet(folder)
        return [
            DataFile(path, size) for path, size in self._storage.sizes(folder).items()
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFEST_FOLDER}/{version:012d}.json"


class Transaction(Snapshot):
    """Uncommitted changes to a warehouse. Reads within the transaction see its own writes."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, dict(warehouse.files), dict(warehouse.marks))
        self._warehouse = warehouse

    def together(self, updates: Iterable[Callable[[], T]]) -> list[T]:
        """Run updates to different tables concurrently and return their results."""
        return run_concurrently(self.spark, updates, self._warehouse.parallel_writes)

    def reserve_ids(self, table: Table, count: int) -> int:
        """Reserve `count` values of the table's integer key, starting after the returned value.

        Like a database sequence, the counter does not decrease when rows are deleted, so an offset
        that a watermark has passed is never reused.
        """
        if table.name not in self.marks:
            [self.marks[table.name]] = self.greatest(table, *table.key)
        self.marks[table.name] += count
        return self.marks[table.name] - count

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._swap(table, self.files_of(table), rows)

    def clear(self, table: Table) -> None:
        """Truncate the table. Its files remain on storage."""
        self.files.pop(table.name, None)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, first compacting small files if too many have accumulated."""
        small_files = self._smallest_files(table)
        if len(small_files) > self._warehouse.max_small_files:
            self._swap(
                table, small_files, self._scan(table, small_files).hint("rebalance")
            )
        self._swap(table, [], rows)

    def rewrite(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        *affected_keys: DataFrame,
    ) -> None:
        """Rewrite a subset of the table's files with `transform` (copy-on-write).

        The subset includes at least every row that matches one of the `affected_keys` DataFrames
        on all of that DataFrame's columns. `transform` must pass unrelated rows through unchanged.
        """
        files = self.files_of(table)
        files_to_rewrite = {file for file in files if file.is_export}.union(
            self._smallest_files(table)
        )
        large_files = [file for file in files if file not in files_to_rewrite]
        if large_files:
            files_to_rewrite.update(
                self._files_holding(table, large_files, affected_keys)
            )
        rows = transform(self._scan_distinct(table, sorted(files_to_rewrite)))
        if large_files and table.aged_by:
            rows = project(rows, "*", age=utc_date(table.aged_by)).hint(
                "rebalance", "age"
            )
        self._swap(table, files_to_rewrite, rows)

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows that match a row of `keys` on all of its columns."""
        self.rewrite(
            table, lambda rows: rows.join(keys, keys.columns, "left_anti"), keys
        )

    def delete_from_log(self, table: Table, keys: DataFrame) -> None:
        """Like `delete`, but the IDs of the deleted rows are never reused."""
        self.reserve_ids(table, 0)
        self.delete(table, keys)

    def _swap(
        self, table: Table, replaced_files: Iterable[DataFile], rows: DataFrame
    ) -> None:
        new_files = self._warehouse.write_files(table, rows)
        retained_files = set(self.files_of(table)).difference(replaced_files)
        self.files[table.name] = sorted(retained_files.union(new_files))

    def _smallest_files(self, table: Table) -> list[DataFile]:
        managed_files = (file for file in self.files_of(table) if not file.is_export)
        by_size = sorted(managed_files, key=lambda file: file.size)
        running_totals = accumulate(file.size for file in by_size)
        return [
            file
            for file, total in zip(by_size, running_totals)
            if total <= self._warehouse.small_bytes
        ]

    def _files_holding(
        self,
        table: Table,
        files: Sequence[DataFile],
        affected_keys: Sequence[DataFrame],
    ) -> list[DataFile]:
        rows = project(self._scan(table, files), "*", file_name="_metadata.file_name")
        matches = (
            pushdown_semi_join(rows, key_set(keys)).select("file_name")
            for keys in affected_keys
        )
        file_names = {row.file_name for row in union_all(matches).distinct().collect()}
        return [file for file in files if file.path.rpartition("/")[2] in file_names]


def _merge_disjoint_changes(
    base: dict[str, T], ours: dict[str, T], theirs: dict[str, T]
) -> dict[str, T]:
    """Three-way merge two sets of changes to `base`, raising if both modify the same entry."""
    merged = {}
    for name in base | ours | theirs:
        changed_sides = [
            side for side in (ours, theirs) if side.get(name) != base.get(name)
        ]
        if len(changed_sides) > 1:
            raise ConcurrentWriteError(f"two transactions changed {name}")
        latest = changed_sides[0] if changed_sides else base
        if name in latest:
            merged[name] = latest[name]
    return merged


def open_tables(spark: SparkSession, folder: str) -> Snapshot:
    """Open `folder` as a warehouse if it has manifests, otherwise as `<table>.parquet` exports."""
    storage = Storage(spark, folder)
    if storage.exists(f"{folder}/{MANIFEST_FOLDER}"):
        return Warehouse(spark, folder)
    root = storage.qualified(folder)
    exports = {
        table.name: [DataFile(f"{root}/{table.name}.parquet")]
        for table in EXPORTED_TABLES
    }
    return Snapshot(spark, exports, {})
