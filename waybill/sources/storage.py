"""File system operations through Spark's Hadoop client, supporting any URI that Spark can read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


class Storage:
    """A wrapper around the Hadoop file system for `folder`. It never deletes or overwrites."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def sizes(self, folder: str) -> dict[str, int]:
        """Map each entry's path to its size in bytes, excluding marker and checksum files."""
        entries = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        named_entries = ((entry.getPath().getName(), entry) for entry in entries)
        return {
            f"{folder}/{name}": entry.getLen()
            for name, entry in named_entries
            if name[0] not in "._"
        }

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name in `folder` matching a glob pattern, or None."""
        escaped_folder = _GLOB_CHARACTER.sub(r"\\\g<0>", folder)
        sorted_matches = self._files.globStatus(
            self._path(f"{escaped_folder}/{pattern}")
        )
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or folder to its final path, which must not already exist."""
        if self.exists(path) or not self._files.rename(
            self._path(staging_path), self._path(path)
        ):
            raise FileExistsError(path)

    def publish_text(self, path: str, text: str) -> None:
        """Write a new text file atomically, so readers never see partial content."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)
