"""Helpers for small metadata files on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``path``, opened with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path by name, or None, without transferring the others from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, path: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._system.mkdirs(self._path(path))

    def publish_folder(self, staging_dir: str, target_dir: str) -> None:
        """Make ``staging_dir`` visible to readers by renaming it to ``target_dir``, which must not exist."""
        target_path = self._path(target_dir)
        self._system.mkdirs(target_path.getParent())
        if self.exists(target_dir) or not self._system.rename(
            self._path(staging_dir), target_path
        ):
            raise FileExistsError(target_dir)

    def new_temporary_folder(self, parent_dir: str) -> str:
        """Create a uniquely named directory in ``parent_dir`` that is deleted when the application exits."""
        temp_dir = f"{parent_dir}/skyledger-{uuid4().hex}"
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def folder_for_block(self, parent_dir: str) -> Iterator[str]:
        """Create a uniquely named directory in ``parent_dir`` and delete it when the context exits."""
        temp_dir = self.new_temporary_folder(parent_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
