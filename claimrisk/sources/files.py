"""File operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute(self) -> str:
        """The fully qualified path, including its scheme, so equivalent paths compare equal."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_empty_folder(self) -> bool:
        return not self._system.listStatusIterator(self._path).hasNext()

    def holds(self, name: str) -> bool:
        """Return whether this folder contains an entry called ``name``."""
        return self._system.exists(self._make_path(self._path, name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match the glob ``pattern``."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        statuses = self._system.globStatus(self._make_path(f"{escaped_path}/{pattern}"))
        return sorted(status.getPath().toString() for status in statuses or ())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._system.getContentSummary(self._path).getFileCount()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._make_path(f"{self.path}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, self._path)

    def move_to(self, target: str) -> None:
        destination = self._make_path(target)
        self._system.mkdirs(destination.getParent())
        self._rename(self._path, destination)

    def create_temporary_folder(self) -> Callable[[], None]:
        """Create a folder that is deleted on exit, and return a callback to delete it earlier."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

        def cleanup() -> None:
            self._system.delete(self._path, True)
            self._system.cancelDeleteOnExit(self._path)

        return cleanup

    def _rename(self, source, target) -> None:
        if not self._system.rename(source, target):
            raise OSError(
                f"could not rename {source.toString()} to {target.toString()}"
            )
