"""File utilities using the Hadoop FileSystem API, to support any file system Spark can write to."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def file_sizes(self) -> list[int]:
        """Return the size of this file, or of each directory entry not hidden from Spark."""
        status = self._system.getFileStatus(self._path)
        if status.isFile():
            return [status.getLen()]
        entries = self._system.globStatus(self._new_path(self._path, "[^_.]*"))
        return [entry.getLen() for entry in entries]

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        if not self.exists():
            return []
        statuses = self._system.globStatus(self._new_path(self._path, pattern))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".partial")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, self._path)

    def move_to(self, path: str) -> None:
        self._rename(self._path, self._new_path(path))

    def remove(self) -> None:
        """Delete this path recursively. Only use on directories the caller has just created."""
        self._system.delete(self._path, True)

    def _rename(self, source, target) -> None:
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(
                f"could not rename {source.toString()} to {target.toString()}"
            )


def input_sizes(df: DataFrame) -> Iterator[int]:
    """Return a lazy iterator over the sizes of the input files of ``df``."""
    return (Location(df.sparkSession, unquote(file)).size() for file in df.inputFiles())
