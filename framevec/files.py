"""Small-file I/O on shared storage, using the session's Hadoop configuration and credentials."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def path_of_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to the format of :attr:`SharedFolder.path`."""
    return unquote(uri).replace(":///", ":/", 1)


class SharedFolder:
    """A directory on any file system Spark can write to. Files are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def _file(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._file(name))

    def glob(self, pattern: str) -> Iterator[str]:
        """Return the full paths of the files matching ``pattern``, in descending name order."""
        statuses = self._system.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        return (status.getPath().toString() for status in reversed(statuses or ()))

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._file(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._file(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._file(name)):
            raise FileExistsError(f"{self.path}/{name}")
