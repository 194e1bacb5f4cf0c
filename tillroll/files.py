"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = ".") -> bool:
        return self._system.exists(self._child(name))

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._child("."))

    def size_in_bytes(self, name: str = ".") -> int:
        return self._system.getContentSummary(self._child(name)).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [
            _matched_name(status, pattern)
            for status in self._system.globStatus(self._child(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match, if any, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._child(pattern))
        return _matched_name(statuses[-1], pattern) if statuses else None

    def read_text(self, name: str) -> str:
        return self.read(name).decode()

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        final_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def remove(self, name: str) -> None:
        self._system.delete(self._child(name), True)


def _matched_name(status, pattern: str) -> str:
    return "/".join(status.getPath().toString().split("/")[-len(pattern.split("/")) :])
