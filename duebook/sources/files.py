"""Helpers for listing folders and reading and writing small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the scheme, for readers and writers other than Spark."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def has(self, name: str) -> bool:
        """Return whether a file or folder with the given name exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names in a subfolder, excluding those that Spark treats as hidden."""
        if not self.has(name):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path(self / name))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def last_matching(self, pattern: str) -> str | None:
        """Return the last name, in sort order, that matches a glob. This stays fast with thousands of files."""
        matches = self._files.globStatus(self._hadoop_path(self / pattern))
        return matches[-1].getPath().getName() if matches else None

    def fingerprint(self, name: str) -> str:
        """Return a metadata fingerprint that changes when the file, or a file in the folder, is added or replaced."""
        path = self._hadoop_path(self / name)
        summary = self._files.getContentSummary(path)
        modified_at = self._files.getFileStatus(path).getModificationTime()
        return f"{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as `create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises `FileExistsError` if it already exists."""
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file within the folder. Raises `FileExistsError` if the destination already exists."""
        destination = self._hadoop_path(self / new_name)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._hadoop_path(self / name), destination
        ):
            raise FileExistsError(self / new_name)
