"""Directory utilities for any Hadoop-compatible file system."""

import copy
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(path)
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(jvm_path).toString()

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def _handle(self):
        return self._hadoop_path(self.path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def create(self) -> None:
        self._fs.mkdirs(self._handle)

    def children(self) -> dict[str, float]:
        """Map the name of each directory entry to its modification time in epoch seconds."""
        if not self.exists():
            return {}
        entries = self._fs.listStatus(self._handle)
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a Hadoop glob, relative to this directory."""
        matches = self._fs.globStatus((self / pattern)._handle) or []
        return [
            entry.getPath().toString().removeprefix(f"{self.path}/")
            for entry in matches
        ]

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file to this directory, overwriting it if it exists."""
        stream = self._fs.create((self / name)._handle, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, name: str, text: str = "") -> None:
        self.write_file(name, text.encode())

    def read_note(self, name: str) -> str:
        stream = self._fs.open((self / name)._handle)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        if not self._fs.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def temporary_child(
        self, prefix: str = "", keep_on_error: bool = False
    ) -> Iterator["Folder"]:
        """Yield a unique temporary path under this directory and delete it on exit.

        This is the library's only delete operation, so it only ever deletes paths it just created.
        """
        child = self / f"{prefix}{uuid4().hex}"
        succeeded = False
        try:
            yield child
            succeeded = True
        finally:
            if succeeded or not keep_on_error:
                self._fs.delete(child._handle, True)
