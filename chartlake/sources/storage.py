"""Hadoop FileSystem helpers for file operations that the DataFrame API does not cover."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from chartlake.session import new_scratch_path


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._new_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._files = self._at(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names_in(self, name: str, starting_with: str = "") -> list[str]:
        if not self.exists(name):
            return []
        entries = self._files.listStatus(
            self._at(name), self._new_filter(f"{starting_with}*")
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def make(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if the destination exists."""
        if self.exists(dst) or not self._files.rename(self._at(src), self._at(dst)):
            error_cls = FileExistsError if self.exists(dst) else OSError
            raise error_cls(f"Cannot move {src} to {dst} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, purpose: str) -> Iterator["Folder"]:
        """Create a uniquely named temporary directory in shared storage and delete it on exit."""
        folder = cls(spark, new_scratch_path(spark, purpose))
        folder.make(".")
        try:
            yield folder
        finally:
            folder._files.delete(folder._at("."), True)
