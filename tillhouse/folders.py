"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem, so they work on any storage that Spark can access.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _storage(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._storage.exists(self._location)

    def absolute_path(self) -> str:
        """Return the absolute path without the URI scheme and authority."""
        return self._storage.makeQualified(self._location).toUri().getPath().rstrip("/")

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that start with `.` or `_`."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._storage.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._storage.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_file = self / f"_{uuid.uuid4().hex}"
        stream = self._storage.create(temp_file._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_into(self, name)

    def move_into(self, parent: Folder, name: str) -> None:
        """Rename this entry to `parent/name`. Raises `FileExistsError` if that path exists."""
        destination = parent / name
        self._storage.mkdirs(parent._location)
        if destination.exists() or not self._storage.rename(
            self._location, destination._location
        ):
            raise FileExistsError(destination.path)

    def temporary_child(self) -> Folder:
        """Create a temporary subfolder that is deleted when the application exits."""
        child = self / f"tillhouse-{uuid.uuid4().hex}"
        self._storage.mkdirs(child._location)
        self._storage.deleteOnExit(child._location)
        return child
