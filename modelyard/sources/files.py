"""Access small files (schemas, markers, commit records) on any file system that Spark supports."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.removesuffix('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._hadoop_path.getParent().toString())

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the scheme, independent of the working directory."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The absolute path as a percent-encoded URI."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def create_temporary(self) -> None:
        """Create this folder, which must not exist yet, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._hadoop_path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write the file, creating parent folders and overwriting any existing content."""
        stream = self._fs.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        temp_file.write_bytes(content)
        temp_file.move_to(self)

    def copy_to(self, target: Location) -> None:
        """Copy this file or folder recursively to a new path, possibly on another file system."""
        if target.exists():
            raise FileExistsError(target.path)
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        source = (self._fs, self._hadoop_path)
        destination = (target._fs, target._hadoop_path)
        copy(*source, *destination, False, self._fs.getConf())

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")
