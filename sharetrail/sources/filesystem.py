"""Basic file operations on any file system that Spark is configured to use."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def escape_pattern(path: str) -> str:
    """Escape glob characters so that Spark readers, which treat every path as a glob, match the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :attr:`Folder.path` to an Arrow file system and path for use in Python tasks.

    The input is not percent-encoded and may use Hadoop's ``s3a://`` scheme.
    """
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


class Folder:
    """A directory on local disk, HDFS or an object store, accessed through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.path: str = self._location.toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._location)

    def holds(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory with the given name."""
        return self._files.exists(self._inside(name))

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size_bytes(self) -> int:
        """Return the total size of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._location).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, if any. Only that name is fetched from the JVM."""
        matches = self._files.globStatus(
            self._hadoop_path(f"{escape_pattern(self.path)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make_temporary(self, name: str) -> "Folder":
        """Create a subdirectory that is deleted when the application exits."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._inside(name))
        self._files.deleteOnExit(self._inside(name))
        return Folder(self._spark, f"{self.path}/{name}")

    @contextmanager
    def temporary(self, name: str) -> Iterator["Folder"]:
        """Like :meth:`make_temporary`, but delete the subdirectory when the context exits."""
        folder = self.make_temporary(name)
        try:
            yield folder
        finally:
            self._files.delete(self._inside(name), True)
            self._files.cancelDeleteOnExit(self._inside(name))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small text file atomically. Return ``False`` without changes if the path already exists."""
        return self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> bool:
        """Like :meth:`publish_text`, but for binary content."""
        temp_path = self._inside(f".pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.holds(name) and self._files.rename(temp_path, self._inside(name)):
            return True
        self._files.delete(temp_path, False)
        return False

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory within this directory. The destination must not exist."""
        target = self._inside(new_name)
        self._files.mkdirs(target.getParent())
        if self.holds(new_name) or not self._files.rename(self._inside(name), target):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def _inside(self, name: str):
        return self._hadoop_path(self._location, name)
