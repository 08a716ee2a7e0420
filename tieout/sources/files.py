"""Read and write small control files (manifests, version records, leases) on any Spark-accessible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared cluster storage, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{name}")

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def depth(self) -> int:
        """The number of slash-separated components in the fully qualified URI, including scheme and host."""
        return len(re.split("/+", self._fs.makeQualified(self._path).toString()))

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.location)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def count(self, pattern: str) -> int:
        """Count the entries under this directory that match a glob pattern."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.location)
        return len(
            self._fs.globStatus(
                SharedPath(self.spark, f"{escaped_path}/{pattern}")._path
            )
        )

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of every file, including hidden and empty files."""
        prefix_length = (
            len(self._fs.makeQualified(self._path).toUri().getPath().rstrip("/")) + 1
        )
        pending_dirs = [self._path]
        while pending_dirs:
            entries = self._fs.listStatusIterator(pending_dirs.pop())
            while entries.hasNext():
                entry = entries.next()
                if entry.isDirectory():
                    pending_dirs.append(entry.getPath())
                else:
                    yield entry.getPath().toUri().getPath()[
                        prefix_length:
                    ], entry.getLen()

    def rename(self, new_name: str) -> None:
        """Rename this file within its directory, without overwriting an existing file."""
        target = self.parent / new_name
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.location)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a file atomically, without overwriting an existing file.

        On some file systems a rename can overwrite a concurrently created file, so the result is read back.
        """
        temp_file = self.parent / f".{self.name}.{uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if (
            self.exists()
            or not self._fs.rename(temp_file._path, self._path)
            or self.read_text() != text
        ):
            raise FileExistsError(self.location)

    def folder_until_exit(self, prefix: str) -> "SharedPath":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["SharedPath"]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)
