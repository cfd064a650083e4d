"""File utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def new_staging_name() -> str:
    """Return a unique name for an in-progress write, prefixed so that Spark's readers ignore it."""
    return f"_draft-{uuid.uuid4().hex}"


class Folder:
    """A folder on local disk, HDFS or an object store, for listings and small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers other than Spark."""
        return self._system.makeQualified(self._as_path(self.path)).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._as_path(self.path))

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._system.exists(self._as_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        path = self._as_path(self.path)
        if not self._system.exists(path):
            return []
        names = (status.getPath().getName() for status in self._system.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._as_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        staging_name = new_staging_name()
        stream = self._system.create(self._as_path(self.child(staging_name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_name, self.child(name))

    def move(self, name: str, destination: str) -> None:
        """Move an entry to ``destination``, which must not already exist."""
        target = self._as_path(destination)
        if self._system.exists(target):
            raise FileExistsError(destination)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._as_path(self.child(name)), target):
            raise OSError(f"could not move {self.child(name)} to {destination}")


class VersionedFolder(Folder):
    """A folder that generates unique entry names and can delete only those entries."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own: list[str] = []

    def fresh_name(self, prefix: str) -> str:
        """Generate and track an entry name that is unique across runs."""
        self._own.append(f"{prefix}-{uuid.uuid4().hex}")
        return self._own[-1]

    def discard_own(self, keep: int) -> None:
        """Delete the entries tracked by this instance, except for the latest ``keep``."""
        while len(self._own) > keep:
            self._system.delete(self._as_path(self.child(self._own.pop(0))), True)
