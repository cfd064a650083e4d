"""Versioned tables that are computed from their own previous state."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidegauge.sinks.files import VersionedFolder
from tidegauge.sinks.partitioned import create_empty_df
from tidegauge.sources.schemas import Schema, validate_schema, to_ddl

COMMIT_FILE = "_commit.json"

# Number of superseded versions that a running job retains for in-flight readers.
RETAINED_OLD_VERSIONS = 2


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Version 0 is the empty table, which has no folder."""

    version: int = 0
    folder_name: str | None = None
    note: Mapping[str, Any] = field(default_factory=dict)


class SnapshotTable:
    """A Parquet table that writes each update to a new versioned folder.

    A version becomes visible only once it has a commit file, which is written last. An interrupted
    write therefore leaves the previous version current. A job deletes its own old versions as it
    runs; the last few from each run are left to the storage retention policy.

    ``partition_by`` partitions each version, so that filters on those columns can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self._partition_by = list(partition_by)
        self._folder = VersionedFolder(spark, path)

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        for name in reversed(self._folder.names()):
            if self._folder.has(f"{name}/{COMMIT_FILE}"):
                commit = json.loads(self._folder.read_text(f"{name}/{COMMIT_FILE}"))
                return Snapshot(commit["version"], name, commit["note"])
        return Snapshot()

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the given snapshot, or the latest by default."""
        name = (snapshot or self.latest()).folder_name
        if name is None:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            self._folder.child(name)
        )

    def draft(self, df: DataFrame) -> Snapshot:
        """Stage the next version without committing it."""
        validate_schema(df, self.schema, f"rows for {self._folder.path}")
        version = self.latest().version + 1
        name = self._folder.fresh_name(f"v{version:010d}")
        writer = df.select(*self.schema).write.partitionBy(self._partition_by)
        writer.parquet(self._folder.child(name))
        return Snapshot(version, name)

    def commit(self, snapshot: Snapshot, **note: Any) -> None:
        """Commit a staged snapshot, storing ``note`` as metadata about its contents."""
        commit = json.dumps({"version": snapshot.version, "note": note})
        self._folder.write_text(f"{snapshot.folder_name}/{COMMIT_FILE}", commit)
        self._folder.discard_own(keep=1 + RETAINED_OLD_VERSIONS)

    def write(self, df: DataFrame, **note: Any) -> None:
        """Replace the table's contents by committing ``df`` as a new version."""
        self.commit(self.draft(df), **note)

    def discard_own(self) -> None:
        """Delete every version written by this instance, to clean up a staging table."""
        self._folder.discard_own(keep=0)
