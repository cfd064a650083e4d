"""Materialize intermediate tables in the shared directory.

A materialized table truncates lineage, survives executor loss, and gives the planner accurate size
statistics. Adaptive query execution can also split skewed partitions in a join of two such tables.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidegauge.session import new_work_dir, session_settings, get_shared_dir
from tidegauge.sinks.files import VersionedFolder

# Upstream shuffle files are not read after a table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, path: str, **options: Any) -> DataFrame:
    """Write ``df`` to an unused path and read it back. ``options`` are passed to Spark's writer."""
    spark = df.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.save(path, "parquet", compression="zstd", **options)
    return spark.read.schema(df.schema).parquet(path)


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared directory, retaining the files because a result reads them."""
    return materialize(df, new_work_dir(df.sparkSession, label))


class ScratchSpace:
    """Context manager for temporary tables. On exit, it deletes only the tables it created."""

    def __init__(self, spark: SparkSession):
        self._folder = VersionedFolder(spark, get_shared_dir(spark))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard_own(keep=0)

    def table(self, df: DataFrame, label: str, **options: Any) -> DataFrame:
        """Materialize ``df`` as a temporary table so that it is computed only once."""
        return materialize(
            df, self._folder.child(self._folder.fresh_name(label)), **options
        )
