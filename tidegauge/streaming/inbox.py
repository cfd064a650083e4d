"""Streaming reads from the inbox (landing directory), and replay of historical data into it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidegauge.functions.timeparts import moment
from tidegauge.session import session_settings
from tidegauge.sinks.files import Folder, new_staging_name
from tidegauge.sources.schemas import TABLE_SCHEMAS, validate_schema, to_ddl
from tidegauge.sources.warehouse import Warehouse

# The arrival timestamp column of each streamed table.
ARRIVAL_COLUMNS = {
    "feed_actions": "ingested_at",
    "message_actions": "ingested_at",
    "message_queue": "queued_at",
}

# With only a few deliveries, concurrent writers avoid a per-task sort by delivery.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Small row groups limit each writer's memory and let a stream split a delivery into small tasks.
ROW_GROUP_BYTES = 8 << 20


def read_inbox_streams(
    spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
) -> Warehouse:
    """Return a warehouse that streams each table from the Parquet files in ``folder/<name>``.

    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger``. The latest existing
    delivery is validated against the declared schema.
    """

    def read_stream(name: str) -> DataFrame:
        table_dir = Folder(spark, f"{folder}/{name}")
        table_dir.create()
        for latest in table_dir.names()[-1:]:
            validate_schema(
                spark.read.parquet(table_dir.child(latest)), TABLE_SCHEMAS[name], name
            )
        reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).options(
            **(options or {})
        )
        return reader.parquet(table_dir.path, recursiveFileLookup=True)

    return Warehouse(spark, read_stream)


class TableReplayer:
    """Splits stored tables by arrival time and moves them into an inbox one delivery at a time.

    This lets a new streaming job backfill in the original arrival order. Rows are copied unchanged
    and without a shuffle. An interrupted replay resumes with the pending deliveries.
    """

    def __init__(
        self, sources: Warehouse, tables: Sequence[str], inbox: str, deliveries: int
    ):
        if deliveries < 1:
            raise ValueError("a replay needs at least one delivery")
        self._inbox = inbox
        self._numbers = iter(range(deliveries))
        pending_dir = Folder(sources.spark, f"{inbox}/waiting")
        unstaged_tables = [name for name in tables if not pending_dir.has(name)]
        split_points = (
            _compute_split_points(sources, tables, deliveries)
            if unstaged_tables
            else []
        )
        for name in unstaged_tables:
            _write_replay_batches(sources, name, split_points, pending_dir)
        self._waiting = {
            name: Folder(sources.spark, pending_dir.child(name)) for name in tables
        }

    def deliver_next(self) -> None:
        """Move the next non-empty delivery, if any, into the inbox."""
        for delivery_id in self._numbers:
            partition = f"delivery={delivery_id}"
            ready = {
                name: folder
                for name, folder in self._waiting.items()
                if folder.has(partition)
            }
            for name, folder in ready.items():
                folder.move(
                    partition, f"{self._inbox}/{name}/delivery-{delivery_id:06d}"
                )
            if ready:
                return


def _write_replay_batches(
    sources: Warehouse,
    name: str,
    split_points: Sequence[dt.datetime],
    pending_dir: Folder,
) -> None:
    split_flags = (
        (col(ARRIVAL_COLUMNS[name]) >= moment(ts)).cast("int") for ts in split_points
    )
    df = sources.table(name).select(
        *TABLE_SCHEMAS[name], sum(split_flags, lit(0)).alias("delivery")
    )
    staging_name = new_staging_name()
    writer = df.write.partitionBy("delivery").option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    with session_settings(sources.spark, _CONCURRENT_WRITER_SETTINGS):
        writer.parquet(pending_dir.child(staging_name))
    pending_dir.move(staging_name, pending_dir.child(name))


def _compute_split_points(
    sources: Warehouse, tables: Sequence[str], num_splits: int
) -> list[dt.datetime]:
    """Return the timestamps that split the tables' arrival time range into equal intervals."""
    arrival_dfs = (
        sources.table(name).select(ARRIVAL_COLUMNS[name]).toDF("at") for name in tables
    )
    min_ts, max_ts = (
        reduce(DataFrame.union, arrival_dfs).agg(F.min("at"), F.max("at")).first()
    )
    if min_ts is None:
        return []
    return [min_ts + (max_ts - min_ts) * i / num_splits for i in range(1, num_splits)]
