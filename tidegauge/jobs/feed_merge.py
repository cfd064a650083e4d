"""Merge feed deliveries into a deduplicated table with one row per action."""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

from tidegauge.functions.timeparts import day_of
from tidegauge.session import session_settings, get_shuffle_partitions
from tidegauge.sinks.ledger import MarkerStore
from tidegauge.sinks.partitioned import PartitionedTable
from tidegauge.sinks.snapshots import SnapshotTable
from tidegauge.sources.schemas import (
    DAY_PARTITION,
    FEED_ACTIONS_SCHEMA,
    FEED_FIELDS,
    Schema,
    validate_schema,
)

log = logging.getLogger(__name__)

CLEAN_FEED: Schema = {**FEED_ACTIONS_SCHEMA, "copies": "bigint", DAY_PARTITION: "date"}

# Rows per merge task. The maximum bounds memory use; the minimum avoids small files.
MOST_ROWS_PER_TASK = 250_000
LEAST_ROWS_PER_TASK = 100_000

# Use small input splits: shuffles and sorts hold rows uncompressed, at many times their file size.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "8m"}

# Shuffle files are not read again after staging, so Spark can clean them up immediately.
_FREE_SHUFFLE = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def merge_duplicates(
    existing: DataFrame, incoming: DataFrame, rows_per_day: Mapping[dt.date, int]
) -> DataFrame:
    """Deduplicate actions across both inputs, keeping the earliest ingest time and a copy count.

    A single shuffle both co-locates duplicates and partitions the rows for writing by day.
    ``rows_per_day`` holds the combined row counts of both inputs. Rows are split into equal-sized
    ranges in date order, so small days share a task and large days span as many as needed.
    """
    days = sorted(rows_per_day)
    counts = [rows_per_day[day] for day in days]
    *offsets, total_rows = accumulate(counts, initial=0)
    default_tasks = min(
        get_shuffle_partitions(existing.sparkSession), total_rows // LEAST_ROWS_PER_TASK
    )
    num_tasks = max(default_tasks, math.ceil(total_rows / MOST_ROWS_PER_TASK))

    def lookup_by_day(values: list[int]) -> Column:
        return map_from_arrays(lit(days), lit(values))[col(DAY_PARTITION)]

    position = lookup_by_day(offsets) + pmod(
        xxhash64(*FEED_FIELDS), lookup_by_day(counts)
    )
    return (
        existing.unionByName(incoming.withColumn("copies", lit(1)).select(*CLEAN_FEED))
        .withColumn("task", (position / math.ceil(total_rows / num_tasks)).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", DAY_PARTITION, *FEED_FIELDS)
        .agg(F.min("ingested_at").alias("ingested_at"), F.sum("copies").alias("copies"))
    )


def _count_rows_per_day(df: DataFrame) -> Counter[dt.date]:
    return Counter(dict(df.groupBy(DAY_PARTITION).count().collect()))


class DeduplicatedFeed:
    """A deduplicated feed table at ``target``, partitioned by day.

    Summing copy counts is not idempotent, and a merge overwrites the partitions it reads. Merged
    partitions are therefore fully staged first, then applied to the table, and only then is the
    delivery marked as applied. After an interruption, the next merge first reapplies staged data.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.table = PartitionedTable(spark, target, CLEAN_FEED, sort_by=["time"])
        self._staged = SnapshotTable(spark, f"{target}/_merges/staged", CLEAN_FEED)
        self._applied = MarkerStore(spark, f"{target}/_merges/applied")

    def merge(self, delivery: DataFrame, name: str) -> None:
        """Merge a delivery into the affected day partitions, skipping it if already applied."""
        validate_schema(delivery, FEED_ACTIONS_SCHEMA, f"delivery {name}")
        self.table.create()
        self._apply_staged()
        if name in self._applied:
            log.info("delivery %s is merged already", name)
            return
        incoming = delivery.withColumn(DAY_PARTITION, day_of())
        if rows_per_day := _count_rows_per_day(incoming):
            existing = self.table.read(rows_per_day)
            merged = merge_duplicates(
                existing, incoming, rows_per_day + _count_rows_per_day(existing)
            )
            with session_settings(self.table.spark, _SMALL_SPLITS | _FREE_SHUFFLE):
                self._staged.write(merged, delivery=name)
            self._apply_staged()
            self._staged.discard_own()

    def read(self) -> DataFrame:
        """Return all actions, including ``ingested_at`` and ``copies``."""
        return self.table.read().drop(DAY_PARTITION)

    def _apply_staged(self) -> None:
        staged = self._staged.latest()
        name = staged.note.get("delivery")
        if name is not None and name not in self._applied:
            with session_settings(self.table.spark, _SMALL_SPLITS):
                days = self.table.replace(self._staged.read(staged), spread=False)
            self._applied.record(name)
            log.info("delivery %s rewrote %d day(s)", name, len(days))
