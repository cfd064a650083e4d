"""Exact incremental distinct-user counts that account for arbitrarily late data.

Spark does not support distinct counts on a stream. These jobs instead keep one entry per user and
period, in the state store or in a log, and apply each batch's delta to a small result table. The
cost per batch scales with the batch size rather than the history. An aggregation is used instead
of ``dropDuplicates`` because it partially aggregates hot keys before the shuffle.

Lateness is unbounded, so state is never evicted.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    col,
    collect_set,
    count,
    current_timestamp,
    date_sub,
    explode,
    getbit,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from tidegauge.functions.measures import ctr, is_feed, likes, sum_columns, views
from tidegauge.functions.timeparts import HOUR, SLOT, SLOTS_PER_DAY, day_of, slot_of_day
from tidegauge.operators.skew import filter_by_keys
from tidegauge.sinks.batch_log import BatchLog
from tidegauge.sinks.snapshots import SnapshotTable
from tidegauge.sources.filters import filter_signed_in
from tidegauge.sources.schemas import Schema
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.inbox import ROW_GROUP_BYTES
from tidegauge.streaming.job import STATE_STORE_SETTINGS, StreamingJob

REGISTRATIONS_SCHEMA: Schema = {
    "known_since": "bigint",
    "user_id": "bigint",
    "source": "string",
    "reg_day": "date",
    "was_known": "boolean",
}


def _alias_columns(columns: Iterable[Column], names: Iterable[str]) -> list[Column]:
    return [column.alias(name) for column, name in zip(columns, names)]


def _add_batch_timestamp(df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark checkpoints and reuses when retrying a batch."""
    return df.withColumn("batch_time", current_timestamp())


def _is_new_in_batch(condition: Column | None = None) -> Column:
    """Return an aggregate that is true if a group has matching rows, all from the current batch."""
    batch_ts = (
        col("batch_time") if condition is None else when(condition, col("batch_time"))
    )
    return (F.min(batch_ts) == current_timestamp()) & (
        F.max(batch_ts) == current_timestamp()
    )


class IncrementalAggregationJob(StreamingJob):
    """Base class for jobs that merge each batch's changes into a result table exactly once."""

    output_mode = "update"
    schema: Schema

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = SnapshotTable(spark, f"{folder}/result", self.schema)

    @abstractmethod
    def upsert(
        self, existing_df: DataFrame, changes_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the full result table with the batch's changes merged in."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self.table.latest()
        if batch_id <= snapshot.note.get("batch_id", -1):
            # The batch is already in the table, but must be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            updated_df = self.upsert(self.table.read(snapshot), batch_df, batch_id)
            self.table.write(updated_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class FeedDailyMetrics(IncrementalAggregationJob):
    """Maintains the feed report's daily active users, likes, views and click-through rate."""

    tables = ("feed_actions",)
    schema = {
        "date": "date",
        "dau": "bigint",
        "likes": "bigint",
        "views": "bigint",
        "ctr": "double",
    }

    def transform(self, inbox: Warehouse) -> DataFrame:
        # Also count every row under a null user ID, so that group holds the daily totals.
        user_keys = explode(array_distinct(array("user_id", lit(None))))
        return (
            _add_batch_timestamp(inbox.feed)
            .withColumn("user_id", user_keys)
            .groupBy(day_of().alias("date"), "user_id")
            .agg(_is_new_in_batch().alias("is_new"), likes(), views())
        )

    def upsert(
        self, existing_df: DataFrame, changes_df: DataFrame, batch_id: int
    ) -> DataFrame:
        dau_delta = (col("is_new") & col("user_id").isNotNull()).cast("long")
        # The max is the day's running total, since no per-user count or earlier total exceeds it.
        totals = [F.max(name).alias(name) for name in ("likes", "views")]
        return (
            changes_df.select("date", dau_delta.alias("dau"), "likes", "views")
            .unionByName(existing_df.drop("ctr"))
            .groupBy("date")
            .agg(*sum_columns(["dau"]), *totals)
            .withColumn("ctr", ctr())
        )


class HourlyAudience(IncrementalAggregationJob):
    """Counts users and their feed and messenger shares in hourly windows sliding every 15 minutes.

    The state store has one entry per user and day, recording the user's active slots by batch and
    table. Update mode does not emit an entry's previous value, so batch timestamps distinguish old
    activity from new. A batch adds a user only to windows not covered by an earlier batch's slots.

    Each element of ``sightings`` is a bit-packed integer: the batch timestamp, then one bit for the
    table and seven for the slot. The windows of each half day are encoded as one bitmask.
    """

    counts = ("users", "feed_users", "message_users")
    schema = {"window_start": "timestamp_ntz", **dict.fromkeys(counts, "bigint")}

    # By default, collect_set falls back to sort-based aggregation after 128 keys per task. These
    # settings let a task's keys fit in its hash map; any excess still falls back to sorting.
    settings = STATE_STORE_SETTINGS | {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "150000",
        "spark.sql.files.maxPartitionBytes": str(ROW_GROUP_BYTES),
    }

    def transform(self, inbox: Warehouse) -> DataFrame:
        # Only rows shortly after midnight also fall in the previous day's windows.
        day_offsets = when(col("slot") < HOUR // SLOT - 1, lit([0, 1])).otherwise(
            lit([0])
        )
        slot = col("slot") + SLOTS_PER_DAY * col("back")
        packed_event = (
            unix_micros("batch_time") * 256 + is_feed().cast("int") * 128 + slot
        )
        return _add_batch_timestamp(
            _add_batch_timestamp(filter_signed_in(inbox.activity))
            .withColumn("slot", slot_of_day())
            .withColumn("back", explode(day_offsets))
            .groupBy(date_sub(day_of(), "back").alias("date"), "user_id")
            .agg(
                collect_set(packed_event).alias("sightings"),
                F.min(slot).alias("first_slot"),
                F.max(slot).alias("last_slot"),
                _is_new_in_batch().alias("is_new"),
            )
        )

    def upsert(
        self, existing_df: DataFrame, changes_df: DataFrame, batch_id: int
    ) -> DataFrame:
        mask_width = SLOTS_PER_DAY // 2
        overlap = HOUR // SLOT - 1

        def build_window_mask(in_feed: bool, previous_only: bool) -> Column:
            """Build a bitmask where bit ``overlap + n`` marks activity in window ``start + n``."""

            def set_window_bits(mask: Column, packed_event: Column) -> Column:
                offset = packed_event.bitwiseAND(255) - (col("start") + 128 * in_feed)
                is_match = (offset >= 0) & (offset < mask_width + overlap)
                if previous_only:
                    is_match &= shiftright(packed_event, 8) != unix_micros("batch_time")
                window_bits = call_function(
                    "shiftleft", lit(2 ** (overlap + 1) - 1).cast("long"), offset
                )
                return when(is_match, mask.bitwiseOR(window_bits)).otherwise(mask)

            mask = aggregate("sightings", lit(0).cast("long"), set_window_bits)
            return when(col("is_new"), 0).otherwise(mask) if previous_only else mask

        def floor_to_half_day(slot: Column) -> Column:
            return when(slot < mask_width, 0).otherwise(mask_width)

        masks = {
            "feed": build_window_mask(in_feed=True, previous_only=False),
            "old_feed": build_window_mask(in_feed=True, previous_only=True),
            "messages": build_window_mask(in_feed=False, previous_only=False),
            "old_messages": build_window_mask(in_feed=False, previous_only=True),
        }
        feed, old_feed, messages, old_messages = map(col, masks)
        users_delta = feed.bitwiseOR(messages).bitwiseXOR(
            old_feed.bitwiseOR(old_messages)
        )
        delta_masks = (
            users_delta,
            feed.bitwiseXOR(old_feed),
            messages.bitwiseXOR(old_messages),
        )
        min_start = floor_to_half_day(col("first_slot") - overlap)
        max_start = floor_to_half_day(col("last_slot"))
        changed_mask = col("feed_users").bitwiseOR(col("message_users"))
        # With plain equality, Spark would add a null check and compute the masks twice.
        is_changed = getbit(changed_mask, "bit").eqNullSafe(1)
        window_start = col("date").cast("timestamp_ntz") + col("window") * lit(SLOT)
        return (
            changes_df.withColumn(
                "start", explode(sequence(min_start, max_start, lit(mask_width)))
            )
            .withColumns(masks)
            .select("date", "start", *_alias_columns(delta_masks, self.counts))
            .withColumn(
                "bit", explode(sequence(lit(overlap), lit(overlap + mask_width - 1)))
            )
            .filter(is_changed)
            .select(
                "date",
                (col("start") + col("bit") - overlap).alias("window"),
                *(getbit(name, "bit").cast("long").alias(name) for name in self.counts),
            )
            .union(
                existing_df.select(
                    day_of("window_start"), slot_of_day("window_start"), *self.counts
                )
            )
            .groupBy("date", "window")
            .agg(*sum_columns(self.counts))
            .select(window_start.alias("window_start"), *self.counts)
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "window_start",
            "users",
            (col("feed_users") / col("users")).alias("feed_share"),
            (col("message_users") / col("users")).alias("message_share"),
        )


class NewUsers(IncrementalAggregationJob):
    """Counts new users per day and source. A late row can move a user to an earlier day.

    The stream emits only users whose registration day the batch may have set. They are logged,
    counted on that day, and subtracted from their previously logged day. The log is read only for
    users seen before the batch, and no further back than their earliest ``known_since``.
    """

    schema = {"reg_day": "date", "source": "string", "cnt": "bigint"}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.registrations = BatchLog(
            spark,
            f"{folder}/registrations",
            REGISTRATIONS_SCHEMA,
            {"reg_day": F.min, "was_known": F.max},
        )

    def transform(self, inbox: Warehouse) -> DataFrame:
        return (
            _add_batch_timestamp(filter_signed_in(inbox.activity))
            .groupBy("user_id", "source")
            .agg(
                day_of(F.min("time")).alias("reg_day"),
                min_by("batch_time", "time").alias("set_at"),
                unix_millis(F.min("batch_time")).alias("known_since"),
                (~_is_new_in_batch()).alias("was_known"),
            )
            .filter(col("set_at") == current_timestamp())
        )

    def upsert(
        self, existing_df: DataFrame, changes_df: DataFrame, batch_id: int
    ) -> DataFrame:
        logged_df = self.registrations.add(changes_df, batch_id)
        account_key = struct("user_id", "source").alias("account")
        counts_df = logged_df.select(
            "reg_day", "source", lit(1).alias("cnt")
        ).unionByName(existing_df)
        updated_df = logged_df.filter("was_known")
        updated_count, min_known_since = updated_df.agg(
            count("*"), F.min("known_since")
        ).first()
        if updated_count:
            previous_df = self.registrations.before(batch_id).filter(
                col("known_since") >= min_known_since
            )
            superseded_df = (
                filter_by_keys(
                    previous_df.select(account_key, "reg_day"),
                    updated_df.select(account_key),
                    updated_count,
                )
                .groupBy("account")
                .agg(F.min("reg_day").alias("reg_day"))
            )
            counts_df = counts_df.union(
                superseded_df.select("reg_day", "account.source", lit(-1))
            )
        return (
            counts_df.groupBy("reg_day", "source")
            .agg(*sum_columns(["cnt"]))
            .filter(col("cnt") != 0)
        )
