"""The five monitored metrics per 15-minute slot.

Rows are aggregated by slot and user, then by slot, so all five metrics need only one scan of each
table. Downstream steps process at most five rows per slot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lag, lit, struct

from tidegauge.functions.measures import FEED, activity_counts, ctr, sum_if, sum_columns
from tidegauge.functions.timeparts import SLOT, moment, slot_number, slot_of
from tidegauge.operators.dimensions import SEGMENT, unpivot_dimensions

# Metric names used in storage and reports.
USERS = "dau"
LIKES = "likes count"
VIEWS = "views count"
CTR = "ctr"
MESSAGES = "messages count"

USER_SLOT_COUNTS = ("feed_rows", "message_rows", "views", "likes")
SLOT_COUNTS = ("users", "messages", *USER_SLOT_COUNTS)


def generate_slots(
    spark: SparkSession, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Generate the ``slot_start`` of every slot in ``[start, end)``, for gap filling."""
    slot_start = moment(start) + lit(SLOT) * col("id")
    return spark.range((end - start) // SLOT).select(slot_start.alias("slot_start"))


def aggregate_user_slots(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts and first and last event times per slot and user, including the null user."""
    return activity.groupBy(*by, slot_of().alias("slot_start"), "user_id").agg(
        *activity_counts(),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def slot_counts(user_slots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum :func:`aggregate_user_slots` per slot. Users and messages exclude signed-out rows."""
    return user_slots.groupBy(*by, "slot_start").agg(
        count("user_id").alias("users"),
        sum_if(col("user_id").isNotNull(), "message_rows").alias("messages"),
        *sum_columns(USER_SLOT_COUNTS),
    )


def unpivot_slot_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot :func:`slot_counts` to long format: ``name``, ``slot_start`` and ``metric``.

    A metric is emitted only for slots in which its source table has rows, so a slot without
    messages is a gap in the message series rather than a zero.
    """
    has_feed = col("feed_rows") > 0
    has_messages = col("message_rows") > 0
    definitions = [
        (USERS, col("users"), has_feed | has_messages),
        (LIKES, col("likes"), has_feed),
        (VIEWS, col("views"), has_feed),
        (CTR, ctr(), has_feed),
        (MESSAGES, col("messages"), has_messages),
    ]
    metric_structs = [
        struct(
            lit(name).alias("name"),
            value.cast("double").alias("metric"),
            has_rows.alias("has"),
        )
        for name, value, has_rows in definitions
    ]
    return (
        counts.select(*by, "slot_start", inline(array(*metric_structs)))
        .filter("has")
        .select(*by, "name", "slot_start", "metric")
    )


def slot_metrics(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the five metrics per slot of the activity log, optionally grouped ``by`` columns."""
    return unpivot_slot_metrics(slot_counts(aggregate_user_slots(activity, by), by), by)


def segment_slot_metrics(feed: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the four feed metrics per slot for every value of each dimension."""
    segments = unpivot_dimensions(feed.withColumn("origin", lit(FEED)), dimensions)
    return slot_metrics(segments, SEGMENT)


def find_activity_gaps(activity: DataFrame) -> DataFrame:
    """Find runs of empty slots between non-empty slots in each source table.

    Outlier detection misses these gaps because an empty slot has no metric to evaluate.
    """
    previous_slot = lag("gap_end").over(Window.partitionBy("origin").orderBy("gap_end"))
    return (
        activity.select("origin", slot_of().alias("gap_end"))
        .distinct()
        .select("origin", (previous_slot + lit(SLOT)).alias("gap_start"), "gap_end")
        .withColumn("slots", slot_number("gap_end") - slot_number("gap_start"))
        .filter(col("slots") > 0)
    )
