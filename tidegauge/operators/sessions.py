"""Sessionize user activity using a 30-minute inactivity timeout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit

from tidegauge.functions.measures import sum_columns
from tidegauge.functions.timeparts import day_of, seconds_between
from tidegauge.operators.histograms import quantile, with_ranks
from tidegauge.operators.slots import aggregate_user_slots
from tidegauge.sources.filters import filter_signed_in
from tidegauge.sources.schemas import Schema

SESSION_GAP = dt.timedelta(minutes=30)
SESSION_COUNTS = ("views", "likes", "messages")
SESSIONS: Schema = {
    "user_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    **dict.fromkeys(SESSION_COUNTS, "bigint"),
}


def build_session_fragments(activity: DataFrame) -> DataFrame:
    """Aggregate events into one session fragment per user and slot.

    A slot is shorter than ``SESSION_GAP``, so a user's events in one slot always share a session.
    This reduces even the most active user to at most 96 rows per day before sorting.
    """
    column_mapping = {
        "first_time": "session_start",
        "last_time": "session_end",
        "message_rows": "messages",
    }
    return (
        aggregate_user_slots(filter_signed_in(activity))
        .withColumnsRenamed(column_mapping)
        .select(*SESSIONS)
    )


def merge_session_fragments(fragments: DataFrame) -> DataFrame:
    """Merge a user's fragments or existing sessions that overlap or are within ``SESSION_GAP``."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_prev_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "is_break", col("session_start") > max_prev_end + lit(SESSION_GAP)
        )
        .withColumn("visit", count_if("is_break").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns(SESSION_COUNTS),
        )
        .drop("visit")
    )


def daily_session_metrics(activity: DataFrame) -> DataFrame:
    """Compute the session count, median duration and average event counts by session start date.

    Durations are rounded down to whole seconds before taking the median.
    """
    duration_seconds = seconds_between("session_start", "session_end")
    histogram = (
        merge_session_fragments(build_session_fragments(activity))
        .groupBy(
            day_of("session_start").alias("date"),
            floor(duration_seconds).alias("value"),
        )
        .agg(count("*").alias("weight"), *sum_columns(SESSION_COUNTS))
    )
    session_count = F.sum("weight")
    return (
        with_ranks(histogram, ["date"])
        .groupBy("date")
        .agg(
            session_count.alias("visits"),
            quantile(0.5).alias("median_seconds"),
            *(
                (F.sum(name) / session_count).alias(f"{name}_per_visit")
                for name in SESSION_COUNTS
            ),
        )
    )
