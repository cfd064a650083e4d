"""Data quality checks for source tables and job outputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    isnull,
    lit,
    struct,
    when,
)

from tidegauge.functions.measures import (
    ADS,
    LIKE,
    ORGANIC,
    VIEW,
    is_feed,
    is_like,
    is_message,
    is_view,
    likes,
    sum_if,
    sum_columns,
    views,
)
from tidegauge.functions.timeparts import DAY, HOUR, day_of
from tidegauge.operators.dimensions import LOAD_DIMENSIONS, LOAD_MEASURES, SEGMENT
from tidegauge.sources.schemas import FEED_FIELDS, MESSAGE_FIELDS

# Maximum lag between event time and ingestion time before a row counts as late.
ALLOWED_DELAY = HOUR

# Offset from the start of a day to when its feed report is sent (11:00 the next morning).
REPORT_DELAY = DAY + 11 * HOUR


def is_late() -> Column:
    """Check whether a row's ingestion lag exceeds ``ALLOWED_DELAY``."""
    return col("ingested_at") > col("time") + lit(ALLOWED_DELAY)


def daily_manifest(activity: DataFrame) -> DataFrame:
    """Compute row counts, user counts and time bounds per origin and ``event_date`` partition."""
    return activity.groupBy("origin", "event_date").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("users"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def quality_profile(activity: DataFrame) -> DataFrame:
    """Count rows per origin and day for each data quality issue that silently distorts reports."""

    def is_invalid(col_name: str, *allowed_values: object) -> Column:
        return col(col_name).isNull() | ~col(col_name).isin(*allowed_values)

    def count_rows_where(condition: Column) -> Column:
        return sum_if(condition, "copies")

    distinct_rows = activity.groupBy("origin", *{**FEED_FIELDS, **MESSAGE_FIELDS}).agg(
        count("*").alias("copies"),
        count_if(is_late()).alias("late_rows"),
        count_if(col("ingested_at") < col("time")).alias("early_rows"),
    )
    return distinct_rows.groupBy("origin", day_of().alias("event_date")).agg(
        F.sum("copies").alias("row_count"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        count_rows_where(isnull("user_id")).alias("null_user"),
        count_rows_where(is_invalid("source", ADS, ORGANIC)).alias("odd_source"),
        *sum_columns(["late_rows", "early_rows"]),
        count_rows_where(is_feed() & is_invalid("action", VIEW, LIKE)).alias(
            "odd_action"
        ),
        count_rows_where(is_feed() & is_invalid("gender", 0, 1)).alias("odd_gender"),
        count_rows_where(is_feed() & (isnull("age") | isnull("os"))).alias(
            "null_age_or_os"
        ),
        count_rows_where(is_message() & isnull("reciever_id")).alias("null_receiver"),
    )


def audit_daily_totals(
    stored_totals: DataFrame, feed: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Audit the stored daily totals for each day in the inclusive range and any other stored day.

    A day's status is ``'missing'``, ``'repeated'`` (duplicate rows for a dimension value),
    ``'unbalanced'`` (totals differ across dimensions, e.g. after a partial write) or ``'ok'``.
    Stored views and likes are returned alongside the current feed counts for reconciliation.
    """
    is_load_dimension = col("dimension").isin(*LOAD_DIMENSIONS)
    is_os = col("dimension") == "os"
    measures = when(is_load_dimension, struct(*LOAD_MEASURES))
    has_all_dimensions = count_if(is_load_dimension) == len(LOAD_DIMENSIONS)
    status = (
        when(F.max("most_copies") > 1, "repeated")
        .when(has_all_dimensions & (F.min(measures) == F.max(measures)), "ok")
        .otherwise("unbalanced")
    )
    stored_days = (
        stored_totals.groupBy("event_date", *SEGMENT)
        .agg(count("*").alias("copies"), *sum_columns(LOAD_MEASURES))
        .groupBy("event_date", "dimension")
        .agg(
            F.max("copies").alias("most_copies"),
            *sum_columns(["copies", *LOAD_MEASURES]),
        )
        .groupBy("event_date")
        .agg(
            F.sum("copies").alias("stored_rows"),
            status.alias("status"),
            sum_if(is_os, "views").alias("stored_views"),
            sum_if(is_os, "likes").alias("stored_likes"),
        )
    )
    expected_days = stored_totals.sparkSession.range(
        (end_date - start_date).days + 1
    ).select(date_add(lit(start_date), col("id").cast("int")).alias("event_date"))
    source_days = feed.groupBy(day_of().alias("event_date")).agg(
        views().alias("source_views"), likes().alias("source_likes")
    )
    return (
        expected_days.join(stored_days, "event_date", "full")
        .join(source_days, "event_date", "left")
        .fillna({"status": "missing"})
        .fillna(0)
    )


def report_restatement(
    feed: DataFrame, report_delay: dt.timedelta = REPORT_DELAY
) -> DataFrame:
    """Compare daily feed metrics as of report time with current values that include late data."""
    ingested_before_report = col("ingested_at") < day_of().cast("timestamp_ntz") + lit(
        report_delay
    )
    user_days = feed.groupBy(day_of().alias("date"), "user_id").agg(
        bool_or(ingested_before_report).alias("seen"),
        count_if(ingested_before_report & is_view()).alias("reported_views"),
        count_if(ingested_before_report & is_like()).alias("reported_likes"),
        views().alias("final_views"),
        likes().alias("final_likes"),
        count_if(~ingested_before_report).alias("missed_rows"),
        F.max("ingested_at").alias("settled_at"),
    )
    return user_days.groupBy("date").agg(
        count(when(col("seen"), col("user_id"))).alias("reported_dau"),
        *sum_columns(["reported_views", "reported_likes"]),
        count("user_id").alias("final_dau"),
        *sum_columns(["final_views", "final_likes", "missed_rows"]),
        F.max("settled_at").alias("settled_at"),
    )
