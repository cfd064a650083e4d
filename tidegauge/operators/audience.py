"""Exact counts of active and new users.

Distinct counts include the user ID in the shuffle key, so a high-volume day or month does not cause
skew. Window functions run only on rows already aggregated to daily grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_get,
    bit_or,
    bround,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    explode,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from tidegauge.functions.measures import sum_if
from tidegauge.functions.ratios import relative_change
from tidegauge.functions.timeparts import (
    DAY,
    day_of,
    start_of_day,
    month_of,
    week_of,
    week_parts,
)
from tidegauge.operators.user_days import active_user_days
from tidegauge.sources.filters import filter_by_event_time, filter_signed_in

STICKINESS_DAYS = 30


def _count_users_by_period(
    events: DataFrame, period: Column, output_col: str
) -> DataFrame:
    return events.groupBy(period.alias("date")).agg(
        count_distinct("user_id").alias(output_col)
    )


def monthly_users(events: DataFrame) -> DataFrame:
    """Return ``mau`` per calendar month, keyed by the first day of the month."""
    return _count_users_by_period(events, month_of(), "mau")


def weekly_users(events: DataFrame) -> DataFrame:
    """Return ``wau`` per week, keyed by the week's Monday."""
    return _count_users_by_period(events, week_of(), "wau")


def daily_users(events: DataFrame) -> DataFrame:
    """Return ``dau`` per date, with the ISO week and day of week."""
    daily_counts = _count_users_by_period(events, day_of(), "dau").withColumns(
        week_parts("date")
    )
    return daily_counts.select("date", "iso_week", "day_of_week", "dau")


def app_shares(activity: DataFrame) -> DataFrame:
    """Return daily user counts and the shares who used the feed and who sent a message."""
    user_count = count("*")
    return (
        active_user_days(activity)
        .groupBy("dt")
        .agg(
            user_count.alias("users"),
            (count_if("used_feed") / user_count).alias("feed_share"),
            (count_if("used_messages") / user_count).alias("message_share"),
        )
    )


def first_seen(activity: DataFrame) -> DataFrame:
    """Return the first and last active date per user and acquisition source."""
    return (
        filter_signed_in(activity)
        .groupBy("user_id", "source")
        .agg(
            day_of(F.min("time")).alias("reg_day"),
            day_of(F.max("time")).alias("last_day"),
        )
    )


def merge_first_seen(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two :func:`first_seen` results, keeping the earliest and latest dates."""
    grouped = left.unionByName(right).groupBy("user_id", "source")
    return grouped.agg(
        F.min("reg_day").alias("reg_day"), F.max("last_day").alias("last_day")
    )


def new_users(first_seen_df: DataFrame) -> DataFrame:
    """Count new users per day and source from computed or stored :func:`first_seen` output.

    A user with multiple sources counts as new once per source.
    """
    return (
        first_seen_df.groupBy("reg_day", "source")
        .agg(count("*").alias("cnt"))
        .withColumns(week_parts("reg_day"))
        .select("reg_day", "source", "day_of_week", "iso_week", "cnt")
    )


def sticky_factor(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return each day's DAU as a share of the last 30 days' users, rounded to two decimals.

    The range starts at the time of day of ``as_of``, so its first day is partial, and ends at the
    last midnight. Each user's active days are encoded as a bitmask, so a single scan yields both
    the daily counts and the overall count.
    """
    start = as_of - STICKINESS_DAYS * DAY
    day_offset = date_diff(day_of(), lit(start.date()))
    user_bitmasks = (
        filter_signed_in(filter_by_event_time(feed, start, start_of_day(as_of)))
        .groupBy("user_id")
        .agg(bit_or(call_function("shiftleft", lit(1), day_offset)).alias("days"))
    )
    daily_counts = array(
        *(F.sum(bit_get("days", lit(bit))) for bit in range(STICKINESS_DAYS))
    )
    return (
        user_bitmasks.agg(count("*").alias("mau"), daily_counts.alias("daily"))
        .select("mau", posexplode("daily").alias("offset", "dau"))
        .filter(col("dau") > 0)
        .select(
            date_add(lit(start.date()), "offset").alias("date"),
            "dau",
            "mau",
            bround(col("dau") / col("mau"), 2).alias("sticky_factor"),
        )
    )


def _active_days_with_neighbors(events: DataFrame) -> DataFrame:
    """Return one row per user and active ``date``, with ``previous`` and ``next`` active dates."""
    user_window = Window.partitionBy("user_id").orderBy("date")
    return (
        filter_signed_in(events)
        .select("user_id", day_of().alias("date"))
        .distinct()
        .withColumns(
            {
                "previous": lag("date").over(user_window),
                "next": lead("date").over(user_window),
            }
        )
    )


def rolling_users(events: DataFrame) -> DataFrame:
    """Compute rolling 1-, 7- and 30-day distinct users and stickiness for each active date.

    Each visit is valid until the user's next visit, for at most 30 days, so a user counts only
    once on any date. Visits are aggregated by date and validity period, and only those counts
    (at most 30 rows per day) are exploded across the dates they cover.
    """
    validity_days = least(date_diff("next", "date"), lit(STICKINESS_DAYS))
    days_since_visit = col("age")
    return (
        _active_days_with_neighbors(events)
        .groupBy("date", validity_days.alias("days"))
        .agg(count("*").alias("users"))
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("date", days_since_visit).alias("date"))
        .agg(
            sum_if(days_since_visit == 0, "users").alias("dau"),
            sum_if(days_since_visit < 7, "users").alias("users_7d"),
            F.sum("users").alias("users_30d"),
        )
        .filter(col("dau") > 0)
        .withColumn("stickiness", col("dau") / col("users_30d"))
    )


def period_to_date_users(events: DataFrame) -> DataFrame:
    """Compare week-to-date and month-to-date users with the same point in the previous period.

    Users to date are a running sum of first visits in the period. Each daily count appears twice:
    in its own period, and in the next period as the comparison baseline.
    """
    first_visit_counts = [
        count_if(
            col("previous").isNull() | (col("previous") < period_of("date"))
        ).alias(grain)
        for grain, period_of in (("week", week_of), ("month", month_of))
    ]
    is_weekly = col("grain") == "week"
    is_current = col("own")
    period = when(is_weekly, week_of("date")).otherwise(month_of("date"))
    next_period = when(is_weekly, date_add(period, 7)).otherwise(add_months(period, 1))
    daily_counts = (
        _active_days_with_neighbors(events)
        .groupBy("date")
        .agg(*first_visit_counts)
        .unpivot("date", ["week", "month"], "grain", "users")
        .withColumn("own", explode(array(lit(True), lit(False))))
        .withColumn("day_number", date_diff("date", period) + 1)
        .withColumn("period", when(is_current, period).otherwise(next_period))
    )
    to_date_window = Window.partitionBy("grain", "period").orderBy("day_number")
    change = relative_change(col("users_to_date"), col("previous_to_date"))
    return (
        daily_counts.withColumn(
            "users_to_date", sum_if(is_current, "users").over(to_date_window)
        )
        .withColumn(
            "previous_to_date", sum_if(~is_current, "users").over(to_date_window)
        )
        .filter(is_current)
        .select("grain", "date", "day_number", "users_to_date", "previous_to_date")
        .withColumn("rel_change", change)
    )
