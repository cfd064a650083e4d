"""User lifecycle metrics: activation, retention, churn and reactivation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_and,
    bool_or,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_diff,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    desc,
    explode,
    isnull,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from tidegauge.functions.measures import FEED, LIKE, MESSAGE, VIEW, is_feed, is_message
from tidegauge.functions.timeparts import WEEK, day_of, month_of, week_of
from tidegauge.operators.skew import broadcast_if_small
from tidegauge.session import materialize_with_summary
from tidegauge.sources.filters import filter_signed_in

ACTIVATION_PERIOD = WEEK


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by first active week and acquisition source.

    A user's source comes from their earliest event, with ties broken by source in ascending order,
    nulls last. Later activity counts toward retention regardless of its source.
    """
    user_weeks = (
        filter_signed_in(activity)
        .groupBy("user_id", week_of().alias("week"), "source")
        .agg(F.min("time").alias("time"))
    )
    users = user_weeks.groupBy("user_id").agg(
        F.min(struct("time", isnull("source"), "source")).alias("first"),
        collect_set("week").alias("weeks"),
    )
    week_number = (date_diff("week", "cohort_week") / 7).cast("int")
    # Every member is active in week 0, so the largest count is the cohort's size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("cohort_week", "source")
    )
    return (
        users.select(
            week_of("first.time").alias("cohort_week"),
            "first.source",
            explode("weeks").alias("week"),
        )
        .groupBy("cohort_week", "source", week_number.alias("week_number"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .select("cohort_week", "source", "week_number", "cohort_size", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def weekly_flow(activity: DataFrame) -> DataFrame:
    """Count new, retained and reactivated users per week, and those churned since the prior week.

    Weeks with no activity between the first and last active weeks are included.
    """
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    gap_days = col("days_away")
    weekly_counts = (
        filter_signed_in(activity)
        .select("user_id", week_of().alias("week_start"))
        .distinct()
        .withColumn(
            "days_away", date_diff("week_start", lag("week_start").over(user_window))
        )
        .groupBy("week_start")
        .agg(
            struct(
                count("*").alias("active_users"),
                count_if(gap_days.isNull()).alias("new_users"),
                count_if(gap_days == 7).alias("retained_users"),
                count_if(gap_days > 7).alias("returned_users"),
            ).alias("counts")
        )
    )
    epoch_day = unix_date("week_start")
    # There are only four counts per week, so the full history fits in a single map.
    calendar = weekly_counts.agg(
        map_from_entries(collect_list(struct("week_start", "counts"))).alias("by_week"),
        sequence(F.min(epoch_day), F.max(epoch_day), lit(7)).alias("mondays"),
    )
    week_start = date_from_unix_date("monday")
    prev_week_counts = try_element_at("by_week", date_sub(week_start, 7))
    return (
        calendar.withColumn("monday", explode("mondays"))
        .select(
            week_start.alias("week_start"),
            try_element_at("by_week", week_start).alias("counts"),
            prev_week_counts["active_users"].alias("active_before"),
        )
        .select("week_start", "counts.*", "active_before")
        .fillna(0)
        .withColumn("lost_users", col("active_before") - col("retained_users"))
        .drop("active_before")
    )


def active_days_histogram(activity: DataFrame) -> DataFrame:
    """Count users by active days per month, split into feed-only, messenger-only and mixed."""
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth("time"))
    is_feed_only = bool_and(is_feed())
    is_messenger_only = bool_and(is_message())
    audience = (
        when(is_feed_only, FEED).when(is_messenger_only, MESSAGE).otherwise("both")
    )
    audience_window = Window.partitionBy("month_start", "audience")
    cumulative_users = F.sum("users").over(audience_window.orderBy(desc("active_days")))
    return (
        filter_signed_in(activity)
        .groupBy(month_of().alias("month_start"), "user_id")
        .agg(
            audience.alias("audience"), bit_count(bit_or(day_bit)).alias("active_days")
        )
        .groupBy("month_start", "audience", "active_days")
        .agg(count("*").alias("users"))
        .withColumn(
            "share_at_least", cumulative_users / F.sum("users").over(audience_window)
        )
    )


def activation_funnel(activity: DataFrame) -> DataFrame:
    """Count each day's new users who view, then like, then send a message in their first week.

    Only the first like after the first view and the week's last message affect the result, so
    events are aggregated to the first and last timestamp per user, day and event type. Raw events
    are joined back only for the few days where likes span the first view or messages span the
    deadline.
    """
    event_type, first_time, last_time, event_time = map(
        col, ("kind", "first", "last", "time")
    )
    first_view = col("first_view")
    deadline = col("start") + lit(ACTIVATION_PERIOD)
    funnel_step = when(is_message(), MESSAGE).when(
        col("action").isin(VIEW, LIKE), col("action")
    )
    events = filter_signed_in(activity).select(
        "user_id", day_of().alias("date"), funnel_step.alias("kind"), "time"
    )
    keys = ["user_id", "date", "kind"]
    user_window = Window.partitionBy("user_id")
    boundary = when(event_type == LIKE, first_view).when(
        event_type == MESSAGE, deadline
    )
    crosses_boundary = (first_time < boundary) & (boundary <= last_time)
    daily_ranges, summary = materialize_with_summary(
        events.groupBy(*keys)
        .agg(F.min(event_time).alias("first"), F.max(event_time).alias("last"))
        .withColumn("start", F.min(first_time).over(user_window))
        .withColumn(
            "first_view", F.min(when(event_type == VIEW, first_time)).over(user_window)
        )
        .filter(first_time < deadline),
        straddling=count_if(crosses_boundary),
    )
    boundary_events = events.join(
        broadcast_if_small(
            daily_ranges.filter(crosses_boundary), summary["straddling"]
        ),
        keys,
    )
    first_like_time = F.min(
        when((event_type == LIKE) & (event_time >= first_view), event_time)
    )
    return (
        daily_ranges.withColumn("time", explode(array(first_time, last_time)))
        .unionByName(boundary_events)
        .filter(event_time < deadline)
        .groupBy("user_id", day_of("start").alias("reg_day"))
        .agg(
            bool_or(event_type == VIEW).alias("viewed"),
            first_like_time.isNotNull().alias("liked"),
            (F.max(when(event_type == MESSAGE, event_time)) >= first_like_time).alias(
                "messaged"
            ),
        )
        .groupBy("reg_day")
        .agg(
            count("*").alias("new_users"),
            *(count_if(name).alias(name) for name in ("viewed", "liked", "messaged")),
        )
    )
