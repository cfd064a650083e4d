"""Daily activity aggregates per user.

Every function starts with an aggregation that Spark partially computes before the shuffle, so each
map task emits only a few rows even for an account with millions of rows per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, lead, struct

from tidegauge.functions.measures import (
    activity_counts,
    gender_label,
    is_feed,
    is_message,
    likes,
    sum_if,
    views,
)
from tidegauge.functions.timeparts import day_of
from tidegauge.sources.filters import filter_signed_in

MESSAGE_METRICS = ("users_sent", "messages_sent", "users_received", "messages_received")

# Fill values for a null os or age in the daily load.
MISSING_VALUE_DEFAULTS = {"os": "0", "age": 0}


def user_day_counts(activity: DataFrame) -> DataFrame:
    """Count ``feed_rows``, ``message_rows``, ``views`` and ``likes`` per user and date."""
    return (
        filter_signed_in(activity)
        .groupBy("user_id", day_of().alias("date"))
        .agg(*activity_counts())
    )


def active_user_days(activity: DataFrame) -> DataFrame:
    """Return each user's active days, with flags for feed and messenger usage."""
    user_days = filter_signed_in(activity).groupBy("user_id", day_of().alias("dt"))
    return user_days.agg(
        bool_or(is_feed()).alias("used_feed"),
        bool_or(is_message()).alias("used_messages"),
    )


def user_day_actions(feed: DataFrame) -> DataFrame:
    """Count likes and views per day, user, gender, age and os. Nulls form their own groups."""
    return feed.groupBy(
        day_of().alias("event_date"),
        col("user_id").alias("uid"),
        gender_label().alias("gender"),
        "age",
        "os",
    ).agg(likes(), views())


def user_day_messages(messages: DataFrame) -> DataFrame:
    """Count messages and distinct contacts, both sent and received, per day and sender."""
    pairs = messages.groupBy(day_of().alias("event_date"), "user_id", "reciever_id")
    return aggregate_message_metrics(pairs.agg(count("*").alias("message_rows")))


def aggregate_message_metrics(pair_counts: DataFrame) -> DataFrame:
    """Compute :func:`user_day_messages` from ``message_rows`` per day, sender and receiver.

    Each pair is unpivoted into a sender row and a receiver row, so both directions need one scan
    and no join, and counting pairs gives distinct contacts. A message with a null receiver adds to
    no metric, but its sender still gets a row. Signed-out senders share one row, and their messages
    do not count as received. Users who only received messages are excluded.
    """
    has_receiver = col("reciever_id").isNotNull()
    has_sender = col("user_id").isNotNull()
    unpivoted = pair_counts.withColumns(
        {"addressed": has_receiver, "signed": has_sender}
    ).unpivot(
        ["event_date", "message_rows", "addressed", "signed"],
        ["user_id", "reciever_id"],
        "end",
        "uid",
    )
    is_sender = col("end") == "user_id"
    is_sent = is_sender & col("addressed")
    is_received = ~is_sender & col("addressed") & col("signed")
    return (
        unpivoted.groupBy("event_date", "uid")
        .agg(
            bool_or(is_sender).alias("is_sender"),
            count_if(is_sent).alias("users_sent"),
            sum_if(is_sent, "message_rows").alias("messages_sent"),
            count_if(is_received).alias("users_received"),
            sum_if(is_received, "message_rows").alias("messages_received"),
        )
        .filter("is_sender")
        .drop("is_sender")
    )


def join_message_metrics(actions: DataFrame, message_metrics: DataFrame) -> DataFrame:
    """Left-join message metrics to :func:`user_day_actions` on date and user.

    If a user has several rows for a day, e.g. after switching devices, the full metrics repeat on
    each row. Users without feed rows are excluded, and users who sent nothing get four zeros.
    """
    return actions.join(message_metrics, ["event_date", "uid"], "left").fillna(
        {**dict.fromkeys(MESSAGE_METRICS, 0), **MISSING_VALUE_DEFAULTS}
    )


def user_day_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the per-user daily fact table of feed activity joined with message metrics."""
    return join_message_metrics(user_day_actions(feed), user_day_messages(messages))


def attribute_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's gender, age and os.

    Each day's state comes from its latest row, with ties broken by the greatest values.
    ``valid_to`` is exclusive, and null on the current row. The window functions process one row per
    user and active day.
    """
    attributes = ["gender", "age", "os"]
    # Take the scalar max before the struct max so that raw rows go through a hash aggregation.
    daily_states = (
        filter_signed_in(feed)
        .groupBy("user_id", day_of().alias("valid_from"), *attributes)
        .agg(F.max("time").alias("time"))
        .groupBy("user_id", "valid_from")
        .agg(
            F.max(struct("time", struct(*attributes).alias("state")))["state"].alias(
                "state"
            )
        )
    )
    window = Window.partitionBy("user_id").orderBy("valid_from")
    return (
        daily_states.withColumn(
            "unchanged", col("state").eqNullSafe(lag("state").over(window))
        )
        .filter(~col("unchanged"))
        .withColumn("valid_to", lead("valid_from").over(window))
        .select("user_id", "valid_from", "valid_to", "state.*")
    )
