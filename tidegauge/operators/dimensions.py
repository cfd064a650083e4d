"""Totals by os, gender, age and source."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    isnull,
    last,
    lit,
    struct,
    when,
)

from tidegauge.functions.measures import ctr, gender_label, likes, sum_columns, views
from tidegauge.functions.timeparts import day_of, month_of
from tidegauge.operators.user_days import (
    MISSING_VALUE_DEFAULTS,
    attribute_history,
    user_day_activity,
)
from tidegauge.session import get_shuffle_partitions
from tidegauge.sources.filters import filter_signed_in

# The dimensions and measures of the stored daily totals.
LOAD_DIMENSIONS = ("os", "gender", "age")
LOAD_MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
ALL_DIMENSIONS = (*LOAD_DIMENSIONS, "source")
SEGMENT = ("dimension", "dimension_value")

# Default dimension value for users with no feed rows on a given day.
UNKNOWN = "unknown"

# Target input rows per task for the mode calculation, to bound memory. Messages count twice.
ROWS_PER_VOTE_TASK = 500_000


def unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot the dimension columns into ``dimension, dimension_value`` rows."""
    id_cols = [name for name in df.columns if name not in dimensions]
    string_cols = [col(name).cast("string").alias(name) for name in dimensions]
    return df.unpivot(id_cols, string_cols, *SEGMENT)


def roll_up(facts: DataFrame, dimensions: Sequence[str] = LOAD_DIMENSIONS) -> DataFrame:
    """Sum the per-user daily facts by each dimension in a single aggregation."""
    return (
        unpivot_dimensions(facts, dimensions)
        .groupBy("event_date", *SEGMENT)
        .agg(*sum_columns(LOAD_MEASURES))
    )


def daily_totals(
    feed: DataFrame, messages: DataFrame, dimensions: Sequence[str] = LOAD_DIMENSIONS
) -> DataFrame:
    """Compute the daily load's dimension totals for every date in the input.

    Message metrics are joined to feed activity, so they are duplicated for users on multiple
    devices and omitted for messenger-only users. :func:`deduplicated_dimension_totals` avoids both.
    """
    return roll_up(user_day_activity(feed, messages), dimensions)


def deduplicated_dimension_totals(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute daily totals counting each user once per dimension, including messenger-only users.

    A user's daily value is the mode over their feed rows, with ties broken by the smallest value.
    Messages are unioned in with the value ``'unknown'`` and zero weight, so that value is chosen
    only if the user has no feed rows. This avoids a full outer join.
    """
    measures = ["views", "likes", "messages_sent", "messages_received"]
    event_date = day_of().alias("event_date")
    feed_counts = (
        filter_signed_in(feed)
        .groupBy(event_date, "user_id", "os", gender_label().alias("gender"), "age")
        .agg(count("*").alias("votes"), views(), likes())
        .fillna(MISSING_VALUE_DEFAULTS)
        .withColumn("age", col("age").cast("string"))
    )
    message_counts = (
        messages.dropna(subset=["user_id", "reciever_id"])
        .unpivot("time", ["user_id", "reciever_id"], "end", "uid")
        .groupBy(event_date, col("uid").alias("user_id"))
        .agg(
            count_if(col("end") == "user_id").alias("messages_sent"),
            count_if(col("end") == "reciever_id").alias("messages_received"),
        )
        .withColumns(dict.fromkeys(LOAD_DIMENSIONS, lit(UNKNOWN)))
    )
    combined_counts = feed_counts.unionByName(message_counts, allowMissingColumns=True)
    mode_value = F.min(struct(-col("votes"), "dimension_value"))["dimension_value"]
    # Both per-user aggregations reuse one shuffle by user and day. A task holds each row once per
    # dimension and aggregation, so scale the partition count with the input to bound memory.
    input_row_count = feed.count() + 2 * messages.count()
    num_partitions = max(
        get_shuffle_partitions(feed.sparkSession),
        math.ceil(input_row_count / ROWS_PER_VOTE_TASK),
    )
    combined_counts = combined_counts.fillna(0, ["votes", *measures])
    by_user_day = combined_counts.repartition(num_partitions, "event_date", "user_id")
    segments = array(
        *(
            struct(lit(name).alias("dimension"), col(name).alias("dimension_value"))
            for name in LOAD_DIMENSIONS
        )
    )
    return (
        by_user_day.select("*", inline(segments))
        .groupBy("event_date", "user_id", *SEGMENT)
        .agg(*sum_columns(["votes", *measures]))
        .groupBy("event_date", "user_id", "dimension")
        .agg(mode_value.alias("dimension_value"), *sum_columns(measures))
        .groupBy("event_date", *SEGMENT)
        .agg(count("*").alias("users"), *sum_columns(measures))
    )


def messages_by_profile(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily senders and messages by the sender's os, gender and age as of that date.

    Messages have no user attributes, so each uses the sender's latest profile on or before its
    date, or ``'unknown'`` before their first feed row. The as-of join is implemented as a union and
    a per-user forward fill, which avoids matching every date to every profile version.
    """
    profile_history = (
        attribute_history(feed)
        .fillna(MISSING_VALUE_DEFAULTS)
        .withColumn("gender", gender_label())
    )
    string_cols = (col(name).cast("string").alias(name) for name in LOAD_DIMENSIONS)
    profile_changes = profile_history.select(
        "user_id",
        col("valid_from").alias("event_date"),
        struct(*string_cols).alias("state"),
    )
    sent_counts = (
        filter_signed_in(messages)
        .groupBy("user_id", day_of().alias("event_date"))
        .agg(count("*").alias("messages"))
    )
    fill_window = Window.partitionBy("user_id").orderBy("event_date", isnull("state"))
    enriched_counts = (
        profile_changes.unionByName(sent_counts, allowMissingColumns=True)
        .withColumn("state", last("state", ignorenulls=True).over(fill_window))
        .dropna(subset=["messages"])
        .select("event_date", "messages", "state.*")
        .fillna(UNKNOWN)
    )
    return (
        unpivot_dimensions(enriched_counts, LOAD_DIMENSIONS)
        .groupBy("event_date", *SEGMENT)
        .agg(count("*").alias("senders"), *sum_columns(["messages"]))
    )


def segment_cube(feed: DataFrame) -> DataFrame:
    """Compute monthly users, views, likes and click-through rate for every subset of dimensions.

    ``grouped_by`` identifies the grouping set, distinguishing nulls in the data from subtotals.
    Rows are pre-aggregated by user, month and segment before expanding into the 16 grouping sets.
    """
    per_user = (
        feed.withColumn("gender", gender_label())
        .groupBy(month_of().alias("month_start"), "user_id", *ALL_DIMENSIONS)
        .agg(views(), likes())
    )
    grouping_sets: list[list[str]] = [["month_start"]]
    for name in ALL_DIMENSIONS:
        grouping_sets += [[*grouping_set, name] for grouping_set in grouping_sets]
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in ALL_DIMENSIONS)
    )
    return (
        per_user.groupingSets(grouping_sets, "month_start", *ALL_DIMENSIONS)
        .agg(
            grouped_by.alias("grouped_by"),
            count_distinct("user_id").alias("users"),
            *sum_columns(["views", "likes"]),
        )
        .select("month_start", "grouped_by", *ALL_DIMENSIONS, "users", "views", "likes")
        .withColumn("ctr", ctr())
    )
