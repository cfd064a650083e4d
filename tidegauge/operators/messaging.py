"""Messaging metrics: user pair statistics, reply latencies and reply rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    window,
)

from tidegauge.functions.measures import sum_columns
from tidegauge.functions.timeparts import DAY, day_of, seconds_between
from tidegauge.operators.histograms import quantile, with_ranks
from tidegauge.session import materialize

REPLY_LIMIT = DAY
PAIR_KEYS = ("user_low", "user_high")
SIDES = ("low", "high")

# Width of the time buckets that conversations are split into. At any message volume, a bucket has
# at most 5 million distinct timestamps and a year 6.3 million buckets, so each sort fits in a task.
SPAN = "5 seconds"


def filter_user_to_user_messages(messages: DataFrame) -> DataFrame:
    """Keep messages whose sender and receiver are non-null and different."""
    return messages.filter(col("user_id") != col("reciever_id"))


def _sent_per_pair(messages: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate message counts by direction and first/last time per unordered pair and ``keys``."""
    sender = col("user_id")
    receiver = col("reciever_id")
    user_low = least(sender, receiver)
    user_high = greatest(sender, receiver)
    return (
        filter_user_to_user_messages(messages)
        .groupBy(user_low.alias("user_low"), user_high.alias("user_high"), *keys)
        .agg(
            count_if(sender < receiver).alias("sent_by_low"),
            count_if(sender > receiver).alias("sent_by_high"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def pair_links(messages: DataFrame) -> DataFrame:
    """Return every user pair with a message, flagged as ``mutual`` if both users have sent one."""
    return _sent_per_pair(messages).select(
        *PAIR_KEYS, (least("sent_by_low", "sent_by_high") > 0).alias("mutual")
    )


def pair_totals(messages: DataFrame) -> DataFrame:
    """Aggregate message counts by direction, active days and time range for each user pair."""
    return (
        _sent_per_pair(messages, day_of())
        .groupBy(*PAIR_KEYS)
        .agg(
            *sum_columns(["sent_by_low", "sent_by_high"]),
            (least(F.sum("sent_by_low"), F.sum("sent_by_high")) > 0).alias("mutual"),
            count("*").alias("active_days"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def compute_reply_latencies(messages: DataFrame) -> DataFrame:
    """Return the ``messages`` count and ``wait`` in seconds per sender, receiver and ``time``.

    ``wait`` is the latency until the receiver's first strictly later message to the sender, or null
    if there is none within a day. To avoid processing a whole conversation in one task, the reply
    is looked up in the message's own time bucket, falling back to each user's first message in the
    pair's later buckets.
    """
    bucket_keys = [*PAIR_KEYS, "span"]
    bucket_start = window("time", SPAN)["start"]
    message_counts = (
        _sent_per_pair(messages, "time")
        .select(
            *PAIR_KEYS,
            "time",
            "sent_by_low",
            "sent_by_high",
            bucket_start.alias("span"),
        )
        # The join below infers this filter on one side only; filtering both enables shuffle reuse.
        .filter(col("span").isNotNull())
        .repartition(*bucket_keys)
    )
    sent_at = {side: when(col(f"sent_by_{side}") > 0, col("time")) for side in SIDES}

    def build_lookahead_window(keys: Sequence[str], order_col: str) -> WindowSpec:
        # Sorting descending makes "all later rows" an expanding frame, which runs in linear time.
        descending_window = Window.partitionBy(*keys).orderBy(desc(order_col))
        return descending_window.rowsBetween(Window.unboundedPreceding, -1)

    next_message_times = (
        message_counts.groupBy(*bucket_keys)
        .agg(*(F.min(sent_at[side]).alias(side) for side in SIDES))
        .withColumns(
            {
                side: F.min(side).over(build_lookahead_window(PAIR_KEYS, "span"))
                for side in SIDES
            }
        )
    )
    directions = [
        struct(
            col(f"sent_by_{sender}").alias("messages"), col(receiver).alias("reply_at")
        )
        for sender, receiver in (SIDES, SIDES[::-1])
    ]
    latency = seconds_between("time", "reply_at")
    return (
        message_counts.join(next_message_times, bucket_keys)
        .withColumns(
            {
                side: coalesce(
                    F.min(sent_at[side]).over(
                        build_lookahead_window(bucket_keys, "time")
                    ),
                    side,
                )
                for side in SIDES
            }
        )
        .select("time", inline(array(*directions)))
        .filter(col("messages") > 0)
        .select(
            "time",
            "messages",
            when(latency <= REPLY_LIMIT.total_seconds(), latency).alias("wait"),
        )
    )


def reply_rates(messages: DataFrame) -> DataFrame:
    """Compute the daily share of messages answered within a day and the exact median latency."""
    histogram = materialize(
        compute_reply_latencies(messages)
        .groupBy(day_of().alias("date"), col("wait").alias("value"))
        .agg(*sum_columns(["messages"]))
        .withColumn("weight", when(isnull("value"), 0).otherwise(col("messages")))
    )
    latency_band = coalesce(floor("value"), lit(-1))
    return (
        with_ranks(histogram, ["date"], band=latency_band)
        .groupBy("date")
        .agg(
            *sum_columns(["messages"]),
            F.sum("weight").alias("answered"),
            (F.sum("weight") / F.sum("messages")).alias("reply_rate"),
            quantile(0.5).alias("median_wait"),
        )
    )
