"""Sketch-based estimates for metrics that are too expensive to compute exactly.

Each map task emits one bounded-size sketch per group, so shuffle size does not grow with users.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from tidegauge.functions.timeparts import day_of, month_of, seconds_between, week_of
from tidegauge.operators.audience import STICKINESS_DAYS
from tidegauge.operators.user_days import user_day_counts
from tidegauge.session import materialize
from tidegauge.sources.filters import filter_signed_in

# Distinct-count sketches have 2**14 entries, for a standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Number of counters in a frequent-items sketch; the count error is under 0.03% of all rows.
TRACKED_ACCOUNTS = 10_000

# Number of salt buckets for two-stage merges, used when there are few groups with large sketches.
MERGE_SALT_BUCKETS = 256


def _merge_salt() -> Column:
    """Return a salt key that prevents a single task from merging every map task's sketches."""
    return spark_partition_id() % MERGE_SALT_BUCKETS


def _user_sketch() -> Column:
    return hll_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("sketch")


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of users (at most 17 kB) per ``event_date``."""
    return (
        filter_signed_in(events)
        .groupBy(day_of().alias("event_date"))
        .agg(_user_sketch())
    )


def users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week and month using only :func:`daily_user_sketches`."""
    periods = [
        col("event_date").alias("day"),
        week_of("event_date").alias("week"),
        month_of("event_date").alias("month"),
    ]
    return (
        sketches.unpivot("sketch", periods, "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("users_estimate"))
    )


def rolling_stickiness(feed: DataFrame) -> DataFrame:
    """Estimate daily users, trailing 30-day users and their ratio per date, os and source."""
    trailing_window = (
        Window.partitionBy("os", "source")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - STICKINESS_DAYS, Window.currentRow)
    )
    stickiness = col("dau_estimate") / col("users_30d_estimate")
    return (
        filter_signed_in(feed)
        .groupBy(day_of().alias("date"), "os", "source")
        .agg(_user_sketch())
        .withColumn("month", hll_union_agg("sketch").over(trailing_window))
        .withColumn("dau_estimate", hll_sketch_estimate("sketch"))
        .withColumn("users_30d_estimate", hll_sketch_estimate("month"))
        .withColumn("stickiness", least(stickiness, lit(1.0)))
        .drop("sketch", "month")
    )


def weekly_overlap(activity: DataFrame) -> DataFrame:
    """Estimate the user union and intersection sizes for each pair of active weeks.

    Returns one row per pair of calendar weeks, regardless of user count. Each week's theta sketch
    is joined to those of earlier weeks, using the week's Monday as the join key.
    """
    weekly_sketches = materialize(
        filter_signed_in(activity)
        .withColumn("lane", _merge_salt())
        .groupBy(week_of().alias("week"), "lane")
        .agg(theta_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("sketch"))
        .groupBy("week")
        .agg(theta_union_agg("sketch", SKETCH_SIZE_LOG2).alias("sketch"))
    )
    week_pairs = (
        weekly_sketches.toDF("week_b", "sketch_b")
        .withColumn("all_weeks", weekly_sketches.agg(collect_list("week")).scalar())
        .select(explode("all_weeks").alias("week_a"), "week_b", "sketch_b")
        .filter(col("week_a") < col("week_b"))
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", SKETCH_SIZE_LOG2)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        week_pairs.join(weekly_sketches.toDF("week_a", "sketch_a"), "week_a")
        .select(
            "week_a",
            "week_b",
            union_size.alias("either_estimate"),
            intersection_size.alias("both_estimate"),
        )
        .withColumn("both_estimate", least("both_estimate", "either_estimate"))
    )


def _percentiles(value: Column, percents: list[int]) -> list[Column]:
    """Return approximate percentile aggregates named ``p<percent>`` that share one sketch."""
    quantiles = percentile_approx(
        value, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]


def user_day_quantiles(activity: DataFrame) -> DataFrame:
    """Estimate weekly quartiles and p99 of nonzero views, likes and messages per user-day."""
    return (
        user_day_counts(activity)
        .withColumnRenamed("message_rows", "messages")
        .unpivot("date", ["views", "likes", "messages"], "measure", "amount")
        .filter(col("amount") > 0)
        .groupBy(week_of("date").alias("week_start"), "measure")
        .agg(
            count("*").alias("user_days"),
            *_percentiles(col("amount"), [25, 50, 75, 99]),
        )
    )


def arrival_delays(activity: DataFrame) -> DataFrame:
    """Summarize ingestion latency in whole seconds per origin and day."""
    delay = col("delay")
    return (
        activity.withColumn(
            "delay", floor(seconds_between("time", "ingested_at")).cast("long")
        )
        .groupBy("origin", day_of().alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            *_percentiles(delay, [50, 95, 99]),
            F.max(delay).alias("max_delay"),
        )
    )


def find_heavy_hitters(
    feed: DataFrame, messages: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find accounts with an estimated ``min_share`` or more of feed, sender or receiver rows."""
    user_roles = feed.select(lit("feed").alias("role"), "user_id").unionByName(
        messages.withColumnsRenamed(
            {"user_id": "sender", "reciever_id": "receiver"}
        ).unpivot([], ["sender", "receiver"], "role", "user_id")
    )
    # At most 1 / min_share accounts can reach the threshold; double that to allow for overestimates.
    top_k = lit(math.ceil(2 / min_share))
    max_items_tracked = lit(TRACKED_ACCOUNTS)
    sketch = call_function("approx_top_k_accumulate", col("user_id"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        filter_signed_in(user_roles)
        .withColumn("lane", _merge_salt())
        .groupBy("role", "lane")
        .agg(sketch.alias("sketch"), count("*").alias("role_rows"))
        .groupBy("role")
        .agg(merged_sketch.alias("sketch"), F.sum("role_rows").alias("role_rows"))
        .withColumn("top", call_function("approx_top_k_estimate", col("sketch"), top_k))
        .select("role", inline("top").alias("user_id", "rows_estimate"), "role_rows")
        .filter(col("rows_estimate") >= min_share * col("role_rows"))
    )


def sample_user_panel(activity: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return a deterministic sample of users with their exact row counts per active day.

    Sampling uses a hash of the user ID, so the same users are selected across tables and runs.
    """
    normalized_hash = shiftrightunsigned(xxhash64("user_id"), 11) / 2**53
    return user_day_counts(activity.filter(normalized_hash < fraction)).select(
        "user_id", "date", "feed_rows", col("message_rows").alias("messages_sent")
    )
