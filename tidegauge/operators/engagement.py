"""Views, likes and click-through rate, by day and across users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, unix_date

from tidegauge.functions.measures import ctr, likes, sum_columns, views
from tidegauge.functions.ratios import finite, relative_change
from tidegauge.functions.timeparts import day_of
from tidegauge.operators.histograms import quantile, with_ranks
from tidegauge.operators.outliers import DEFAULT_RULE, AlertRule
from tidegauge.operators.skew import join_by_period
from tidegauge.sources.filters import filter_signed_in

FEED_METRICS = ("dau", "likes", "views", "ctr")


def daily_feed_metrics(feed: DataFrame) -> DataFrame:
    """Compute ``dau``, ``likes``, ``views`` and ``ctr`` for each date with feed rows."""
    return (
        feed.groupBy(day_of().alias("date"))
        .agg(count_distinct("user_id").alias("dau"), likes(), views())
        .withColumn("ctr", ctr())
    )


def unpivot_feed_metrics(daily_metrics: DataFrame) -> DataFrame:
    """Unpivot :func:`daily_feed_metrics` to long format: ``date``, ``name`` and ``metric``."""
    metric_cols = [col(name).cast("double").alias(name) for name in FEED_METRICS]
    return daily_metrics.unpivot("date", metric_cols, "name", "metric")


def metric_changes(feed: DataFrame) -> DataFrame:
    """Compute day-over-day and week-over-week relative changes for each daily feed metric.

    A change is null if the earlier date has no rows or if either value is not finite.
    """
    metric_window = Window.partitionBy("name").orderBy(unix_date("date"))
    value = finite(col("metric"))

    def compute_change(days: int) -> Column:
        return relative_change(
            value, F.max(value).over(metric_window.rangeBetween(-days, -days))
        )

    return unpivot_feed_metrics(daily_feed_metrics(feed)).withColumns(
        {"day_change": compute_change(1), "week_change": compute_change(7)}
    )


def ctr_quartiles(feed: DataFrame) -> DataFrame:
    """Compute exact daily CTR quartiles, mean and pooled CTR for users with at least one view."""
    histogram = (
        filter_signed_in(feed)
        .groupBy(day_of().alias("date"), "user_id")
        .agg(likes(), views())
        .filter(col("views") > 0)
        .groupBy("date", ctr().alias("value"))
        .agg(count("*").alias("weight"), *sum_columns(["likes", "views"]))
    )
    return (
        with_ranks(histogram, ["date"])
        .groupBy("date")
        .agg(
            F.sum("weight").alias("users"),
            (F.sum("likes") / F.sum("views")).alias("pooled_ctr"),
            (F.sum(col("value") * col("weight")) / F.sum("weight")).alias("mean_ctr"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
        )
    )


def find_heavy_users(activity: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Find users whose row count reaches the upper outer IQR fence for that origin and date.

    Applies the alert rule to users instead of slots to detect bots, spammers and shared accounts
    that distort daily metrics. ``row_share`` is the user's share of the day's signed-in rows.
    """
    group_keys = ["origin", "date"]
    per_user = (
        filter_signed_in(activity)
        .withColumn("date", day_of())
        # The join infers this filter on one branch only; filtering both enables shuffle reuse.
        .filter(col("date").isNotNull())
        .groupBy(*group_keys, "user_id")
        .agg(count("*").alias("row_count"))
    )
    histogram = per_user.groupBy(*group_keys, col("row_count").alias("value")).agg(
        count("*").alias("weight")
    )
    q1, q3 = quantile(0.25), quantile(0.75)
    thresholds = (
        with_ranks(histogram, group_keys)
        .groupBy(*group_keys)
        .agg(
            quantile(0.5).alias("median"),
            (q3 + rule.outer_factor * (q3 - q1)).alias("upper_fence"),
            F.sum(col("value") * col("weight")).alias("day_rows"),
        )
    )
    row_count = col("row_count")
    return (
        join_by_period(per_user, thresholds, group_keys, by="user_id")
        .filter(
            (row_count >= col("upper_fence"))
            & (row_count >= (1 + rule.min_diff) * col("median"))
        )
        .withColumn("row_share", row_count / col("day_rows"))
        .drop("day_rows")
    )
