"""Forecast feed views per time slot one week ahead, using trend and weekly seasonality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
)

from tidegauge.functions.measures import is_view, sum_if
from tidegauge.functions.timeparts import (
    SLOT,
    SLOTS_PER_DAY,
    SLOTS_PER_WEEK,
    WEEK,
    start_of_day,
    moment,
    slot_number,
    slot_of,
    slot_of_week,
)
from tidegauge.operators.slots import generate_slots
from tidegauge.session import materialize
from tidegauge.sources.filters import before, filter_by_event_time

# The trend is fitted on the full history, with weights that decay with this half-life.
HALF_LIFE_WEEKS = 13

# Weeks of history at which a slot's own factor and its time-of-day pattern get equal weight.
SHRINKAGE_WEEKS = 10

# Round the level so that floating-point summation order does not change results between runs.
LEVEL_DIGITS = 6


def _views_per_slot(feed: DataFrame) -> DataFrame:
    view_events = feed.filter(is_view())
    return view_events.groupBy(slot_of().alias("slot_start")).agg(
        count("*").alias("views")
    )


def _build_weekly_history(feed: DataFrame, end: dt.datetime) -> DataFrame:
    """Return zero-filled views per slot for each ``week`` with views; week 0 starts at ``end``.

    A week that follows an empty week starts on its first day with views. This avoids zero-filling
    the days before a launch or the decades after a row with a bad timestamp.
    """
    offset = slot_number() - slot_number(moment(end))
    counts = materialize(_views_per_slot(before(feed, end)))
    weeks = counts.groupBy(floor(offset / SLOTS_PER_WEEK).alias("week")).agg(
        (floor(F.min(offset) / SLOTS_PER_DAY) * SLOTS_PER_DAY).alias("first_day")
    )
    week_end = (col("week") + 1) * SLOTS_PER_WEEK
    next_weeks = weeks.select(
        (col("week") + 1).alias("week"), week_end.alias("week_start")
    )
    offsets = sequence(coalesce("week_start", "first_day"), week_end - 1)
    return (
        weeks.join(next_weeks, "week", "left")
        .select("week", explode(offsets).alias("offset"))
        .select("week", (moment(end) + col("offset") * lit(SLOT)).alias("slot_start"))
        .join(counts, "slot_start", "left")
        .fillna(0)
    )


def _forecast_weekly_level() -> Column:
    """Build an aggregate that extrapolates weekly levels to week 0 by weighted least squares."""
    week, level = col("week"), col("level")
    weight = F.pow(2, week / HALF_LIFE_WEEKS)

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    variance = weighted_mean(week * week) - weighted_mean(week) ** 2
    covariance = weighted_mean(week * level) - weighted_mean(week) * weighted_mean(
        level
    )
    # If only one week has non-negligible weight, the variance is just rounding error.
    slope = when(variance > 1e-6, covariance / variance).otherwise(0.0)
    return F.round(weighted_mean(level) - slope * weighted_mean(week), LEVEL_DIGITS)


def forecast_views(feed: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict ``forecast_views`` per ``slot_start`` for the week starting at ``cutoff``.

    Only rows before ``cutoff`` are used. Views are modelled as a weekly level with a linear trend,
    multiplied by a seasonal factor. The factor blends a slot-of-week estimate, which preserves
    weekly peaks, with the more stable time-of-day and weekday factors. Both use medians to be
    robust to past incidents.

    The forecast therefore gives a slot's typical views, which is what alerting needs. Spikes are
    excluded, so the forecasts sum to less than the expected weekly total.
    """
    end = start_of_day(cutoff)
    history = materialize(
        _build_weekly_history(feed, end)
        .withColumns(_seasonal_keys())
        .withColumn("level", avg("views").over(Window.partitionBy("week")))
        .withColumn(
            "day_level", avg("views").over(Window.partitionBy("week", "weekday"))
        )
    )
    level = history.agg(_forecast_weekly_level()).scalar()

    def median_ratio_by(key: str, numerator: str, denominator: str) -> DataFrame:
        return history.groupBy(key).agg(
            median(try_divide(numerator, denominator)).alias(f"by_{key}")
        )

    num_weeks = count("*") / SLOTS_PER_WEEK
    slot_weight = history.agg(num_weeks / (num_weeks + SHRINKAGE_WEEKS)).scalar()
    factor = slot_weight * col("by_season") + (1 - slot_weight) * col("by_clock") * col(
        "by_weekday"
    )
    return (
        generate_slots(feed.sparkSession, end, end + WEEK)
        .withColumns(_seasonal_keys())
        .join(median_ratio_by("season", "views", "level"), "season", "left")
        .join(median_ratio_by("clock", "views", "day_level"), "clock", "left")
        .join(median_ratio_by("weekday", "day_level", "level"), "weekday", "left")
        .fillna({"by_season": 0.0, "by_clock": 0.0, "by_weekday": 1.0})
        .select(
            "slot_start", greatest(level * factor, lit(0.0)).alias("forecast_views")
        )
    )


def _seasonal_keys() -> dict[str, Column]:
    slot = slot_of_week()
    return {
        "season": slot,
        "clock": slot % SLOTS_PER_DAY,
        "weekday": weekday("slot_start"),
    }


def backtest_forecast(feed: DataFrame, cutoff: dt.date) -> DataFrame:
    """Join :func:`forecast_views` with actual views and a naive baseline (last week's views)."""
    start = start_of_day(cutoff)
    is_actual = col("slot_start") >= moment(start)
    aligned_slot = when(is_actual, col("slot_start")).otherwise(
        col("slot_start") + lit(WEEK)
    )
    observed = (
        _views_per_slot(filter_by_event_time(feed, start - WEEK, start + WEEK))
        .groupBy(aligned_slot)
        .agg(sum_if(is_actual, "views"), sum_if(~is_actual, "views"))
        .toDF("slot_start", "actual_views", "last_week_views")
    )
    return (
        forecast_views(feed, cutoff)
        .join(observed, "slot_start", "left")
        .fillna(0)
        .select(*observed.columns, "forecast_views")
    )
