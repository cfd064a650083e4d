"""Detect level shifts in daily segment metrics, which weekly outlier rules soon treat as normal."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_set,
    count,
    date_add,
    date_diff,
    explode,
    flatten,
    get,
    isnull,
    least,
    log,
    percentile,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from tidegauge.functions.measures import activity_counts, is_feed, sum_if, sum_columns
from tidegauge.functions.ratios import relative_change
from tidegauge.functions.timeparts import day_of
from tidegauge.operators.dimensions import SEGMENT, unpivot_dimensions
from tidegauge.operators.slots import CTR, LIKES, MESSAGES, USERS, VIEWS
from tidegauge.session import materialize

DIMENSIONS = ("os", "source")
SERIES_KEYS = (*SEGMENT, "name")

# Longer app-wide gaps are attributed to rows with bad timestamps rather than to an outage.
MAX_OUTAGE_DAYS = 365

INSUFFICIENT_DATA_REASON = "too few days with a value"

# Converts the median absolute difference of two i.i.d. normal values to their standard deviation.
DIFF_MAD_TO_STDDEV = 1.4826 / math.sqrt(2)


def daily_segment_metrics(activity: DataFrame) -> DataFrame:
    """Compute the five metrics for each os and source on every calendar day.

    Days with no activity for a segment or the whole app are zero-filled, so that a disappearance or
    an outage also registers as a shift. Messages have no os and are counted by source only.
    """
    daily = materialize(
        unpivot_dimensions(activity, DIMENSIONS)
        .filter(is_feed() | (col("dimension") != "os"))
        .groupBy(*SEGMENT, day_of().alias("date"), "user_id")
        .agg(*activity_counts())
        .groupBy(*SEGMENT, "date")
        .agg(
            count("user_id").alias("users"),
            sum_if(col("user_id").isNotNull(), "message_rows").alias("messages"),
            *sum_columns(["views", "likes"]),
        )
    )
    dates = daily.agg(sort_array(collect_set("date")).alias("dates"))
    date_spine = (
        daily.select(*SEGMENT)
        .distinct()
        .withColumn("calendar", dates.select(_fill_date_gaps(col("dates"))).scalar())
        .select(*SEGMENT, explode("calendar").alias("date"))
    )
    metrics = {
        USERS: col("users"),
        VIEWS: col("views"),
        LIKES: col("likes"),
        CTR: try_divide("likes", "views"),
        MESSAGES: col("messages"),
    }
    metric_cols = [value.cast("double").alias(name) for name, value in metrics.items()]
    return (
        daily.unionByName(date_spine, allowMissingColumns=True)
        .fillna(0)
        .groupBy(*SEGMENT, "date")
        .agg(*sum_columns(["users", "messages", "views", "likes"]))
        .unpivot([*SEGMENT, "date", "users"], metric_cols, "name", "metric")
        .filter((col("dimension") != "os") | (col("name") != MESSAGES))
    )


def _fill_date_gaps(dates: Column) -> Column:
    """Fill in the missing days between sorted dates at most ``MAX_OUTAGE_DAYS`` apart."""

    def fill_gap(date: Column, index: Column) -> Column:
        gap = date_diff(get(dates, index + 1), date)
        missing_days = when(gap <= MAX_OUTAGE_DAYS, gap - 1).otherwise(0)
        return sequence(date, date_add(date, missing_days))

    return flatten(transform(dates, fill_gap))


def _median(col_name: str, window: WindowSpec) -> Column:
    return percentile(col_name, 0.5).over(window)


def score_dates(metrics: DataFrame, weeks: int) -> DataFrame:
    """Compare the ``weeks`` starting at each date with the ``weeks`` before it.

    ``score`` is the difference between their mean log metrics, in standard errors. Using whole
    weeks cancels weekly seasonality, and the series' median growth is subtracted. ``margin`` is the
    smallest log difference between any later and any earlier weekly median, in the direction of the
    shift. The score is null unless the calendar covers both windows and at least half the days in
    each have a value.
    """
    days = 7 * weeks
    series_window = Window.partitionBy(*SERIES_KEYS)
    date_window = series_window.orderBy(unix_date("date"))
    pre_window = date_window.rangeBetween(-days, -1)
    post_window = date_window.rangeBetween(0, days - 1)
    combined_window = date_window.rangeBetween(-days, days - 1)

    def weekly_medians(first_day: int) -> Column:
        starts = range(first_day, first_day + days, 7)
        return array(
            *(_median("level", date_window.rangeBetween(i, i + 6)) for i in starts)
        )

    # The offsets keep the logarithm finite at zero: one event for counts, one percent for a rate.
    log_metric = log(col("metric") + when(col("name") == CTR, 0.01).otherwise(1.0))
    mean_diff = (
        avg("level").over(post_window)
        - avg("level").over(pre_window)
        - weeks * col("growth")
    )
    daily_stddev = _median("wobble", series_window) * DIFF_MAD_TO_STDDEV
    # User turnover also makes a segment of n users drift by about 1/sqrt(n) for weeks at a time.
    std_error = sqrt(
        daily_stddev**2 * 2 / days + 1 / (avg("users").over(combined_window) + 1)
    )
    before = weekly_medians(-days)
    after = weekly_medians(0)
    rise = array_min(after) - array_max(before)
    fall = array_min(before) - array_max(after)
    non_null_days = least(
        count("level").over(pre_window), count("level").over(post_window)
    )
    has_enough_data = (count("*").over(combined_window) == 2 * days) & (
        2 * non_null_days >= days
    )
    output_cols = {
        "change_date": col("date"),
        "level_before": _median("metric", pre_window),
        "level_after": _median("metric", post_window),
        "score": mean_diff / std_error,
        "margin": when(mean_diff > 0, rise).otherwise(fall),
    }
    return (
        metrics.withColumn("level", log_metric)
        .withColumn(
            "step", col("level") - F.max("level").over(date_window.rangeBetween(-7, -7))
        )
        .withColumn("growth", _median("step", series_window))
        .withColumn("wobble", F.abs(col("step") - col("growth")))
        .select(
            *SERIES_KEYS,
            *(
                when(has_enough_data, output_cols[name]).alias(name)
                for name in output_cols
            ),
        )
    )


def find_change_points(
    activity: DataFrame,
    weeks: int = 2,
    min_score: float = 4.0,
    min_change: float = 0.15,
) -> DataFrame:
    """Find the dates of sustained level shifts in each os and source metric.

    A date is flagged ``is_shift`` if its absolute score reaches ``min_score``, every week after it
    is at least ``min_change`` beyond every week before it (which rules out short spikes and
    outages), and no qualifying date nearby scores higher. A series with no shift is returned with
    its highest-scoring date, flagged false, to show that it was checked and how close it came. A
    series with insufficient data is returned with nulls and a ``reason``.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    local_window = series_window.orderBy(unix_date("change_date")).rangeBetween(
        1 - 7 * weeks, 7 * weeks - 1
    )
    is_shift = (F.abs("score") >= min_score) & (col("margin") >= math.log1p(min_change))
    best_candidate_agg = F.max(struct("is_shift", F.abs("score"), "change_date"))
    best_candidate = when(
        col("is_shift"), best_candidate_agg.over(local_window)
    ).otherwise(best_candidate_agg.over(series_window))
    return (
        score_dates(daily_segment_metrics(activity), weeks)
        .withColumn(
            "rel_change", relative_change(col("level_after"), col("level_before"))
        )
        .withColumn("is_shift", is_shift.eqNullSafe(True))
        .withColumn("best_date", best_candidate["change_date"])
        .filter(col("change_date").eqNullSafe(col("best_date")))
        .drop("margin", "best_date")
        .distinct()
        .withColumn("reason", when(isnull("score"), INSUFFICIENT_DATA_REASON))
    )
