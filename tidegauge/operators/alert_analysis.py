"""Historical alert analysis: episode grouping, threshold tuning, replay and drilldown."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    rank,
    try_divide,
)

from tidegauge.functions.measures import gender_label, is_view, sum_if, sum_columns
from tidegauge.functions.timeparts import (
    WEEK,
    moment,
    floor_to_slot,
    slot_number,
    slot_of,
    slot_of_week,
)
from tidegauge.operators.dimensions import ALL_DIMENSIONS, SEGMENT, unpivot_dimensions
from tidegauge.operators.incidents import with_incident_flag
from tidegauge.operators.outliers import (
    DEFAULT_RULE,
    PROBABLE,
    AlertRule,
    filter_alerts,
    is_outlier,
    classify_outliers,
)
from tidegauge.operators.skew import join_by_period
from tidegauge.operators.slots import (
    SLOT_COUNTS,
    USER_SLOT_COUNTS,
    unpivot_slot_metrics,
    aggregate_user_slots,
)
from tidegauge.sources.filters import filter_by_time_ranges
from tidegauge.sources.run_log import SLOT_ALERT, filter_successful_runs

SWEEP_FACTORS = (1.0, 1.5, 2.0, 3.0)
SWEEP_MIN_DIFFS = (0.25, 0.5, 1.0)


def merge_alert_episodes(classified_slots: DataFrame) -> DataFrame:
    """Merge each metric's consecutive alerts into episodes, for one notification per incident."""
    # Gaps and islands: slot number minus row number is constant across consecutive slots.
    row_number = F.row_number().over(Window.partitionBy("name").orderBy("slot_start"))
    return (
        filter_alerts(classified_slots)
        .withColumn("episode", slot_number() - row_number)
        .groupBy("name", "episode")
        .agg(
            F.min("slot_start").alias("first_slot"),
            F.max("slot_start").alias("last_slot"),
            count("*").alias("slots"),
            count_if(col("severity") == PROBABLE).alias("probable_slots"),
        )
        .drop("episode")
    )


def threshold_sweep(
    classified_slots: DataFrame,
    tickets: DataFrame,
    factors: Sequence[float] = SWEEP_FACTORS,
    min_diffs: Sequence[float] = SWEEP_MIN_DIFFS,
) -> DataFrame:
    """Backtest each threshold pair, counting total and ticket-confirmed alerts per metric."""
    is_alert = is_outlier(col("factor"), col("min_diff"))
    return (
        with_incident_flag(classified_slots, tickets)
        .withColumn("factor", explode(lit([float(value) for value in factors])))
        .withColumn("min_diff", explode(lit([float(value) for value in min_diffs])))
        .groupBy("name", "factor", "min_diff")
        .agg(
            count_if(is_alert).alias("alerts"),
            count_if(is_alert & col("is_incident")).alias("confirmed"),
        )
    )


def replay_runs(
    activity: DataFrame, job_runs: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Reconstruct the point-in-time slot metrics and severity of each successful alert run.

    A row is visible to a run if both its event time and ingestion time precede the run's start.
    A direct join would duplicate each row for every later run. Instead, each row is assigned to
    the first run it was visible to, and each run sums the per-slot increments up to its start.
    """
    runs = (
        filter_successful_runs(job_runs, SLOT_ALERT)
        .select("run_id", "started_at", slot_of("started_at").alias("run_slot"))
        .withColumn("season", slot_of_week("run_slot"))
    )
    run_keys = ["run_id", "run_slot"]
    visible_counts = (
        _increments_by_run(activity, runs)
        .join(runs, "season")
        .filter(col("seen_from") <= col("started_at"))
        .groupBy(*run_keys, "slot_start")
        .agg(*sum_columns(SLOT_COUNTS))
    )
    return (
        classify_outliers(
            unpivot_slot_metrics(visible_counts, run_keys), rule, by=["run_id"]
        )
        .filter(col("slot_start") == col("run_slot"))
        .select("run_id", "name", "slot_start", "metric", "median", "severity")
    )


def _increments_by_run(activity: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute slot count increments at each run start (``seen_from``) in the same slot of week."""
    previous_start = lag("started_at").over(
        Window.partitionBy("season").orderBy("started_at")
    )
    # Run intervals for the same slot of week do not overlap, so each row matches at most one.
    run_intervals = runs.select(
        "season",
        coalesce(previous_start, moment(dt.datetime.min)).alias("unseen_at"),
        col("started_at").alias("seen_from"),
    )
    visible_at = greatest("time", "ingested_at")
    events = activity.withColumn("season", slot_of_week("time"))
    assigned_events = join_by_period(
        events, run_intervals, ["season"], by="time"
    ).filter((col("unseen_at") <= visible_at) & (visible_at < col("seen_from")))
    first_seen_at = F.min("seen_from").over(Window.partitionBy("slot_start", "user_id"))
    is_signed_in = col("user_id").isNotNull()
    return (
        aggregate_user_slots(assigned_events, ["seen_from"])
        .withColumn("is_new", is_signed_in & (col("seen_from") == first_seen_at))
        .groupBy("slot_start", "seen_from")
        .agg(
            count_if("is_new").alias("users"),
            sum_if(is_signed_in, "message_rows").alias("messages"),
            *sum_columns(USER_SLOT_COUNTS),
        )
        .withColumn("season", slot_of_week())
    )


def segment_drilldown(feed: DataFrame, as_of: dt.datetime, weeks: int = 6) -> DataFrame:
    """Break down the change in views by segment for the slot containing ``as_of``.

    The elapsed part of the slot is compared with the same minutes of the preceding ``weeks``.
    Shares and ranks use integer deltas, scaled by ``weeks``, so that ties are exact.
    """
    slot_start = floor_to_slot(as_of)
    time_ranges = [
        (slot_start - offset * WEEK, as_of - offset * WEEK)
        for offset in range(weeks + 1)
    ]
    view_events = (
        filter_by_time_ranges(feed, time_ranges)
        .filter(is_view())
        .withColumn("gender", gender_label())
    )
    is_current = col("time") >= moment(slot_start)
    counts = (
        unpivot_dimensions(view_events, ALL_DIMENSIONS)
        .groupBy(*SEGMENT)
        .agg(
            count_if(is_current).alias("current_views"),
            count_if(~is_current).alias("earlier_views"),
        )
    )
    scaled_delta = col("current_views") * weeks - col("earlier_views")
    dimension_window = Window.partitionBy("dimension")
    return counts.select(
        *SEGMENT,
        "current_views",
        (col("earlier_views") / weeks).alias("usual_views"),
        (scaled_delta / weeks).alias("delta"),
        try_divide(scaled_delta, F.sum(scaled_delta).over(dimension_window)).alias(
            "delta_share"
        ),
        rank()
        .over(dimension_window.orderBy(F.abs(scaled_delta).desc()))
        .alias("delta_rank"),
    )
