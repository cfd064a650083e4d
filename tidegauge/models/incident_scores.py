"""Score time slots by their similarity to ticketed incidents."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    greatest,
    lit,
    log1p,
    percentile,
    sin,
    sqrt,
    when,
)

from tidegauge.functions.timeparts import (
    SLOTS_PER_DAY,
    start_of_day,
    moment,
    slot_of_week,
)
from tidegauge.models.logistic import fit_logistic_regression
from tidegauge.operators.incidents import with_incident_flag
from tidegauge.operators.slots import generate_slots, slot_counts, aggregate_user_slots
from tidegauge.session import materialize
from tidegauge.sources.filters import filter_by_event_time

SIGNALS = ("users", "views", "likes", "messages")

# A signal's baseline is its median at the same time of day over this many preceding days.
BASELINE_DAYS = 21

# Trailing window sizes for residuals, in slots, including the current slot.
SPANS = (1, 3)
L2_PENALTY = 1e-2


def _compute_residuals(
    activity: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Compute residuals against the historical baseline for each slot, signal and span.

    Counts are square-root transformed to stabilize their variance, so residuals are comparable
    between low-traffic and high-traffic hours.
    """
    counts = slot_counts(
        aggregate_user_slots(filter_by_event_time(activity, start, end))
    )
    time_of_day_window = Window.partitionBy(
        "signal", slot_of_week() % SLOTS_PER_DAY
    ).orderBy("slot_start")
    baseline = percentile("value", 0.5).over(
        time_of_day_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    signal_window = Window.partitionBy("signal").orderBy("slot_start")
    trailing_day = signal_window.rowsBetween(-SLOTS_PER_DAY, -1)
    traffic_ratio = coalesce(
        (F.sum("value").over(trailing_day) + 1)
        / (F.sum("usual").over(trailing_day) + 1),
        lit(1.0),
    )

    def compute_residual(span: int) -> Column:
        span_window = signal_window.rowsBetween(1 - span, Window.currentRow)
        expected = F.sum("usual").over(span_window) * traffic_ratio
        return sqrt(F.sum("value").over(span_window)) - sqrt(expected)

    return (
        generate_slots(activity.sparkSession, start, end)
        .join(counts, "slot_start", "left")
        .fillna(0)
        .unpivot("slot_start", list(SIGNALS), "signal", "value")
        .withColumn("usual", coalesce(baseline, "value"))
        .withColumns({f"over_{span}": compute_residual(span) for span in SPANS})
    )


def _feature_aggregates() -> dict[str, Column]:
    """Build per-slot feature expressions from residual magnitudes and the time of day."""
    features = {}
    for span in SPANS:
        for direction, sign in (("rise", 1), ("fall", -1)):
            magnitude = log1p(greatest(sign * col(f"over_{span}"), lit(0.0)) ** 2)
            for signal in SIGNALS:
                signal_magnitude = when(col("signal") == signal, magnitude)
                features[f"{signal}_{direction}_{span}"] = F.max(signal_magnitude)
        features[f"largest_{span}"] = F.max(log1p(col(f"over_{span}") ** 2))
    angle = slot_of_week() * (2 * math.pi / SLOTS_PER_DAY)
    return {**features, "clock_sine": sin(angle), "clock_cosine": cos(angle)}


def score_slots(
    activity: DataFrame,
    tickets: DataFrame,
    start: dt.date,
    cutoff: dt.date,
    end: dt.date,
) -> DataFrame:
    """Train on the slots in ``[start, cutoff)`` and score those in ``[cutoff, end)``.

    Empty slots are included. Features never use activity after their slot, and the scored slots'
    ``is_incident`` label is returned for evaluation only.
    """
    features = _feature_aggregates()
    slot_features = (
        _compute_residuals(activity, start_of_day(start), start_of_day(end))
        .groupBy("slot_start")
        .agg(*(expr.alias(name) for name, expr in features.items()))
    )
    labeled_slots = materialize(with_incident_flag(slot_features, tickets))
    is_training = col("slot_start") < moment(cutoff)
    score = fit_logistic_regression(
        labeled_slots.filter(is_training), list(features), "is_incident", L2_PENALTY
    )
    return labeled_slots.filter(~is_training).select(
        "slot_start", "is_incident", score.alias("score")
    )
