"""Predict churn for recently active users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from tidegauge.functions.measures import ADS, is_message
from tidegauge.functions.timeparts import DAY, WEEK, day_of, start_of_day
from tidegauge.models.logistic import fit_logistic_regression
from tidegauge.session import materialize
from tidegauge.sources.filters import before, filter_by_event_time, filter_signed_in

RECENT_DAYS = 28
HORIZON_DAYS = 14
L2_PENALTY = 1e-3

# Number of weekly cutoffs. Limits the training set to one example per user and cutoff.
TRAINING_CUTOFFS = 3


def _feature_aggregates() -> dict[str, Column]:
    """Build feature aggregates over a user's daily rows, dated ``days_ago`` before a cutoff."""
    days_ago = col("days_ago")
    is_past = days_ago > 0
    recency = F.min(when(is_past, days_ago))
    tenure = F.max(when(is_past, days_ago))
    active_days = count_if(is_past)
    visit_rate = active_days / (tenure - recency + 7)
    return {
        "absence": log(recency),
        "tenure": log(tenure),
        "active_days": log1p(active_days),
        "visit_rate": visit_rate,
        # A week of inactivity is a stronger signal for a daily user than for an infrequent one.
        "missed_visits": log1p(visit_rate * (recency - 1)),
        **{
            f"days_of_last_{lookback}": log1p(count_if(days_ago.between(1, lookback)))
            for lookback in (7, 14, RECENT_DAYS)
        },
        "rows_per_day": log(avg(when(is_past, col("rows")))),
        "writes": avg(when(is_past, col("wrote").cast("int"))),
        "from_ads": avg(when(is_past, col("from_ads").cast("int"))),
    }


def predict_churn(
    activity: DataFrame, cutoff: dt.date, training_cutoffs: int = TRAINING_CUTOFFS
) -> DataFrame:
    """Predict ``churn_probability`` for each user active in the four weeks before ``cutoff``.

    Churn is defined as two weeks without activity. The model is trained on the latest
    ``training_cutoffs`` weekly cutoffs whose labels were known by ``cutoff``. This limits only the
    labelled rows: features use all earlier history. Rows from ``cutoff`` onward are never read.
    """
    user_days = (
        filter_signed_in(before(activity, start_of_day(cutoff)))
        .groupBy("user_id", day_of().alias("date"))
        .agg(
            count("*").alias("rows"),
            bool_or(is_message()).alias("wrote"),
            bool_or(col("source").eqNullSafe(ADS)).alias("from_ads"),
        )
    )
    training_dates = [
        cutoff - HORIZON_DAYS * DAY - i * WEEK for i in range(training_cutoffs)
    ]
    days_ago = col("days_ago")
    features = _feature_aggregates()
    examples = materialize(
        # Repartition by user before the explode to avoid shuffling the replicated rows.
        user_days.repartition("user_id")
        .withColumn("cutoff", explode(lit([cutoff, *training_dates])))
        .withColumn("days_ago", date_diff("cutoff", "date"))
        .groupBy("user_id", "cutoff")
        .agg(
            bool_or(days_ago.between(1, RECENT_DAYS)).alias("is_recent"),
            (~bool_or(days_ago.between(1 - HORIZON_DAYS, 0))).alias("churned"),
            *(value.alias(name) for name, value in features.items()),
        )
        .filter("is_recent")
    )
    is_current = col("cutoff") == cutoff
    probability = fit_logistic_regression(
        examples.filter(~is_current), list(features), "churned", L2_PENALTY
    )
    return examples.filter(is_current).select(
        "user_id", probability.alias("churn_probability")
    )


def backtest_churn(
    activity: DataFrame, cutoff: dt.date, training_cutoffs: int = TRAINING_CUTOFFS
) -> DataFrame:
    """Join the output of :func:`predict_churn` with the observed ``churned`` label."""
    start = start_of_day(cutoff)
    holdout_activity = filter_signed_in(
        filter_by_event_time(activity, start, start + HORIZON_DAYS * DAY)
    )
    retained_users = (
        holdout_activity.select("user_id").distinct().withColumn("churned", lit(False))
    )
    return (
        predict_churn(activity, cutoff, training_cutoffs)
        .join(retained_users, "user_id", "left")
        .fillna({"churned": True})
        .select("user_id", "churned", "churn_probability")
    )
