"""Machine learning plans. Predictions are returned with the actuals observed after the cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidegauge.functions.measures import FEED
from tidegauge.models.campaign_lift import estimate_lift
from tidegauge.models.change_points import find_change_points
from tidegauge.models.churn import backtest_churn
from tidegauge.models.click_rate import backtest_click_rates
from tidegauge.models.forecast import backtest_forecast
from tidegauge.models.incident_scores import score_slots
from tidegauge.models.segments import behavior_segments
from tidegauge.operators.slots import MESSAGES
from tidegauge.sources.warehouse import Warehouse

HISTORY_START = dt.date(2024, 9, 23)
INCIDENT_CUTOFF = dt.date(2024, 12, 9)
USER_CUTOFF = dt.date(2024, 12, 23)
FORECAST_CUTOFF = dt.date(2024, 12, 30)
HISTORY_END = dt.date(2025, 1, 6)


def slot_views_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast one week of views per slot, with actuals and the previous week as a baseline."""
    return backtest_forecast(Warehouse.in_folder(spark, data_dir).feed, cutoff)


def incident_slot_classifier(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = HISTORY_START,
    cutoff: dt.date = INCIDENT_CUTOFF,
    end_date: dt.date = HISTORY_END,
) -> DataFrame:
    """Score each slot after the cutoff with a classifier trained on ticketed incidents."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return score_slots(
        warehouse.activity,
        warehouse.table("incident_labels"),
        start_date,
        cutoff,
        end_date,
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: dt.date = USER_CUTOFF
) -> DataFrame:
    """Return each recently active user's two-week churn probability and actual outcome."""
    return backtest_churn(Warehouse.in_folder(spark, data_dir).activity, cutoff)


def user_ctr_prediction(
    spark: SparkSession, data_dir: str, cutoff: dt.date = USER_CUTOFF
) -> DataFrame:
    """Return each user's predicted click-through rate and actual post-cutoff views and likes."""
    return backtest_click_rates(Warehouse.in_folder(spark, data_dir).feed, cutoff)


def user_behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by views, likes, messages and visit frequency."""
    return behavior_segments(Warehouse.in_folder(spark, data_dir).activity)


def metric_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each daily metric, per OS and source."""
    return find_change_points(Warehouse.in_folder(spark, data_dir).activity)


def companion_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in companion client metrics, such as a launch or a shutdown."""
    actions_df = Warehouse.in_folder(spark, data_dir).table("companion_actions")
    change_points_df = find_change_points(actions_df.withColumn("origin", lit(FEED)))
    return change_points_df.filter(col("name") != MESSAGES)


def campaign_lift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lift in daily active users from each spike in ad-acquired users."""
    return estimate_lift(Warehouse.in_folder(spark, data_dir).activity)
