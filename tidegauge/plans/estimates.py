"""Estimates and samples. Tests check that each is within its error bound of the exact result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.summaries import store_user_sketches
from tidegauge.operators import estimates
from tidegauge.session import new_work_dir
from tidegauge.sources.warehouse import Warehouse


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly feed users from one stored sketch per day."""
    feed = Warehouse.in_folder(spark, data_dir).feed
    sketches = store_user_sketches(feed, new_work_dir(spark, "user-sketches"))
    return estimates.users_from_sketches(sketches)


def approx_rolling_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day users and stickiness per day, os and source."""
    return estimates.rolling_stickiness(Warehouse.in_folder(spark, data_dir).feed)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of weeks."""
    return estimates.weekly_overlap(Warehouse.in_folder(spark, data_dir).activity)


def approx_user_day_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly quartiles and tail quantiles of daily views, likes and messages per user."""
    return estimates.user_day_quantiles(Warehouse.in_folder(spark, data_dir).activity)


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion latency per day."""
    return estimates.arrival_delays(Warehouse.in_folder(spark, data_dir).activity)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts by share of feed rows, sent messages or received messages."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return estimates.find_heavy_hitters(warehouse.feed, warehouse.messages)


def sampled_user_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily activity for a deterministic 10% sample of users."""
    return estimates.sample_user_panel(Warehouse.in_folder(spark, data_dir).activity)
