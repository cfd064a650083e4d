"""Active users, new users and stickiness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import audience
from tidegauge.plans.defaults import REPORT_TIME
from tidegauge.plans.shared_sql import (
    ACTIVITY,
    DATE,
    MONTH,
    USER_ACTIVITY,
    WEEK,
    ratio_sql,
)
from tidegauge.sources.warehouse import Warehouse

FEED_USER_DAYS = f"""(
    SELECT DISTINCT user_id, {DATE} AS day FROM feed_actions WHERE user_id IS NOT NULL)"""


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct feed users per calendar month."""
    return audience.monthly_users(Warehouse.in_folder(spark, data_dir).feed)


MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT {MONTH} AS date, count(DISTINCT user_id) AS mau FROM feed_actions GROUP BY ALL
"""


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct feed users per week."""
    return audience.weekly_users(Warehouse.in_folder(spark, data_dir).feed)


WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT {WEEK} AS date, count(DISTINCT user_id) AS wau FROM feed_actions GROUP BY ALL
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct users per day across the whole app."""
    return audience.daily_users(Warehouse.in_folder(spark, data_dir).activity)


DAILY_ACTIVE_USERS_SQL = f"""
SELECT {DATE} AS date, CAST(week(time) AS INT) AS iso_week,
       CAST(isodow(time) AS INT) AS day_of_week, count(DISTINCT user_id) AS dau
FROM {ACTIVITY} GROUP BY ALL
"""


def daily_app_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of daily active users who used the feed and who used the messenger."""
    return audience.app_shares(Warehouse.in_folder(spark, data_dir).activity)


AUDIENCE_SHARES = """
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (origin = 'feed') / count(DISTINCT user_id) AS feed_share,
    count(DISTINCT user_id) FILTER (origin = 'message') / count(DISTINCT user_id) AS message_share
"""
DAILY_APP_SHARE_SQL = (
    f"SELECT {DATE} AS dt, {AUDIENCE_SHARES} FROM {USER_ACTIVITY} GROUP BY ALL"
)


def user_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last active dates per user and acquisition source."""
    return audience.first_seen(Warehouse.in_folder(spark, data_dir).activity)


USER_FIRST_SEEN_SQL = f"""
SELECT user_id, source, min({DATE}) AS reg_day, max({DATE}) AS last_day
FROM {USER_ACTIVITY} GROUP BY ALL
"""


def new_users_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per day and acquisition source."""
    return audience.new_users(user_first_seen(spark, data_dir))


NEW_USERS_BY_SOURCE_SQL = f"""
SELECT reg_day, source, CAST(isodow(reg_day) AS INT) AS day_of_week,
       CAST(week(reg_day) AS INT) AS iso_week, count(*) AS cnt
FROM ({USER_FIRST_SEEN_SQL}) GROUP BY ALL
"""


def sticky_factor(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_TIME
) -> DataFrame:
    """Compute daily feed stickiness (DAU/MAU) over the 30 days before ``as_of``."""
    return audience.sticky_factor(Warehouse.in_folder(spark, data_dir).feed, as_of)


STICKY_FACTOR_SQL = f"""
WITH recent AS (
    SELECT * FROM feed_actions
    WHERE user_id IS NOT NULL AND time >= TIMESTAMP '{REPORT_TIME}' - INTERVAL 30 DAY
      AND time < DATE '{REPORT_TIME.date()}'
), days AS (
    SELECT {DATE} AS date, count(DISTINCT user_id) AS dau,
           (SELECT count(DISTINCT user_id) FROM recent) AS mau
    FROM recent GROUP BY 1
), hundredths AS (
    SELECT *, 100 * dau // mau AS whole, 2 * (100 * dau % mau) AS twice_rest FROM days
)
SELECT date, dau, mau,
       (whole + CAST(twice_rest > mau OR twice_rest = mau AND whole % 2 = 1 AS INT)) / 100
           AS sticky_factor
FROM hundredths
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day distinct feed user counts for each day."""
    return audience.rolling_users(Warehouse.in_folder(spark, data_dir).feed)


ROLLING_ACTIVE_USERS_SQL = f"""
SELECT date, count(DISTINCT user_id) FILTER (day = date) AS dau,
       count(DISTINCT user_id) FILTER (day > date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d, dau / users_30d AS stickiness
FROM (SELECT DISTINCT day AS date FROM {FEED_USER_DAYS})
JOIN {FEED_USER_DAYS} ON day BETWEEN date - 29 AND date
GROUP BY date
"""


def period_to_date_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare week- and month-to-date feed users with the same point in the previous period."""
    return audience.period_to_date_users(Warehouse.in_folder(spark, data_dir).feed)


PERIOD_TO_DATE_USERS_SQL = f"""
WITH periods AS (
    SELECT DISTINCT grain, day AS date, CAST(date_trunc(grain, day) AS DATE) AS this_start,
           CAST(date_trunc(grain, this_start - 1) AS DATE) AS last_start,
           CAST(day - this_start + 1 AS INT) AS day_number
    FROM (SELECT day, unnest(['week', 'month']) AS grain FROM {FEED_USER_DAYS})
), counted AS (
    SELECT grain, date, day_number,
           count(DISTINCT user_id) FILTER (day >= this_start) AS users_to_date,
           count(DISTINCT user_id) FILTER (day < least(this_start, last_start + day_number))
               AS previous_to_date
    FROM periods JOIN {FEED_USER_DAYS} ON day BETWEEN last_start AND date
    GROUP BY ALL
)
SELECT *, {ratio_sql("users_to_date", "previous_to_date")} - 1 AS rel_change FROM counted
"""
