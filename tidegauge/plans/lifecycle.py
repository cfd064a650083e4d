"""User activation, retention and weekly growth accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import lifecycle
from tidegauge.plans.shared_sql import DATE, MONTH, USER_ACTIVITY, WEEK
from tidegauge.sources.warehouse import Warehouse

USER_WEEKS = f"(SELECT DISTINCT user_id, {WEEK} AS week FROM {USER_ACTIVITY})"


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention by acquisition source."""
    return lifecycle.cohort_retention(Warehouse.in_folder(spark, data_dir).activity)


COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT user_id, {WEEK} AS cohort_week, source FROM {USER_ACTIVITY}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS LAST) = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, source) AS cohort_size FROM members
)
SELECT cohort_week, source, CAST((week - cohort_week) // 7 AS INT) AS week_number, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM sized JOIN {USER_WEEKS} USING (user_id) GROUP BY 1, 2, 3, 4
"""


def weekly_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained, returning and churned app users per week."""
    return lifecycle.weekly_flow(Warehouse.in_folder(spark, data_dir).activity)


WEEKLY_AUDIENCE_FLOW_SQL = f"""
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM {USER_WEEKS}
), standing AS (
    SELECT week_start, user_id, bool_or(week = week_start) AS now,
           bool_or(week = week_start - 7) AS last_week, bool_or(week < week_start) AS ever
    FROM calendar JOIN {USER_WEEKS} ON week <= week_start GROUP BY ALL
)
SELECT week_start, count(*) FILTER (now) AS active_users,
       count(*) FILTER (now AND NOT ever) AS new_users,
       count(*) FILTER (now AND last_week) AS retained_users,
       count(*) FILTER (now AND ever AND NOT last_week) AS returned_users,
       count(*) FILTER (last_week AND NOT now) AS lost_users
FROM standing GROUP BY ALL
"""


def active_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distribution of active days by audience (feed, messenger or both)."""
    return lifecycle.active_days_histogram(
        Warehouse.in_folder(spark, data_dir).activity
    )


ACTIVE_DAYS_HISTOGRAM_SQL = f"""
WITH user_months AS (
    SELECT {MONTH} AS month_start, user_id, CAST(count(DISTINCT {DATE}) AS INT) AS active_days,
           CASE WHEN count(DISTINCT origin) = 2 THEN 'both' ELSE min(origin) END AS audience
    FROM {USER_ACTIVITY} GROUP BY ALL
)
SELECT DISTINCT month_start, audience, active_days,
       count(*) OVER (PARTITION BY month_start, audience, active_days) AS users,
       cume_dist() OVER (PARTITION BY month_start, audience ORDER BY active_days DESC)
           AS share_at_least
FROM user_months
"""


def new_user_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first-week activation funnel (view, like, message) for each daily cohort."""
    return lifecycle.activation_funnel(Warehouse.in_folder(spark, data_dir).activity)


NEW_USER_ACTIVATION_SQL = f"""
WITH first_week AS (
    SELECT *, min(time) OVER (PARTITION BY user_id) AS start FROM {USER_ACTIVITY}
    QUALIFY time < start + INTERVAL 168 HOUR
), viewed AS (
    SELECT *, min(time) FILTER (action = 'view') OVER (PARTITION BY user_id) AS first_view
    FROM first_week
), liked AS (
    SELECT *, min(time) FILTER (action = 'like' AND time >= first_view)
                  OVER (PARTITION BY user_id) AS first_like
    FROM viewed
)
SELECT CAST(start AS DATE) AS reg_day, count(DISTINCT user_id) AS new_users,
       count(DISTINCT user_id) FILTER (first_view IS NOT NULL) AS viewed,
       count(DISTINCT user_id) FILTER (first_like IS NOT NULL) AS liked,
       count(DISTINCT user_id) FILTER (origin = 'message' AND time >= first_like) AS messaged
FROM liked GROUP BY ALL
"""
