"""Views, likes and click-through rate by day, segment and user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import dimensions, engagement, sessions
from tidegauge.plans.shared_sql import (
    CTR,
    DATE,
    GENDER,
    LIKES,
    MONTH,
    USER_ACTIVITY,
    VIEWS,
    ratio_sql,
)
from tidegauge.sources.warehouse import Warehouse

DAILY_FEED_METRICS = f"""(
    SELECT {DATE} AS date, count(DISTINCT user_id) AS dau, {LIKES} AS likes, {VIEWS} AS views,
           {CTR} AS ctr
    FROM feed_actions GROUP BY ALL)"""

FEED_SERIES = f"""(
    SELECT date, unnest(['dau', 'likes', 'views', 'ctr']) AS name,
           unnest([dau, likes, views, ctr]) AS metric
    FROM {DAILY_FEED_METRICS})"""


def feed_metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day and week-over-week changes in the four daily feed metrics."""
    return engagement.metric_changes(Warehouse.in_folder(spark, data_dir).feed)


FEED_METRIC_CHANGES_SQL = f"""
WITH series AS {FEED_SERIES}, finite AS (SELECT * FROM series WHERE isfinite(metric))
SELECT s.*, {ratio_sql("s.metric", "d.metric")} - 1 AS day_change,
       {ratio_sql("s.metric", "w.metric")} - 1 AS week_change
FROM series s
LEFT JOIN finite d ON d.name = s.name AND d.date = s.date - 1 AND isfinite(s.metric)
LEFT JOIN finite w ON w.name = s.name AND w.date = s.date - 7 AND isfinite(s.metric)
"""


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly feed metrics for every combination of os, gender, age and source."""
    return dimensions.segment_cube(Warehouse.in_folder(spark, data_dir).feed)


SEGMENT_CUBE_SQL = f"""
SELECT month_start,
       concat_ws(',', CASE grouping(os) WHEN 0 THEN 'os' END,
                 CASE grouping(gender) WHEN 0 THEN 'gender' END,
                 CASE grouping(age) WHEN 0 THEN 'age' END,
                 CASE grouping(source) WHEN 0 THEN 'source' END) AS grouped_by,
       os, gender, age, source,
       count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
FROM (SELECT * REPLACE ({GENDER} AS gender), {MONTH} AS month_start FROM feed_actions)
GROUP BY month_start, CUBE (os, gender, age, source)
"""


def user_ctr_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quartiles of per-user click-through rate."""
    return engagement.ctr_quartiles(Warehouse.in_folder(spark, data_dir).feed)


USER_CTR_QUARTILES_SQL = f"""
SELECT date, count(*) AS users, sum(likes) / sum(views) AS pooled_ctr, avg(rate) AS mean_ctr,
       quantile_cont(rate, 0.25) AS q1, quantile_cont(rate, 0.5) AS median,
       quantile_cont(rate, 0.75) AS q3
FROM (SELECT {DATE} AS date, user_id, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS rate
      FROM feed_actions WHERE user_id IS NOT NULL GROUP BY ALL)
WHERE views > 0 GROUP BY date
"""


def heavy_user_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users beyond the daily outer IQR fence, such as bots, spammers and shared accounts."""
    return engagement.find_heavy_users(Warehouse.in_folder(spark, data_dir).activity)


HEAVY_USER_OUTLIERS_SQL = f"""
WITH fenced AS (
    SELECT *, quantile_cont(row_count, 0.25) OVER day AS q1,
           quantile_cont(row_count, 0.5) OVER day AS median,
           quantile_cont(row_count, 0.75) OVER day AS q3,
           row_count / sum(row_count) OVER day AS row_share
    FROM (SELECT origin, {DATE} AS date, user_id, count(*) AS row_count
          FROM {USER_ACTIVITY} GROUP BY ALL)
    WINDOW day AS (PARTITION BY origin, date)
)
SELECT origin, date, user_id, row_count, median, q3 + 3 * (q3 - q1) AS upper_fence, row_share
FROM fenced WHERE row_count >= upper_fence AND row_count >= 1.5 * median
"""


def daily_visit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session count, median duration and actions per session by session start date."""
    return sessions.daily_session_metrics(Warehouse.in_folder(spark, data_dir).activity)


def sessions_sql(activity: str) -> str:
    """Build SQL returning one row per session in ``activity``, which must have no null users."""
    return f"""(
    WITH steps AS (
        SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS pause
        FROM {activity}
    )
    SELECT user_id, session_start, max(time) AS session_end, {VIEWS} AS views, {LIKES} AS likes,
           count(*) FILTER (origin = 'message') AS messages
    FROM (SELECT *, max(time) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                        OVER (PARTITION BY user_id ORDER BY time) AS session_start
          FROM steps)
    GROUP BY 1, 2)"""


DAILY_VISIT_METRICS_SQL = f"""
SELECT CAST(session_start AS DATE) AS date, count(*) AS visits,
       median(date_diff('us', session_start, session_end) // 1000000) AS median_seconds,
       avg(views) AS views_per_visit, avg(likes) AS likes_per_visit,
       avg(messages) AS messages_per_visit
FROM {sessions_sql(USER_ACTIVITY)} GROUP BY ALL
"""
