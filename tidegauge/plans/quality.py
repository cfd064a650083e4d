"""Data quality audits of the source tables, stored totals and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import quality
from tidegauge.plans.defaults import FIRST_LOAD_DAY, LAST_LOAD_DAY
from tidegauge.plans.engagement import DAILY_FEED_METRICS
from tidegauge.plans.shared_sql import DATE, LIKES, VIEWS
from tidegauge.sources.warehouse import Warehouse


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per day in both activity tables."""
    return quality.quality_profile(Warehouse.in_folder(spark, data_dir).activity)


SHARED_QUALITY_CHECKS = """
    count(*) FILTER (user_id IS NULL) AS null_user,
    count(*) FILTER ((source IN ('ads', 'organic')) IS NOT TRUE) AS odd_source,
    count(*) FILTER (ingested_at > time + INTERVAL 1 HOUR) AS late_rows,
    count(*) FILTER (ingested_at < time) AS early_rows
"""
SOURCE_QUALITY_PROFILE_SQL = f"""
SELECT 'feed' AS origin, {DATE} AS event_date, count(*) AS row_count,
       count(*) - count(DISTINCT (user_id, time, action, gender, age, os, source)) AS repeated_rows,
       {SHARED_QUALITY_CHECKS},
       count(*) FILTER ((action IN ('view', 'like')) IS NOT TRUE) AS odd_action,
       count(*) FILTER ((gender IN (0, 1)) IS NOT TRUE) AS odd_gender,
       count(*) FILTER (age IS NULL OR os IS NULL) AS null_age_or_os, 0 AS null_receiver
FROM feed_actions GROUP BY 2
UNION ALL
SELECT 'message', {DATE}, count(*), count(*) - count(DISTINCT (user_id, reciever_id, time, source)),
       {SHARED_QUALITY_CHECKS}, 0, 0, 0, count(*) FILTER (reciever_id IS NULL)
FROM message_actions GROUP BY 2
"""


def dimension_totals_audit(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = FIRST_LOAD_DAY,
    end_date: dt.date = LAST_LOAD_DAY,
) -> DataFrame:
    """Flag missing, duplicated and partially written daily totals, alongside source feed counts."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return quality.audit_daily_totals(
        warehouse.table("dimension_totals"), warehouse.feed, start_date, end_date
    )


DIMENSION_TOTALS_AUDIT_SQL = f"""
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '{FIRST_LOAD_DAY}', DATE '{LAST_LOAD_DAY}',
                                       INTERVAL 1 DAY)) AS DATE) AS event_date
    UNION SELECT event_date FROM dimension_totals
), stored AS (
    SELECT event_date, count(*) AS n, count(DISTINCT (dimension, dimension_value)) AS different,
           sum(views) FILTER (dimension = 'os') AS views,
           sum(likes) FILTER (dimension = 'os') AS likes
    FROM dimension_totals GROUP BY ALL
), balanced AS (
    SELECT event_date
    FROM (SELECT event_date, [sum(views), sum(likes), sum(messages_received), sum(messages_sent),
                              sum(users_received), sum(users_sent)] AS sums
          FROM dimension_totals WHERE dimension IN ('os', 'gender', 'age')
          GROUP BY event_date, dimension)
    GROUP BY event_date, sums HAVING count(*) = 3
)
SELECT event_date, coalesce(n, 0) AS stored_rows,
       CASE WHEN n IS NULL THEN 'missing' WHEN different < n THEN 'repeated'
            WHEN event_date NOT IN (FROM balanced) THEN 'unbalanced' ELSE 'ok' END AS status,
       CAST(coalesce(stored.views, 0) AS BIGINT) AS stored_views,
       CAST(coalesce(stored.likes, 0) AS BIGINT) AS stored_likes,
       coalesce(feed.views, 0) AS source_views, coalesce(feed.likes, 0) AS source_likes
FROM days LEFT JOIN stored USING (event_date)
LEFT JOIN {DAILY_FEED_METRICS} feed ON feed.date = days.event_date
"""


def feed_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily feed report with the final metrics that include late-arriving rows."""
    return quality.report_restatement(Warehouse.in_folder(spark, data_dir).feed)


FEED_REPORT_RESTATEMENT_SQL = f"""
SELECT {DATE} AS date, count(DISTINCT user_id) FILTER (seen) AS reported_dau,
       count(*) FILTER (seen AND action = 'view') AS reported_views,
       count(*) FILTER (seen AND action = 'like') AS reported_likes,
       count(DISTINCT user_id) AS final_dau, {VIEWS} AS final_views, {LIKES} AS final_likes,
       count(*) FILTER (NOT seen) AS missed_rows, max(ingested_at) AS settled_at
FROM (SELECT *, ingested_at < {DATE} + INTERVAL 35 HOUR AS seen FROM feed_actions) GROUP BY ALL
"""
