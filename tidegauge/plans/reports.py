"""Daily feed and app reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs import dashboard, reporting
from tidegauge.operators import engagement, reports
from tidegauge.plans.audience import (
    AUDIENCE_SHARES,
    NEW_USERS_BY_SOURCE_SQL,
    STICKY_FACTOR_SQL,
)
from tidegauge.plans.defaults import REPORT_TIME
from tidegauge.plans.engagement import DAILY_FEED_METRICS, FEED_SERIES
from tidegauge.plans.shared_sql import DATE, MONTH, USER_ACTIVITY, WEEK
from tidegauge.session import new_work_dir
from tidegauge.sources.warehouse import Warehouse

TODAY = f"DATE '{REPORT_TIME.date()}'"
LAST_EIGHT_DAYS = f"date BETWEEN {TODAY} - 8 AND {TODAY} - 1"

APP_SERIES = f"""(
    WITH seen AS (SELECT * FROM {USER_ACTIVITY} WHERE time < TIMESTAMP '{REPORT_TIME}'),
    days AS (SELECT {DATE} AS date, {AUDIENCE_SHARES} FROM seen GROUP BY ALL),
    series(kpi, date, amount) AS (
        SELECT 'sticky_factor', date, sticky_factor FROM ({STICKY_FACTOR_SQL})
        UNION ALL SELECT 'mau', {MONTH}, count(DISTINCT user_id)
                  FROM seen WHERE origin = 'feed' GROUP BY 2
        UNION ALL SELECT 'wau', {WEEK}, count(DISTINCT user_id)
                  FROM seen WHERE origin = 'feed' GROUP BY 2
        UNION ALL SELECT 'dau', date, users FROM days
        UNION ALL SELECT 'feed_share', date, feed_share FROM days
        UNION ALL SELECT 'message_share', date, message_share FROM days
        UNION ALL SELECT 'new_' || source, first_day, count(*)
                  FROM (SELECT source, min({DATE}) AS first_day FROM seen GROUP BY user_id, source)
                  WHERE source IN ('ads', 'organic') GROUP BY ALL)
    SELECT * FROM series
    WHERE kpi IN ('mau', 'sticky_factor') OR date >= date_trunc('week', {TODAY} - 8))"""


def feed_daily_metrics(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_TIME
) -> DataFrame:
    """Return feed metrics for the last eight full days without posting the report."""
    return reports.recent_feed_metrics(Warehouse.in_folder(spark, data_dir).feed, as_of)


FEED_DAILY_METRICS_SQL = f"SELECT * FROM {DAILY_FEED_METRICS} WHERE {LAST_EIGHT_DAYS}"


def feed_daily_report(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_TIME
) -> DataFrame:
    """Run the feed report and return eight days of metrics, with its text on the latest row."""
    output_dir = new_work_dir(spark, "feed-report")
    return reporting.feed_report(
        Warehouse.in_folder(spark, data_dir), output_dir, as_of
    )


FEED_DAILY_REPORT_SQL = f"""
SELECT *, CASE WHEN date = max(date) OVER () THEN concat_ws(chr(10),
    'Feed report for ' || date, printf('DAU: %,d', dau), printf('Views: %,d', views),
    printf('Likes: %,d', likes),
    'CTR: ' || CASE WHEN ctr IS NULL THEN 'n/a' WHEN isinf(ctr) THEN 'inf'
                    ELSE printf('%.0f%%', round_even(1000 * likes / views, 0) / 1000 * 100) END)
    END AS report_text
FROM ({FEED_DAILY_METRICS_SQL})
"""


def feed_report_chart(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_TIME
) -> DataFrame:
    """Return the feed report's chart data: four metrics by date."""
    feed_df = Warehouse.in_folder(spark, data_dir).feed
    return engagement.unpivot_feed_metrics(reports.recent_feed_metrics(feed_df, as_of))


FEED_REPORT_CHART_SQL = f"SELECT * FROM {FEED_SERIES} WHERE {LAST_EIGHT_DAYS}"


def app_daily_report(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_TIME
) -> DataFrame:
    """Run the app report and return eight KPIs, each with its formatted report line."""
    output_dir = new_work_dir(spark, "app-report")
    return reporting.app_report(Warehouse.in_folder(spark, data_dir), output_dir, as_of)


KPI_POSITION = f"list_position({list(reports.KPI_LABELS)}, kpi)"
APP_DAILY_REPORT_SQL = f"""
WITH latest AS (
    SELECT kpi, date AS period_start, amount AS current_value,
           kpi NOT IN ('sticky_factor', 'feed_share', 'message_share') AS is_count,
           CASE WHEN is_count THEN lag(amount) OVER (PARTITION BY kpi ORDER BY date) END
               AS previous_value
    FROM {APP_SERIES} QUALIFY date = max(date) OVER (PARTITION BY kpi)
)
SELECT * EXCLUDE (is_count), current_value / previous_value - 1 AS rel_change,
       concat({list(reports.KPI_LABELS.values())}[{KPI_POSITION}], ': ',
              CASE WHEN is_count THEN printf('%.0f', current_value)
                   ELSE printf('%.0f%%', current_value * 100) END,
              printf(', previously %.0f, change %d%%', previous_value,
                     CAST(round_even(rel_change * 100, 0) AS BIGINT))) AS report_line
FROM latest
"""


def app_report_text(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_TIME
) -> DataFrame:
    """Preview the app report's text without posting it."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    series_df = reports.app_series(warehouse.feed, warehouse.messages, as_of)
    return reports.app_report_text(reports.app_kpis(series_df), as_of)


APP_REPORT_TEXT_SQL = f"""
SELECT coalesce(max(period_start) FILTER (kpi = 'dau'), {TODAY}) AS report_date,
       'App report for ' || report_date || chr(10)
           || string_agg(report_line, chr(10) ORDER BY {KPI_POSITION}) AS report_text
FROM ({APP_DAILY_REPORT_SQL}) HAVING count(*) > 0
"""


def app_report_charts(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_TIME
) -> DataFrame:
    """Return the app report's chart data."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return reports.app_charts(
        reports.app_series(warehouse.feed, warehouse.messages, as_of)
    )


APP_REPORT_CHARTS_SQL = f"""
SELECT kpi AS chart, date, CAST(isodow(date) AS INT) AS day_of_week,
       CAST(week(date) AS INT) AS iso_week, amount AS chart_value
FROM {APP_SERIES} WHERE kpi NOT IN ('mau', 'wau', 'sticky_factor')
QUALIFY kpi NOT LIKE '%share' OR row_number() OVER (PARTITION BY kpi ORDER BY date DESC) <= 8
"""


def dashboard_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full time series of both reports, sorted by date, and read them back."""
    output_dir = new_work_dir(spark, "dashboard")
    return dashboard.export_series(Warehouse.in_folder(spark, data_dir), output_dir)


DASHBOARD_SERIES_EXPORT_SQL = f"""
WITH days AS (SELECT {DATE} AS date, {AUDIENCE_SHARES} FROM {USER_ACTIVITY} GROUP BY ALL),
feed_days AS (SELECT * FROM {DAILY_FEED_METRICS}),
points(series, period_start, metric) AS (
    SELECT 'ctr', date, ctr FROM feed_days
    UNION ALL SELECT 'feed_dau', date, dau FROM feed_days
    UNION ALL SELECT 'views', date, views FROM feed_days
    UNION ALL SELECT 'likes', date, likes FROM feed_days
    UNION ALL SELECT 'mau', {MONTH}, count(DISTINCT user_id) FROM feed_actions GROUP BY 2
    UNION ALL SELECT 'wau', {WEEK}, count(DISTINCT user_id) FROM feed_actions GROUP BY 2
    UNION ALL SELECT 'dau', date, users FROM days
    UNION ALL SELECT 'feed_share', date, feed_share FROM days
    UNION ALL SELECT 'message_share', date, message_share FROM days
    UNION ALL SELECT 'new_' || source, reg_day, cnt FROM ({NEW_USERS_BY_SOURCE_SQL})
              WHERE source IN ('ads', 'organic'))
SELECT series, period_start,
       row_number() OVER (PARTITION BY series ORDER BY period_start) AS position, metric
FROM points
"""
