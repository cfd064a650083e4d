"""Plans that run each streaming job by replaying the stored tables in ingestion order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.plans.alerts import ALERT_TEXT, classify_outliers_sql, metrics_sql
from tidegauge.plans.audience import AUDIENCE_SHARES, NEW_USERS_BY_SOURCE_SQL
from tidegauge.plans.engagement import DAILY_FEED_METRICS, sessions_sql
from tidegauge.plans.loads import DAILY_TOTALS
from tidegauge.plans.shared_sql import ACTIVITY, SLOT, USER_ACTIVITY
from tidegauge.session import new_work_dir
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.arrivals import ArrivalVolume
from tidegauge.streaming.closing import (
    AlertOutbox,
    ArrivalOrder,
    SlotAlerts,
    SlotMetrics,
    UserSessions,
)
from tidegauge.streaming.job import StreamingJob
from tidegauge.streaming.loads import DimensionTotals
from tidegauge.streaming.tallies import FeedDailyMetrics, HourlyAudience, NewUsers

ON_TIME_ACTIVITY = (
    f"(SELECT * FROM {ACTIVITY} WHERE ingested_at <= time + INTERVAL 1 HOUR)"
)
SLOT_IS_CLOSED = (
    f"slot_start + INTERVAL 75 MINUTE <= (SELECT max(time) FROM {ON_TIME_ACTIVITY})"
)
SLOT_IS_CLOSED_BY_EVENT_AND_INGEST_TIME = SLOT_IS_CLOSED.replace(
    "max(time)", "max(least(time, ingested_at))"
)

# Placeholder URL; a real deployment would supply its own.
DASHBOARD_URL = "https://example.com/dashboard"


def _replay(
    job_cls: type[StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job_cls(spark, new_work_dir(spark, "stream")).replay(
        Warehouse.in_folder(spark, data_dir)
    )


def stream_slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five monitored metrics for every closed slot."""
    job = SlotMetrics(spark, new_work_dir(spark, "stream"), ArrivalOrder(joint=True))
    return job.replay(Warehouse.in_folder(spark, data_dir), complete=False)


STREAM_SLOT_METRICS_SQL = f"""
SELECT * FROM {metrics_sql(ON_TIME_ACTIVITY)} WHERE {SLOT_IS_CLOSED_BY_EVENT_AND_INGEST_TIME}
"""


def stream_slot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each slot for outliers as it closes and return the resulting alerts."""
    return _replay(SlotAlerts, spark, data_dir)


STREAM_SLOT_ALERTS_SQL = f"""
SELECT name, slot_start, metric, median, severity FROM {classify_outliers_sql(ON_TIME_ACTIVITY)}
WHERE severity <> 'none' AND {SLOT_IS_CLOSED}
"""


def stream_alert_outbox(
    spark: SparkSession, data_dir: str, dashboard_url: str = DASHBOARD_URL
) -> DataFrame:
    """Post each alert to the outbox as its slot closes and return the outbox messages."""
    work_dir = new_work_dir(spark, "stream")
    job = AlertOutbox(
        spark, work_dir, dashboard_url=dashboard_url, order=ArrivalOrder(joint=True)
    )
    return job.replay(Warehouse.in_folder(spark, data_dir), complete=False)


STREAM_ALERT_OUTBOX_SQL = f"""
SELECT name, slot_start, metric, median, severity,
       {ALERT_TEXT} || chr(10) || 'Dashboard: {DASHBOARD_URL}' AS alert_text
FROM {classify_outliers_sql(ON_TIME_ACTIVITY)}
WHERE severity <> 'none' AND {SLOT_IS_CLOSED_BY_EVENT_AND_INGEST_TIME}
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all closed user sessions."""
    return _replay(UserSessions, spark, data_dir)


STREAM_USER_SESSIONS_SQL = f"""
WITH counted AS (SELECT * FROM {ON_TIME_ACTIVITY} WHERE user_id IS NOT NULL)
SELECT * FROM {sessions_sql("counted")}
WHERE session_end + INTERVAL 90 MINUTE <= (SELECT max(time) FROM counted)
"""


def stream_feed_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily feed metrics, updated to include all late-arriving rows."""
    return _replay(FeedDailyMetrics, spark, data_dir)


STREAM_FEED_DAILY_METRICS_SQL = f"SELECT * FROM {DAILY_FEED_METRICS}"


def stream_hourly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per one-hour sliding window, with feed and messenger shares."""
    return _replay(HourlyAudience, spark, data_dir)


STREAM_HOURLY_AUDIENCE_SQL = f"""
SELECT window_start, {AUDIENCE_SHARES}
FROM (SELECT *, {SLOT} - unnest([0, 15, 30, 45]) * INTERVAL 1 MINUTE AS window_start
      FROM {USER_ACTIVITY})
GROUP BY ALL
"""


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count new users by day and source."""
    return _replay(NewUsers, spark, data_dir)


STREAM_NEW_USERS_SQL = f"SELECT reg_day, source, cnt FROM ({NEW_USERS_BY_SOURCE_SQL})"


def stream_dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals by OS, gender and age written by the streaming load."""
    return _replay(DimensionTotals, spark, data_dir)


STREAM_DIMENSION_TOTALS_SQL = f"SELECT * FROM {DAILY_TOTALS}"


def stream_arrival_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late rows ingested per 15-minute slot, including empty slots."""
    return _replay(ArrivalVolume, spark, data_dir)


STREAM_ARRIVAL_VOLUME_SQL = f"""
WITH arrivals AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ingested_at) AS slot_start FROM {ACTIVITY}
), slots AS (
    SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 15 MINUTE)) slot_start
    FROM arrivals
)
SELECT origin, slot_start, count(time) AS row_count,
       count(*) FILTER (ingested_at > time + INTERVAL 1 HOUR) AS late_rows, min(time) AS oldest_time
FROM (SELECT unnest(['feed', 'message']) AS origin, slot_start FROM slots)
LEFT JOIN arrivals USING (origin, slot_start)
GROUP BY ALL
"""
