"""The combined activity log and daily activity aggregates per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import user_days
from tidegauge.plans.shared_sql import (
    ACTIVITY,
    DATE,
    GENDER,
    LIKES,
    USER_ACTIVITY,
    VIEWS,
)
from tidegauge.sources.warehouse import Warehouse


def all_activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all feed rows and sent messages."""
    activity = Warehouse.in_folder(spark, data_dir).activity
    return activity.select("origin", "user_id", "time", "source")


ALL_ACTIVITY_UNION_SQL = f"SELECT origin, user_id, time, source FROM {ACTIVITY}"


def active_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active days, with flags for feed and messenger usage."""
    return user_days.active_user_days(Warehouse.in_folder(spark, data_dir).activity)


ACTIVE_USER_DAYS_SQL = f"""
SELECT user_id, {DATE} AS dt,
       bool_or(origin = 'feed') AS used_feed, bool_or(origin = 'message') AS used_messages
FROM {USER_ACTIVITY} GROUP BY ALL
"""


def user_day_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and views per day, user, gender, age and os."""
    return user_days.user_day_actions(Warehouse.in_folder(spark, data_dir).feed)


USER_DAY_ACTIONS_SQL = f"""
SELECT {DATE} AS event_date, user_id AS uid, {GENDER} AS gender, age, os,
       {LIKES} AS likes, {VIEWS} AS views
FROM feed_actions GROUP BY ALL
"""


def user_day_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct contacts, both sent and received, per day and sender."""
    return user_days.user_day_messages(Warehouse.in_folder(spark, data_dir).messages)


USER_DAY_MESSAGES_SQL = f"""
SELECT event_date, uid, users_sent, messages_sent,
       (SELECT count(DISTINCT user_id) FROM message_actions
        WHERE reciever_id = uid AND {DATE} = event_date) AS users_received,
       (SELECT count(user_id) FROM message_actions
        WHERE reciever_id = uid AND {DATE} = event_date) AS messages_received
FROM (SELECT {DATE} AS event_date, user_id AS uid,
             count(DISTINCT reciever_id) AS users_sent, count(reciever_id) AS messages_sent
      FROM message_actions GROUP BY ALL)
"""


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-user daily fact table of feed activity joined with message metrics."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return user_days.user_day_activity(warehouse.feed, warehouse.messages)


USER_DAY_ACTIVITY_SQL = f"""
SELECT event_date, uid, gender, coalesce(age, 0) AS age, coalesce(os, '0') AS os, likes, views,
       coalesce(users_sent, 0) AS users_sent, coalesce(messages_sent, 0) AS messages_sent,
       coalesce(users_received, 0) AS users_received,
       coalesce(messages_received, 0) AS messages_received
FROM ({USER_DAY_ACTIONS_SQL}) LEFT JOIN ({USER_DAY_MESSAGES_SQL}) USING (event_date, uid)
"""


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 user dimension from feed rows."""
    return user_days.attribute_history(Warehouse.in_folder(spark, data_dir).feed)


USER_ATTRIBUTE_HISTORY_SQL = f"""
WITH daily AS (
    SELECT user_id, {DATE} AS valid_from, gender, age, os
    FROM feed_actions WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, {DATE}
        ORDER BY time DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM daily
    WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR gender IS DISTINCT FROM lag(gender) OVER w
        OR age IS DISTINCT FROM lag(age) OVER w OR os IS DISTINCT FROM lag(os) OVER w
)
SELECT user_id, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, gender, age, os
FROM changes
"""
