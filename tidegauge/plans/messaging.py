"""Messaging analytics: user pairs, reply rates and graph metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import dimensions, graph, messaging
from tidegauge.operators.influence import influence
from tidegauge.plans.activity import USER_ATTRIBUTE_HISTORY_SQL
from tidegauge.plans.shared_sql import DATE, GENDER, USER_ACTIVITY
from tidegauge.sources.warehouse import Warehouse

USER_TO_USER_MESSAGES = "(SELECT * FROM message_actions WHERE user_id <> reciever_id)"
CONTACTS = f"(SELECT DISTINCT user_id AS sender, reciever_id AS receiver FROM {USER_TO_USER_MESSAGES})"


def message_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages in each direction for every pair of users."""
    return messaging.pair_totals(Warehouse.in_folder(spark, data_dir).messages)


MESSAGE_PAIR_TOTALS_SQL = f"""
SELECT least(user_id, reciever_id) AS user_low, greatest(user_id, reciever_id) AS user_high,
       count(*) FILTER (user_id < reciever_id) AS sent_by_low,
       count(*) FILTER (user_id > reciever_id) AS sent_by_high,
       count(DISTINCT user_id) = 2 AS mutual, count(DISTINCT {DATE}) AS active_days,
       min(time) AS first_time, max(time) AS last_time
FROM {USER_TO_USER_MESSAGES} GROUP BY ALL
"""


def message_reply_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily reply rate and median response time."""
    return messaging.reply_rates(Warehouse.in_folder(spark, data_dir).messages)


MESSAGE_REPLY_RATES_SQL = f"""
SELECT {DATE} AS date, count(*) AS messages, count(wait) AS answered,
       count(wait) / count(*) AS reply_rate, median(wait) AS median_wait
FROM (SELECT sent.time, CASE WHEN reply.time <= sent.time + INTERVAL 24 HOUR
                             THEN (epoch_us(reply.time) - epoch_us(sent.time)) / 1e6 END AS wait
      FROM {USER_TO_USER_MESSAGES} sent ASOF LEFT JOIN {USER_TO_USER_MESSAGES} reply
        ON reply.user_id = sent.reciever_id AND reply.reciever_id = sent.user_id
       AND sent.time < reply.time)
GROUP BY ALL
"""


def messages_by_sender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily senders and messages by the sender's OS, gender and age as of the send date."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return dimensions.messages_by_profile(warehouse.feed, warehouse.messages)


MESSAGES_BY_SENDER_PROFILE_SQL = f"""
SELECT event_date, dimension,
       CASE WHEN valid_from IS NULL THEN 'unknown' ELSE known END AS dimension_value,
       count(DISTINCT user_id) AS senders, count(*) AS messages
FROM (SELECT {DATE} AS event_date, m.user_id, valid_from,
             unnest(['os', 'gender', 'age']) AS dimension,
             unnest([coalesce(os, '0'), {GENDER}, CAST(coalesce(age, 0) AS VARCHAR)]) AS known
      FROM message_actions m ASOF LEFT JOIN ({USER_ATTRIBUTE_HISTORY_SQL}) h
        ON m.user_id = h.user_id AND {DATE} >= valid_from
      WHERE m.user_id IS NOT NULL)
GROUP BY ALL
"""


def messaging_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components of the mutual messaging graph."""
    return graph.find_connected_components(
        Warehouse.in_folder(spark, data_dir).messages
    )


MESSAGING_CIRCLES_SQL = f"""
WITH RECURSIVE links AS (
    FROM {CONTACTS} INTERSECT SELECT receiver, sender FROM {CONTACTS}
), connected(user_id, other) AS (
    SELECT id, id FROM (SELECT unnest([sender, receiver]) AS id FROM {CONTACTS})
    UNION
    SELECT receiver, other FROM connected JOIN links ON sender = user_id WHERE other < receiver
)
SELECT user_id, min(other) AS circle_id, count(*) OVER (PARTITION BY min(other)) AS circle_size
FROM connected GROUP BY user_id
"""


def messaging_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's influence score in the messaging graph."""
    return influence(Warehouse.in_folder(spark, data_dir).messages)


def ads_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop count from the nearest ad-acquired user, following sent messages."""
    return graph.compute_hops_from_ads_users(
        Warehouse.in_folder(spark, data_dir).activity
    )


ADS_REACH_HOPS_SQL = f"""
WITH RECURSIVE reached(user_id, hops, nearest_ads_user) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM {USER_ACTIVITY} WHERE source = 'ads'
    UNION ALL
    SELECT receiver, min(hops) + 1, min(nearest_ads_user)
    FROM reached JOIN {CONTACTS} ON sender = user_id
    WHERE receiver NOT IN (SELECT user_id FROM recurring.reached) GROUP BY receiver
)
SELECT * FROM (SELECT user_id FROM {USER_ACTIVITY}
               UNION SELECT reciever_id FROM message_actions WHERE reciever_id IS NOT NULL)
LEFT JOIN reached USING (user_id)
"""
