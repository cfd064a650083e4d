"""Ingestion plans that copy, load and merge source data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.daily_copy import copy_by_day
from tidegauge.jobs.export_ingest import ExportIngest
from tidegauge.jobs.feed_merge import DeduplicatedFeed
from tidegauge.jobs.summaries import upsert_first_seen
from tidegauge.plans.audience import USER_FIRST_SEEN_SQL
from tidegauge.plans.defaults import ALERT_TIME
from tidegauge.plans.shared_sql import ACTIVITY, DATE
from tidegauge.session import new_work_dir
from tidegauge.sources.filters import filter_by_ingest_time
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.loads import QueueIngest

MONTHLY_CUTOFFS = (dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1))


def _strict_timestamp_sql(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"""CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) >= 1970
                    THEN {parsed} END"""


def _is_valid_integer_sql(expr: str, sql_type: str) -> str:
    return f"""({expr} IS NULL OR regexp_full_match({expr}, '-?[0-9]+')
                                  AND TRY_CAST({expr} AS {sql_type}) IS NOT NULL)"""


def activity_daily_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both activity tables into daily partitions and return the manifest."""
    return copy_by_day(
        Warehouse.in_folder(spark, data_dir), new_work_dir(spark, "daily-copy")
    )


ACTIVITY_DAILY_COPY_SQL = f"""
SELECT origin, {DATE} AS event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
       min(time) AS first_time, max(time) AS last_time, max(ingested_at) AS last_ingested_at
FROM {ACTIVITY} GROUP BY ALL
"""


def feed_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed exports and return each line's parse status and typed fields."""
    lines_df = Warehouse.in_folder(spark, data_dir).table("feed_export_lines")
    return (
        ExportIngest(spark, new_work_dir(spark, "feed-exports"))
        .load(lines_df)
        .drop("file_name")
    )


FEED_EXPORT_INGEST_SQL = rf"""
WITH lines AS (
    SELECT line_id,
           [nullif(x, '\N') FOR x IN string_split(regexp_replace(line, '\r\z', ''), chr(9))] AS f
    FROM feed_export_lines
), judged AS (
    SELECT *, CASE
        WHEN len(f) IS DISTINCT FROM 7 THEN 'bad_shape'
        WHEN f = ['user_id', 'time', 'action', 'gender', 'age', 'os', 'source'] THEN 'header'
        WHEN {_strict_timestamp_sql("f[2]")} IS NULL THEN 'bad_time'
        WHEN {_is_valid_integer_sql("f[1]", "BIGINT")} AND {_is_valid_integer_sql("f[4]", "INT")} AND {_is_valid_integer_sql("f[5]", "INT")}
            THEN 'ok'
        ELSE 'bad_number' END AS status
    FROM lines
)
SELECT line_id, status, CAST(ok[1] AS BIGINT) AS user_id, CAST(ok[2] AS TIMESTAMP) AS time,
       ok[3] AS action, CAST(ok[4] AS INT) AS gender, CAST(ok[5] AS INT) AS age, ok[6] AS os,
       ok[7] AS source
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS ok FROM judged)
"""


def message_queue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message queue into a typed table and return each record's status and fields."""
    job = QueueIngest(spark, new_work_dir(spark, "message-queue"))
    return job.replay(Warehouse.in_folder(spark, data_dir))


MESSAGE_QUEUE_INGEST_SQL = f"""
WITH records AS (
    SELECT DISTINCT record_id, CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM message_queue
), judged AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN {_strict_timestamp_sql("(doc ->> 'time')")} IS NULL THEN 'bad_time'
        WHEN {_is_valid_integer_sql("nullif(CAST(doc -> 'user_id' AS VARCHAR), 'null')", "BIGINT")}
            AND {_is_valid_integer_sql("nullif(CAST(doc -> 'reciever_id' AS VARCHAR), 'null')", "BIGINT")}
            AND coalesce(json_type(doc, 'source'), 'NULL') IN ('NULL', 'VARCHAR') THEN 'ok'
        ELSE 'bad_field' END AS status
    FROM records
)
SELECT record_id, status, CAST(ok ->> 'user_id' AS BIGINT) AS user_id,
       CAST(ok ->> 'reciever_id' AS BIGINT) AS reciever_id,
       CAST(ok ->> 'time' AS TIMESTAMP) AS time, ok ->> 'source' AS source
FROM (SELECT *, CASE WHEN status = 'ok' THEN doc END AS ok FROM judged)
"""


def feed_redelivery_merge(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[dt.datetime] = (ALERT_TIME,)
) -> DataFrame:
    """Merge feed batches split at the ingest-time ``cutoffs`` and return the deduplicated table."""
    feed_df = Warehouse.in_folder(spark, data_dir).feed
    deduped_feed = DeduplicatedFeed(spark, new_work_dir(spark, "clean-feed"))
    for batch_id, (start, end) in enumerate(pairwise([None, *cutoffs, None])):
        deduped_feed.merge(
            filter_by_ingest_time(feed_df, start, end), f"delivery-{batch_id}"
        )
    return deduped_feed.read()


FEED_REDELIVERY_MERGE_SQL = """
SELECT user_id, time, action, gender, age, os, source,
       min(ingested_at) AS ingested_at, count(*) AS copies
FROM feed_actions GROUP BY ALL
"""


def first_seen_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[dt.datetime] = MONTHLY_CUTOFFS
) -> DataFrame:
    """Upsert first- and last-seen dates in batches split at ``cutoffs`` and return the table."""
    activity_df = Warehouse.in_folder(spark, data_dir).activity
    target_path = new_work_dir(spark, "first-seen")
    for start, end in pairwise([None, *cutoffs, None]):
        result_df = upsert_first_seen(
            filter_by_ingest_time(activity_df, start, end), target_path
        )
    return result_df


FIRST_SEEN_UPSERT_SQL = USER_FIRST_SEEN_SQL
