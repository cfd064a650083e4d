"""Daily totals by OS, gender and age, and the jobs that load them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidegauge.functions.timeparts import DAY
from tidegauge.jobs import dimension_load
from tidegauge.jobs.dimension_load import get_totals_table
from tidegauge.operators import dimensions
from tidegauge.plans.activity import USER_DAY_ACTIVITY_SQL
from tidegauge.plans.defaults import FIRST_LOAD_DAY, LAST_LOAD_DAY, LOAD_TIME
from tidegauge.plans.shared_sql import ACTIVITY, DATE, GENDER, LIKES, VIEWS
from tidegauge.session import new_work_dir
from tidegauge.sources.filters import filter_by_dates
from tidegauge.sources.warehouse import Warehouse

DAILY_TOTALS = f"""(
    SELECT event_date, dimension, dimension_value,
           {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in dimensions.LOAD_MEASURES)}
    FROM (SELECT *, unnest(['os', 'gender', 'age']) AS dimension,
                 unnest([os, gender, CAST(age AS VARCHAR)]) AS dimension_value
          FROM ({USER_DAY_ACTIVITY_SQL}))
    GROUP BY ALL)"""


def _copy_stored_totals(warehouse: Warehouse) -> str:
    """Copy ``dimension_totals`` so loads leave the source unchanged, and return the copy's path."""
    target_path = new_work_dir(warehouse.spark, "dimension-totals")
    get_totals_table(warehouse.spark, target_path).replace(
        warehouse.table("dimension_totals")
    )
    return target_path


def dimension_cube(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = LOAD_TIME
) -> DataFrame:
    """Compute yesterday's totals by OS, gender and age, as a dry run of the daily load."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    day = as_of.date() - DAY
    return dimensions.daily_totals(
        filter_by_dates(warehouse.feed, [day]),
        filter_by_dates(warehouse.messages, [day]),
    )


DIMENSION_CUBE_SQL = f"""
SELECT * FROM {DAILY_TOTALS} WHERE event_date = DATE '{LOAD_TIME.date()}' - 1
"""


def daily_dimension_load(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = LOAD_TIME
) -> DataFrame:
    """Run the daily load to overwrite yesterday's totals and return the updated table."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    target_path = _copy_stored_totals(warehouse)
    dimension_load.load_yesterday(warehouse, target_path, as_of)
    return get_totals_table(spark, target_path).read()


DAILY_DIMENSION_LOAD_SQL = f"""
SELECT * FROM dimension_totals WHERE event_date <> DATE '{LOAD_TIME.date()}' - 1
UNION ALL {DIMENSION_CUBE_SQL}
"""


def dimension_load_recovery(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = FIRST_LOAD_DAY,
    end_date: dt.date = LAST_LOAD_DAY,
) -> DataFrame:
    """Reload the dates with no successful run in the run log and return the totals table."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    target_path = _copy_stored_totals(warehouse)
    dimension_load.recover(warehouse, target_path, start_date, end_date)
    return get_totals_table(spark, target_path).read()


DIMENSION_LOAD_RECOVERY_SQL = f"""
SELECT * EXCLUDE (is_fresh)
FROM (SELECT *, false AS is_fresh FROM dimension_totals
      UNION ALL SELECT *, true FROM {DAILY_TOTALS})
WHERE is_fresh = (
    event_date BETWEEN DATE '{FIRST_LOAD_DAY}' AND DATE '{LAST_LOAD_DAY}'
    AND event_date + 1 NOT IN (SELECT CAST(scheduled_at AS DATE) FROM job_runs
                               WHERE job = 'dimension_load' AND outcome = 'success'))
"""


def dimension_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history of daily totals into a new table and return it."""
    target_path = new_work_dir(spark, "dimension-totals")
    dimension_load.backfill(Warehouse.in_folder(spark, data_dir), target_path)
    return get_totals_table(spark, target_path).read()


DIMENSION_BACKFILL_SQL = f"SELECT * FROM {DAILY_TOTALS}"


def dimension_late_reload(
    spark: SparkSession, data_dir: str, first_run: dt.datetime = LOAD_TIME
) -> DataFrame:
    """Load totals up to ``first_run``, then load later arrivals and flag the ``reloaded`` dates."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    target_path = new_work_dir(spark, "dimension-totals")
    dimension_load.load_arrivals(warehouse, target_path, until=first_run)
    is_reloaded = col("event_date").isin(
        dimension_load.load_arrivals(warehouse, target_path)
    )
    return (
        get_totals_table(spark, target_path).read().withColumn("reloaded", is_reloaded)
    )


DIMENSION_LATE_RELOAD_SQL = f"""
SELECT *, event_date IN (SELECT {DATE} FROM {ACTIVITY}
                         WHERE ingested_at >= TIMESTAMP '{LOAD_TIME}') AS reloaded
FROM {DAILY_TOTALS}
"""


def dimension_totals_single_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals that count each user once and include messenger-only users."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return dimensions.deduplicated_dimension_totals(warehouse.feed, warehouse.messages)


DIMENSION_TOTALS_SINGLE_COUNT_SQL = f"""
WITH letters AS (
    SELECT * FROM message_actions WHERE user_id IS NOT NULL AND reciever_id IS NOT NULL
), deeds AS (
    SELECT time, user_id, action, NULL AS role FROM feed_actions WHERE user_id IS NOT NULL
    UNION ALL SELECT time, user_id, NULL, 'sender' FROM letters
    UNION ALL SELECT time, reciever_id, NULL, 'receiver' FROM letters
), votes AS (
    SELECT event_date, user_id, dimension, choice, count(*) AS votes
    FROM (SELECT {DATE} AS event_date, user_id, unnest(['os', 'gender', 'age']) AS dimension,
                 unnest([coalesce(os, '0'), {GENDER}, CAST(coalesce(age, 0) AS VARCHAR)]) AS choice
          FROM feed_actions)
    GROUP BY ALL
), chosen AS (
    SELECT * FROM votes QUALIFY row_number() OVER (
        PARTITION BY event_date, user_id, dimension ORDER BY votes DESC, choice) = 1
)
SELECT event_date, dimension, coalesce(choice, 'unknown') AS dimension_value,
       count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
       count(*) FILTER (role = 'sender') AS messages_sent,
       count(*) FILTER (role = 'receiver') AS messages_received
FROM (SELECT *, {DATE} AS event_date, unnest(['os', 'gender', 'age']) AS dimension FROM deeds)
LEFT JOIN chosen USING (event_date, user_id, dimension)
GROUP BY ALL
"""
