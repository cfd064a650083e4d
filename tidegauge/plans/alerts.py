"""15-minute slot metrics, alert checks and alert analysis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.timeparts import floor_to_slot, slot_parts
from tidegauge.jobs import reporting
from tidegauge.operators import alert_analysis, outliers, reports, slots
from tidegauge.operators.dimensions import SEGMENT
from tidegauge.plans.defaults import ALERT_TIME
from tidegauge.plans.shared_sql import (
    ACTIVITY,
    CTR,
    GENDER,
    LIKES,
    SLOT,
    VIEWS,
    ratio_sql,
)
from tidegauge.session import new_work_dir
from tidegauge.sources.warehouse import Warehouse

ALERT_SLOT = f"TIMESTAMP '{floor_to_slot(ALERT_TIME)}'"
SEASON_PARTS = """CAST(isodow(slot_start) AS INT) AS week_day,
    CAST(hour(slot_start) AS INT) AS hour, CAST(minute(slot_start) AS INT) AS minute"""
FENCES = """nullif(q3 - q1, 'NaN') AS iqr,
    q1 - 1.5 * iqr AS inner_fence_le, q3 + 1.5 * iqr AS inner_fence_ue,
    q1 - 3 * iqr AS outer_fence_le, q3 + 3 * iqr AS outer_fence_ue"""


def _season_key_sql(slot_start: str) -> str:
    return f"strftime({slot_start}, '%a %H:%M')"


def _quartiles_sql(values: str) -> str:
    """Build SQL for ``q1`` and ``q3`` of a sorted list. Infinity propagates when interpolating."""

    def quantile_sql(quantile: float) -> str:
        position = f"((len({values}) - 1) * CAST({quantile} AS DOUBLE))"
        low, high = (
            f"{values}[CAST({func}({position}) AS INT) + 1]"
            for func in ("floor", "ceil")
        )
        return f"""CASE WHEN isinf({high}) THEN {high}
                        ELSE {low} * (1 - {position} % 1) + {high} * ({position} % 1) END"""

    return f"{quantile_sql(0.25)} AS q1, {quantile_sql(0.75)} AS q3"


def _is_outlier_sql(factor: str, min_diff: str) -> str:
    return f"""(abs(med_diff) >= {min_diff} - 1e-9 AND isfinite(q3)
                AND greatest(q1 - metric, metric - q3) >= {factor} * (q3 - q1) - 1e-9)"""


def metrics_sql(activity: str = ACTIVITY, keys: str = "") -> str:
    """Build SQL for the five slot metrics, grouped by ``keys`` (each followed by a comma)."""
    definitions = [
        ("dau", "count(DISTINCT user_id)", "true"),
        ("likes count", LIKES, "origin = 'feed'"),
        ("views count", VIEWS, "origin = 'feed'"),
        ("ctr", CTR, "origin = 'feed'"),
        ("messages count", "count(user_id)", "origin = 'message'"),
    ]
    selects = (
        f"""SELECT {keys} '{name}' AS name, {SLOT} AS slot_start, CAST({value} AS DOUBLE) AS metric
            FROM counted WHERE {condition} GROUP BY ALL"""
        for name, value, condition in definitions
    )
    return f"(WITH counted AS {activity} {' UNION ALL '.join(selects)})"


def classify_outliers_sql(activity: str = ACTIVITY, keys: str = "") -> str:
    """Extend :func:`metrics_sql` with each slot's quartiles, median and severity."""
    return f"""(
    WITH histories AS (
        SELECT *, list_sort(list(metric) FILTER (metric IS NOT NULL) OVER series) AS history,
               CASE WHEN count(*) FILTER (isfinite(metric)) OVER (series ROWS 6 PRECEDING) = 7
                    THEN median(metric) OVER (series ROWS 6 PRECEDING) END AS median
        FROM {metrics_sql(activity, keys)}
        WINDOW series AS (PARTITION BY {keys} name, {_season_key_sql("slot_start")} ORDER BY slot_start)
    ), baselines AS (
        SELECT *, {_quartiles_sql("history")}, {ratio_sql("metric", "median")} - 1 AS med_diff
        FROM histories
    )
    SELECT *, CASE WHEN {_is_outlier_sql("3", "0.5")} THEN 'probable'
                   WHEN {_is_outlier_sql("1.5", "0.5")} THEN 'possible' ELSE 'none' END AS severity
    FROM baselines)"""


ALERT_SLOT_ACTIVITY = f"""(
    SELECT * FROM {ACTIVITY}
    WHERE time < TIMESTAMP '{ALERT_TIME}' AND {_season_key_sql(SLOT)} = {_season_key_sql(ALERT_SLOT)})"""


def _load_slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return slots.slot_metrics(Warehouse.in_folder(spark, data_dir).activity)


def slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five monitored metrics for every historical slot, in long format."""
    return _load_slot_metrics(spark, data_dir).select(
        "name", "slot_start", *slot_parts(), "metric"
    )


SLOT_METRICS_SQL = (
    f"SELECT name, slot_start, {SEASON_PARTS}, metric FROM {metrics_sql()}"
)


def slot_alert_check(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = ALERT_TIME
) -> DataFrame:
    """Run the alert check, comparing the current slot with the same slot in previous weeks."""
    output_dir = new_work_dir(spark, "slot-alert")
    return reporting.alert_check(
        Warehouse.in_folder(spark, data_dir), output_dir, as_of
    )


ALERT_TEXT = """
    printf('Metric %s: current value %.2f, median %.2f, deviation %s.', name, metric, median,
           CASE WHEN isinf(med_diff) THEN 'inf' ELSE printf('%.2f%%', med_diff * 100) END)
    || chr(10) || 'A ' || severity || ' outlier in the slot from ' || slot_start || '.'"""
SLOT_ALERT_CHECK_SQL = f"""
SELECT name, slot_start, metric, q1, q3, median, med_diff, severity,
       CASE WHEN severity <> 'none' THEN {ALERT_TEXT} END AS alert_text
FROM {classify_outliers_sql(ALERT_SLOT_ACTIVITY)}
QUALIFY slot_start = max(slot_start) OVER (PARTITION BY name)
"""


def slot_pace_check(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = ALERT_TIME
) -> DataFrame:
    """Evaluate alerts with each week's slot truncated to the elapsed time of the current slot."""
    activity = Warehouse.in_folder(spark, data_dir).activity
    series = reports.current_slot_series(activity, as_of, same_minutes=True)
    return reports.alert_verdicts(series).drop("alert_text")


SAME_MINUTES_ACTIVITY = f"""(
    SELECT * FROM {ALERT_SLOT_ACTIVITY}
    WHERE time - {SLOT} < TIMESTAMP '{ALERT_TIME}' - {ALERT_SLOT})"""
SLOT_PACE_CHECK_SQL = f"""
SELECT name, slot_start, metric, q1, q3, median, med_diff, severity
FROM {classify_outliers_sql(SAME_MINUTES_ACTIVITY)}
QUALIFY slot_start = max(slot_start) OVER (PARTITION BY name)
"""


def slot_outlier_stats(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = ALERT_TIME
) -> DataFrame:
    """Return each week's value, IQR fences and rolling median for one alert run."""
    activity = Warehouse.in_folder(spark, data_dir).activity
    return outliers.compute_outlier_stats(reports.current_slot_series(activity, as_of))


SLOT_OUTLIER_STATS_SQL = f"""
WITH judged AS {classify_outliers_sql(ALERT_SLOT_ACTIVITY)}
SELECT *, {FENCES}
FROM (SELECT name, slot_start, metric, median, med_diff FROM judged)
JOIN (SELECT name, q1, q3 FROM judged QUALIFY slot_start = max(slot_start) OVER (PARTITION BY name))
USING (name)
"""


def seasonal_slot_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's IQR fences per weekday and 15-minute slot."""
    return outliers.seasonal_fences(_load_slot_metrics(spark, data_dir))


SEASONAL_SLOT_FENCES_SQL = f"""
SELECT * EXCLUDE (history), {_quartiles_sql("history")}, {FENCES}
FROM (SELECT name, {SEASON_PARTS}, count(*) AS observations, list_sort(list(metric)) AS history
      FROM {metrics_sql()} WHERE metric IS NOT NULL GROUP BY ALL)
"""


def trimmed_slot_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles of each series after iteratively removing outliers."""
    return outliers.trimmed_fences(_load_slot_metrics(spark, data_dir))


TRIMMED_SLOT_FENCES_SQL = f"""
WITH RECURSIVE trimming AS (
    SELECT name, {SEASON_PARTS}, count(*) AS observations, list_sort(list(metric)) AS left_over,
           0 AS passes
    FROM {metrics_sql()} WHERE isfinite(metric) GROUP BY ALL
    UNION ALL
    SELECT name, week_day, hour, minute, observations, inside, passes + 1
    FROM (SELECT *, [x FOR x IN left_over IF greatest(q1 - x, x - q3) <= 1.5 * (q3 - q1) + 1e-9]
                        AS inside
          FROM (SELECT *, {_quartiles_sql("left_over")} FROM trimming))
    WHERE len(inside) < len(left_over)
)
SELECT name, week_day, hour, minute, observations, len(left_over) AS kept, passes AS rounds,
       {_quartiles_sql("left_over")}
FROM trimming QUALIFY passes = max(passes) OVER (PARTITION BY name, week_day, hour, minute)
"""


def slot_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alert rule on every historical slot, without lookahead."""
    return outliers.classify_outliers(_load_slot_metrics(spark, data_dir)).drop(
        "med_diff"
    )


SLOT_ALERT_BACKTEST_SQL = f"""
SELECT name, slot_start, metric, q1, q3, median, severity FROM {classify_outliers_sql()}
"""


def segment_slot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts per os and per source, which the overall metrics can mask."""
    feed = Warehouse.in_folder(spark, data_dir).feed
    classified = outliers.classify_outliers(
        slots.segment_slot_metrics(feed, ["os", "source"]), by=SEGMENT
    )
    return outliers.filter_alerts(classified).drop("q1", "q3", "med_diff")


SEGMENT_ACTIVITY = """(
    SELECT *, 'feed' AS origin, unnest(['os', 'source']) AS dimension,
           unnest([os, source]) AS dimension_value
    FROM feed_actions)"""
SEGMENT_SLOT_ALERTS_SQL = f"""
SELECT dimension, dimension_value, name, slot_start, metric, median, severity
FROM {classify_outliers_sql(SEGMENT_ACTIVITY, "dimension, dimension_value,")} WHERE severity <> 'none'
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alerts into episodes."""
    return alert_analysis.merge_alert_episodes(
        outliers.classify_outliers(_load_slot_metrics(spark, data_dir))
    )


ALERT_EPISODES_SQL = f"""
WITH alerts AS (
    SELECT *, lag(slot_start) OVER (PARTITION BY name ORDER BY slot_start)
                  IS DISTINCT FROM slot_start - INTERVAL 15 MINUTE AS opens
    FROM {classify_outliers_sql()} WHERE severity <> 'none'
)
SELECT name, first_slot, max(slot_start) AS last_slot, count(*) AS slots,
       count(*) FILTER (severity = 'probable') AS probable_slots
FROM (SELECT *, max(slot_start) FILTER (opens) OVER (PARTITION BY name ORDER BY slot_start)
                    AS first_slot
      FROM alerts)
GROUP BY ALL
"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical alerts, and those confirmed by an incident, over a grid of thresholds."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    classified = outliers.classify_outliers(slots.slot_metrics(warehouse.activity))
    return alert_analysis.threshold_sweep(
        classified, warehouse.table("incident_labels")
    )


IS_INCIDENT = """EXISTS (
    SELECT 1 FROM incident_labels
    WHERE started_at <= slot_start + INTERVAL 450 SECOND
      AND slot_start + INTERVAL 450 SECOND < ended_at)"""
ALERT_THRESHOLD_SWEEP_SQL = f"""
WITH labelled AS (SELECT *, {IS_INCIDENT} AS is_incident FROM {classify_outliers_sql()}),
by_factor AS (SELECT *, unnest(CAST([1, 1.5, 2, 3] AS DOUBLE[])) AS factor FROM labelled),
grid AS (SELECT *, unnest(CAST([0.25, 0.5, 1] AS DOUBLE[])) AS min_diff FROM by_factor)
SELECT name, factor, min_diff, count(*) FILTER {_is_outlier_sql("factor", "min_diff")} AS alerts,
       count(*) FILTER (is_incident AND {_is_outlier_sql("factor", "min_diff")}) AS confirmed
FROM grid GROUP BY ALL
"""


def alert_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged alert run using the data available when it started."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return alert_analysis.replay_runs(warehouse.activity, warehouse.table("job_runs"))


ACTIVITY_SEEN_BY_RUNS = f"""(
    SELECT *, time_bucket(INTERVAL 15 MINUTE, started_at) AS run_slot
    FROM job_runs JOIN {ACTIVITY}
      ON {_season_key_sql(SLOT)} = {_season_key_sql("time_bucket(INTERVAL 15 MINUTE, started_at)")}
    WHERE job = 'slot_alert' AND outcome = 'success'
      AND time < started_at AND ingested_at < started_at)"""
ALERT_RUN_REPLAY_SQL = f"""
SELECT run_id, name, slot_start, metric, median, severity
FROM {classify_outliers_sql(ACTIVITY_SEEN_BY_RUNS, "run_id, run_slot,")} WHERE slot_start = run_slot
"""


def alert_segment_drilldown(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = ALERT_TIME
) -> DataFrame:
    """Break down the current slot's change in views by os, gender, age and source."""
    return alert_analysis.segment_drilldown(
        Warehouse.in_folder(spark, data_dir).feed, as_of
    )


ALERT_SEGMENT_DRILLDOWN_SQL = f"""
WITH counted AS (
    SELECT dimension, dimension_value, count(*) FILTER (back = 0) AS current_views,
           count(*) FILTER (back > 0) AS earlier, 6 * current_views - earlier AS sixths
    FROM (SELECT back, unnest(['os', 'gender', 'age', 'source']) AS dimension,
                 unnest([os, {GENDER}, CAST(age AS VARCHAR), source]) AS dimension_value
          FROM feed_actions JOIN range(7) weeks(back)
            ON time + back * INTERVAL 7 DAY >= {ALERT_SLOT}
           AND time + back * INTERVAL 7 DAY < TIMESTAMP '{ALERT_TIME}'
          WHERE action = 'view')
    GROUP BY 1, 2
)
SELECT dimension, dimension_value, current_views, earlier / 6 AS usual_views, sixths / 6 AS delta,
       sixths / nullif(sum(sixths) OVER (PARTITION BY dimension), 0) AS delta_share,
       CAST(rank() OVER (PARTITION BY dimension ORDER BY abs(sixths) DESC) AS INT) AS delta_rank
FROM counted
"""


def silent_slot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of slots with no feed rows or no message rows."""
    return slots.find_activity_gaps(Warehouse.in_folder(spark, data_dir).activity)


SILENT_SLOT_GAPS_SQL = f"""
WITH busy AS (SELECT DISTINCT origin, {SLOT} AS slot FROM {ACTIVITY})
SELECT this.origin, this.slot + INTERVAL 15 MINUTE AS gap_start, later.slot AS gap_end,
       date_diff('minute', this.slot, later.slot) // 15 - 1 AS slots
FROM busy this ASOF JOIN busy later ON this.origin = later.origin AND this.slot < later.slot
WHERE slots > 0
"""
