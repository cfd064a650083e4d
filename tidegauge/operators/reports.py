"""Metrics, chart data and message text for the daily feed and app reports and the alert job."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    element_at,
    extract,
    format_string,
    greatest,
    lead,
    lit,
    minute,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tidegauge.functions.measures import (
    ADS,
    ORGANIC,
    ctr,
    is_feed,
    likes,
    sum_columns,
    views,
)
from tidegauge.functions.ratios import relative_change
from tidegauge.functions.text import format_count, format_decimal, format_percent
from tidegauge.functions.timeparts import (
    DAY,
    SLOT_MINUTES,
    day_of,
    start_of_day,
    monday,
    floor_to_slot,
    week_parts,
)
from tidegauge.operators import audience
from tidegauge.operators.engagement import daily_feed_metrics
from tidegauge.operators.outliers import (
    DEFAULT_RULE,
    NONE,
    AlertRule,
    classify_outliers,
)
from tidegauge.operators.slots import slot_metrics
from tidegauge.session import materialize, materialize_with_summary
from tidegauge.sources.filters import (
    before,
    filter_by_event_time,
    filter_by_weekly_slot,
    filter_signed_in,
    since,
)
from tidegauge.sources.warehouse import build_activity_log

# Yesterday and the week before it.
REPORT_DAYS = 8

# App report labels, in display order. Counts are compared with the previous period; shares are not.
COUNT_LABELS = {
    "mau": "Monthly users",
    "wau": "Weekly users",
    "dau": "Daily users",
    "new_ads": "New users from ads",
    "new_organic": "New organic users",
}
SHARE_LABELS = {
    "sticky_factor": "Sticky factor",
    "feed_share": "Share using the feed",
    "message_share": "Share using the messenger",
}
KPI_LABELS = {**COUNT_LABELS, **SHARE_LABELS}

COUNT_CHARTS = ("dau", "new_ads", "new_organic")
SHARE_CHARTS = ("feed_share", "message_share")
FEED_CHARTS = ("feed_dau", "views", "likes", "ctr")
HISTORY_SERIES = ("mau", "wau", *FEED_CHARTS, *COUNT_CHARTS, *SHARE_CHARTS)


def recent_feed_metrics(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Compute daily feed metrics for the eight full days before ``as_of``."""
    today = start_of_day(as_of)
    return daily_feed_metrics(
        filter_by_event_time(feed, today - REPORT_DAYS * DAY, today)
    )


def with_feed_report_text(daily_metrics: DataFrame) -> DataFrame:
    """Add ``report_text`` to the latest row of the daily feed metrics; it is null on the others."""
    text = format_string(
        "Feed report for %s\nDAU: %s\nViews: %s\nLikes: %s\nCTR: %s",
        col("date").cast("string"),
        format_count(col("dau")),
        format_count(col("views")),
        format_count(col("likes")),
        format_percent(bround("ctr", 3)),
    )
    latest_date = daily_metrics.agg(F.max("date")).scalar()
    return daily_metrics.withColumn(
        "report_text", when(col("date") == latest_date, text)
    )


def app_report_start(as_of: dt.datetime) -> dt.datetime:
    """Return the start of the app report's daily and weekly series.

    This is the Monday of the week containing the date eight days before ``as_of``.
    """
    return monday(as_of - REPORT_DAYS * DAY)


def app_series(
    feed: DataFrame,
    messages: DataFrame,
    as_of: dt.datetime,
    first_seen: DataFrame | None = None,
) -> DataFrame:
    """Compute and materialize all eight app report series as ``kpi``, ``date`` and ``value``.

    MAU, WAU and stickiness cover only the feed; the other series cover the whole app. The current
    day, week and month are included even though they are incomplete.

    Each table is scanned once. The scan covers the full history to identify new users, unless
    ``first_seen`` provides every user first seen before the report's start. Older months are
    counted only if the current or previous month has no users to compare.
    """
    report_start = app_report_start(as_of)
    prev_month_start = start_of_day(as_of.replace(day=1) - DAY).replace(day=1)
    lookback_start = min(
        prev_month_start, start_of_day(as_of - audience.STICKINESS_DAYS * DAY)
    )
    activity = filter_signed_in(before(build_activity_log(feed, messages), as_of))
    if first_seen is None:
        compacted_activity = _compact_activity(
            activity, greatest(day_of(), lit(lookback_start.date() - DAY))
        )
        first_seen = audience.first_seen(compacted_activity)
    else:
        compacted_activity = _compact_activity(
            since(activity, lookback_start), day_of()
        )
        existing_users = first_seen.filter(col("reg_day") < report_start.date())
        first_seen = audience.merge_first_seen(
            existing_users, audience.first_seen(compacted_activity)
        )
    feed_activity = compacted_activity.filter(is_feed())
    series_dfs = [
        _unpivot_series(
            audience.monthly_users(since(feed_activity, prev_month_start)), "mau"
        ),
        _unpivot_series(
            audience.weekly_users(since(feed_activity, report_start)), "wau"
        ),
        _unpivot_series(audience.sticky_factor(feed_activity, as_of), "sticky_factor"),
        _daily_series(
            since(compacted_activity, report_start),
            first_seen.filter(col("reg_day") >= report_start.date()),
        ),
    ]
    series, summary = materialize_with_summary(
        reduce(DataFrame.unionByName, series_dfs), months=count_if(col("kpi") == "mau")
    )
    if summary["months"] == 2:
        return series
    historical_mau = audience.monthly_users(
        filter_signed_in(before(feed, prev_month_start))
    )
    return series.unionByName(materialize(_unpivot_series(historical_mau, "mau")))


def series_history(activity: DataFrame) -> DataFrame:
    """Compute the full history of both reports' series as ``kpi``, ``date`` and ``value``."""
    compacted_activity = _compact_activity(activity, day_of())
    feed_activity = compacted_activity.filter(is_feed())
    feed_metrics = (
        feed_activity.groupBy(day_of().alias("date"))
        .agg(
            count_distinct("user_id").alias("feed_dau"),
            *sum_columns(["views", "likes"]),
        )
        .withColumn("ctr", ctr())
    )
    series_dfs = [
        _unpivot_series(audience.monthly_users(feed_activity), "mau"),
        _unpivot_series(audience.weekly_users(feed_activity), "wau"),
        _unpivot_series(feed_metrics, *FEED_CHARTS),
        _daily_series(compacted_activity, audience.first_seen(compacted_activity)),
    ]
    return reduce(DataFrame.unionByName, series_dfs)


def _compact_activity(activity: DataFrame, day: Column) -> DataFrame:
    """Aggregate activity to the latest ``time``, views and likes per user, day, origin and source.

    This preserves distinct user counts over whole days or from any given timestamp onward.
    """
    grouped = activity.groupBy("user_id", "origin", "source", day.alias("day"))
    return materialize(
        grouped.agg(F.max("time").alias("time"), views(), likes()).drop("day")
    )


def _daily_series(activity: DataFrame, first_seen: DataFrame) -> DataFrame:
    daily_metrics = audience.app_shares(activity).withColumnsRenamed(
        {"dt": "date", "users": "dau"}
    )
    new_user_counts = audience.new_users(
        first_seen.filter(col("source").isin(ADS, ORGANIC))
    ).select(
        col("reg_day").alias("date"),
        concat(lit("new_"), "source").alias("kpi"),
        col("cnt").cast("double").alias("value"),
    )
    return _unpivot_series(daily_metrics, "dau", *SHARE_CHARTS).unionByName(
        new_user_counts
    )


def _unpivot_series(metrics: DataFrame, *kpi_names: str) -> DataFrame:
    value_cols = [col(name).cast("double").alias(name) for name in kpi_names]
    return metrics.unpivot("date", value_cols, "kpi", "value")


def _recency_rank() -> Column:
    """Rank each KPI's periods by date descending, starting at 1 for the latest."""
    return row_number().over(Window.partitionBy("kpi").orderBy(desc("date")))


def _line_number() -> Column:
    return array_position(lit(list(KPI_LABELS)), col("kpi")).cast("int")


def app_kpis(series: DataFrame) -> DataFrame:
    """Return each KPI's latest value, period-over-period change (counts only) and report line."""
    is_count = col("kpi").isin(*COUNT_LABELS)
    prev_period_value = lead("value").over(
        Window.partitionBy("kpi").orderBy(desc("date"))
    )
    current = col("current_value")
    previous = col("previous_value")
    label = element_at(lit(list(KPI_LABELS.values())), _line_number())
    comparison_text = format_string(
        ", previously %s, change %s",
        format_decimal(previous, digits=0),
        format_percent(col("rel_change")),
    )
    report_line = concat(
        label,
        lit(": "),
        when(is_count, format_decimal(current, digits=0)).otherwise(
            format_percent(current)
        ),
        when(previous.isNotNull(), comparison_text).otherwise(""),
    )
    return (
        series.withColumns(
            {
                "recency": _recency_rank(),
                "previous_value": when(is_count, prev_period_value),
            }
        )
        .filter(col("recency") == 1)
        .withColumnsRenamed({"date": "period_start", "value": "current_value"})
        .select("kpi", "period_start", current, previous)
        .withColumn("rel_change", relative_change(current, previous))
        .withColumn("report_line", report_line)
    )


def app_report_text(kpis: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return one row of ``report_date`` and ``report_text``, or no rows if there are no KPIs.

    The report date is the latest day with active users, or ``as_of`` if there is no recent DAU.
    """
    latest_date = F.max(when(col("kpi") == "dau", col("period_start")))
    lines = sort_array(collect_list(struct(_line_number(), "report_line")))[
        "report_line"
    ]
    heading = concat(lit("App report for "), col("report_date").cast("string"))
    return (
        kpis.agg(
            coalesce(latest_date, lit(as_of.date())).alias("report_date"),
            lines.alias("lines"),
        )
        .filter(size("lines") > 0)
        .select("report_date", concat_ws("\n", heading, "lines").alias("report_text"))
    )


def app_charts(series: DataFrame) -> DataFrame:
    """Build chart data: DAU and new users by weekday and week, and the last eight days' shares."""
    kpi = col("kpi")
    is_recent_share = kpi.isin(*SHARE_CHARTS) & (col("recency") <= REPORT_DAYS)
    return (
        series.withColumn("recency", _recency_rank())
        .filter(kpi.isin(*COUNT_CHARTS) | is_recent_share)
        .withColumns(week_parts("date"))
        .withColumnsRenamed({"kpi": "chart", "value": "chart_value"})
        .select("chart", "date", "day_of_week", "iso_week", "chart_value")
    )


def current_slot_series(
    activity: DataFrame, as_of: dt.datetime, same_minutes: bool = False
) -> DataFrame:
    """Compute the five metrics for the partial slot at ``as_of`` and the same slot in prior weeks.

    A run ten minutes into a slot compares ten minutes of data with fifteen, which masks spikes and
    exaggerates drops. With ``same_minutes``, prior weeks' slots are truncated at the same offset.
    """
    slot_events = filter_by_weekly_slot(activity, as_of)
    if same_minutes:
        offset_seconds = minute("time") % SLOT_MINUTES * 60 + extract(
            lit("second"), "time"
        )
        slot_events = slot_events.filter(
            offset_seconds < (as_of - floor_to_slot(as_of)).total_seconds()
        )
    return slot_metrics(slot_events)


def alert_text(dashboard_url: str | None = None) -> Column:
    """Format a classified slot's alert with its values, severity and an optional dashboard link."""
    text = format_string(
        "Metric %s: current value %s, median %s, deviation %s.\nA %s outlier in the slot from %s.",
        "name",
        format_decimal(col("metric")),
        format_decimal(col("median")),
        format_percent(col("med_diff"), digits=2),
        "severity",
        col("slot_start").cast("string"),
    )
    return concat(text, lit(f"\nDashboard: {dashboard_url}")) if dashboard_url else text


def alert_verdicts(
    series: DataFrame, rule: AlertRule = DEFAULT_RULE, dashboard_url: str | None = None
) -> DataFrame:
    """Classify each metric's latest slot and add ``alert_text`` for outliers.

    If a metric's source table has no rows in the current slot, its latest slot comes from an
    earlier week. The alert text includes the slot's start time to make this visible.
    """
    return (
        classify_outliers(series, rule)
        .withColumn("latest", F.max("slot_start").over(Window.partitionBy("name")))
        .filter(col("slot_start") == col("latest"))
        .drop("latest")
        .withColumn(
            "alert_text", when(col("severity") != NONE, alert_text(dashboard_url))
        )
    )
