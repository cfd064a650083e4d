"""Jobs for the two morning reports and the 15-minute alert check.

Messages go to the outbox under the output directory. Chart data goes to tables alongside it, as one
date-sorted file per run. Charts are written first so they are complete when a report is consumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tidegauge.jobs.summaries import read_first_seen
from tidegauge.operators import reports
from tidegauge.operators.engagement import unpivot_feed_metrics
from tidegauge.operators.outliers import DEFAULT_RULE, AlertRule, filter_alerts
from tidegauge.session import materialize
from tidegauge.sinks.outbox import Outbox
from tidegauge.sinks.partitioned import PartitionedTable
from tidegauge.sources.schemas import get_schema
from tidegauge.sources.warehouse import Warehouse

FEED_REPORT = "feed_report"
APP_REPORT = "app_report"
SLOT_ALERT = "slot_alert"


def chart_path(output: str, topic: str) -> str:
    """Return the path of a report's chart table."""
    return f"{output}/charts/{topic}"


def _publish(
    output: str, topic: str, run_date: dt.date, charts: DataFrame, texts: DataFrame
) -> None:
    spark = charts.sparkSession
    dated_charts = charts.withColumn("run_date", lit(run_date))
    table = PartitionedTable(
        spark,
        chart_path(output, topic),
        get_schema(dated_charts),
        partition_by=["run_date"],
        sort_by=["date", *charts.columns],
        file_per_partition=True,
    )
    table.replace(dated_charts, covering=[run_date])
    report = texts.select(
        lit("report").alias("subject"), col("report_text").alias("text")
    )
    Outbox(spark, output, topic).post(run_date, report.dropna())


def feed_report(sources: Warehouse, output: str, as_of: dt.datetime) -> DataFrame:
    """Publish the feed report for the last eight full days and return its metrics and text."""
    daily_metrics = materialize(reports.recent_feed_metrics(sources.feed, as_of))
    report = reports.with_feed_report_text(daily_metrics)
    _publish(
        output, FEED_REPORT, as_of.date(), unpivot_feed_metrics(daily_metrics), report
    )
    return report


def app_report(
    sources: Warehouse, output: str, as_of: dt.datetime, first_seen: str | None = None
) -> DataFrame:
    """Publish the app-wide audience report and return one row per report line.

    Pass the path of a ``first_seen`` table to avoid a full history scan. That table may be ahead of
    ``as_of``, as on a retry, but is rejected if it is not up to date as of the report's first day.
    """
    start = reports.app_report_start(as_of)
    first_seen_df = (
        read_first_seen(sources.activity, first_seen, start) if first_seen else None
    )
    series = reports.app_series(sources.feed, sources.messages, as_of, first_seen_df)
    kpis = reports.app_kpis(series)
    text = reports.app_report_text(kpis, as_of)
    _publish(output, APP_REPORT, as_of.date(), reports.app_charts(series), text)
    return kpis


def alert_check(
    sources: Warehouse,
    output: str,
    as_of: dt.datetime,
    rule: AlertRule = DEFAULT_RULE,
    dashboard_url: str | None = None,
    same_minutes: bool = False,
) -> DataFrame:
    """Evaluate the ``as_of`` slot, post a message per alerting metric, and return all verdicts."""
    series = reports.current_slot_series(sources.activity, as_of, same_minutes)
    verdicts = materialize(reports.alert_verdicts(series, rule, dashboard_url))
    alerts = filter_alerts(verdicts).select(
        concat(lit(f"{as_of.time()}/"), "name").alias("subject"),
        col("alert_text").alias("text"),
    )
    Outbox(sources.spark, output, SLOT_ALERT).post(as_of.date(), alerts)
    return verdicts
