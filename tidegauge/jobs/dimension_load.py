"""Daily, backfill, recovery and incremental loads of totals by os, gender and age.

Each job recomputes whole days from the sources and overwrites their partitions, so reruns and
retries after an interruption never create duplicates.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_sub

from tidegauge.functions.timeparts import DAY, day_of, date_range, start_of_day, moment
from tidegauge.operators.dimensions import SEGMENT, daily_totals
from tidegauge.sinks.catalog import CatalogTable
from tidegauge.sinks.ledger import MarkerStore
from tidegauge.sinks.partitioned import PartitionedTable, get_partition_values
from tidegauge.sources.filters import (
    filter_by_ingest_time,
    before,
    filter_by_dates,
    since,
)
from tidegauge.sources.run_log import DIMENSION_LOAD, filter_successful_runs
from tidegauge.sources.schemas import DIMENSION_TOTALS_SCHEMA
from tidegauge.sources.warehouse import Warehouse, parse_catalog_name

log = logging.getLogger(__name__)


def get_totals_table(
    spark: SparkSession, target: str
) -> PartitionedTable | CatalogTable:
    """Return the nine-column, date-partitioned target table at a path or ``catalog:<table>``."""
    if table_name := parse_catalog_name(target):
        return CatalogTable(spark, table_name, DIMENSION_TOTALS_SCHEMA)
    return PartitionedTable(
        spark, target, DIMENSION_TOTALS_SCHEMA, sort_by=SEGMENT, file_per_partition=True
    )


def _get_ledger(spark: SparkSession, target: str, marker_type: str) -> MarkerStore:
    """Return a job's marker store, kept in the table directory to share the table's lifecycle."""
    name = parse_catalog_name(target)
    table_path = (
        CatalogTable(spark, name, DIMENSION_TOTALS_SCHEMA).location()
        if name
        else target
    )
    return MarkerStore(spark, f"{table_path}/_{marker_type}")


def _load_days(
    feed_df: DataFrame, messages_df: DataFrame, target: str, days: Collection[dt.date]
) -> None:
    totals_df = daily_totals(
        filter_by_dates(feed_df, days), filter_by_dates(messages_df, days)
    )
    written_days = get_totals_table(feed_df.sparkSession, target).replace(
        totals_df, covering=days
    )
    log.info(
        "loaded %d day(s) into %s, %d of them with rows",
        len(days),
        target,
        len(written_days),
    )


def load_yesterday(warehouse: Warehouse, target: str, as_of: dt.datetime) -> dt.date:
    """Overwrite the partition for the day before ``as_of``, or clear it if it has no feed rows."""
    day = as_of.date() - DAY
    _load_days(warehouse.feed, warehouse.messages, target, [day])
    return day


def backfill(
    warehouse: Warehouse,
    target: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> list[dt.date]:
    """Backfill all history, or ``first`` to ``last``, in one pass and return the days written.

    If both bounds are given, days in the range without feed rows are cleared. An open-ended range
    clears nothing, since the target may contain days that the sources no longer retain.
    """

    def filter_to_range(df: DataFrame) -> DataFrame:
        df = since(df, start_of_day(first)) if first else df
        return before(df, start_of_day(last) + DAY) if last else df

    totals_df = daily_totals(
        filter_to_range(warehouse.feed), filter_to_range(warehouse.messages)
    )
    days_to_overwrite = date_range(first, last) if first and last else ()
    written_days = get_totals_table(warehouse.spark, target).replace(
        totals_df, days_to_overwrite
    )
    log.info("backfilled %d day(s) into %s", len(written_days), target)
    return written_days


def find_pending_days(
    job_runs_df: DataFrame, first: dt.date, last: dt.date
) -> list[dt.date]:
    """Return the days from ``first`` to ``last`` whose scheduled next-day load never succeeded."""
    loaded_df = filter_successful_runs(job_runs_df, DIMENSION_LOAD).select(
        date_sub(day_of("scheduled_at"), 1).alias("event_date")
    )
    loaded_days = get_partition_values(
        loaded_df.filter(col("event_date").between(first, last))
    )
    return sorted(set(date_range(first, last)).difference(loaded_days))


def recover(
    warehouse: Warehouse,
    target: str,
    first: dt.date,
    last: dt.date,
    days_per_pass: int = 31,
) -> list[dt.date]:
    """Load the days with no successful load in the run log and return those loaded by this call.

    Days are checkpointed as soon as they are fully written, so a restart resumes with the
    remaining days and loses at most one pass of work.
    """
    marker_store = _get_ledger(warehouse.spark, target, "recovered")
    recovered_days = marker_store.entries()
    missing_days = find_pending_days(warehouse.table("job_runs"), first, last)
    pending_days = [
        day for day in missing_days if day.isoformat() not in recovered_days
    ]
    for offset in range(0, len(pending_days), days_per_pass):
        days = pending_days[offset : offset + days_per_pass]
        _load_days(warehouse.feed, warehouse.messages, target, days)
        for day in days:
            marker_store.record(day.isoformat())
    return pending_days


def load_arrivals(
    warehouse: Warehouse, target: str, until: dt.datetime | None = None
) -> list[dt.date]:
    """Reload and return the event dates with rows ingested since the last call.

    Only rows ingested before ``until`` are included; the default is all available rows. After the
    write, the latest ingestion time is saved as a high watermark along with its row count, so the
    next call also detects new rows with that same timestamp. This assumes the source appends rows
    in ``ingested_at`` order; if that is not guaranteed, pass an ``until`` safely in the past.
    """
    marker_store = _get_ledger(warehouse.spark, target, "loaded_until")
    watermark, count_at_watermark = max(
        map(_parse_watermark, marker_store.entries()), default=(dt.datetime.min, 0)
    )
    daily_stats = (
        filter_by_ingest_time(warehouse.activity, watermark, until)
        .groupBy(day_of())
        .agg(F.max("ingested_at"), count_if(col("ingested_at") == moment(watermark)))
        .collect()
    )
    has_new_ties = (
        sum(tie_count for _, _, tie_count in daily_stats) > count_at_watermark
    )
    days = sorted(
        day
        for day, max_ingested_at, _ in daily_stats
        if max_ingested_at > watermark or has_new_ties
    )
    if not days:
        log.info("no arrivals since %s", watermark)
        return []
    # Advance the watermark only to the latest ingestion time, since ``until`` may be in the future.
    watermark = max(max_ingested_at for _, max_ingested_at, _ in daily_stats)
    end = watermark + dt.timedelta.resolution
    count_at_watermark = filter_by_ingest_time(
        warehouse.activity, watermark, end
    ).count()
    _load_days(
        filter_by_ingest_time(warehouse.feed, end=end),
        filter_by_ingest_time(warehouse.messages, end=end),
        target,
        days,
    )
    marker_store.record(f"{watermark.isoformat()} {count_at_watermark}")
    return days


def _parse_watermark(entry: str) -> tuple[dt.datetime, int]:
    timestamp, _, row_count = entry.partition(" ")
    return dt.datetime.fromisoformat(timestamp), int(row_count or 0)
