"""Row filters that support partition pruning and predicate pushdown.

Spark's Parquet reader cannot push down filters on ``timestamp_ntz``. So when a table has the
columns from :func:`build_pruning_columns`, as the date-partitioned copy does, each filter also
constrains those: ``event_date`` prunes partitions, and the other two skip row groups and pages.
A table without them requires a full scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, weekday

from tidegauge.functions.timeparts import (
    SLOT,
    SLOTS_PER_DAY,
    day_of,
    date_range,
    start_of_day,
    moment,
    second_number,
    slot_of_day,
)
from tidegauge.sources.schemas import ARRIVAL_HINT, DAY_PARTITION, SLOT_HINT

TimeRange = tuple[dt.datetime, dt.datetime]


def build_pruning_columns() -> dict[str, Column]:
    """Return expressions that derive the pruning columns from ``time`` and ``ingested_at``."""
    return {
        SLOT_HINT: slot_of_day(),
        ARRIVAL_HINT: second_number("ingested_at"),
        DAY_PARTITION: day_of(),
    }


def filter_signed_in(df: DataFrame) -> DataFrame:
    """Return rows with a non-null ``user_id``."""
    return df.filter(col("user_id").isNotNull())


def before(df: DataFrame, end: dt.datetime) -> DataFrame:
    """Return rows with ``time`` before ``end``."""
    if DAY_PARTITION in df.columns:
        df = df.filter(col(DAY_PARTITION) <= (end - dt.timedelta.resolution).date())
    return df.filter(col("time") < moment(end))


def since(df: DataFrame, start: dt.datetime) -> DataFrame:
    """Return rows with ``time`` at or after ``start``."""
    if DAY_PARTITION in df.columns:
        df = df.filter(col(DAY_PARTITION) >= start.date())
    return df.filter(col("time") >= moment(start))


def filter_by_event_time(
    df: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Return rows with ``time`` in ``[start, end)``."""
    return before(since(df, start), end)


def filter_by_dates(df: DataFrame, dates: Collection[dt.date]) -> DataFrame:
    """Return rows whose ``time`` falls on one of the given dates."""
    if not dates:
        return df.filter(lit(False))
    max_time = dt.datetime.combine(max(dates), dt.time.max)
    in_range = col("time").between(moment(min(dates)), moment(max_time))
    return df.filter(in_range & _get_pruning_column(df, DAY_PARTITION).isin(*dates))


def filter_by_ingest_time(
    df: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Return rows with ``ingested_at`` in ``[start, end)``; None means unbounded."""
    if ARRIVAL_HINT in df.columns:
        bounds = (start or dt.datetime.min, end or dt.datetime.max)
        df = df.filter(
            col(ARRIVAL_HINT).between(*map(second_number, map(moment, bounds)))
        )
    if start is not None:
        df = df.filter(col("ingested_at") >= moment(start))
    if end is not None:
        df = df.filter(col("ingested_at") < moment(end))
    return df


def filter_by_time_ranges(df: DataFrame, ranges: Sequence[TimeRange]) -> DataFrame:
    """Return rows with ``time`` in any of a small number of ``[start, end)`` ranges."""
    if DAY_PARTITION in df.columns:
        dates = {
            day for start, end in ranges for day in date_range(start.date(), end.date())
        }
        df = df.filter(col(DAY_PARTITION).isin(*dates))
    if SLOT_HINT in df.columns:
        slots = {slot for start, end in ranges for slot in _slots_of_day(start, end)}
        df = df.filter(col(SLOT_HINT).isin(*slots))
    return df.filter(_within_any(ranges))


def filter_by_weekly_slot(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return rows before ``as_of`` that share its weekday and slot, across all history."""
    same_weekday = weekday(_get_pruning_column(df, DAY_PARTITION)) == as_of.weekday()
    same_slot = (
        _get_pruning_column(df, SLOT_HINT) == (as_of - start_of_day(as_of)) // SLOT
    )
    return before(df, as_of).filter(same_weekday & same_slot)


def _get_pruning_column(df: DataFrame, name: str) -> Column:
    return col(name) if name in df.columns else build_pruning_columns()[name]


def _slots_of_day(start: dt.datetime, end: dt.datetime) -> set[int]:
    first, last = (
        (ts - start_of_day(start)) // SLOT
        for ts in (start, end - dt.timedelta.resolution)
    )
    return {slot % SLOTS_PER_DAY for slot in range(first, last + 1)}


def _within_any(ranges: Sequence[TimeRange]) -> Column:
    predicates = (
        f"(`time` >= TIMESTAMP_NTZ '{start}' AND `time` < TIMESTAMP_NTZ '{end}')"
        for start, end in ranges
    )
    return expr(" OR ".join(predicates))
