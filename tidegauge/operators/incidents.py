"""Match time slots to on-call incident tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    lit,
    month,
    sequence,
    struct,
    year,
)

from tidegauge.functions.timeparts import SLOT


def _month_number(timestamp: Column) -> Column:
    return year(timestamp) * 12 + month(timestamp)


def with_incident_flag(slots: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``is_incident``, true if the slot's midpoint falls within a closed ticket's interval.

    Tickets are bucketed into every month they overlap, which turns the range join into an equi-join
    that preserves one row per slot. Tickets are filed manually, so each month's array stays small.
    """
    start = col("started_at")
    end = col("ended_at")
    intervals_by_month = (
        tickets.filter(start < end)
        .withColumn(
            "month", explode(sequence(_month_number(start), _month_number(end)))
        )
        .groupBy("month")
        .agg(collect_set(struct(start, end)).alias("spans"))
    )
    midpoint = col("slot_start") + lit(SLOT / 2)
    is_incident = exists(
        "spans",
        lambda span: (span["started_at"] <= midpoint) & (midpoint < span["ended_at"]),
    )
    return (
        slots.withColumn("month", _month_number(midpoint))
        .join(intervals_by_month, "month", "left")
        .select(*slots.columns, coalesce(is_incident, lit(False)).alias("is_incident"))
    )
