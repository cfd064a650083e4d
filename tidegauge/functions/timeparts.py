"""Helpers for bucketing timezone-naive timestamps into days, weeks, months and 15-minute slots.

None of these depend on the session time zone, so results are the same in every time zone and
across daylight saving transitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    hour,
    lit,
    minute,
    trunc,
    weekday,
    weekofyear,
    window,
)

SLOT_MINUTES = 15
SLOT = dt.timedelta(minutes=SLOT_MINUTES)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)
WEEK = dt.timedelta(weeks=1)
SLOTS_PER_DAY = DAY // SLOT
SLOTS_PER_WEEK = WEEK // SLOT

# The epoch is midnight on a Monday, so a modulo gives a slot's index within its day or week.
SLOT_EPOCH = dt.datetime.min


def start_of_day(day: dt.date) -> dt.datetime:
    """Return midnight at the start of ``day``."""
    return dt.datetime(day.year, day.month, day.day)


def monday(day: dt.date) -> dt.datetime:
    """Return Monday 00:00 of the week containing ``day``."""
    return start_of_day(day) - day.weekday() * DAY


def floor_to_slot(time: dt.datetime) -> dt.datetime:
    """Round ``time`` down to the start of its slot."""
    return time - (time - SLOT_EPOCH) % SLOT


def date_range(start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + offset * DAY for offset in range((end_date - start_date).days + 1)
    ]


def moment(value: dt.date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def day_of(time: Column | str = "time") -> Column:
    """Cast a timestamp to a date."""
    return _to_column(time).cast("date")


def week_of(time: Column | str = "time") -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return trunc(day_of(time), "week")


def month_of(time: Column | str = "time") -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(time), "month")


def slot_window(time: Column | str = "time") -> Column:
    """Return a timestamp's slot as a tumbling window. Spark allows one per select or groupBy."""
    return window(time, f"{SLOT_MINUTES} minutes")


def slot_of(time: Column | str = "time") -> Column:
    """Return the start of a timestamp's :func:`slot_window`."""
    return slot_window(time)["start"]


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds as an exact decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")


def slot_number(time: Column | str = "slot_start") -> Column:
    """Return the number of whole slots since :data:`SLOT_EPOCH`."""
    return call_function("div", _to_column(time) - moment(SLOT_EPOCH), lit(SLOT))


def slot_of_week(time: Column | str = "slot_start") -> Column:
    """Return the slot index within the week, from 0 (Monday 00:00) to 671."""
    return slot_number(time) % SLOTS_PER_WEEK


def slot_of_day(time: Column | str = "time") -> Column:
    """Return the slot index within the day, from 0 to 95."""
    return (slot_number(time) % SLOTS_PER_DAY).cast("int")


def second_number(time: Column | str) -> Column:
    """Return the number of whole seconds since :data:`SLOT_EPOCH`."""
    return (_to_column(time) - moment(SLOT_EPOCH)).cast("long")


def week_day(time: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(time) + 1


def slot_parts(slot_start_col: str = "slot_start") -> list[Column]:
    """Return a slot's weekly seasonality key: ``week_day``, ``hour`` and ``minute``."""
    return [
        week_day(slot_start_col).alias("week_day"),
        hour(slot_start_col).alias("hour"),
        minute(slot_start_col).alias("minute"),
    ]


def week_parts(date_col: str) -> dict[str, Column]:
    """Return a date's ``day_of_week`` and ``iso_week`` expressions for ``withColumns``."""
    return {"day_of_week": week_day(date_col), "iso_week": weekofyear(date_col)}
