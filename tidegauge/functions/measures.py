"""Domain constants, predicates and base aggregates shared by most metrics.

String comparisons are exact: ``'View'`` and ``'view '`` do not count as views.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tidegauge.functions.ratios import ratio

# Values of the ``origin``, ``action`` and ``source`` columns.
FEED, MESSAGE = "feed", "message"
VIEW, LIKE = "view", "like"
ADS, ORGANIC = "ads", "organic"


def is_view() -> Column:
    """Return a predicate that matches views."""
    return col("action") == VIEW


def is_like() -> Column:
    """Return a predicate that matches likes."""
    return col("action") == LIKE


def is_feed() -> Column:
    """Return a predicate that matches feed rows in the activity log."""
    return col("origin") == FEED


def is_message() -> Column:
    """Return a predicate that matches sent messages in the activity log."""
    return col("origin") == MESSAGE


def views() -> Column:
    """Count view events, aliased as ``views``."""
    return count_if(is_view()).alias("views")


def likes() -> Column:
    """Count like events, aliased as ``likes``."""
    return count_if(is_like()).alias("likes")


def activity_flags() -> dict[str, Column]:
    """Return a non-null boolean flag for each of the four base counts of the activity log."""
    return {
        "feed_rows": is_feed(),
        "message_rows": is_message(),
        "views": col("action").eqNullSafe(VIEW),
        "likes": col("action").eqNullSafe(LIKE),
    }


def activity_counts() -> list[Column]:
    """Return the ``feed_rows``, ``message_rows``, ``views`` and ``likes`` aggregates."""
    return [count_if(flag).alias(name) for name, flag in activity_flags().items()]


def sum_columns(column_names: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [F.sum(name).alias(name) for name in column_names]


def sum_if(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(column_name)).otherwise(0))


def ctr() -> Column:
    """Compute the click-through rate as ``likes / views``."""
    return ratio(col("likes"), col("views"))


def gender_label() -> Column:
    """Map gender 1 to ``'male'`` and any other value, including null, to ``'female'``."""
    return when(col("gender") == 1, "male").otherwise("female")
