"""Number formatting for reports and alerts, using half-even rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import bround, format_string, when

MISSING = "n/a"
INFINITE = "inf"


def _format_number(pattern: str, value: Column, digits: int) -> Column:
    # Java's formatter rounds half-up, so apply half-even rounding before formatting.
    return (
        when(value.isNull(), MISSING)
        .when(value == math.inf, INFINITE)
        .otherwise(format_string(pattern, bround(value.cast("double"), digits)))
    )


def format_count(value: Column) -> Column:
    """Format a number as an integer with thousands separators, e.g. ``12,345``."""
    return _format_number("%,.0f", value, 0)


def format_decimal(value: Column, digits: int = 2) -> Column:
    """Format a number with ``digits`` decimal places, e.g. ``3.50``."""
    return _format_number(f"%.{digits}f", value, digits)


def format_percent(value: Column, digits: int = 0) -> Column:
    """Format a ratio as a percentage: 0.125 becomes ``12%``, or ``12.50%`` with ``digits=2``."""
    return _format_number(f"%.{digits}f%%", value * 100, digits)
