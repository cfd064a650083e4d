"""Safe division helpers that never raise or return NaN.

Spark sorts NaN above every number, so a NaN would pass any ``>=`` threshold and trigger a false
alert. Undefined results are therefore always null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, nanvl, when


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide non-negative numbers, returning Infinity for positive / 0 and null for 0 / 0."""
    return when(denominator != 0, numerator / denominator).when(
        (denominator == 0) & (numerator > 0), math.inf
    )


def relative_change(current: Column, baseline: Column) -> Column:
    """Compute ``current / baseline - 1``, handling division by zero as in :func:`ratio`."""
    return ratio(current, baseline) - 1


def defined(value: Column) -> Column:
    """Replace NaN, such as the result of Infinity minus Infinity, with null."""
    return nanvl(value, lit(None).cast("double"))


def finite(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, mapping null to ``low``."""
    return least(greatest(value, lit(low)), lit(high))
