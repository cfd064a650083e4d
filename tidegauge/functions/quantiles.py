"""Linearly interpolated quantiles of short sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, get, size, when


def interpolate(low: Column, high: Column, weight: Column) -> Column:
    """Linearly interpolate between ``low`` and ``high`` by ``weight``.

    If ``high`` is Infinity, any positive weight returns Infinity and a weight of 0 returns ``low``.
    """
    return when((weight == 0) | (low == high), low).otherwise(
        low + (high - low) * weight
    )


def sorted_quantile(values: Column, probability: float) -> Column:
    """Return the quantile at ``probability * (size - 1)`` in a sorted array, or null if empty."""
    position = (size(values) - 1) * probability
    lower_idx = floor(position).cast("int")
    upper_idx = ceil(position).cast("int")
    quantile = interpolate(
        get(values, lower_idx), get(values, upper_idx), position - lower_idx
    )
    return quantile.cast("double")
