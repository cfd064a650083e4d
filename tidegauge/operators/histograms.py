"""Exact quantiles for groups that are too large for a single task.

Spark's ``percentile`` collects all of a group's distinct values in one in-memory buffer. To avoid
this, callers pre-aggregate rows into a histogram with the columns ``value`` and ``weight``.
:func:`with_ranks` adds cumulative weights, from which :func:`quantile` computes the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from tidegauge.functions.quantiles import interpolate


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], band: Column | None = None
) -> DataFrame:
    """Add each value's inclusive cumulative weight as ``rank``, and the group's ``total`` weight.

    Without ``band``, a single task sorts each group's distinct values. This suits counts and their
    ratios, since n rows produce at most about sqrt(2n) distinct counts. For high-cardinality
    values, pass ``band``, a non-null bucketing expression that is non-decreasing in ``value``. Each
    band is then ranked independently and only the band totals are processed in a single task. The
    keys must be non-null in that case.
    """
    if band is None:
        group_window = Window.partitionBy(*keys)
        return histogram.withColumns(
            {
                "rank": F.sum("weight").over(group_window.orderBy("value")),
                "total": F.sum("weight").over(group_window),
            }
        )
    banded = histogram.withColumn("band", band)
    band_totals = banded.groupBy(*keys, col("band").alias("value")).agg(
        F.sum("weight").alias("weight")
    )
    band_offsets = with_ranks(band_totals, keys).select(
        *keys,
        col("value").alias("band"),
        (col("rank") - col("weight")).alias("below"),
        "total",
    )
    rank_in_band = F.sum("weight").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    return (
        banded.join(band_offsets, [*keys, "band"])
        .withColumn("rank", col("below") + rank_in_band)
        .drop("band", "below")
    )


def quantile(level: float) -> Column:
    """Aggregate a ranked histogram to the quantile interpolated at ``level * (total - 1)``."""
    position = (col("total") - 1) * level
    lower_value = F.min(when(col("rank") > floor(position), col("value")))
    upper_value = F.min(when(col("rank") > ceil(position), col("value")))
    fraction = F.max(position - floor(position))
    return interpolate(lower_value.cast("double"), upper_value.cast("double"), fraction)
