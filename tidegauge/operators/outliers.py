"""The seasonal outlier rule: quartile fences, confirmed by the distance from a rolling median.

A series is one metric at one weekday and time of day. It gains one value a week whatever the
traffic, so exact percentiles over it are cheap, and the thousands of series spread evenly over the
tasks. Inputs have the columns ``name``, ``slot_start`` and ``metric``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    percentile,
    size,
    sort_array,
    struct,
    when,
)

from tidegauge.functions.quantiles import sorted_quantile
from tidegauge.functions.ratios import defined, finite, relative_change
from tidegauge.functions.timeparts import slot_of_week, slot_parts

PROBABLE = "probable"
POSSIBLE = "possible"
NONE = "none"

# A value this close to a limit has reached it, so floating-point noise decides no alert.
TOLERANCE = 1e-9

QUARTILES = {"q1": 0.25, "q3": 0.75}


@dataclass(frozen=True)
class AlertRule:
    """When a slot counts as an outlier.

    The fences lie ``inner_factor`` and ``outer_factor`` interquartile ranges outside the quartiles.
    A value must also differ by the share ``min_diff`` from the median of the series' last
    ``median_slots`` values, which keeps very steady series from alerting on small moves.
    """

    inner_factor: float = 1.5
    outer_factor: float = 3.0
    min_diff: float = 0.5
    median_slots: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.inner_factor <= self.outer_factor:
            raise ValueError(
                "the inner fence must lie between the quartiles and the outer fence"
            )
        if self.min_diff < 0 or self.median_slots < 1:
            raise ValueError(
                "min_diff must not be negative, and median_slots must be positive"
            )


DEFAULT_RULE = AlertRule()


def is_outlier(factor: Column | float, min_diff: Column | float) -> Column:
    """Whether a row with ``metric``, ``q1``, ``q3`` and ``med_diff`` reaches both limits."""
    metric = col("metric")
    q1 = col("q1")
    q3 = col("q3")
    margin = defined(factor * (q3 - q1)) - TOLERANCE
    beyond_fence = (metric <= q1 - margin) | (metric >= q3 + margin)
    return beyond_fence & (F.abs("med_diff") >= min_diff - TOLERANCE)


def _fence_columns(rule: AlertRule) -> dict[str, Column]:
    iqr = defined(col("q3") - col("q1"))
    columns = {"iqr": iqr}
    for fence, factor in (("inner", rule.inner_factor), ("outer", rule.outer_factor)):
        columns[f"{fence}_fence_le"] = col("q1") - factor * iqr
        columns[f"{fence}_fence_ue"] = col("q3") + factor * iqr
    return columns


def _with_baseline(
    metrics: DataFrame, rule: AlertRule, by: Sequence[str], last_row: int
) -> DataFrame:
    """Add quartiles over the series up to ``last_row``, the rolling median and ``med_diff``."""
    series = Window.partitionBy(*by, "name", "season").orderBy("slot_start")
    history = series.rowsBetween(Window.unboundedPreceding, last_row)
    recent = series.rowsBetween(1 - rule.median_slots, Window.currentRow)
    metric = col("metric")
    usable = finite(metric)
    quartiles = percentile(metric, list(QUARTILES.values())).over(history)
    median = when(
        count(usable).over(recent) == rule.median_slots,
        percentile(usable, 0.5).over(recent),
    )
    return (
        metrics.withColumn("season", slot_of_week())
        .withColumns({"quartiles": quartiles, "median": median})
        .select(
            *metrics.columns,
            *(
                col("quartiles")[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            "median",
            relative_change(metric, col("median")).alias("med_diff"),
        )
    )


def classify_outliers(
    metrics: DataFrame, rule: AlertRule = DEFAULT_RULE, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``q1``, ``q3``, ``median``, ``med_diff`` and ``severity`` to every slot.

    A slot is judged against itself and the earlier slots of its series, never later ones. Severity
    is ``'probable'`` beyond the outer fence, ``'possible'`` beyond the inner one and otherwise
    ``'none'``, as it is while the series lacks enough finite values for a median.
    """
    severity = (
        when(is_outlier(rule.outer_factor, rule.min_diff), PROBABLE)
        .when(is_outlier(rule.inner_factor, rule.min_diff), POSSIBLE)
        .otherwise(NONE)
    )
    return _with_baseline(metrics, rule, by, Window.currentRow).withColumn(
        "severity", severity
    )


def filter_alerts(judged: DataFrame) -> DataFrame:
    """The judged slots that have a severity."""
    return judged.filter(col("severity") != NONE)


def compute_outlier_stats(
    metrics: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Every value with its rolling median and the fences of its whole series."""
    return (
        _with_baseline(metrics, rule, (), Window.unboundedFollowing)
        .select("name", "slot_start", "metric", "median", "med_diff", "q1", "q3")
        .withColumns(_fence_columns(rule))
    )


def _aggregate_per_series(metrics: DataFrame, *aggregates: Column) -> DataFrame:
    """One row per series that has values, with their number as ``observations``."""
    series = metrics.dropna(subset=["metric"]).groupBy("name", *slot_parts())
    return series.agg(count("*").alias("observations"), *aggregates)


def seasonal_fences(metrics: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """The normal range of each metric at each weekday and time of day."""
    quartiles = [
        percentile("metric", level).alias(name) for name, level in QUARTILES.items()
    ]
    return _aggregate_per_series(metrics, *quartiles).withColumns(_fence_columns(rule))


def trimmed_fences(metrics: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Quartiles of each series' finite values after past incidents are trimmed away.

    Values beyond the inner fences are dropped and the fences recomputed until nothing more drops.
    A series of n values settles in fewer than n passes, so the loop is a fold over the series' own
    array and needs neither further jobs nor a limit.
    """

    def state(kept: Column, passes: Column, settled: Column) -> Column:
        quartiles = [
            sorted_quantile(kept, level).alias(name)
            for name, level in QUARTILES.items()
        ]
        return struct(
            kept.alias("kept"),
            passes.alias("passes"),
            settled.alias("settled"),
            *quartiles,
        )

    def trim(current: Column, _: Column) -> Column:
        margin = rule.inner_factor * (current["q3"] - current["q1"]) + TOLERANCE
        low = current["q1"] - margin
        high = current["q3"] + margin
        kept = F.filter(current["kept"], lambda value: value.between(low, high))
        settled = size(kept) == size(current["kept"])
        trimmed = state(kept, current["passes"] + (~settled).cast("int"), settled)
        return when(current["settled"], current).otherwise(trimmed)

    values = col("values")
    final = aggregate(values, state(values, lit(0), lit(False)), trim)
    finite_metrics = metrics.withColumn("metric", finite(col("metric")))
    return (
        _aggregate_per_series(
            finite_metrics, sort_array(collect_list("metric")).alias("values")
        )
        .withColumn("final", final)
        .select(
            "name",
            "week_day",
            "hour",
            "minute",
            "observations",
            size("final.kept").cast("long").alias("kept"),
            col("final.passes").alias("rounds"),
            "final.q1",
            "final.q3",
        )
    )
