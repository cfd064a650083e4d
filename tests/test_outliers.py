"""Test the outlier alert rule on time series with hand-computed results."""

import math

import pytest

from tests.compare import assert_same_rows
from tests.tables import action, at, message
from tidegauge.functions.timeparts import WEEK
from tidegauge.operators import outliers
from tidegauge.operators.slots import slot_metrics

START = at("2024-01-05 19:00")


@pytest.fixture
def series(spark):
    def build(**values_by_name):
        rows = [
            (name, START + week * WEEK, None if value is None else float(value))
            for name, values in values_by_name.items()
            for week, value in enumerate(values)
        ]
        return spark.createDataFrame(
            rows, "name string, slot_start timestamp_ntz, metric double"
        )

    return build


def collect_ordered_values(df, column):
    return [row[column] for row in df.orderBy("slot_start").collect()]


def latest_severities(classified):
    return {
        row.name: row.severity for row in classified.orderBy("slot_start").collect()
    }


def test_outlier_stats_use_rolling_median_and_full_series_quartiles(series):
    stats = outliers.compute_outlier_stats(series(x=[(i * 37) % 11 for i in range(12)]))
    assert collect_ordered_values(stats, "median") == [None] * 6 + [4, 5, 6, 5, 6, 6]
    fences = stats.drop("name", "slot_start", "metric", "median", "med_diff").distinct()
    assert_same_rows(fences, [(1.75, 7.25, 5.5, -6.5, 15.5, -14.75, 23.75)])


def test_rolling_median_requires_seven_finite_values(series):
    classified = outliers.classify_outliers(
        series(x=[1, 2, math.inf, 4, 5, 6, 7, 8, 9, 10])
    )
    assert collect_ordered_values(classified, "median") == [None] * 9 + [7]


def test_classifies_severity_of_latest_slot(series):
    history = [8, 10, 12, 8, 10, 12, 8, 12]
    classified = outliers.classify_outliers(
        series(
            flat=[4] * 8,
            exactly_half_up=[4] * 7 + [6],
            under_half_up=[4] * 7 + [5.99],
            half_up_but_for_float_error=[0.1] * 7 + [0.15],
            on_inner_fence=history + [18],
            on_outer_fence=history + [24],
            inside_fences=history + [17],
            collapse=[4] * 7 + [0],
            from_nothing=[0] * 7 + [1],
            still_nothing=[0] * 8,
            too_short=[4] * 5 + [100],
            undefined=[4] * 7 + [None],
            infinite=[4] * 7 + [math.inf],
            infinite_quartiles=[math.inf] * 30 + [4] * 6 + [100],
        )
    )
    alerts = {
        name: level
        for name, level in latest_severities(classified).items()
        if level != "none"
    }
    assert alerts == {
        "exactly_half_up": "probable",
        "half_up_but_for_float_error": "probable",
        "on_inner_fence": "possible",
        "on_outer_fence": "probable",
        "collapse": "probable",
        "from_nothing": "probable",
    }


def test_thresholds_are_configurable(series):
    rule = outliers.AlertRule(min_diff=0.2, median_slots=3)
    assert latest_severities(
        outliers.classify_outliers(series(x=[4] * 4 + [5]), rule)
    ) == {"x": "probable"}


@pytest.mark.parametrize(
    "setting", [{"inner_factor": 4}, {"min_diff": -1}, {"median_slots": 0}]
)
def test_invalid_thresholds_are_rejected(setting):
    with pytest.raises(ValueError):
        outliers.AlertRule(**setting)


def test_future_data_does_not_change_past_classifications(series):
    past = [4, 5, 4, 6, 4, 5, 4, 20]
    actual = (
        outliers.classify_outliers(series(x=past + [20] * 5))
        .orderBy("slot_start")
        .limit(len(past))
    )
    assert_same_rows(actual, outliers.classify_outliers(series(x=past)))


def test_infinite_values_do_not_produce_nan_fences(series):
    metrics = series(some=[1, math.inf], none=[None], ignored=[1, 2, 3, 4, math.inf])
    fences = outliers.seasonal_fences(metrics).select(
        "name", "q1", "q3", "iqr", "inner_fence_ue"
    )
    expected = [
        ("some", math.inf, math.inf, None, None),
        ("ignored", 2.0, 4.0, 2.0, 7.0),
    ]
    assert_same_rows(fences, expected)


def test_outlier_trimming_iterates_until_convergence(series):
    metrics = series(peeled=[10, 10, 10, 11, 11, 14, 100], single=[3, math.inf, None])
    trimmed = outliers.trimmed_fences(metrics).drop("week_day", "hour", "minute")
    assert_same_rows(
        trimmed, [("peeled", 7, 5, 2, 10.0, 11.0), ("single", 1, 1, 0, 3.0, 3.0)]
    )


def test_slot_metrics_are_emitted_only_when_their_source_has_rows(warehouse):
    first_slot = at("2025-01-03 10:00")
    second_slot = at("2025-01-03 10:15")
    sources = warehouse(
        feed_actions=[
            action("2025-01-03 10:14:59", 1, "like"),
            action(first_slot, None, "share"),
        ],
        message_actions=[message(second_slot, None)],
    )
    assert_same_rows(
        slot_metrics(sources.activity),
        [
            ("dau", first_slot, 1.0),
            ("likes count", first_slot, 1.0),
            ("views count", first_slot, 0.0),
            ("ctr", first_slot, math.inf),
            ("dau", second_slot, 0.0),
            ("messages count", second_slot, 0.0),
        ],
    )
