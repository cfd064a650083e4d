"""Tests for column expressions against hand-computed expected values."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import lit

from tests.tables import at, day
from tidegauge.functions import parsing, ratios, text, timeparts
from tidegauge.functions.quantiles import sorted_quantile
from tidegauge.functions.timeparts import moment


@pytest.fixture
def values(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def number(value):
    return lit(value).cast("double")


def test_division_by_zero_is_infinite_or_null(values):
    pairs = [(1, 4), (1, 0), (0, 0), (None, 2), (2, None)]
    quotients = values(
        *(
            ratios.ratio(number(numerator), number(denominator))
            for numerator, denominator in pairs
        )
    )
    assert quotients == [0.25, math.inf, None, None, None]


def test_nan_and_infinity_can_be_replaced_with_null(values):
    inputs = [number(value) for value in (1.5, math.inf, -math.inf, math.nan)]
    assert values(*map(ratios.finite, inputs)) == [1.5, None, None, None]
    assert values(*map(ratios.defined, inputs)) == [1.5, math.inf, -math.inf, None]


def test_format_percent_rounds_half_to_even(values):
    fractions = [0.125, 0.375, -0.5, math.inf, None]
    formatted = values(
        *(text.format_percent(number(fraction)) for fraction in fractions)
    )
    assert formatted == ["12%", "38%", "-50%", "inf", "n/a"]


def test_formats_counts_and_decimals(values):
    formatted = values(
        text.format_count(lit(1234567)),
        text.format_decimal(number(0.125)),
        text.format_percent(number(1.23456), digits=2),
    )
    assert formatted == ["1,234,567", "0.12", "123.46%"]


def test_quantiles_of_arrays_with_infinity(values):
    series = lit([1.0, 2.0, 4.0, math.inf])
    actual = values(
        *(sorted_quantile(series, quantile) for quantile in (0.0, 0.5, 0.75, 1.0))
    )
    assert actual == [1.0, 3.0, math.inf, math.inf]


def test_date_parts_at_year_boundary(values):
    sunday = moment(at("2025-01-05 23:59:59.999999"))
    assert values(
        timeparts.week_of(sunday),
        timeparts.month_of(sunday),
        timeparts.week_day(sunday),
        timeparts.slot_of(sunday),
        timeparts.slot_of_week(sunday),
    ) == [day("2024-12-30"), day("2025-01-01"), 7, at("2025-01-05 23:45"), 671]


def test_timestamps_in_dst_gap_are_not_shifted(values):
    dst_gap_ts = moment(at("2024-03-10 02:31:00.5"))
    elapsed = timeparts.seconds_between(moment(at("2024-03-10 01:31")), dst_gap_ts)
    assert values(timeparts.slot_of(dst_gap_ts), elapsed) == [
        at("2024-03-10 02:30"),
        3600.5,
    ]


def test_time_bounds_from_as_of_timestamp():
    assert timeparts.floor_to_slot(at("2025-01-03 19:14:59")) == at("2025-01-03 19:00")
    assert timeparts.monday(at("2025-01-05 11:00")) == at("2024-12-30")
    assert timeparts.date_range(day("2025-01-02"), day("2025-01-01")) == []


def test_parse_strict_timestamp_rejects_malformed_and_out_of_range_values(values):
    # Synthetic invalid timestamps.
    invalid_timestamps = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "1969-12-31 23:59:59",
        "2025-01-01T00:00:00",
        "2025-1-01 00:00:00",
        "2025-01-01 00:00:00\n",
        "2025-01-01 00:00:00.5",
    ]
    parsed = values(
        *(
            parsing.parse_strict_timestamp(lit(t))
            for t in ["1970-01-01 00:00:00", *invalid_timestamps]
        )
    )
    assert parsed == [dt.datetime(1970, 1, 1)] + [None] * len(invalid_timestamps)


def test_parse_strict_integer_rejects_malformed_and_out_of_range_values(values):
    texts = [
        "-2147483648",
        "0" * 30 + "7",
        "2147483648",
        "+1",
        " 1",
        "1.0",
        "",
        "\u0663",
    ]
    parsed = values(*(parsing.parse_strict_integer(lit(t), "int") for t in texts))
    assert parsed == [-(2**31), 7] + [None] * 6
