"""Test edge cases of the daily operators against hand-computed results."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, count, explode, floor

from tests.compare import assert_same_rows
from tests.tables import action, at, day, message
from tidegauge.operators import audience, dimensions, messaging, reports, user_days
from tidegauge.operators.histograms import quantile, with_ranks

NOON = "2025-01-02 12:00"


@pytest.fixture(scope="module")
def two_devices(warehouse):
    """User 1 has two devices and sends messages, 2 only views and receives, 3 only sends."""
    return warehouse(
        feed_actions=[
            action(NOON, 1),
            action(NOON, 1, os="Web"),
            action(NOON, 2, os=None),
        ],
        message_actions=[message(NOON, 1, 2), message(NOON, 1, 2), message(NOON, 3, 1)],
    )


def test_message_counts_are_attributed_to_feed_dimensions(two_devices):
    totals = dimensions.daily_totals(two_devices.feed, two_devices.messages, ["os"])
    assert_same_rows(
        totals.select("dimension_value", "views", "messages_sent", "messages_received"),
        [("iOS", 1, 2, 1), ("Web", 1, 2, 1), ("0", 1, 0, 0)],
    )


def test_deduplicated_totals_reconcile_with_sources(two_devices):
    totals = dimensions.deduplicated_dimension_totals(
        two_devices.feed, two_devices.messages
    )
    assert_same_rows(
        totals.filter("dimension = 'os'").drop("event_date", "dimension", "likes"),
        [("Web", 1, 2, 2, 1), ("0", 1, 1, 0, 2), ("unknown", 1, 0, 1, 0)],
    )


def test_user_day_messages_handles_null_ids_and_self_messages(warehouse):
    user_pairs = [(None, 1), (None, 2), (None, None), (1, None), (4, 4)]
    messages = warehouse(
        message_actions=[message(NOON, *pair) for pair in user_pairs]
    ).messages
    assert_same_rows(
        user_days.user_day_messages(messages).drop("event_date"),
        [(None, 2, 2, 0, 0), (1, 0, 0, 0, 0), (4, 1, 1, 1, 1)],
    )


def test_sticky_factor_starts_window_mid_day_and_rounds_half_to_even(warehouse):
    users_by_time = {
        "2024-12-04 10:59:59": [90],
        "2024-12-04 11:00": [1],
        "2024-12-20 09:00": [1, 2, 3],
        "2025-01-02 23:59:59": [4, 5, 6, 7, 8, None],
        "2025-01-03 00:00": [91],
    }
    rows = [
        action(time, user) for time, users in users_by_time.items() for user in users
    ]
    assert_same_rows(
        audience.sticky_factor(
            warehouse(feed_actions=rows).feed, at("2025-01-03 11:00")
        ),
        [
            (day("2024-12-04"), 1, 8, 0.12),
            (day("2024-12-20"), 3, 8, 0.38),
            (day("2025-01-02"), 5, 8, 0.62),
        ],
    )


def test_app_report_lookback_extends_into_third_week_on_mondays():
    assert reports.app_report_start(at("2025-01-06 11:00")) == at("2024-12-23")
    assert reports.app_report_start(at("2025-01-07 11:00")) == at("2024-12-30")


def test_reply_must_be_strictly_later_and_within_one_day(warehouse):
    rows = [
        *[message("2025-01-01 10:00", 1, 2)] * 2,
        message("2025-01-01 10:00", 2, 1),
        message("2025-01-01 10:00:00.25", 2, 1),
        message("2025-01-02 10:00:00.25", 1, 2),
    ]
    assert_same_rows(
        messaging.reply_rates(warehouse(message_actions=rows).messages),
        [(day("2025-01-01"), 4, 3, 0.75, 0.25), (day("2025-01-02"), 1, 0, 0.0, None)],
    )


def test_replies_in_a_burst_are_matched_across_time_buckets(warehouse):
    rng = random.Random(5)
    events = [(rng.randrange(240) / 4, rng.choice([1] * 15 + [2])) for _ in range(150)]
    rows = [
        message(f"2025-01-01 10:00:{second:05.2f}", user, 3 - user)
        for second, user in events
    ]
    expected_latencies = [
        min(
            (ts - second for ts, sender in events if sender != user and ts > second),
            default=None,
        )
        for second, user in events
    ]
    result = messaging.compute_reply_latencies(warehouse(message_actions=rows).messages)
    latencies = array_repeat(col("wait").cast("double"), col("messages").cast("int"))
    assert_same_rows(result.select(explode(latencies)), zip(expected_latencies))


@pytest.mark.parametrize("banded", [False, True])
def test_histogram_quantiles_are_exact(spark, banded):
    rng = random.Random(3)
    levels = [0.0, 0.25, 0.5, 0.9, 1.0]
    groups = {
        size: [rng.randrange(40) / 4 for _ in range(size)] for size in (1, 2, 5, 200)
    }
    df = spark.createDataFrame(
        [(k, v) for k, vs in groups.items() for v in vs], ["k", "value"]
    )
    histogram = df.groupBy("k", "value").agg(count("*").alias("weight"))
    ranked = with_ranks(histogram, ["k"], floor("value") if banded else None)
    assert_same_rows(
        ranked.groupBy("k").agg(*map(quantile, levels)),
        [
            (key, *np.quantile(values, levels).tolist())
            for key, values in groups.items()
        ],
    )
