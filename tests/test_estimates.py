"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql.functions import col, floor, lit

from tests.compare import assert_same_rows, run_duckdb_query
from tests.tables import at
from tidegauge.functions.timeparts import WEEK as ONE_WEEK
from tidegauge.functions.timeparts import moment
from tidegauge.operators import estimates as operators
from tidegauge.plans import estimates
from tidegauge.plans.shared_sql import ACTIVITY, DATE, USER_ACTIVITY, WEEK


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward, sample):
    return awkward if request.param == "awkward" else sample(0.1)


def pair_with_exact_values(estimates_df, data_dir, sql, num_keys):
    """Return (estimated, exact) value pairs, asserting that both results have the same keys."""
    rows = estimates_df.collect()
    exact = {row[:num_keys]: row[num_keys:] for row in run_duckdb_query(data_dir, sql)}
    assert {row[:num_keys] for row in rows} == set(exact) and len(rows) == len(
        exact
    ) > 0
    return [(row[num_keys:], exact[row[:num_keys]]) for row in rows]


def is_close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def is_within_rank_error(value, sorted_values, quantile, rank_error):
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    return (
        value
        in sorted_values[
            min_rank - 1 : math.ceil((quantile + rank_error) * len(sorted_values))
        ]
    )


def test_active_users(spark, folder):
    sql = f"""
        SELECT grain, CAST(date_trunc(grain, time) AS DATE), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {USER_ACTIVITY})
        WHERE origin = 'feed' GROUP BY ALL"""
    for estimate, exact in pair_with_exact_values(
        estimates.approx_active_users(spark, folder), folder, sql, 2
    ):
        assert is_close(*estimate, *exact)


def test_rolling_stickiness(spark, folder):
    sql = f"""
        WITH visits AS (SELECT DISTINCT {DATE} AS day, os, source, user_id
                        FROM feed_actions WHERE user_id IS NOT NULL)
        SELECT k.*, count(DISTINCT user_id) FILTER (v.day = k.day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT day, os, source FROM visits) k JOIN visits v
          ON v.os IS NOT DISTINCT FROM k.os AND v.source IS NOT DISTINCT FROM k.source
         AND v.day BETWEEN k.day - 29 AND k.day
        GROUP BY ALL"""
    estimates_df = estimates.approx_rolling_stickiness(spark, folder)
    for (dau, mau, stickiness), exact in pair_with_exact_values(
        estimates_df, folder, sql, 3
    ):
        assert is_close(dau, exact[0]) and is_close(mau, exact[1])
        assert min(dau, mau) >= 1 and stickiness == min(dau / mau, 1)


def test_audience_overlap(spark, folder):
    sql = f"SELECT {WEEK}, list(DISTINCT user_id) FROM {USER_ACTIVITY} GROUP BY 1"
    users = {week: set(ids) for week, ids in run_duckdb_query(folder, sql)}
    rows = estimates.approx_audience_overlap(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(a, b) for a in users for b in users if a < b]
    )
    for a, b, approx_union, approx_overlap in rows:
        exact_union = len(users[a] | users[b])
        assert is_close(approx_union, exact_union) and is_close(
            approx_overlap, len(users[a] & users[b]), exact_union
        )
        assert 0 <= approx_overlap <= approx_union


def test_sketches_stay_within_bounds_when_cardinality_exceeds_capacity(spark):
    # Two weeks of 200,000 users each, with an overlap of 50,000.
    week = floor(col("id") / 200_000)
    df = spark.range(400_000).select(
        (col("id") - 50_000 * week).alias("user_id"),
        (moment(at("2025-01-06")) + lit(ONE_WEEK) * week).alias("time"),
    )
    (overlap,) = operators.weekly_overlap(df).collect()
    assert is_close(overlap.either_estimate, 350_000)
    assert is_close(overlap.both_estimate, 50_000, 350_000)

    sketches = operators.daily_user_sketches(df)
    month = operators.users_from_sketches(sketches).filter("grain = 'month'").first()
    assert is_close(month.users_estimate, 350_000)
    assert all(len(row.sketch) < 17_000 for row in sketches.collect())


def test_user_day_quantiles(spark, folder):
    sql = f"""
        SELECT week, measure, list_sort(list(amount))
        FROM (SELECT {WEEK} AS week, {DATE}, user_id, coalesce(action, origin) || 's' AS measure,
                     count(*) AS amount
              FROM {USER_ACTIVITY} WHERE action IN ('view', 'like') OR origin = 'message'
              GROUP BY ALL)
        GROUP BY ALL"""
    estimates_df = estimates.approx_user_day_quantiles(spark, folder)
    for (user_days, *quantile_values), (amounts,) in pair_with_exact_values(
        estimates_df, folder, sql, 2
    ):
        assert user_days == len(amounts) and quantile_values == sorted(quantile_values)
        for value, quantile in zip(
            quantile_values, (0.25, 0.5, 0.75, 0.99), strict=True
        ):
            assert is_within_rank_error(value, amounts, quantile, 0.005)


def test_arrival_delays(spark, folder):
    sql = f"""
        SELECT origin, {DATE}, list_sort(list(floor(date_diff('us', time, ingested_at) / 1e6)))
        FROM {ACTIVITY} GROUP BY ALL"""
    estimates_df = estimates.approx_arrival_delays(spark, folder)
    for (row_count, *quantile_values, max_delay), (delays,) in pair_with_exact_values(
        estimates_df, folder, sql, 2
    ):
        assert (row_count, max_delay) == (
            len(delays),
            delays[-1],
        ) and quantile_values == sorted(quantile_values)
        for value, quantile in zip(quantile_values, (0.5, 0.95, 0.99), strict=True):
            assert is_within_rank_error(value, delays, quantile, 0.002)


def test_heavy_users(spark, folder):
    sql = """
        SELECT role, id, count(*), sum(count(*)) OVER (PARTITION BY role)
        FROM (SELECT 'feed' AS role, user_id AS id FROM feed_actions
              UNION ALL SELECT 'sender', user_id FROM message_actions
              UNION ALL SELECT 'receiver', reciever_id FROM message_actions)
        WHERE id IS NOT NULL GROUP BY 1, 2"""
    heavy_hitters = {
        row[:2]: row for row in estimates.approx_heavy_users(spark, folder).collect()
    }
    for role, user_id, row_count, total in run_duckdb_query(folder, sql):
        if actual := heavy_hitters.pop((role, user_id), None):
            assert row_count >= 0.001 * total and actual.role_rows == total
            assert abs(actual.rows_estimate - row_count) <= 0.001 * total
        else:
            assert row_count < 0.002 * total
    assert not heavy_hitters


def test_panel_samples_ten_percent_of_users_with_full_history(spark, folder):
    sql = f"""
        SELECT user_id, {DATE}, count(*) FILTER (origin = 'feed'), count(*) FILTER (origin > 'feed')
        FROM {USER_ACTIVITY} GROUP BY ALL"""
    all_user_days = run_duckdb_query(folder, sql)
    panel = estimates.sampled_user_panel(spark, folder).collect()
    sampled_ids = {row.user_id for row in panel}
    all_ids = sorted({row[0] for row in all_user_days})
    assert_same_rows(panel, [row for row in all_user_days if row[0] in sampled_ids])
    for group in (all_ids, all_ids[: len(all_ids) // 2]):
        assert (
            abs(len(sampled_ids & set(group)) - 0.1 * len(group))
            <= 1.5 * math.sqrt(len(group)) + 1
        )
