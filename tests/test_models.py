"""Test models for holdout accuracy, data leakage and detection of synthetic effects."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.tables import action, at, day
from tidegauge import Warehouse
from tidegauge.functions.measures import is_view
from tidegauge.functions.timeparts import DAY, start_of_day, moment
from tidegauge.models import campaign_lift, change_points, churn, click_rate, forecast
from tidegauge.models.incident_scores import score_slots
from tidegauge.models.segments import FEATURE_COLUMNS, behavior_segments
from tidegauge.plans import models
from tidegauge.sources.filters import before

START = at("2024-09-02 12:00")


def table(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_forecast_outperforms_previous_week_baseline(spark, sample, scale):
    week = table(models.slot_views_forecast(spark, sample(scale)))
    mae = (
        week[["forecast_views", "last_week_views"]]
        .sub(week.actual_views, axis=0)
        .abs()
        .mean()
    )
    assert week.slot_start.nunique() == 672 and (week.forecast_views >= 0).all()
    assert mae.forecast_views < 0.9 * mae.last_week_views


def test_forecast_captures_trend_and_weekly_seasonality(warehouse):
    rows = [
        action(START + n * DAY)
        for n in range(70)
        for _ in range((10 + n // 7) * (3 if n % 7 == 4 else 1))
    ]
    week = table(
        forecast.backtest_forecast(warehouse(feed_actions=rows).feed, day("2024-11-04"))
    )
    assert week.actual_views.sum() == 19 * 9 and week.last_week_views.sum() == 18 * 9
    assert week.forecast_views.to_numpy() == pytest.approx(week.actual_views, abs=0.01)


def test_forecast_uses_full_year_of_history_and_is_robust_to_bad_timestamps(warehouse):
    def forecast_total(*extra_rows):
        rows = [
            *(action(START + n * DAY) for n in range(364) for _ in range(5)),
            *extra_rows,
        ]
        week = forecast.forecast_views(
            warehouse(feed_actions=rows).feed, day("2025-09-01")
        )
        return table(week).forecast_views.sum()

    assert forecast_total(action("1969-12-31 12:00")) == pytest.approx(35, abs=0.01)
    assert forecast_total(*(action(START + n % 7 * DAY) for n in range(700))) < 34


def test_incident_scores_rank_labeled_incidents_highest(spark, sample):
    slots = table(models.incident_slot_classifier(spark, sample(0.1)))
    assert slots.slot_start.nunique() == 2688 and slots.score.between(0, 1).all()
    assert roc_auc(slots.is_incident, slots.score) >= 0.9


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_churn_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, sample, scale
):
    users = table(models.churn_prediction(spark, sample(scale)))
    assert users.user_id.is_unique and users.churn_probability.between(0, 1).all()
    assert roc_auc(users.churned, users.churn_probability) >= 0.78
    assert users.churn_probability.mean() == pytest.approx(
        users.churned.mean(), abs=0.1
    )


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_predicted_ctr_outperforms_pooled_baseline(spark, sample, scale):
    users = table(models.user_ctr_prediction(spark, sample(scale)))

    def weighted_sse(ctr):
        return (users.views * (users.likes / users.views - ctr) ** 2).sum()

    assert users.predicted_ctr.between(0, 1).all()
    assert weighted_sse(users.predicted_ctr) <= 0.85 * weighted_sse(users.baseline_ctr)


def test_predictions_do_not_leak_future_data(spark, awkward):
    sources = Warehouse.in_folder(spark, awkward)
    cutoff = day("2024-12-23")
    for predict, df in (
        (churn.predict_churn, sources.activity),
        (forecast.forecast_views, sources.feed),
    ):
        past_only = to_sorted_tuples(
            predict(before(df, start_of_day(cutoff)).repartition(5), cutoff)
        )
        assert past_only == to_sorted_tuples(predict(df, cutoff))
        assert all(value >= 0 for _, value in past_only)

    def predict_ctr(feed):
        return to_sorted_tuples(
            click_rate.backtest_click_rates(feed, cutoff).drop("views", "likes")
        )

    no_future_likes = sources.feed.where((col("time") < moment(cutoff)) | is_view())
    assert predict_ctr(no_future_likes) == predict_ctr(sources.feed)


def test_incident_scores_do_not_leak_future_rows_or_labels(spark, awkward):
    sources = Warehouse.in_folder(spark, awkward)
    now = at("2024-12-20 19:15")
    labels = sources.table("incident_labels")
    cutoff = day("2024-12-09")

    def score(activity, known_labels):
        slots = score_slots(
            activity, known_labels, day("2024-10-07"), cutoff, day("2025-01-06")
        )
        return to_sorted_tuples(
            slots.where(col("slot_start") < moment(now)).drop("is_incident")
        )

    past_labels = labels.where(col("started_at") < moment(cutoff))
    assert score(before(sources.activity, now), past_labels) == score(
        sources.activity, labels
    )


@pytest.mark.parametrize("scale", [0.001, 0.1])
def test_segments_are_compact_and_deterministic(spark, sample, scale):
    activity = Warehouse.in_folder(spark, sample(scale)).activity
    segments = behavior_segments(activity)
    users = table(segments)
    features = np.log1p(users[list(FEATURE_COLUMNS)])
    centers = features.groupby(users.segment).mean()
    distances = ((features.to_numpy()[:, None] - centers.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[users.index, users.segment]

    assert (
        list(centers.index) == [0, 1, 2, 3, 4]
        and centers.sum(axis=1).is_monotonic_increasing
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert to_sorted_tuples(segments) == to_sorted_tuples(
        behavior_segments(activity.repartition(7))
    )


def test_segments_handle_fewer_distinct_points_than_clusters(warehouse):
    rows = [action(START, user) for user in (1, 2, 3, 3, 3, None)]
    segments = behavior_segments(warehouse(feed_actions=rows).activity)
    assert to_sorted_tuples(segments.select("user_id", "segment")) == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_change_points_detect_level_shifts_but_not_spikes_or_trends(warehouse):
    rng = random.Random(8)
    dau_curves = {
        "halves": lambda n: 100 if n < 40 else 50,
        "vanishes": lambda n: 60 if n < 45 else 0,
        "surges": lambda n: 400 if 30 <= n < 33 else 60,
        "grows": lambda n: 40 * 1.01**n,
    }
    rows = [
        action(START + n * DAY, user, os=os)
        for os, level in dau_curves.items()
        for n in range(77)
        for user in range(
            int(level(n) * (1.3 if n % 7 > 4 else 1) * rng.uniform(0.95, 1.05))
        )
    ]
    result = change_points.find_change_points(warehouse(feed_actions=rows).activity)
    shifts = sorted(
        result.where("is_shift AND dimension = 'os' AND name = 'dau'").collect()
    )
    assert [
        (row.dimension_value, row.change_date, row.rel_change) for row in shifts
    ] == [
        ("halves", (START + 40 * DAY).date(), pytest.approx(-0.5, abs=0.05)),
        ("vanishes", (START + 45 * DAY).date(), -1),
    ]
    assert result.where("dimension = 'os' AND name = 'dau'").count() == len(dau_curves)


@pytest.mark.parametrize(
    "silent, shifts", [(range(35, 56), [(35, -1), (56, np.inf)]), ([40], [])]
)
def test_change_points_detect_outage_and_recovery_but_not_one_day_gap(
    warehouse, silent, shifts
):
    active_days = [n for n in range(91) if n not in silent]
    dau_by_day = {n: 130 if n % 7 > 4 else 100 for n in active_days}
    rows = [
        action(START + n * DAY, user)
        for n in active_days
        for user in range(dau_by_day[n])
    ]
    activity = warehouse(feed_actions=[*rows, action("1969-12-31", os="rare")]).activity
    result = (
        change_points.find_change_points(activity).where("dimension = 'os'").collect()
    )
    dau = [row for row in result if row.name == "dau"]
    assert_same_rows(
        [
            ((row.change_date - START.date()).days, row.rel_change)
            for row in dau
            if row.is_shift
        ],
        shifts,
    )
    rare_reasons = {
        row.name: row.reason for row in result if row.dimension_value == "rare"
    }
    assert (
        len(rare_reasons) == 4
        and rare_reasons["ctr"] == change_points.INSUFFICIENT_DATA_REASON
    )


def test_change_points_detect_companion_client_launches_and_retirements(spark, sample):
    result = table(models.companion_change_points(spark, sample(0.1)))
    assert {"TV", "Watch"} <= set(result[result.is_shift].dimension_value)


def test_churn_training_row_limit_is_configurable(spark, awkward):
    activity = Warehouse.in_folder(spark, awkward).activity
    cutoff = day("2024-12-23")
    low_cap, high_cap = (
        dict(churn.predict_churn(activity, cutoff, n).collect()) for n in (1, 8)
    )
    assert low_cap.keys() == high_cap.keys() and low_cap != high_cap


def test_change_points_ignore_noise_in_small_segments(spark, sample):
    result = table(models.metric_change_points(spark, sample(0.01)))
    assert len(result) > 30 and not result.is_shift.any()


def test_lift_measures_campaign_effect_net_of_shared_growth(warehouse):
    rng, rows = random.Random(9), []
    for n in range(56):
        # All returning users are active on the first day, so none is counted as new later.
        organic = int((130 if n >= 40 else 100) * rng.uniform(0.8, 1.2)) if n else 200
        ads_users = [
            *range(1000, 1000 + organic // 2),
            *range(2000 + 5 * n, 2005 + 5 * n),
        ]
        # The campaign acquires 60 users on each of two days; 30 of the first cohort are retained.
        ads_users += {40: range(9000, 9060), 41: range(9100, 9160)}.get(n, [])
        ads_users += range(9000, 9030) if n > 40 else []
        rows += [
            action(START + n * DAY, user, source="organic") for user in range(organic)
        ]
        rows += [action(START + n * DAY, user, source="ads") for user in ads_users]

    (estimate,) = campaign_lift.estimate_lift(
        warehouse(feed_actions=rows).activity
    ).collect()

    true_lift = (2 * 60 + 6 * 30) / 7
    assert estimate[:5] == (
        (START + 40 * DAY).date(),
        (START + 41 * DAY).date(),
        130,
        120,
        7,
    )
    assert estimate.daily_lift == pytest.approx(true_lift, abs=1)
    assert estimate.lift_low < true_lift < estimate.lift_high
