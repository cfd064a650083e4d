"""Predict each user's click-through rate using empirical Bayes."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

from tidegauge.functions.measures import is_like, is_view
from tidegauge.functions.ratios import clamp
from tidegauge.functions.timeparts import moment
from tidegauge.session import materialize
from tidegauge.sources.filters import filter_signed_in

# A user's weight in the prior grows with their views but saturates around this count, so that one
# shared account cannot dominate the prior.
SATURATING_VIEWS = 20

# Bounds on the prior strength, in views. The upper bound represents no variance between users.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 10_000.0


@dataclass(frozen=True)
class RatePrior:
    """A beta prior with mean ``rate`` and a pseudo-count of ``strength`` views."""

    rate: float
    strength: float

    def posterior(self, likes: Column, views: Column) -> Column:
        """Return the posterior mean rate. Fewer views mean more shrinkage towards the prior."""
        return clamp(
            (likes + self.strength * self.rate) / (views + self.strength), 0.0, 1.0
        )


def fit_prior(users: DataFrame, likes: Column, views: Column) -> RatePrior:
    """Fit a beta prior by the method of moments, from one row of ``likes`` and ``views`` per user.

    Variance in the rates that sampling noise does not explain is treated as between-user variance.
    """
    rate = clamp(likes / views, 0.0, 1.0)
    weight = views / (views + SATURATING_VIEWS)

    def weighted_mean(value: Column) -> Column:
        # Decimal sums are exact, so the prior does not depend on the order of rows.
        decimal_type = "decimal(28, 12)"
        return (
            F.sum((weight * value).cast(decimal_type))
            / F.sum(weight.cast(decimal_type))
        ).cast("double")

    moments = map(weighted_mean, (rate, rate * rate, 1 / views))
    mean, mean_square, mean_inverse_views = (
        users.filter(views > 0).agg(*moments).first()
    )
    if mean is None:
        return RatePrior(0.0, STRONGEST_PRIOR)
    variance = mean_square - mean**2
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * mean_inverse_views
    strength = (
        (max_variance - variance) / excess_variance
        if excess_variance > 0
        else STRONGEST_PRIOR
    )
    return RatePrior(mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR))


def backtest_click_rates(feed: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return each user's views and likes from ``cutoff`` onward, with two CTRs fitted before it.

    ``baseline_ctr`` is the pooled rate of all users and ``predicted_ctr`` is the user's posterior
    mean. Users with no views from ``cutoff`` onward are excluded.
    """
    is_past = col("time") < moment(cutoff)
    past_likes = col("past_likes")
    past_views = col("past_views")
    users = materialize(
        filter_signed_in(feed)
        .groupBy("user_id")
        .agg(
            count_if(is_past & is_view()).alias("past_views"),
            count_if(is_past & is_like()).alias("past_likes"),
            count_if(~is_past & is_view()).alias("views"),
            count_if(~is_past & is_like()).alias("likes"),
        )
    )
    pooled = users.agg(
        coalesce(try_divide(F.sum(past_likes), F.sum(past_views)), lit(0.0))
    )
    prior = fit_prior(users, past_likes, past_views)
    return users.filter(col("views") > 0).select(
        "user_id",
        "views",
        "likes",
        pooled.scalar().alias("baseline_ctr"),
        prior.posterior(past_likes, past_views).alias("predicted_ctr"),
    )
