"""Estimate the lift in daily active users (DAU) from each ad campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    first,
    greatest,
    lit,
    median,
    posexplode,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_slope,
    regr_sxx,
    regr_syy,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tidegauge.functions.measures import ADS
from tidegauge.functions.timeparts import day_of
from tidegauge.session import materialize
from tidegauge.sources.filters import filter_signed_in

# A burst is a day when new ad-acquired users reach at least twice the baseline and exceed random
# variation. The baseline is the median of the preceding days and requires a minimum history.
BURST_FACTOR = 2.0
BURST_DEVIATIONS = 5.0
USUAL_DAYS, LEAST_USUAL_DAYS = 14, 7

Z_95 = 1.96


def daily_audience(activity: DataFrame) -> DataFrame:
    """Count ``dau``, ad-acquired ``newcomers`` and non-ad-acquired ``control`` users per date.

    A user is ad-acquired if any row on their first active day has ads as its source.
    """
    user_window = Window.partitionBy("user_id").orderBy("date")
    return (
        filter_signed_in(activity)
        .groupBy("user_id", day_of().alias("date"))
        .agg(bool_or(col("source").eqNullSafe(ADS)).alias("has_ads_row"))
        .withColumns(
            {
                "won_by_ads": first("has_ads_row").over(user_window),
                "is_new": row_number().over(user_window) == 1,
            }
        )
        .groupBy("date")
        .agg(
            count("*").alias("dau"),
            count_if(col("won_by_ads") & col("is_new")).alias("newcomers"),
            count_if(~col("won_by_ads")).alias("control"),
        )
    )


def _explode_anchor_dates(
    audience: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Explode each date over an inclusive range of offsets, with ``anchor = date - offset``."""
    offsets = explode(sequence(lit(min_offset), lit(max_offset)))
    return audience.withColumn("offset", offsets).withColumn(
        "anchor", date_sub("date", "offset")
    )


def find_campaigns(audience: DataFrame) -> DataFrame:
    """Find runs of burst days in :func:`daily_audience` and sum their new users above baseline."""
    is_prior_day = col("offset") < 0
    new_users = col("newcomers")
    baseline = col("usual")
    bursts = (
        _explode_anchor_dates(audience, -USUAL_DAYS, 0)
        .groupBy("anchor")
        .agg(
            F.max(when(~is_prior_day, new_users)).alias("newcomers"),
            median(when(is_prior_day, new_users)).alias("usual"),
            count_if(is_prior_day).alias("earlier_days"),
        )
        .filter(col("earlier_days") >= LEAST_USUAL_DAYS)
        .filter(new_users >= BURST_FACTOR * baseline)
        .filter(new_users >= baseline + BURST_DEVIATIONS * sqrt(baseline + 1))
    )
    # Gaps and islands: date minus position is constant within a run, so it serves as the group key.
    sorted_bursts = sort_array(collect_list(struct("anchor", "newcomers", "usual")))
    return (
        bursts.select(posexplode(sorted_bursts).alias("position", "burst"))
        .select("burst.*", date_sub("burst.anchor", "position").alias("run"))
        .groupBy("run")
        .agg(
            F.min("anchor").alias("campaign_start"),
            F.max("anchor").alias("campaign_end"),
            F.sum(new_users).alias("ads_newcomers"),
            F.sum(new_users - baseline).alias("extra_newcomers"),
        )
        .drop("run")
    )


def estimate_lift(
    activity: DataFrame, training_days: int = 28, effect_days: int = 7
) -> DataFrame:
    """Estimate each campaign's average DAU lift over the ``effect_days`` from its start.

    Users not acquired through ads are the control group: they are affected by weekly seasonality,
    outages and growth, but not by the campaign. DAU is regressed on control DAU over the preceding
    ``training_days`` to predict the counterfactual. ``lift_low`` and ``lift_high`` bound a 95%
    interval that assumes independent days. Lift in overlapping windows is attributed to both
    campaigns.
    """
    audience = materialize(daily_audience(activity))
    is_training = col("offset") < 0
    regr_cols = when(is_training, col("dau")), col("control")
    regr_stats = (
        _explode_anchor_dates(audience, -training_days, effect_days - 1)
        .groupBy(col("anchor").alias("campaign_start"))
        .agg(
            regr_count(*regr_cols).alias("n"),
            coalesce(regr_slope(*regr_cols), lit(0.0)).alias("slope"),
            regr_avgy(*regr_cols).alias("usual_dau"),
            regr_sxx(*regr_cols).alias("sxx"),
            regr_syy(*regr_cols).alias("syy"),
            (avg(when(~is_training, col("control"))) - regr_avgx(*regr_cols)).alias(
                "shift"
            ),
            avg(when(~is_training, col("dau"))).alias("actual_dau"),
            count_if(~is_training).alias("days_measured"),
        )
    )
    n, slope, shift, sxx = (col(name) for name in ("n", "slope", "shift", "sxx"))
    residual_variance = try_divide(
        greatest(col("syy") - slope**2 * sxx, lit(0.0)), n - 2
    )
    leverage = 1 / col("days_measured") + 1 / n + zeroifnull(try_divide(shift**2, sxx))
    margin = Z_95 * sqrt(residual_variance * leverage)
    expected = col("usual_dau") + slope * shift
    lift = col("actual_dau") - expected
    campaigns = find_campaigns(audience)
    return campaigns.join(regr_stats, "campaign_start").select(
        *campaigns.columns,
        "days_measured",
        "actual_dau",
        expected.alias("expected_dau"),
        lift.alias("daily_lift"),
        (lift - margin).alias("lift_low"),
        (lift + margin).alias("lift_high"),
    )
