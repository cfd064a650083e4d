"""User segmentation by views, likes, messages and active days."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, count, log1p

from tidegauge.functions.measures import sum_columns
from tidegauge.operators.user_days import user_day_counts
from tidegauge.session import materialize, materialize_with_summary

FEATURE_COLUMNS = ("views", "likes", "messages", "active_days")
K_MEANS_SETTINGS = {"seed": 7, "maxIter": 100, "tol": 5e-3}
POINTS_PER_TASK = 250_000
MIN_TASKS = 4

# Round centroids so that floating-point summation order does not change results between runs.
CENTROID_DIGITS = 6


def behavior_segments(activity: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's feature counts and ``segment``, numbered from least to most active.

    Segments are k-means clusters of ``ln(1 + count)``. The log transform prevents a few very heavy
    users from forming their own clusters.
    """
    user_features = materialize(
        user_day_counts(activity)
        .groupBy("user_id")
        .agg(
            *sum_columns(["views", "likes"]),
            F.sum("message_rows").alias("messages"),
            count("*").alias("active_days"),
        )
    )
    centroids = _fit_centroids(user_features, num_segments)
    distances = array(*map(_squared_distance, centroids)).cast("array<double>")
    nearest_index = array_position(distances, array_min(distances)) - 1
    return user_features.withColumn("segment", nearest_index.cast("int"))


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (log1p(name) - value) ** 2 for name, value in zip(FEATURE_COLUMNS, centre)
    )


def _fit_centroids(user_features: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means on distinct feature vectors weighted by user count, to reduce the input size."""
    points, summary = materialize_with_summary(
        user_features.groupBy(*FEATURE_COLUMNS).count(), points=count("*")
    )
    features = array_to_vector(array(*map(log1p, FEATURE_COLUMNS))).alias("features")
    if summary["points"] <= num_segments:
        centroids = [
            row.features.toArray() for row in points.select(features).take(num_segments)
        ]
    else:
        # Seeded initialization samples by position, so partitions and order must be deterministic.
        num_partitions = max(MIN_TASKS, math.ceil(summary["points"] / POINTS_PER_TASK))
        sorted_points = points.repartition(
            num_partitions, *FEATURE_COLUMNS
        ).sortWithinPartitions(*FEATURE_COLUMNS)
        k_means = KMeans(
            k=num_segments,
            initSteps=num_segments,
            weightCol="count",
            **K_MEANS_SETTINGS,
        )
        centroids = k_means.fit(
            sorted_points.select(features, "count")
        ).clusterCenters()
    rounded_centroids = [centre.round(CENTROID_DIGITS).tolist() for centre in centroids]
    return sorted(rounded_centroids, key=lambda centre: (sum(centre), centre))
