"""Messaging graph algorithms: connected components and reachability.

Each algorithm iterates joins and aggregations until convergence, with no iteration limit. State is
checkpointed to shared storage and only summary statistics are collected to the driver. High-degree
nodes are salted to handle skew and are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from tidegauge.functions.measures import ADS
from tidegauge.operators.messaging import (
    PAIR_KEYS,
    filter_user_to_user_messages,
    pair_links,
)
from tidegauge.operators.skew import SaltedJoin, frequent_keys
from tidegauge.session import (
    materialize,
    materialize_with_summary,
    get_shuffle_partitions,
)
from tidegauge.sources.filters import filter_signed_in

# Number of breadth-first search iterations between checkpoints of the visited set.
STEPS_PER_CHECKPOINT = 8

EDGES_PER_TASK = 250_000


def find_connected_components(messages: DataFrame) -> DataFrame:
    """Assign each messenger user to a connected component of the mutual messaging graph.

    ``circle_id`` is the component's smallest user ID. Users with no mutual edges are singletons.
    """
    pairs = materialize(pair_links(messages))
    mutual_edges = pairs.filter("mutual").select(*PAIR_KEYS).toDF("low", "high")
    leaf_labels = rewire_to_stars(mutual_edges).select(
        col("high").alias("user_id"), "low"
    )
    self_labels = pairs.select(explode(array(*PAIR_KEYS)).alias("user_id")).withColumn(
        "low", col("user_id")
    )
    members = materialize(
        self_labels.unionByName(leaf_labels)
        .groupBy("user_id")
        .agg(F.min("low").alias("circle_id"))
    )
    component_sizes = members.groupBy("circle_id").agg(count("*").alias("circle_size"))
    members_with_size = SaltedJoin.measure(members, "circle_id").join(
        members, component_sizes
    )
    return members_with_size.select("user_id", "circle_id", "circle_size")


def rewire_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges (``low`` < ``high``) until every node points to its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never increases, and the number of iterations is
    logarithmic in path length.
    """
    moved, low, high, min_neighbor = (
        col(name) for name in ("moved", "low", "high", "least")
    )
    edges = edges.withColumn("moved", lit(True))
    while True:
        edges, summary = materialize_with_summary(
            edges,
            size=count("*"),
            moved=count_if(moved),
            low=frequent_keys("low"),
            high=frequent_keys("high"),
        )
        if not summary["moved"]:
            return edges.select(low, high)
        low_salting, high_salting = (
            SaltedJoin.from_counts(edges, join_key, summary[join_key], summary["size"])
            for join_key in ("low", "high")
        )

        # Large-star: replace each edge's low endpoint with its minimum neighbor, if that is smaller.
        min_neighbors = (
            edges.groupBy(high.alias("node")).agg(F.min(low)).toDF("low", "least")
        )
        large_star_edges = low_salting.join(edges, min_neighbors, "left").select(
            high,
            coalesce(min_neighbor, low).alias("low"),
            min_neighbor.isNotNull().alias("moved"),
        )
        # Small-star: connect each node and its other smaller neighbors to its minimum neighbor.
        min_neighbors = large_star_edges.groupBy(high).agg(F.min(low).alias("least"))
        edges = (
            high_salting.join(large_star_edges, min_neighbors)
            .select(
                when(low == min_neighbor, high).otherwise(low).alias("high"),
                min_neighbor.alias("low"),
                (moved | (low != min_neighbor)).alias("moved"),
            )
            .groupBy(high, low)
            .agg(bool_or(moved).alias("moved"))
        )


def build_contact_edges(messages: DataFrame) -> DataFrame:
    """Return distinct directed edges from sender (``user_id``) to recipient (``contact``)."""
    user_messages = filter_user_to_user_messages(messages)
    return user_messages.select(
        "user_id", col("reciever_id").alias("contact")
    ).distinct()


@contextmanager
def resident_edges(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache edges partitioned by sender and yield a function that joins per-user rows to them.

    Edges are shuffled once and reused across iterations. Lost cache partitions are recomputed from
    the checkpoint.
    """
    spark = edges.sparkSession
    edges, summary = materialize_with_summary(
        edges, size=count("*"), senders=frequent_keys("user_id")
    )
    salting = SaltedJoin.from_counts(edges, "user_id", summary["senders"])
    join_keys = salting.join_keys
    # Each iteration runs one task per partition, so limit small graphs to one partition per core.
    target_partitions = max(
        spark.sparkContext.defaultParallelism, summary["size"] // EDGES_PER_TASK
    )
    partitioned_edges = salting.scatter(edges).repartition(
        min(target_partitions, get_shuffle_partitions(spark)), *join_keys
    )
    partitioned_edges = partitioned_edges.sortWithinPartitions(*join_keys).persist()
    try:
        yield lambda users: partitioned_edges.join(
            salting.replicate(users).hint("merge"), join_keys
        )
    finally:
        partitioned_edges.unpersist()


def compute_hops_from_ads_users(activity: DataFrame) -> DataFrame:
    """Compute each user's hop count along sent messages from the nearest ad-acquired user.

    Runs a multi-source breadth-first search. Each iteration expands only the current frontier and
    propagates the smallest source user ID. Unreachable users get nulls.
    """
    user_occurrences = activity.select(
        "user_id", col("source").eqNullSafe(ADS).alias("is_starter")
    ).union(activity.select("reciever_id", lit(False)))
    users = materialize(
        filter_signed_in(user_occurrences)
        .groupBy("user_id")
        .agg(bool_or("is_starter").alias("is_starter"))
    )
    frontier = users.filter("is_starter").select(
        "user_id", lit(0).alias("hops"), col("user_id").alias("nearest_ads_user")
    )
    visited, hops = frontier, 0
    with resident_edges(build_contact_edges(activity)) as join_edges:
        while True:
            frontier, summary = materialize_with_summary(
                join_edges(frontier)
                .groupBy("contact")
                .agg(F.min("hops") + 1, F.min("nearest_ads_user"))
                .toDF(*visited.columns)
                .join(visited, "user_id", "left_anti"),
                users=count("*"),
            )
            if not summary["users"]:
                break
            visited, hops = visited.unionByName(frontier), hops + 1
            if hops % STEPS_PER_CHECKPOINT == 0:
                visited = materialize(visited.repartition("user_id"))
    return users.select("user_id").join(visited, "user_id", "left")
