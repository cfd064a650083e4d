"""Test graph algorithms against brute-force results, with and without salting."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_duckdb_query
from tests.tables import action, message
from tidegauge import Warehouse
from tidegauge.operators import graph, skew
from tidegauge.operators.influence import influence

TIME = "2025-01-01 10:00"


@pytest.fixture(params=["plain", "salted"])
def either_join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)


def sent(edges):
    ignored = [(None, 1), (1, None), (1, 1)]
    return [
        message(TIME, sender, receiver)
        for sender, receiver in edges + edges[:3] + ignored
    ]


def to_bidirectional_edges(pairs):
    return [edge for a, b in pairs for edge in ((a, b), (b, a))]


def exact_influence(edges):
    users = sorted({user for edge in edges for user in edge})
    index = {user: position for position, user in enumerate(users)}
    size = len(users)
    adj = np.zeros((size, size))
    for sender, receiver in edges:
        adj[index[receiver], index[sender]] = 1
    adj[:, adj.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * adj / adj.sum(axis=0), np.full(size, 0.15)
    )
    return dict(zip(users, scores))


def assert_exact_influence(rows, edges):
    in_degrees = Counter(receiver for _, receiver in set(edges))
    scores = {row.user_id: row.influence for row in rows}
    assert scores == pytest.approx(exact_influence(edges), rel=1e-3)
    assert np.mean(list(scores.values())) == pytest.approx(1)
    assert all(row.users_received == in_degrees[row.user_id] for row in rows)


def test_connected_components_handle_long_chains_and_hubs(warehouse, either_join):
    chain = random.Random(5).sample(range(-50, 150), 200)
    hub = [(999, spoke) for spoke in range(500, 560)]
    edges = to_bidirectional_edges([*zip(chain, chain[1:]), *hub]) + [
        (999, 0),
        (700, 701),
    ]
    assert_same_rows(
        graph.find_connected_components(
            warehouse(message_actions=sent(edges)).messages
        ),
        [(user, -50, 200) for user in chain]
        + [(user, 500, 61) for user in [999, *range(500, 560)]]
        + [(700, 700, 1), (701, 701, 1)],
    )


def test_influence_handles_hubs_rank_sinks_and_dangling_nodes(warehouse, either_join):
    rng = random.Random(2)
    edges = [tuple(rng.sample(range(40), 2)) for _ in range(70)]
    edges += to_bidirectional_edges(
        [(0, spoke) for spoke in range(100, 130)] + [(200, 201)]
    ) + [(5, 200)]
    rows = influence(warehouse(message_actions=sent(edges)).messages).collect()
    assert_exact_influence(rows, edges)


def test_influence_matches_exact_pagerank_on_sample_data(spark, sample):
    query = "SELECT DISTINCT user_id, reciever_id FROM message_actions WHERE user_id <> reciever_id"
    rows = influence(Warehouse.in_folder(spark, sample(0.01)).messages).collect()
    assert_exact_influence(rows, run_duckdb_query(sample(0.01), query))


def test_hops_use_shortest_path_and_break_ties_by_lowest_seed_id(
    warehouse, either_join
):
    chain = [(n, n + 1) for n in range(20, 30)]
    fan_out = [(9, n) for n in range(100, 110)]
    sources = warehouse(
        feed_actions=[action(TIME, user) for user in (5, 9, 77)]
        + [action(TIME, 78, source="Ads")],
        message_actions=sent(
            [(9, 20), (5, 6), (6, 20), (9, 6), (5, 9), (1, 5), *chain, *fan_out]
        ),
    )
    assert_same_rows(
        graph.compute_hops_from_ads_users(sources.activity),
        [
            (5, 0, 5),
            (9, 0, 9),
            (77, 0, 77),
            (6, 1, 5),
            (1, None, None),
            (78, None, None),
        ]
        + [(n, n - 19, 9) for n in range(20, 31)]
        + [(n, 1, 9) for n in range(100, 110)],
    )


def test_salting_applies_only_to_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    df = spark.range(300).selectExpr("id", "if(id < 100, 0, id) AS key")
    salted_join = skew.SaltedJoin.measure(df, "key")
    salt_counts = salted_join.scatter(df).groupBy("key", "salt").count()
    assert salted_join.hot == [0]
    assert salt_counts.filter("key = 0").count() == salted_join.salts > 1
    assert (
        salted_join.replicate(df.select("key").distinct()).count()
        == 200 + salted_join.salts
    )
