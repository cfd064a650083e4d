"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.texts import make_dataframe
from tidegauge.llm import queries
from tidegauge.llm.vector_search import PivotIndex, build_index, quantize

SCHEMA = "vec_id long, vector array<long>, score string, pivot string, id string"


def brute_force_knn(vectors: dict, query_vectors: dict, k: int) -> list[tuple]:
    hits = []
    for query_id, query in query_vectors.items():
        scores = {
            i: sum(a * b for a, b in zip(query, vector))
            for i, vector in vectors.items()
        }
        scores.pop(query_id, None)
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        hits += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return hits


def test_sample_embeddings_match_reference_sql(spark, sample):
    result_df = queries.nearest_vectors(spark, sample(0.1))
    assert (
        assert_matches_sql(result_df, sample(0.1), queries.NEAREST_VECTORS_SQL) == 200
    )


def test_top_k_handles_ties_skew_and_varied_norms(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-3, 4, (3000, 4)) * rng.choice([1, 1, 5, 40], (3000, 1))
    points[::3] = [120, 120, -120, 0]
    vectors = dict(enumerate(points.tolist()))
    query_vectors = {i: vectors[i] for i in range(0, 3000, 70)} | {
        -1: [0, 0, 0, 0],
        -2: [-9, 1, 0, 0],
    }
    index = build_index(
        make_dataframe(spark, vectors.items(), SCHEMA), pivots=5, shell_rows=600
    )
    result_df = index.top_k(make_dataframe(spark, query_vectors.items(), SCHEMA), k=7)
    assert_same_rows(result_df, brute_force_knn(vectors, query_vectors, 7))
    assert (
        index.entries.groupBy("shell").count().groupBy().max("count").first()[0] == 600
    )


def test_duplicate_vectors_break_ties_by_id_and_exclude_self_matches(spark):
    vectors = dict.fromkeys(range(40), [3, 4]) | {40: [4, 3], 41: [-5, 5]}
    df = make_dataframe(spark, vectors.items(), SCHEMA)
    result_df = build_index(df, pivots=1).top_k(df, k=3)
    assert_same_rows(result_df, brute_force_knn(vectors, vectors, 3))


def test_bounds_prune_most_shells_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points = np.repeat(1000 * np.eye(8, dtype=int), 100, axis=0) + rng.integers(
        -20, 21, (800, 8)
    )
    vectors = dict(enumerate(points.tolist()))
    probe_counts = []
    original_probe = PivotIndex._probe

    def probe_spy(index, scratch, probes, k):
        probe_counts.append(probes.count())
        return original_probe(index, scratch, probes, k)

    monkeypatch.setattr(PivotIndex, "_probe", probe_spy)
    df = make_dataframe(spark, vectors.items(), SCHEMA)
    index = build_index(df, pivots=32, sample_rows=400)
    query_vectors = {i: vectors[i] for i in range(0, 800, 20)}
    assert_same_rows(
        index.top_k(df.filter("vec_id % 20 = 0"), 3),
        brute_force_knn(vectors, query_vectors, 3),
    )
    assert sum(probe_counts) < 0.2 * len(query_vectors) * index.shells.count()


def test_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_vectors = {
        1: [2**30 + 1, 3],
        2: [2**30 - 1, 1],
        3: [],
        4: [1],
        5: [0, 0, 7],
        6: [2, 2],
    }
    ignored_rows = [
        (6, [2, 2]),
        (6, [1, 9]),
        (7, None),
        (8, [1, None]),
        (None, [5, 5]),
        (9, [2**31]),
    ]
    df = make_dataframe(spark, [*valid_vectors.items(), *ignored_rows], SCHEMA)
    assert_same_rows(
        build_index(df).top_k(df, k=9), brute_force_knn(valid_vectors, valid_vectors, 9)
    )


def test_empty_index_returns_no_hits_and_rejects_zero_k(spark):
    index = build_index(make_dataframe(spark, [], SCHEMA))
    assert (
        index.top_k(make_dataframe(spark, [(1, [1, 2])], SCHEMA), k=5).collect() == []
    )
    with pytest.raises(ValueError):
        index.top_k(index.entries, k=0)


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.999, -0.001, None, math.nan, math.inf, -math.inf, 1e30]
    df = make_dataframe(spark, [(values,)], "v array<float>")
    assert df.select(quantize("v", 256)).first()[0] == [255, -1, *[None] * 5]
