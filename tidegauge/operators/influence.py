"""PageRank over the directed sender-to-receiver message graph.

Dangling nodes (users with no outgoing edges) distribute their score uniformly, which only raises
every user's base score. Scores are proportional to the base, so it is fixed at 1 and the result is
normalized once at the end. Each user has a score and a residual, defined as base + inflow - score.
Each iteration propagates the residuals along the edges, shrinking them by at least the damping
factor.

Plain power iteration converges slowly on tightly clustered graphs. Every few iterations, reduced
rank extrapolation therefore finds the linear combination of steps that minimizes the residual,
which roughly halves the number of shuffles.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit, try_divide, when

from tidegauge.operators.graph import build_contact_edges, resident_edges
from tidegauge.operators.skew import SaltedJoin
from tidegauge.session import materialize

DAMPING = 0.85
TOLERANCE = 1e-3
STEPS_PER_EXTRAPOLATION = 7

# Column names for the initial residual and the residual after each step.
RESIDUALS = [f"residual_{step}" for step in range(STEPS_PER_EXTRAPOLATION + 1)]


def influence(messages: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Compute each messenger user's PageRank ``influence`` (mean 1) and distinct sender count.

    The current scores are the exact solution for per-user base scores of ``1 - residual``.
    Iteration stops once those bases are within a relative ``tolerance`` of each other, which bounds
    the relative error of every score by the same amount.
    """
    users, edges = _build_graph(messages)
    is_self_loop = col("user_id") == col("contact")
    passthrough_aggs = {
        name: F.max(when(is_self_loop, col(name))).alias(name)
        for name in ("score", *RESIDUALS)
    }
    residual_aggs = [
        F.sum(col(prev) * col("share")).alias(curr)
        for prev, curr in pairwise(RESIDUALS)
    ]

    state = users.select(
        "user_id", lit(0.0).alias("score"), lit(1.0).alias(RESIDUALS[0])
    )
    converged = users.isEmpty()
    with resident_edges(edges) as join_edges:
        while not converged:
            for residual_agg in residual_aggs:
                state_aggs = [passthrough_aggs[name] for name in state.columns[1:]]
                by_receiver = join_edges(state).groupBy(col("contact").alias("user_id"))
                state = by_receiver.agg(*state_aggs, residual_agg)
            state, min_residual, max_residual = _extrapolate_scores(materialize(state))
            converged = 1 - min_residual <= (1 - max_residual) * (1 + tolerance)
    normalized_score = col("score") / state.agg(avg("score")).scalar()
    return users.join(state, "user_id").select(
        "user_id", "users_received", normalized_score.alias("influence")
    )


def _build_graph(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the users and the edges, weighted by each contact's ``share`` of a sender's score."""
    contact_edges = materialize(build_contact_edges(messages))
    users = materialize(
        contact_edges.unpivot([], ["user_id", "contact"], "end", "id")
        .groupBy(col("id").alias("user_id"))
        .agg(
            try_divide(lit(DAMPING), count_if(col("end") == "user_id")).alias("share"),
            count_if(col("end") == "contact").alias("users_received"),
        )
    )
    weighted_edges = SaltedJoin.measure(contact_edges, "user_id").join(
        contact_edges, users.select("user_id", "share")
    )
    # Zero-weight self-loops preserve each user's state across iterations without a second join.
    self_loops = users.select(
        "user_id", col("user_id").alias("contact"), lit(0.0).alias("share")
    )
    return users, weighted_edges.unionByName(self_loops)


def _extrapolate_scores(state: DataFrame) -> tuple[DataFrame, float, float]:
    """Apply the steps to the scores and return the new state with its min and max residual.

    The least-squares weights are used only if they give a smaller L1 residual than unit weights, so
    the iteration always converges and is never slower than plain power iteration.
    """
    candidates = [
        _apply_step_weights(_solve_step_weights(state)),
        _apply_step_weights(np.ones(STEPS_PER_EXTRAPOLATION)),
    ]
    residual_stats = state.agg(
        *(
            array(F.sum(F.abs(residual)), F.min(residual), F.max(residual))
            for _, residual in candidates
        )
    ).first()
    (_, min_residual, max_residual), (score, residual) = min(
        zip(residual_stats, candidates), key=lambda pair: pair[0]
    )
    return (
        state.select("user_id", score.alias("score"), residual.alias(RESIDUALS[0])),
        min_residual,
        max_residual,
    )


def _apply_step_weights(weights: np.ndarray) -> tuple[Column, Column]:
    """Return the score and residual expressions after applying each step with its weight."""
    score = col("score")
    residual = col(RESIDUALS[0])
    for weight, (prev, curr) in zip(weights.tolist(), pairwise(map(col, RESIDUALS))):
        score = score + weight * prev
        residual = residual - weight * (prev - curr)
    return score, residual


def _solve_step_weights(state: DataFrame) -> np.ndarray:
    """Solve for the least-squares step weights using the Gram matrix of the residuals."""
    residual_pairs = combinations_with_replacement(RESIDUALS, 2)
    inner_products = state.selectExpr(
        *(f"sum({left} * {right})" for left, right in residual_pairs)
    ).first()
    gram = np.zeros((len(RESIDUALS), len(RESIDUALS)))
    rows, columns = np.triu_indices(len(RESIDUALS))
    gram[rows, columns] = gram[columns, rows] = inner_products
    diff_matrix = -np.diff(np.eye(len(RESIDUALS)), axis=0)
    return np.linalg.lstsq(
        diff_matrix @ gram @ diff_matrix.T, diff_matrix @ gram[0], rcond=None
    )[0]
