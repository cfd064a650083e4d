"""Exact top-k inner product search over a pivot-based index.

As in iDistance (Jagadish et al., 2005), a vector is keyed by its nearest pivot and its distance
from it, so each pivot's vectors form nested annuli. The triangle inequality gives an upper bound on
the scores in an annulus. A query searches its own annulus first, then the others in order of their
bounds, until none can reach its k-th best score.

Annuli come in two sizes: a *shell* is loaded by one task, and a *ring* is scored in one matrix
multiplication. Vectors hold integers, so scores and ties are exact. The choice of pivots affects
only performance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    floor,
    lit,
    log1p,
    min_by,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tidegauge.llm.frames import salt_by_key, number_rows, salt_and_replicate
from tidegauge.llm.staging import ScratchSpace, stage_table
from tidegauge.session import get_shuffle_partitions

PIVOTS = 64

# Maximum sample size for fitting the pivots. All vectors are still indexed.
SAMPLE_ROWS = 20_000

# Maximum vectors per shell and per ring, and the approximate number of queries per search task.
SHELL_ROWS = 16_384
RING_ROWS = 256
QUERY_ROWS = 4096

_LLOYD_STEPS = 8
_BANDS_PER_LOG = 64
_NO_SCORE_THRESHOLD = -(2**63) + 1

# Relative tolerance added to the upper bounds to absorb floating-point error.
_BOUND_TOLERANCE = 1e-6

Number = TypeVar("Number", Column, np.ndarray)


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if null, non-finite or out of range."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < float(2**62), floor(scaled))

    return transform(vector, quantize_component)


@dataclass(frozen=True)
class PivotIndex:
    """An index of ``pivots``, keyed vectors (``entries``) and per-shell bounds (``shells``)."""

    pivots: np.ndarray
    entries: DataFrame
    shells: DataFrame

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "vector",
    ) -> DataFrame:
        """Return the top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The entry with the query's own id is excluded, and ties go to the smaller id. If there are
        fewer than ``k`` candidates, all are returned. Queries follow the same input rules as in
        :func:`build_index`. Neither side is broadcast, so there may be as many queries as vectors.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        with ScratchSpace(queries.sparkSession) as scratch:
            assigned = _assign_nearest_pivot(
                _filter_valid_vectors(queries, id_col, vector_col),
                self.pivots,
                all_distances=True,
            )
            assigned = scratch.table(assigned, "queries")
            gap = F.greatest(
                col("distance") - col("outer"), col("inner") - col("distance")
            )
            nearest_shells = (
                assigned.join(self.shells, "pivot")
                .groupBy("id")
                .agg(min_by("shell", gap))
            )
            queries_with_shell = scratch.table(
                assigned.join(nearest_shells.toDF("id", "shell"), "id", "left"), "homes"
            )
            initial_probes = queries_with_shell.withColumn(
                "floor", lit(_NO_SCORE_THRESHOLD)
            ).dropna(subset="shell")
            initial_hits = scratch.table(
                self._probe(scratch, initial_probes, k), "near-hits"
            )

            thresholds = initial_hits.groupBy(col("query_id").alias("id")).agg(
                when(F.count("*") == k, F.min("score")).alias("floor")
            )
            bound_cols = map(
                col, ("norm", "distance", "pivot_norm", "inner", "outer", "most_norm")
            )
            remaining_probes = (
                queries_with_shell.join(thresholds, "id", "left")
                .select(
                    "id",
                    "vector",
                    "norm",
                    col("shell").alias("home"),
                    coalesce("floor", lit(_NO_SCORE_THRESHOLD)).alias("floor"),
                    posexplode("distances").alias("pivot", "distance"),
                )
                .join(self.shells, "pivot")
                .filter(~col("shell").eqNullSafe(col("home")))
                .filter(
                    _score_upper_bound(*bound_cols, F.greatest, F.least) >= col("floor")
                )
            )
            rank = row_number().over(
                Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
            )
            hits = initial_hits.union(self._probe(scratch, remaining_probes, k))
            ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
            return stage_table(ranked.filter(col("rank") <= k), "top-k")

    def _probe(self, scratch: ScratchSpace, probes: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` entries per query and shell that score at least ``floor``."""
        pivot_norms = np.linalg.norm(self.pivots, axis=1)

        def search(entries: pa.Table, queries: pa.Table) -> pa.Table:
            return _search_shell(
                entries, queries, pivot_norms[entries["pivot"][0].as_py()], k
            )

        probes = probes.select("id", "vector", "norm", "distance", "floor", "shell")
        entries, probes = salt_and_replicate(
            scratch, self.entries, probes, "shell", lit(1 / QUERY_ROWS)
        )
        cogrouped = entries.groupBy("shell", "part").cogroup(
            probes.groupBy("shell", "part")
        )
        return cogrouped.applyInArrow(search, "query_id long, vec_id long, score long")


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    pivots: int = PIVOTS,
    sample_rows: int = SAMPLE_ROWS,
    shell_rows: int = SHELL_ROWS,
) -> PivotIndex:
    """Build an index over integer vectors; see :func:`quantize`.

    A row is dropped if its id, its vector or any component is null. Vectors with a norm of 2**31 or
    more are also dropped, since their scores could overflow. Short vectors are zero-padded.
    Rows are deduplicated by id, keeping the lexicographically greatest vector. Other columns are
    ignored, and empty input produces an empty index.
    """
    spark = vectors.sparkSession
    with ScratchSpace(spark) as scratch:
        valid_vectors = scratch.table(
            _filter_valid_vectors(vectors, id_col, vector_col), "vectors"
        )
        count, dim = valid_vectors.agg(F.count("*"), F.max(size("vector"))).first()
        sample = valid_vectors.filter(
            pmod(xxhash64("id"), lit(max(count, 1))) < sample_rows
        )
        sample = sample.orderBy("id").limit(sample_rows).toArrow()["vector"]
        centroids = _fit_pivots(_to_matrix(sample, dim or 1).astype(float), pivots)
        assigned = scratch.table(
            _assign_nearest_pivot(valid_vectors, centroids, all_distances=False),
            "located",
        )

        # Number vectors by distance band, salting bands skewed by many equidistant vectors.
        shell_size = min(
            shell_rows, max(RING_ROWS, math.ceil(count / get_shuffle_partitions(spark)))
        )
        band = floor(_BANDS_PER_LOG * log1p("distance")) * len(centroids) + col("pivot")
        salted, _ = salt_by_key(
            scratch, assigned.withColumn("band", band), "band", lit(1 / shell_size)
        )
        salted_key = struct("band", "part")
        numbered = number_rows(salted, "shell", "pivot", salted_key, ["distance", "id"])
        shell = floor(col("shell") / shell_size) * len(centroids) + col("pivot")
        entries = stage_table(
            numbered.withColumn("shell", shell).drop("band", "part"), "vector-index"
        )
    pivot_norms = lit(np.linalg.norm(centroids, axis=1))
    shells = entries.groupBy("shell", "pivot").agg(
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("norm").alias("most_norm"),
        pivot_norms[col("pivot")].alias("pivot_norm"),
    )
    return PivotIndex(centroids, entries, stage_table(shells, "shells"))


def _score_upper_bound(
    norm: Number,
    distance: Number,
    pivot_norm: Number,
    inner: Number,
    outer: Number,
    max_norm: Number,
    greatest: Callable[[Number, Number], Number],
    least: Callable[[Number, Number], Number],
) -> Number:
    """Return a query's score upper bound in an annulus, given its norm and pivot distance."""
    gap = greatest(greatest(distance - outer, inner - distance), 0 * inner)
    gap_bound = (norm * norm + max_norm * max_norm - gap * gap) / 2
    pivot_bound = (
        norm * norm + pivot_norm * pivot_norm - distance * distance
    ) / 2 + norm * outer
    scale = norm + pivot_norm + outer
    return least(gap_bound, pivot_bound) + _BOUND_TOLERANCE * scale * scale


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    typed_vectors = vectors.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = typed_vectors.filter(
        col("id").isNotNull() & (squared_norm < float(2**62))
    )
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with ``dim`` columns, zero-padding or truncating each row.

    No indexed vector has more than ``dim`` components, so truncation does not affect scores.
    """
    fixed_size = pc.list_slice(vectors, 0, dim, return_fixed_size_list=True)
    return np.asarray(pc.list_flatten(fixed_size).fill_null(0)).reshape(-1, dim)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared, 0))


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Return up to ``num_pivots`` k-means centroids of distinct points, or the origin if empty."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    points = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
    centroids = points[:num_pivots]
    for _ in range(_LLOYD_STEPS):
        labels = _pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _assign_nearest_pivot(
    vectors: DataFrame, pivots: np.ndarray, all_distances: bool
) -> DataFrame:
    """Add ``norm``, nearest ``pivot``, ``distance`` and optionally ``distances`` to all pivots."""
    num_pivots, dim = pivots.shape

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim)
            distances = _pairwise_distances(matrix.astype(float), pivots)
            row_offsets = np.arange(len(matrix) + 1)
            columns = {
                "id": batch["id"],
                "vector": pa.ListArray.from_arrays(row_offsets * dim, matrix.ravel()),
                "norm": np.linalg.norm(matrix, axis=1),
                "pivot": distances.argmin(axis=1).astype(np.int32),
                "distance": distances.min(axis=1),
            }
            if all_distances:
                columns["distances"] = pa.ListArray.from_arrays(
                    row_offsets * num_pivots, distances.ravel()
                )
            yield pa.record_batch(columns)

    schema = "id long, vector array<long>, norm double, pivot int, distance double"
    return vectors.mapInArrow(
        assign_pivots, schema + ", distances array<double>" * all_distances
    )


def _prune_duplicate_vectors(entries: pa.Table, dim: int, k: int) -> pa.Table:
    """Sort a shell's entries by distance and drop duplicate vectors that cannot be in the top k.

    Duplicates have equal scores, ties go to the smaller id, and a query excludes only its own id,
    so only the ``k + 1`` smallest ids can be returned. A shell of duplicates reduces to one ring.
    """
    entries = entries.sort_by([("distance", "ascending"), ("id", "ascending")])
    points = _to_matrix(entries["vector"], dim)
    ids = entries["id"].to_numpy()
    is_duplicate = np.append(
        False, (points[1:] == points[:-1]).all(axis=1) & (ids[1:] > ids[:-1])
    )
    indices = np.arange(len(ids))
    run_starts = np.maximum.accumulate(np.where(is_duplicate, 0, indices))
    return entries.filter(indices - run_starts <= k)


def _search_shell(
    entries: pa.Table, queries: pa.Table, pivot_norm: float, k: int
) -> pa.Table:
    """Search a shell's rings by descending upper bound, stopping below each query's threshold."""
    dim = len(entries["vector"][0])
    entries = _prune_duplicate_vectors(entries, dim, k)
    points, query_vectors = (
        _to_matrix(table["vector"], dim) for table in (entries, queries)
    )
    ids, radii, norms = (
        entries[name].to_numpy() for name in ("id", "distance", "norm")
    )
    query_ids, distances, query_norms, thresholds = (
        queries[name].to_numpy() for name in ("id", "distance", "norm", "floor")
    )
    # Doubles multiply far faster than longs, and are exact as long as no sum can reach 2**53.
    if norms.max() * query_norms.max(initial=0) < 2**52:
        points = points.astype(float)
        query_vectors = query_vectors.astype(float)

    starts = np.arange(0, len(ids), RING_ROWS)
    extents = (
        radii[starts],
        np.maximum.reduceat(radii, starts),
        np.maximum.reduceat(norms, starts),
    )
    bounds = _score_upper_bound(
        query_norms[:, None],
        distances[:, None],
        pivot_norm,
        *extents,
        np.maximum,
        np.minimum,
    )
    best_scores, best_ids = np.full((2, len(query_ids), k), _NO_SCORE_THRESHOLD)
    for rings in np.argsort(-bounds, axis=1).T:
        thresholds = np.maximum(thresholds, best_scores[:, -1])
        is_active = bounds[np.arange(len(rings)), rings] >= thresholds
        if not is_active.any():
            break
        for ring in np.unique(rings[is_active]):
            query_indices = np.flatnonzero(is_active & (rings == ring))
            ring_slice = slice(starts[ring], starts[ring] + RING_ROWS)
            scores = (query_vectors[query_indices] @ points[ring_slice].T).astype(
                np.int64
            )
            scores[query_ids[query_indices, None] == ids[ring_slice]] = (
                _NO_SCORE_THRESHOLD
            )
            has_candidates = scores.max(axis=1) >= thresholds[query_indices]
            query_indices = query_indices[has_candidates]
            scores = scores[has_candidates]
            candidate_ids = np.hstack(
                [
                    best_ids[query_indices],
                    np.broadcast_to(ids[ring_slice], scores.shape),
                ]
            )
            candidate_scores = np.hstack([best_scores[query_indices], scores])
            top_indices = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
            best_ids[query_indices] = np.take_along_axis(
                candidate_ids, top_indices, axis=1
            )
            best_scores[query_indices] = np.take_along_axis(
                candidate_scores, top_indices, axis=1
            )
    is_hit = (best_scores > _NO_SCORE_THRESHOLD) & (best_scores >= thresholds[:, None])
    hit_query_ids = np.repeat(query_ids, is_hit.sum(axis=1))
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": best_ids[is_hit],
            "score": best_scores[is_hit],
        }
    )
