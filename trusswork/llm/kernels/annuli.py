"""Pivot selection, triangle inequality bounds, and top-k search over the annuli of a cell."""

from __future__ import annotations

import numpy as np

from trusswork.llm.kernels.arrays import ragged_indices, run_boundaries

NO_SCORE_THRESHOLD = np.iinfo(np.int64).min

_MAX_SCORE = np.iinfo(np.int64).max
_VECTORS_PER_ANNULUS = 256
_REFINEMENT_ITERATIONS = 5
# Well above a bound's rounding error, relative to the squared norms used to compute it.
_TOLERANCE = 1e-6


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        squared_norms(vectors)[:, None]
        - 2 * vectors.astype(float) @ pivots.T
        + squared_norms(pivots)
    )
    return np.sqrt(sq_distances.clip(min=0))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Seed pivots with the first distinct vectors of a shuffled sample, then run a few k-means iterations."""
    first_indices = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    pivots = sample[first_indices[:count]].astype(float)
    for _ in range(_REFINEMENT_ITERATIONS):
        chunks = np.array_split(sample, 1 + len(sample) // 1024)
        assignments = np.concatenate(
            [pairwise_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(pivots)
        cluster_sizes = np.bincount(assignments, minlength=len(pivots))
        np.add.at(sums, assignments, sample)
        pivots = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    return pivots


def score_upper_bounds(
    queries: np.ndarray, pivots: np.ndarray, annuli: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the inner product of each query with any vector in each annulus.

    An annulus is ``(inner radius, outer radius, max squared norm)``, centred on the pivot with the same
    index or on a single shared pivot. The distance from a query to any vector in it is at least the gap
    between the query's radius and the annulus, and ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``.
    """
    inner, outer, max_sq_norms = annuli.T
    radii = pairwise_distances(queries, pivots)
    query_sq_norms = squared_norms(queries)[:, None]
    min_distances = np.maximum(inner - radii, radii - outer).clip(min=0)
    triangle_bounds = (query_sq_norms + max_sq_norms - min_distances**2) / 2
    ball_bounds = queries.astype(float) @ pivots.T + np.sqrt(query_sq_norms) * outer
    bounds = np.minimum(triangle_bounds, ball_bounds) + _TOLERANCE * (
        query_sq_norms + max_sq_norms + squared_norms(pivots)
    )
    return bounds.clip(min=-_MAX_SCORE)


def search_cell(
    pivot: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    exclude_ids: np.ndarray | None,
    thresholds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return ``(query, id, score)`` rows for each query's top ``k`` matches at or above its score threshold.

    ``vectors`` are sorted by distance from ``pivot``. Annuli are scanned in descending order of upper
    bound. Each scan tightens the thresholds, and the search stops when no remaining bound meets one.
    """
    radii = pairwise_distances(vectors, pivot[None])[:, 0]
    starts = np.arange(0, len(ids), _VECTORS_PER_ANNULUS)
    reductions = [
        (np.minimum, radii),
        (np.maximum, radii),
        (np.maximum, squared_norms(vectors)),
    ]
    annuli = np.stack(
        [ufunc.reduceat(values, starts) for ufunc, values in reductions], axis=1
    )
    bounds = score_upper_bounds(queries, pivot[None], annuli)

    top_k = np.empty((0, 3), dtype=np.int64)
    thresholds = thresholds.copy()
    while (may_match := bounds >= thresholds[:, None]).any():
        annulus = np.where(may_match, bounds, -np.inf).max(axis=0).argmax()
        query_indices = np.flatnonzero(may_match[:, annulus])
        annulus_slice = slice(starts[annulus], starts[annulus] + _VECTORS_PER_ANNULUS)
        bounds[:, annulus] = -np.inf
        scores = _inner_products(queries[query_indices], vectors[annulus_slice])
        if exclude_ids is not None:
            scores[exclude_ids[query_indices, None] == ids[annulus_slice]] = (
                NO_SCORE_THRESHOLD
            )
        if (
            scores.shape[1] > k
            and (no_threshold := thresholds[query_indices] == NO_SCORE_THRESHOLD).any()
        ):
            thresholds[query_indices[no_threshold]] = np.partition(
                scores[no_threshold], -k, axis=1
            )[:, -k]

        rows, columns = np.nonzero(
            scores >= thresholds[query_indices, None].clip(min=-_MAX_SCORE)
        )
        candidates = np.c_[
            query_indices[rows], ids[annulus_slice][columns], scores[rows, columns]
        ]
        top_k = update_top_k(np.r_[top_k, candidates], thresholds, k)
    return top_k


def update_top_k(candidates: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top ``k`` ``(query, id, score)`` rows, setting its threshold to the k-th score in place."""
    candidates = candidates[
        np.lexsort((candidates[:, 1], -candidates[:, 2], candidates[:, 0]))
    ]
    ranks = ragged_indices(np.diff(run_boundaries(candidates[:, 0])))[1] + 1
    thresholds[candidates[ranks == k, 0]] = candidates[ranks == k, 2]
    return candidates[ranks <= k]


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if no sum can exceed 2**53 and Python integers otherwise."""
    if squared_norms(queries).max() * squared_norms(vectors).max() < 2.0**104:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    if np.abs(products).max() > _MAX_SCORE:
        raise OverflowError("an inner product exceeds 64 bits; quantise more coarsely")
    return products.astype(np.int64)
