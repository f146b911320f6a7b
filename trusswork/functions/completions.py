"""Batched evaluation of candidate edge insertions in a small region, using adjacency matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from trusswork.functions.rescues import plan_local_steps

# Each candidate needs a matrix of the whole region. Above this size, evaluating each locally is cheaper.
_MAX_MATRIX_VERTICES = 96


def plan_regions(
    batches: Iterable[pa.RecordBatch],
    k: int,
    depth: int,
    budget: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Plan insertion ``steps`` ``(src, dst, gained)`` from each region's ``edges`` ``(src, dst, trussness, own)``.

    ``gained`` counts the region's own edges that are in the k-truss after all steps so far.
    """
    levels = range(k - depth + 1, k + 1)
    for batch in batches:
        plans = (
            list(_greedy_steps(edges.as_py(), levels, budget))
            for edges in batch["edges"]
        )
        yield pa.RecordBatch.from_pylist([{"steps": steps} for steps in plans], schema)


def _greedy_steps(edges: list[dict], levels: range, budget: int) -> Iterator[tuple]:
    """Repeatedly add the highest-gain edge and rescore. Gains at lower levels break ties, even at zero gain."""
    vertices = sorted({edge[endpoint] for edge in edges for endpoint in ("src", "dst")})
    if len(vertices) > _MAX_MATRIX_VERTICES:
        return plan_local_steps(edges, levels, budget)
    return _greedy_matrix_steps(edges, vertices, levels, budget)


def _greedy_matrix_steps(
    edges: list[dict], vertices: list, levels: range, budget: int
) -> Iterator[tuple]:
    vertex_to_index = {vertex: index for index, vertex in enumerate(vertices)}
    trussness, owned = np.zeros((2, len(vertices), len(vertices)), dtype=np.float32)
    for edge in edges:
        src = vertex_to_index[edge["src"]]
        dst = vertex_to_index[edge["dst"]]
        trussness[src, dst] = trussness[dst, src] = edge["trussness"]
        owned[src, dst] = edge["own"]

    adjacency = np.sign(trussness)
    current_scores = [owned[trussness >= level].sum() for level in levels]
    for _ in range(budget):
        sources, targets = np.nonzero(
            np.triu((adjacency @ adjacency >= levels[0] - 2) & (adjacency == 0), 1)
        )
        if not len(sources) or current_scores[-1] == owned.sum():
            return
        candidates, indices = np.repeat(
            adjacency[None], len(sources), axis=0
        ), np.arange(len(sources))
        candidates[indices, sources, targets] = candidates[
            indices, targets, sources
        ] = 1
        scores = np.array(
            [
                (_prune(candidates, trussness, level) * owned).sum(axis=(1, 2))
                for level in levels
            ]
        )
        best = np.lexsort((-indices, *scores))[-1]
        if np.array_equal(scores[:, best], current_scores):
            return
        src = sources[best]
        dst = targets[best]
        current_scores = scores[:, best]
        adjacency[src, dst] = adjacency[dst, src] = 1
        yield vertices[src], vertices[dst], int(current_scores[-1])


def _prune(candidates: np.ndarray, trussness: np.ndarray, level: int) -> np.ndarray:
    """Prune each candidate graph to ``level``, in place.

    Edges whose trussness already reaches the level are kept, as their support may lie outside the region.
    """
    active = np.arange(len(candidates))
    while len(active):
        graphs = candidates[active]
        lacks_support = (
            (graphs > 0) & (graphs @ graphs < level - 2) & (trussness < level)
        )
        candidates[active] = graphs - lacks_support
        active = active[lacks_support.any(axis=(1, 2))]
    return candidates
