"""Incremental evaluation of candidate edge insertions within one large region.

A pruned edge can be retained only if it gains a triangle, or if an edge removed in an earlier round is
retained. Each simulation therefore propagates outwards from the candidate in round order and terminates
quickly. Its score is cached and recomputed only when a selected edge affects a vertex that it visited.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, count
from typing import NamedTuple

Edge = tuple
# The triangles containing an edge, each represented by its other two edges.
Fan = list[tuple[Edge, Edge]]


class _CandidateScore(NamedTuple):
    """Counts of owned edges a candidate promotes to each level (highest first), and the vertices visited."""

    gains: tuple[int, ...]
    reach: set


def plan_local_steps(edges: list[dict], levels: range, budget: int) -> Iterator[tuple]:
    """Yield up to ``budget`` greedy insertions ``(src, dst, gained)`` for edges ``(src, dst, trussness, own)``."""
    region, scores, total_gain = _Region(edges, levels), {}, 0
    to_score = region.candidates_beside(region.fans)
    for _ in range(budget):
        scores |= {edge: region.rate(edge) for edge in to_score}
        best = max(sorted(scores), key=lambda edge: scores[edge].gains, default=None)
        if best is None or not any(scores[best].gains):
            return
        total_gain += scores.pop(best).gains[0]
        yield *best, total_gain
        affected = region.add(best)
        to_score = region.candidates_beside([best]) | {
            edge for edge in scores if scores[edge].reach & affected
        }


class _Region:
    """An in-memory graph with triangles (``fans``) and per-level removal rounds for edges below the top level."""

    def __init__(self, edges: list[dict], levels: range) -> None:
        self._trussness = {
            (edge["src"], edge["dst"]): edge["trussness"] for edge in edges
        }
        self._own = {(edge["src"], edge["dst"]) for edge in edges if edge["own"]}
        self._around = defaultdict(set)
        for edge in self._trussness:
            self._link(edge)
        self.fans = {
            edge: self._fan(edge)
            for edge, level in self._trussness.items()
            if level < levels[-1]
        }
        self._falls = {level: self._pruned(level) for level in reversed(levels)}

    def candidates_beside(self, edges: Iterable[Edge]) -> set[Edge]:
        """Return non-edges that close a triangle with one of ``edges`` and meet the lowest support threshold."""
        neighbors = self._around
        min_support = min(self._falls) - 2
        arcs = (arc for edge in edges for arc in (edge, edge[::-1]))
        pairs = {
            _canonical_edge(u, w)
            for u, v in arcs
            for w in neighbors[v] - neighbors[u]
            if w != u
        }
        return {
            (src, dst)
            for src, dst in pairs
            if len(neighbors[src] & neighbors[dst]) >= min_support
        }

    def rate(self, candidate: Edge) -> _CandidateScore:
        promoted, visited = zip(
            *(self._trial(candidate, level) for level in self._falls)
        )
        return _CandidateScore(
            tuple(len(edges & self._own) for edges in promoted),
            set(chain(candidate, *chain(*visited))),
        )

    def add(self, new_edge: Edge) -> set:
        """Add an edge and return its endpoints, plus those of edges whose removal it delays or prevents."""
        self._link(new_edge)
        self._trussness[new_edge], self.fans[new_edge] = 0, self._fan(new_edge)
        self.fans |= {
            side: self._fan(side)
            for side in chain(*self.fans[new_edge])
            if side in self.fans
        }
        before, self._falls = self._falls, {
            level: self._pruned(level) for level in self._falls
        }
        delayed = (
            edge
            for level in before
            for edge, _ in before[level].items() - self._falls[level].items()
        )
        return set(chain(new_edge, *delayed))

    def _trial(self, candidate: Edge, level: int) -> tuple[set[Edge], set[Edge]]:
        """Simulate inserting ``candidate`` and return the edges promoted to ``level`` and the edges visited."""
        removal_rounds = self._falls[level]
        tentative = {candidate: self._fan(candidate)}
        new_triangles = {
            side: [(candidate, other)]
            for pair in tentative[candidate]
            for side, other in (pair, pair[::-1])
        }
        visited = new_triangles.keys() & removal_rounds.keys()
        queue = sorted((removal_rounds[edge], edge) for edge in visited)

        def filter_active(triangles: Fan, round_num: int) -> Fan:
            return [
                pair
                for pair in triangles
                if all(
                    s in tentative or removal_rounds.get(s, round_num) >= round_num
                    for s in pair
                )
            ]

        while queue:
            round_num, edge = heapq.heappop(queue)
            if (
                len(
                    triangles := filter_active(
                        self.fans[edge] + new_triangles.get(edge, []), round_num
                    )
                )
                >= level - 2
            ):
                tentative[edge] = triangles
                for next_edge in {
                    side
                    for side in chain(*triangles)
                    if removal_rounds.get(side, 0) > round_num
                } - visited:
                    visited.add(next_edge)
                    heapq.heappush(queue, (removal_rounds[next_edge], next_edge))
        final_triangles = {
            edge: filter_active(triangles, len(removal_rounds) + 1)
            for edge, triangles in tentative.items()
        }
        return (
            tentative.keys() - _compute_removal_rounds(final_triangles, level).keys(),
            visited,
        )

    def _pruned(self, level: int) -> dict[Edge, int]:
        prunable = {
            edge: triangles
            for edge, triangles in self.fans.items()
            if self._trussness[edge] < level
        }
        return _compute_removal_rounds(prunable, level)

    def _link(self, edge: Edge) -> None:
        for vertex, neighbor in (edge, edge[::-1]):
            self._around[vertex].add(neighbor)

    def _fan(self, edge: Edge) -> Fan:
        src, dst = edge
        return [
            (_canonical_edge(src, apex), _canonical_edge(dst, apex))
            for apex in self._around[src] & self._around[dst]
        ]


def _compute_removal_rounds(
    triangles: Mapping[Edge, Fan], level: int
) -> dict[Edge, int]:
    """Map each edge pruned at ``level`` to its removal round. Only keys of ``triangles`` can be removed."""
    removal_rounds, affected = {}, set(triangles)
    for round_num in count(1):
        support = {
            edge: sum(map(removal_rounds.keys().isdisjoint, triangles[edge]))
            for edge in affected
        }
        to_remove = [edge for edge in affected if support[edge] < level - 2]
        if not to_remove:
            return removal_rounds
        removal_rounds |= dict.fromkeys(to_remove, round_num)
        affected = {
            side
            for edge in to_remove
            for side in chain(*triangles[edge])
            if side in triangles and side not in removal_rounds
        }


def _canonical_edge(u: object, v: object) -> Edge:
    return (u, v) if u < v else (v, u)
