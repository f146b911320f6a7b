"""Incrementally update a k-truss after a small change, visiting only the affected part of the graph.

Two breadth-first searches expand one frontier (wave) per iteration. Each prunes the visited edges on the
assumption that all other edges are kept, and expands wherever the result depends on that assumption:

1. From the added edges to the edges outside the old truss that support a surviving edge. No other edge can
   enter, as it would already have been in the truss. This search assumes the old truss is still valid.
2. From the removed edges to the edges that lose a triangle, within the old truss and the candidates from the
   first search. An edge between two hubs is therefore recounted without visiting the hubs' other edges.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trusswork.operators.adjacency import Adjacency, as_adjacency
from trusswork.operators.changes import EdgeDelta
from trusswork.operators.incidence import SIDES
from trusswork.operators.peeling import Subgraph
from trusswork.operators.rounds import peeled_edges
from trusswork.operators.triangles import triangles_through
from trusswork.plans.snapshots import Snapshot, combine, snapshot

log = logging.getLogger(__name__)

_PAIR = ["src", "dst"]

# A full recompute is cheaper beyond the iteration limit or this fraction of the graph's edges. One iteration
# takes about as long as pruning _EDGES_PER_WAVE edges, so larger graphs get a higher iteration limit.
_FEWEST_WAVES, _MOST_WAVES = 8, 100
_EDGES_PER_WAVE = 10_000_000
_MOST_EXAMINED_SHARE = 0.02


def truss_changes(
    edges: DataFrame | Adjacency,
    old_truss: DataFrame | Adjacency,
    delta: EdgeDelta,
    k: int,
) -> DataFrame | None:
    """Return ``(src, dst, inside)`` for the edges that enter or leave the k-truss as a result of ``delta``.

    ``edges`` is the graph after the change, and ``old_truss`` is the k-truss of the graph before it.
    Returns None if the change propagates so far that a full recompute is cheaper.
    """
    search, old_truss = _FrontierSearch(as_adjacency(edges), k), as_adjacency(old_truss)
    if exceeds_recompute_cost(
        search.graph, delta.added.row_count + delta.removed.row_count
    ):
        return None
    if (
        insert_result := search.spread(delta.added, old_truss.among, outwards=True)
    ) is None:
        return None
    candidates = snapshot(_exclude_edges(*insert_result))

    def filter_to_truss(pairs: Snapshot) -> DataFrame:
        return (
            old_truss.among(pairs)
            .select(*_PAIR)
            .union(candidates.join(pairs, _PAIR, "left_semi"))
        )

    affected = deleted = snapshot(old_truss.among(delta.removed).select(*_PAIR))
    if deleted.row_count:
        affected = _exclude_edges(
            _triangle_edges(triangles_through(deleted, old_truss)), deleted
        )
    if (
        delete_result := search.spread(affected, filter_to_truss, outwards=False)
    ) is None:
        return None
    _, pruned = delete_result
    removals = (
        _exclude_edges(pruned, candidates)
        .union(deleted)
        .selectExpr("*", "false AS inside")
    )
    return removals.union(_exclude_edges(candidates, pruned).selectExpr("*", "true"))


def exceeds_recompute_cost(graph: Adjacency, edges: int, iterations: int = 1) -> bool:
    """Return whether a search with the given edge and iteration counts costs more than a full recompute."""
    max_iterations = min(
        _FEWEST_WAVES + graph.edge_count // _EDGES_PER_WAVE, _MOST_WAVES
    )
    return (
        iterations > max_iterations or edges > _MOST_EXAMINED_SHARE * graph.edge_count
    )


@dataclass(frozen=True)
class _FrontierSearch:
    graph: Adjacency
    k: int

    def spread(
        self,
        start: DataFrame,
        filter_to_truss: Callable[[Snapshot], DataFrame],
        outwards: bool,
    ) -> tuple[Snapshot, Snapshot] | None:
        """Return the visited edges and the pruned subset, or None if a full recompute is cheaper.

        If ``outwards`` is true, the search skips the edges selected by ``filter_to_truss``. Otherwise it
        is restricted to them.
        """
        frontiers = [snapshot(start.select(*_PAIR))]
        triangle_batches = []
        visited = pruned = frontiers[0]
        while frontiers[-1].row_count:
            visited = combine(frontiers)
            log.info(
                "repair wave %d examines %d edges", len(frontiers), visited.row_count
            )
            if exceeds_recompute_cost(self.graph, visited.row_count, len(frontiers)):
                return None
            triangles = snapshot(triangles_through(frontiers[-1], self.graph))
            sides = triangles.derive(_triangle_edges(triangles), growth=3)
            truss_flags = sides.derive(
                filter_to_truss(sides).selectExpr(*_PAIR, "true AS inside")
            )
            triangle_batches.append(
                snapshot(
                    SIDES.attach(
                        triangles, truss_flags, how="left" if outwards else "inner"
                    )
                )
            )

            visited_triangles = combine(triangle_batches).derive(
                combine(triangle_batches).distinct()
            )
            pruned = peeled_edges(
                Subgraph(visited_triangles, visited), self.k - 2
            ).project(*_PAIR)
            flagged = SIDES.attach(
                visited_triangles, pruned.project("*", "true AS falls"), how="left"
            )
            has_pruned_edge = f"coalesce({', '.join(SIDES.attached('falls'))}, false)"
            should_expand = (
                f"NOT {has_pruned_edge} AND {SIDES.own('inside')} IS NULL"
                if outwards
                else has_pruned_edge
            )
            next_edges = (
                SIDES.explode(flagged, "*")
                .where(should_expand)
                .select(*_PAIR)
                .distinct()
            )
            frontiers.append(snapshot(_exclude_edges(next_edges, visited)))
        return visited, pruned


def _triangle_edges(triangles: DataFrame) -> DataFrame:
    return SIDES.explode(triangles).select(*_PAIR).distinct()


def _exclude_edges(edges: DataFrame, others: Snapshot) -> DataFrame:
    return edges.join(others.sized_for_join(), _PAIR, "left_anti")
