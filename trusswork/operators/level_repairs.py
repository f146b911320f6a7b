"""Incremental trussness updates after a small batch of edge changes, for all k at once.

The update runs two iterative searches. Each decomposes the triangles of the edges reached so far,
assuming that all other edges hold their levels, which gives upper bounds. It then expands wherever
that assumption affects the result:

1. Removals can only lower levels. The search expands to each edge supported by a demoted triangle.
2. Additions can only raise levels. An edge can be promoted to a level only if an adjacent edge is too, in
   a chain leading back to an added edge. An edge's *reach* is the highest level such a chain can promote
   it to. An edge between two hubs therefore expands only to their edges with a level below its reach.

At convergence, the bounds depend only on each other and on the old levels, so they are exact.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.functions.bounds import MAX_LEVEL
from trusswork.operators.adjacency import Adjacency, as_adjacency
from trusswork.operators.changes import EdgeDelta
from trusswork.operators.incidence import SIDES
from trusswork.operators.levels import Decomposition
from trusswork.operators.repairs import exceeds_recompute_cost
from trusswork.operators.triangles import triangles_through
from trusswork.plans.joins import union_all
from trusswork.plans.snapshots import Snapshot, combine, snapshot

log = logging.getLogger(__name__)

PairLookup = Callable[[Snapshot], DataFrame]

_EDGE_KEY = ["src", "dst"]

# SQL expressions evaluated per triangle edge. Every edge has its old level; reached edges also have a
# bound and a reach.
_OWN_LEVEL = SIDES.own("level")
_TRIANGLE_LEVEL = f"least({', '.join(SIDES.attached('level'))})"
_TRIANGLE_BOUND = f"least({', '.join(SIDES.attached('bound'))})"
_POTENTIAL_LEVELS = {
    role: f"least({_TRIANGLE_BOUND}, zeroifnull({role}_reach))" for role in SIDES.roles
}
_PROMOTION_LEVEL = f"greatest({', '.join(f'if({potential} > {role}_level, {potential}, 0)' for role, potential in _POTENTIAL_LEVELS.items())})"


@dataclass(frozen=True)
class _RepairDirection:
    """SQL for a triangle's maximum final level (``cap``) and the reach it propagates to an edge (``offer``)."""

    cap: str
    offer: str


_DEMOTION = _RepairDirection(
    cap=_TRIANGLE_LEVEL,
    offer=f"if({_OWN_LEVEL} = {_TRIANGLE_LEVEL} AND {_TRIANGLE_BOUND} < {_OWN_LEVEL}, {_OWN_LEVEL}, 0)",
)
_PROMOTION = _RepairDirection(
    cap=f"{MAX_LEVEL}L",
    offer=f"if({_PROMOTION_LEVEL} > {_OWN_LEVEL}, {_PROMOTION_LEVEL}, 0)",
)


def trussness_changes(
    before: DataFrame | Adjacency,
    after: DataFrame | Adjacency,
    get_trussness: PairLookup,
    delta: EdgeDelta,
) -> DataFrame | None:
    """Return ``(src, dst, old_trussness, new_trussness)`` for edges that ``delta`` adds, removes or updates.

    ``get_trussness`` returns ``(src, dst, trussness)`` for the given pairs that were edges in ``before``.
    Trussness is null where the edge does not exist. Returns None if a full recompute would be cheaper.
    """
    before = as_adjacency(before)
    after = as_adjacency(after)
    if exceeds_recompute_cost(after, delta.added.row_count + delta.removed.row_count):
        return None

    def get_old_levels(pairs: Snapshot) -> DataFrame:
        return get_trussness(pairs).selectExpr(*_EDGE_KEY, "trussness - 2L AS level")

    if (
        demoted := _propagate(
            _affected_by_removals(delta.removed, before, get_old_levels),
            after,
            get_old_levels,
            _DEMOTION,
        )
    ) is None:
        return None

    def get_levels_after_removals(pairs: Snapshot) -> DataFrame:
        joined = get_old_levels(pairs).join(
            demoted.project(*_EDGE_KEY, "level AS sunk").sized_for_join(),
            _EDGE_KEY,
            "left",
        )
        return joined.selectExpr(*_EDGE_KEY, "coalesce(sunk, level) AS level")

    added_edges = delta.added.project(*_EDGE_KEY, f"{MAX_LEVEL}L AS reach")
    if (
        promoted := _propagate(
            added_edges, after, get_levels_after_removals, _PROMOTION
        )
    ) is None:
        return None

    updates = [
        delta.removed.selectExpr(*_EDGE_KEY, "true AS is_gone"),
        demoted.withColumnRenamed("level", "sunk"),
        promoted.withColumnRenamed("level", "risen"),
    ]
    affected = snapshot(_highest(updates, "is_gone", "sunk", "risen"))
    new_trussness_sql = "int(if(is_gone, NULL, greatest(coalesce(sunk + 2, trussness), risen + 2))) AS new_trussness"
    return (
        affected.join(
            affected.derive(get_trussness(affected)).sized_for_join(), _EDGE_KEY, "left"
        )
        .selectExpr(*_EDGE_KEY, "trussness AS old_trussness", new_trussness_sql)
        .where("old_trussness IS DISTINCT FROM new_trussness")
    )


def _affected_by_removals(
    removed: Snapshot, graph: Adjacency, get_levels: PairLookup
) -> Snapshot:
    """Return ``(src, dst, reach)`` for edges that were supported by a triangle containing a removed edge."""
    if not removed.row_count:
        return removed.project(*_EDGE_KEY, "0L AS reach")
    triangle_edges = SIDES.explode(
        _triangles_with_levels(removed, graph, get_levels), "*"
    )
    min_level_edges = triangle_edges.where(
        f"{_OWN_LEVEL} = {_TRIANGLE_LEVEL}"
    ).selectExpr(*_EDGE_KEY, f"{_OWN_LEVEL} AS reach")
    return snapshot(
        min_level_edges.distinct().join(
            removed.sized_for_join(), _EDGE_KEY, "left_anti"
        )
    )


def _propagate(
    seeds: Snapshot,
    graph: Adjacency,
    get_levels: PairLookup,
    direction: _RepairDirection,
) -> Snapshot | None:
    """Propagate level changes from ``seeds`` and return ``(src, dst, level)`` for the edges reached.

    Each level is capped at the edge's reach. Returns None if a full recompute would be cheaper.
    """
    if not seeds.row_count:
        return seeds.project(*_EDGE_KEY, "reach AS level")
    reached = seeds
    frontier = seeds
    triangle_batches = []
    for iteration in itertools.count(1):
        log.info("level wave %d examines %d edges", iteration, reached.row_count)
        if exceeds_recompute_cost(graph, reached.row_count, iteration):
            return None
        # Skip recomputing the bounds when reach values increased but no new edges were reached.
        if frontier.row_count:
            triangle_batches.append(_triangles_with_levels(frontier, graph, get_levels))
            triangles = combine(triangle_batches).derive(
                combine(triangle_batches).distinct()
            )
            reached = snapshot(
                _with_bounds(
                    reached.project(*_EDGE_KEY, "reach"), triangles, direction.cap
                )
            )
        reach_updates = (
            SIDES.explode(SIDES.attach(triangles, reached, how="left"), "*")
            .where(f"{direction.offer} > zeroifnull({SIDES.own('reach')})")
            .selectExpr(*_EDGE_KEY, f"{direction.offer} AS reach", "true AS is_offered")
        )
        merged = snapshot(
            _highest([reached, reach_updates], "reach", "bound", "is_offered"),
            offered=F.count("is_offered"),
            fresh=F.count_if(F.isnull("bound")),
        )
        if not merged.metrics["offered"]:
            return reached.project(*_EDGE_KEY, "least(bound, reach) AS level")
        reached = merged.project(*_EDGE_KEY, "reach", "bound")
        frontier = merged.narrow("bound IS NULL", "fresh")


def _triangles_with_levels(
    edges: Snapshot, graph: Adjacency, get_levels: PairLookup
) -> Snapshot:
    """Return the triangles containing any of ``edges``, with each edge's ``level`` (0 for an added edge)."""
    triangles = snapshot(triangles_through(edges, graph))
    triangle_edges = triangles.derive(
        SIDES.explode(triangles).select(*_EDGE_KEY).distinct(), growth=3
    )
    with_levels = SIDES.attach(
        triangles,
        triangle_edges.derive(get_levels(triangle_edges), growth=2),
        how="left",
    )
    return snapshot(with_levels.fillna(0, SIDES.attached("level")))


def _with_bounds(reached: Snapshot, triangles: Snapshot, cap_sql: str) -> DataFrame:
    """Add an upper ``bound`` on each reached edge's level, assuming that no other edge is ever pruned."""
    boundary_edges = (
        SIDES.explode(triangles)
        .select(*_EDGE_KEY)
        .join(reached.sized_for_join(), _EDGE_KEY, "left_anti")
    )
    # Put a small set of triangles in one partition so that it converges in a single pass.
    partition_exprs = ["0L AS home"] if triangles.is_small else []
    capped_triangles = triangles.project(
        "a", "b", "c", f"{cap_sql} AS level", *partition_exprs
    ).narrow("level > 0")
    edge_levels = (
        Decomposition(SIDES)
        .run(
            capped_triangles,
            floors=boundary_edges.selectExpr("*", f"{MAX_LEVEL}L AS level"),
        )
        .parts
    )
    bounds = [
        reached.selectExpr("*", "0L AS bound"),
        edge_levels.withColumnRenamed("level", "bound"),
    ]
    return _highest(bounds, "reach", "bound").where("reach IS NOT NULL")


def _highest(dfs: list[DataFrame], *col_names: str) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy(*_EDGE_KEY)
        .agg(*(F.max(name).alias(name) for name in col_names))
    )
