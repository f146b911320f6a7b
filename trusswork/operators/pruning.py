"""Prune a graph's triangles to a single truss level, without tracking peeling rounds.

An edge is *tight* if it has no surplus support. If a triangle has two tight edges, removing either one
removes the other, and the same holds for any set of tight edges connected this way. In a mesh, such a
*unit* can be very large and would take many passes to peel, so units with insufficient support are
dropped in one step. A mesh with surplus support has no such units. If pruning still hasn't converged,
all remaining rounds are therefore run per region and partition by :mod:`trusswork.operators.rounds`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trusswork.functions.bounds import MAX_LEVEL, LevelScale
from trusswork.operators.components import connected_components
from trusswork.operators.incidence import SIDES
from trusswork.operators.levels import Decomposition
from trusswork.operators.peeling import Subgraph
from trusswork.operators.rounds import peeled_edges
from trusswork.plans.joins import lookup_join
from trusswork.plans.snapshots import snapshot

# Computing units costs about as much as several passes, so only do it when pruning is slow to converge.
_PASSES_BEFORE_SHORTCUT = 8
_PASSES_BEFORE_PLAYING_OUT = 11


def init_pruning(
    min_support: int, by: Sequence[str] = (), keep_triangles: bool = False
) -> Decomposition:
    """Create an unstarted search for the edges that retain at least ``min_support`` triangles."""
    level = min(min_support, MAX_LEVEL)
    return Decomposition(SIDES, by, LevelScale(level, level), keep_triangles)


def prune_triangles(
    triangles: DataFrame,
    min_support: int,
    by: Sequence[str] = (),
    keep_triangles: bool = False,
) -> Decomposition:
    """Prune ``triangles`` to the largest subset in which every edge meets ``min_support``."""
    return finish_pruning(
        init_pruning(min_support, by, keep_triangles).start(triangles)
    )


def prune_listed_edges(graph: Subgraph, min_support: int) -> DataFrame:
    """Return the listed edges that retain ``min_support``, assuming unlisted edges are never removed."""
    graph, join_keys = graph.saved(), [*graph.by, "src", "dst"]
    pruning = init_pruning(min_support, graph.by)
    sides = SIDES.explode(graph.triangles, *graph.by).select(*join_keys).distinct()
    fixed_edges = sides.join(graph.listed, join_keys, "left_anti").selectExpr(
        "*", f"{pruning.scale.lowest}L AS level"
    )
    remaining = surviving_edges(
        finish_pruning(pruning.start(graph.triangles, fixed_edges))
    )
    return graph.listed.join(remaining, join_keys, "left_semi")


def run_pruning_pass(pruning: Decomposition) -> Decomposition:
    """Run the next pruning pass."""
    graph = Subgraph(pruning.open_cells, by=pruning.by)
    if len(pruning.passes) % _PASSES_BEFORE_SHORTCUT == 0:
        graph = graph.without(
            _edges_in_weak_units(graph, pruning.floors, pruning.scale.lowest)
        )
    elif len(pruning.passes) == _PASSES_BEFORE_PLAYING_OUT:
        unverified_edges = graph.edges.join(
            pruning.floors, [*graph.by, "src", "dst"], "left_anti"
        )
        subgraph = Subgraph(
            pruning.open_cells.project(*graph.by, "a", "b", "c"),
            unverified_edges,
            graph.by,
        )
        graph = graph.without(peeled_edges(subgraph, pruning.scale.lowest))
    return pruning.narrow(graph.triangles, pruning.floors)


def finish_pruning(pruning: Decomposition) -> Decomposition:
    """Run pruning passes until the result is exact."""
    while not pruning.is_exact:
        pruning = run_pruning_pass(pruning)
    return pruning


def surviving_edges(pruning: Decomposition) -> DataFrame:
    """Return the distinct edges that remain after pruning."""
    return pruning.parts.drop("level").distinct()


def unverified_subgraph(edges: DataFrame, first_pass: Decomposition) -> Subgraph:
    """Return the ``edges`` not verified by a first pass over partitioned triangles, with all their triangles.

    No other edge is ever removed, so this subgraph peels in the same rounds as the full graph.
    """
    by = first_pass.by
    join_keys = [*first_pass.by, "src", "dst"]
    unverified_edges = edges.select(*join_keys).join(
        first_pass.floors, join_keys, "left_anti"
    )
    return Subgraph(
        first_pass.open_cells.project(*by, "a", "b", "c"), unverified_edges, by
    )


def edge_units(graph: Subgraph, support: DataFrame, min_support: int) -> DataFrame:
    """Return each edge in ``support`` with its surplus support (``spare``) and its ``unit`` id.

    An edge that isn't tight forms its own unit.
    """
    key = [*graph.by, "src", "dst"]
    surplus_expr = f"support - {min_support} AS spare"
    indexed_edges = snapshot(
        support.selectExpr(*key, surplus_expr, "monotonically_increasing_id() AS id")
    )
    tight_pairs = (
        SIDES.attach(
            graph.triangles,
            indexed_edges.where("spare <= 0").drop("spare"),
            graph.by,
            "left",
        )
        .selectExpr(
            "least(ab_id, ac_id, bc_id) AS src",
            "explode(array(ab_id, ac_id, bc_id)) AS dst",
        )
        .where("src < dst")
    )
    labelled = indexed_edges.join(connected_components(tight_pairs), "id", "left")
    return labelled.selectExpr(*key, "spare", "coalesce(component, id) AS unit")


def _edges_in_weak_units(
    graph: Subgraph, verified_edges: DataFrame, min_support: int
) -> DataFrame:
    """Return all edges of the units that contain an edge below ``min_support``."""
    key = [*graph.by, "src", "dst"]
    edges = snapshot(
        edge_units(
            graph, graph.support().join(verified_edges, key, "left_anti"), min_support
        )
    )
    weak_units = edges.where("spare < 0").select("unit").distinct()
    return lookup_join(edges, weak_units, ["unit"], "left_semi").select(*key)
