"""Detection of the components that edge removals split off a spanning forest, without a full traversal.

A search starts at both endpoints of every cut edge and traverses the forest, cheapest searches first
(Even and Shiloach 1981). Searches that meet are merged. Cutting c edges of a tree leaves exactly c + 1
components, so once c searches have finished, all others are in the last component. That component,
usually almost the whole tree, is never fully traversed.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.operators.adjacency import Adjacency
from trusswork.operators.components import connected_components
from trusswork.operators.edges import both_directions, canonicalize_edges
from trusswork.operators.incidence import ENDPOINTS
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.snapshots import Snapshot, combine, snapshot

log = logging.getLogger(__name__)

# A search advances while its total degree is at most _FREE_WEIGHT, or _PACE times that of the cheapest
# unfinished search in its tree. This throttles a search that reaches a hub until the others catch up.
_FREE_WEIGHT = 200
_PACE = 4
# One iteration takes about as long as scanning this many edges. Once the iterations have cost as much
# as a full graph scan, fall back to reading the unresolved trees in full.
_EDGES_PER_WAVE = 10_000_000
_FEWEST_WAVES, _MOST_WAVES = 4, 200


@dataclass(frozen=True)
class SplitComponents:
    """All but one of the components of each cut tree.

    ``vertices`` is ``(id, piece)``, where ``piece`` is the component's smallest vertex id. ``exits`` is
    ``(src < dst)`` for their non-forest edges, which include every possible replacement for a cut edge.
    """

    vertices: Snapshot
    exits: DataFrame


def find_split_components(
    graph: Adjacency,
    removed: Snapshot,
    cut_edges: Snapshot,
    get_tree_vertices: Callable[[Snapshot], DataFrame],
) -> SplitComponents:
    """Find the components that split off the spanning forest of ``graph`` when ``removed`` is deleted.

    The edges of ``graph`` must have an ``in_forest`` flag. ``cut_edges`` is ``(src, dst, tree)`` for the
    removed forest edges. ``get_tree_vertices`` returns ``(tree, id)`` for all vertices of the given trees.
    """
    removed_arcs = removed.derive(both_directions(removed), growth=2).sized_for_join()
    endpoints = cut_edges.derive(ENDPOINTS.explode(cut_edges, "tree"), growth=2)
    seeds = endpoints.selectExpr(
        "id", "tree", "bigint(role = 'src') AS cuts", "false AS explored"
    )
    reached = snapshot(
        _aggregate_by_vertex(seeds, graph.degrees(endpoints)).withColumn(
            "piece", F.col("id")
        )
    )
    iteration_budget = min(
        _FEWEST_WAVES + graph.edge_count // _EDGES_PER_WAVE, _MOST_WAVES
    )

    arc_batches = []
    for iteration in itertools.count(1):
        searches = reached.derive(_search_progress(reached), growth=2)
        unfinished = searches.narrow("NOT is_whole AND whole_pieces < cuts")
        if iteration <= iteration_budget:
            active = unfinished.narrow(
                f"weight <= greatest({_FREE_WEIGHT}, {_PACE} * lightest)"
            )
            pending = lookup_join(
                reached.where("NOT explored"),
                active.project("piece"),
                ["piece"],
                "left_semi",
            )
        else:
            tree_vertices = get_tree_vertices(
                snapshot(unfinished.select("tree").distinct())
            )
            pending = tree_vertices.join(
                reached.narrow("explored").sized_for_join(), "id", "left_anti"
            )
        frontier = snapshot(pending.select("id", "tree"))
        if arc_batches and not frontier.row_count:
            break
        log.info("search wave %d explores %d vertices", iteration, frontier.row_count)

        arcs = graph.arcs(frontier.project("id"))
        arc_batches.append(
            snapshot(arcs.join(removed_arcs, ["id", "neighbour"], "left_anti"))
        )
        forest_arcs = arc_batches[-1].narrow("in_forest")
        vertex_state = _aggregate_by_vertex(
            reached.drop("piece"),
            frontier.withColumn("explored", F.lit(True)),
            lookup_join(forest_arcs, frontier, ["id"]).selectExpr(
                "neighbour AS id", "tree"
            ),
            graph.degrees(forest_arcs.project("neighbour AS id")),
        )
        traversed_edges = (
            combine(arc_batches)
            .narrow("in_forest")
            .project("id AS src", "neighbour AS dst")
        )
        labelled = vertex_state.join(
            connected_components(traversed_edges).sized_for_join(), "id", "left"
        )
        reached = snapshot(
            labelled.selectExpr(
                "* EXCEPT (component)", "coalesce(component, id) AS piece"
            )
        )

    split_components = searches.narrow(
        "is_whole AND (whole_pieces <= cuts OR piece <> largest)"
    ).project("piece")
    vertices = snapshot(
        lookup_join(reached, split_components, ["piece"], "left_semi").select(
            "id", "piece"
        )
    )
    non_forest_arcs = lookup_join(
        combine(arc_batches).where("NOT in_forest"),
        vertices.project("id"),
        ["id"],
        "left_semi",
    )
    return SplitComponents(
        vertices,
        canonicalize_edges(
            non_forest_arcs.selectExpr("id AS src", "neighbour AS dst")
        ).distinct(),
    )


def _aggregate_by_vertex(*dfs: DataFrame) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy("id")
        .agg(
            F.max("tree").alias("tree"),
            F.max("degree").alias("degree"),
            F.expr("zeroifnull(sum(cuts)) AS cuts"),
            F.expr("count_if(explored) > 0 AS explored"),
        )
    )


def _search_progress(reached: Snapshot) -> DataFrame:
    """Return one row per search with progress statistics for the search and for its tree."""
    search_stats = reached.derive(
        reached.groupBy("tree", "piece").agg(
            F.sum("degree").alias("weight"),
            F.count("*").alias("size"),
            F.sum("cuts").alias("own_cuts"),
            F.bool_and("explored").alias("is_whole"),
        )
    )
    tree_stats = search_stats.groupBy("tree").agg(
        F.sum("own_cuts").alias("cuts"),
        F.count_if("is_whole").alias("whole_pieces"),
        F.expr("min(if(is_whole, NULL, weight)) AS lightest"),
        F.expr("max(struct(size, piece)).piece AS largest"),
    )
    return lookup_join(search_stats, search_stats.derive(tree_stats), ["tree"])
