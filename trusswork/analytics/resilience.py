"""Impact of vertex and single-edge removal on trusses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.analytics.truss_reports import TrussedGraph
from trusswork.operators.incidence import CORNERS, ENDPOINTS, SIDES
from trusswork.operators.pruning import edge_units
from trusswork.operators.truss import (
    truss_from_triangles,
    truss_members,
    truss_subgraph,
)
from trusswork.plans.joins import (
    join_by_size,
    lookup_join,
    materialize_for_lookup,
    union_all,
)
from trusswork.plans.snapshots import Snapshot, snapshot


def vertex_removal_impact(graph: TrussedGraph, suspended: DataFrame) -> DataFrame:
    """Count each truss's members by outcome after removing the ``suspended`` vertices (``id``).

    Members are ``suspended``, ``remaining`` in the reduced truss, or ``lost`` to cascading removal.
    ``pieces`` is the number of trusses formed by the remaining members.
    """
    suspended_ids = snapshot(suspended.select("id").distinct())
    reduced_truss = truss_from_triangles(
        ENDPOINTS.attach(graph.truss_edges, suspended_ids, how="left_anti"),
        CORNERS.attach(graph.triangles(), suspended_ids, how="left_anti"),
        graph.k,
    )
    remaining_members = truss_members(reduced_truss).withColumnRenamed(
        "truss_id", "piece"
    )
    return (
        graph.members.join(remaining_members, "id", "left")
        .join(suspended_ids.withColumn("is_gone", F.lit(True)), "id", "left")
        .groupBy("truss_id")
        .agg(
            F.count("*").alias("members"),
            F.count("is_gone").alias("suspended"),
            F.count("piece").alias("remaining"),
            F.expr("count_if(is_gone IS NULL AND piece IS NULL) AS lost"),
            F.expr("count_if(id = piece) AS pieces"),
        )
    )


def edge_followers(edges: DataFrame, k: int) -> DataFrame:
    """Count each k-truss edge's ``followers``: the other edges pruned when it alone is removed.

    Edges that are always pruned together are first grouped into units. The removal cascades of
    all units are then simulated in parallel.
    """
    truss = truss_subgraph(edges, k)
    membership = snapshot(edge_units(truss, truss.support(), k - 2))
    units = membership.groupBy("unit").agg(
        F.count("*").alias("edges"), F.max("spare").alias("spare")
    )
    unit_links = (
        SIDES.attach(
            truss.triangles,
            membership.project("src", "dst", "unit", "spare <= 0 AS tight"),
        )
        .groupBy(
            F.expr(
                "array_distinct(sort_array(array(ab_unit, ac_unit, bc_unit))) AS bond"
            )
        )
        .agg(
            F.count("*").alias("triangles"),
            F.expr("bool_or(ab_tight OR ac_tight OR bc_tight) AS tight"),
        )
        .where("size(bond) > 1")
        .withColumn("unit", F.explode("bond"))
    )
    follower_counts = (
        _propagate_failures(snapshot(units), snapshot(unit_links))
        .groupBy(F.col("cause").alias("unit"))
        .agg(F.expr("sum(edges) - 1 AS followers"))
    )
    return lookup_join(membership, follower_counts, ["unit"]).select(
        "src", "dst", "followers"
    )


def _propagate_failures(units: Snapshot, unit_links: Snapshot) -> DataFrame:
    """Return ``(cause, edges)`` for every unit pruned by removing unit ``cause``, including itself.

    ``unit_links`` holds the sets of units that share ``triangles``, with one row per member unit.
    Each iteration joins only the current frontier to it and carries the lost triangle counts forward.
    A cause leaves the loop as soon as its cascade stops. Two edges share at most one triangle, so a
    unit with no link that has a ``tight`` edge (no spare support) cannot start a cascade and is skipped.
    """
    failures_by_round = [units.selectExpr("unit AS cause", "unit", "edges")]
    frontier = units.derive(
        unit_links.where("tight")
        .select("unit")
        .distinct()
        .selectExpr("unit AS cause", "unit")
    )
    active_state = frontier.project(
        "cause", "unit", "0L AS lost", "false AS was_down", "true AS is_down"
    )
    while True:
        broken_links = join_by_size(frontier, unit_links, ["unit"]).selectExpr(
            "cause",
            "bond",
            "triangles",
            "bond[0] AS a",
            "bond[1] AS b",
            "element_at(bond, -1) AS c",
        )
        if len(failures_by_round) > 1:
            prior_failures = active_state.narrow("was_down").project(
                "cause", "unit AS id"
            )
            broken_links = CORNERS.attach(
                materialize_for_lookup(broken_links.distinct(), prior_failures),
                prior_failures,
                ["cause"],
                "left_anti",
            )
        new_losses = broken_links.selectExpr(
            "cause", "explode(bond) AS unit", "triangles AS lost", "false AS is_down"
        )
        total_losses = (
            new_losses.unionByName(active_state.select(*new_losses.columns))
            .groupBy("cause", "unit")
            .agg(F.sum("lost").alias("lost"), F.bool_or("is_down").alias("was_down"))
        )
        unit_status = join_by_size(total_losses, units, ["unit"]).selectExpr(
            "*", "was_down OR lost > spare AS is_down"
        )
        state = snapshot(unit_status, new=F.expr("count_if(is_down <> was_down)"))
        if not state.metrics["new"]:
            return union_all(failures_by_round).drop("unit")
        failures_by_round.append(
            state.where("is_down <> was_down").select("cause", "unit", "edges")
        )
        frontier = failures_by_round[-1].drop("edges")
        active_causes = state.derive(frontier.select("cause").distinct())
        active_state = state.derive(
            lookup_join(state, active_causes, ["cause"], "left_semi")
        )
