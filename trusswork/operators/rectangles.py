"""Compute trusses of a bipartite graph of members and groups, using rectangles instead of triangles.

A rectangle (butterfly) is two members and two groups with all four edges between them. It is counted
at its highest-degree vertex, as two *wedges* from there to the opposite vertex (Wang et al., "Vertex
priority based butterfly counting", 2019). This avoids enumerating the member pairs of a very large
group, and n wedges between two vertices represent all their n (n - 1) / 2 rectangles. Wedges are
enumerated once and only filtered after that. A few distributed rounds split them into independent
regions, which are then pruned to convergence within individual tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.functions.wedge_groups import prune_wedges
from trusswork.operators.components import connected_components
from trusswork.operators.edges import both_directions, edge_degrees
from trusswork.operators.incidence import Incidence
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.snapshots import Snapshot, combine, snapshot

# Finding regions costs as much as a few rounds. Try after this many rounds, then back off exponentially.
_ROUNDS_BEFORE_SPLITTING = 2
_MOST_REGION_WEDGES = 1_000_000
_LOT_WEDGES = 250_000

_AS_EDGE = (
    "struct(false AS is_group, id) AS src",
    "struct(true AS is_group, group_id AS id) AS dst",
)
_CORNERS = ["top", "opposite"]
_WEDGE = [*_CORNERS, "middle"]
_LEGS = Incidence(
    ("id", "neighbour"), {"near": ("middle", "top"), "far": ("middle", "opposite")}
)


def bipartite_trusses(memberships: DataFrame, min_rectangles: int) -> DataFrame:
    """Find the components of the largest subgraph with at least ``min_rectangles`` rectangles on every edge.

    ``memberships`` has distinct, non-null rows ``(group_id, id)`` of one type. A group and a member are
    different vertices even if their ids are equal. Returns ``(truss_id, group_id, id, rectangles)``,
    where ``truss_id`` is the smallest member id in the connected component.
    """
    if min_rectangles < 1:
        raise ValueError(f"min_rectangles must be at least 1, not {min_rectangles}")
    truss = _prune(snapshot(_wedges(memberships.selectExpr(*_AS_EDGE))), min_rectangles)
    labels = connected_components(truss).project("id AS src", "component")
    return lookup_join(truss, labels, ["src"]).selectExpr(
        "component.id AS truss_id", "dst.id AS group_id", "src.id AS id", "rectangles"
    )


def _wedges(edges: DataFrame) -> DataFrame:
    """Return the paths ``(top, middle, opposite)`` whose first vertex ranks highest by degree and id."""
    ranked = edge_degrees(edges).selectExpr(
        *(
            f"struct({endpoint}_degree AS degree, {endpoint} AS vertex) AS {endpoint}"
            for endpoint in ("src", "dst")
        )
    )
    arcs = snapshot(both_directions(ranked.where("src.degree > 1 AND dst.degree > 1")))
    higher_neighbours = arcs.narrow("id < neighbour").project("id", "neighbour AS top")
    paths = lookup_join(arcs, higher_neighbours, ["id"]).where("neighbour < top")
    return paths.selectExpr(
        "top.vertex AS top", "id.vertex AS middle", "neighbour.vertex AS opposite"
    )


def _prune(wedges: Snapshot, minimum: int) -> Snapshot:
    """Prune until every edge is in at least ``minimum`` rectangles and return ``(src, dst, rectangles)``."""
    results, rounds = [], _ROUNDS_BEFORE_SPLITTING
    while not wedges.is_small:
        wedges, support = _peel_distributed(wedges, minimum, rounds)
        if not support.metrics["weak"]:
            return snapshot(union_all([*results, support]))
        bucketed_wedges, wedges = _split_by_region_size(wedges)
        results.append(_peel_in_tasks(bucketed_wedges, minimum))
        rounds *= 2
    return snapshot(
        union_all(
            [*results, _peel_in_tasks(wedges.withColumn("lot", F.lit(0)), minimum)]
        )
    )


def _peel_distributed(
    wedges: Snapshot, minimum: int, rounds: int
) -> tuple[DataFrame, Snapshot]:
    """Peel for up to ``rounds`` rounds and return the remaining wedges and their edges' support.

    Some edges may still be ``weak``. While few edges have been removed, support is updated incrementally
    by subtracting the lost rectangles, without rewriting the wedges.
    """
    paired, support = _count(wedges, minimum)
    remaining, removed = paired, []
    for _ in range(rounds):
        if not support.metrics["weak"]:
            break
        removed.append(
            snapshot(
                both_directions(
                    support.where(f"rectangles < {minimum}"), "true AS falls"
                )
            )
        )
        previous = remaining
        remaining = _LEGS.attach(paired, combine(removed), how="left_anti")
        if combine(removed).is_small:
            stale_tables = [support]
            support = _subtract(previous, removed[-1], support, minimum)
        else:
            stale_tables, (paired, support) = [paired, support], _count(
                snapshot(remaining), minimum
            )
            remaining, removed = paired, []
        for table in stale_tables:
            table.release()
    return remaining, support


def _count(wedges: Snapshot, minimum: int) -> tuple[Snapshot, Snapshot]:
    """Return the wedges that are in a rectangle and the rectangle count per edge. Releases ``wedges``."""
    pair_counts = (
        wedges.groupBy(*_CORNERS)
        .agg(F.expr("count(1) - 1 AS partners"))
        .where("partners > 0")
    )
    paired = snapshot(lookup_join(wedges, wedges.derive(pair_counts), _CORNERS))
    wedges.release()
    support = (
        _per_wedge_edge(paired, "partners")
        .groupBy("src", "dst")
        .agg(F.sum("rectangles").alias("rectangles"))
    )
    return paired.project(*_WEDGE), _snapshot_support(support, minimum)


def _subtract(
    wedges: DataFrame, falling: Snapshot, support: Snapshot, minimum: int
) -> Snapshot:
    """Return the remaining edges' support after removing the ``falling`` edges and their rectangles."""
    flagged = _LEGS.attach(wedges, falling, how="left").selectExpr(
        "*", "near_falls OR far_falls AS breaks"
    )
    removed_counts = snapshot(
        flagged.where("breaks").groupBy(*_CORNERS).agg(F.count("*").alias("lost"))
    )
    affected = snapshot(lookup_join(flagged, removed_counts, _CORNERS))
    pair_counts = affected.derive(
        affected.groupBy(*_CORNERS).agg(F.expr("count(1) - 1 AS partners"))
    )
    decrements = _per_wedge_edge(
        lookup_join(affected, pair_counts, _CORNERS), "if(breaks, partners, lost)"
    )
    lost_support = affected.derive(
        decrements.groupBy("src", "dst").agg(F.sum("rectangles").alias("lost")),
        growth=2,
    )
    remaining = support.where(f"rectangles >= {minimum}").join(
        lost_support.sized_for_join(), ["src", "dst"], "left"
    )
    return _snapshot_support(
        remaining.selectExpr(
            "src", "dst", "rectangles - zeroifnull(lost) AS rectangles"
        ),
        minimum,
    )


def _per_wedge_edge(wedges: DataFrame, count_expr: str) -> DataFrame:
    edges = _LEGS.explode(wedges, f"{count_expr} AS rectangles")
    return edges.selectExpr(
        "least(id, neighbour) AS src", "greatest(id, neighbour) AS dst", "rectangles"
    )


def _snapshot_support(support: DataFrame, minimum: int) -> Snapshot:
    return snapshot(support, weak=F.count_if(F.col("rectangles") < minimum))


def _split_by_region_size(wedges: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Split wedges into regions that fit in one task, hashed into ``lot`` buckets, and oversized regions.

    A region is a set of edges connected through rectangles. Edges and wedge endpoint pairs are
    identified by hash, which is safe because a collision would only merge two regions.
    """
    keyed = snapshot(wedges.select(*_WEDGE, F.xxhash64(*_CORNERS).alias("id")))
    edge_hashes = ", ".join(
        f"xxhash64(least(middle, {endpoint}), greatest(middle, {endpoint}))"
        for endpoint in _CORNERS
    )
    regions = connected_components(
        keyed.selectExpr("id AS src", f"explode(array({edge_hashes})) AS dst")
    )
    labelled = snapshot(lookup_join(keyed, regions, ["id"]))
    oversized = snapshot(
        labelled.groupBy("component").count().where(f"count > {_MOST_REGION_WEDGES}")
    )
    bucket_id = F.pmod(
        F.xxhash64("component"), F.lit(math.ceil(labelled.row_count / _LOT_WEDGES) or 1)
    )
    small, large = (
        lookup_join(labelled, oversized, ["component"], how)
        for how in ("left_anti", "left_semi")
    )
    return small.withColumn("lot", bucket_id), snapshot(large.select(*_WEDGE))


def _peel_in_tasks(bucketed_wedges: DataFrame, minimum: int) -> DataFrame:
    edge_exprs = (
        f"if(middle.is_group = {is_group}, middle.id, {endpoint}.id) AS {role}_{side}"
        for role, (_, endpoint) in _LEGS.roles.items()
        for side, is_group in (("group", True), ("id", False))
    )
    schema = bucketed_wedges.selectExpr(
        "top.id AS group_id", "top.id", "0L AS rectangles"
    ).schema.toNullable()
    by_bucket = bucketed_wedges.selectExpr("lot", *_CORNERS, *edge_exprs).groupBy("lot")
    remaining = by_bucket.applyInArrow(
        lambda wedges: prune_wedges(wedges, minimum), schema
    )
    return remaining.selectExpr(*_AS_EDGE, "rectangles")
