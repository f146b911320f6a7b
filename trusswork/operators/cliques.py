"""Enumeration of large maximal cliques, restricted to the truss that must contain them.

Each clique is found from its lowest-ranked vertex (the apex) by searching that vertex's higher-ranked
neighbours (its *cone*). Hubs rank high, so their cones are nearly empty. Counts alone identify cones
that are complete or fully covered by a lower-ranked vertex, so a large clique needs no search at any
of its vertices.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trusswork.functions.maximal_sets import cliques_by_apex
from trusswork.operators.triangles import close_fans, fans, higher_neighbours
from trusswork.operators.truss import validate_k, k_truss
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.snapshots import Snapshot, get_shuffle_partitions, snapshot

# Split the search of a cone into one task per this many vertices. The cone is replicated to each task.
_SHARE_VERTICES = 48
_MOST_SHARES = 64


def maximal_cliques(edges: DataFrame, min_size: int) -> DataFrame:
    """List maximal cliques with at least ``min_size`` (3 or more) vertices as sorted ``members`` arrays."""
    if validate_k(min_size) < 3:
        raise ValueError("min_size must be at least 3")
    min_neighbours = min_size - 1
    adjacency = higher_neighbours(k_truss(edges.select("src", "dst"), min_size))
    cones = snapshot(
        _uncovered_cones(adjacency).where(F.size("others") >= min_neighbours)
    )

    def get_closed_fans(join_key: str, apexes: Snapshot, *extra_cols: str) -> DataFrame:
        vertices = apexes.project(f"apex AS {join_key}", *extra_cols).sized_for_join()
        return close_fans(
            fans(adjacency).drop("hubs").join(vertices, join_key), adjacency
        ).drop("middle_width")

    num_splits_sql = (
        f"least(ceil(size(others) / {_SHARE_VERTICES}), {_MOST_SHARES}) AS shares"
    )
    schema = cones.select("apex", "others").schema
    find_cliques = functools.partial(
        cliques_by_apex, min_others=min_neighbours, schema=to_arrow_schema(schema)
    )
    search_results = (
        get_closed_fans("apex", cones.narrow("NOT complete"), num_splits_sql)
        .selectExpr("*", "explode(sequence(0L, shares - 1)) AS share")
        .repartition(get_shuffle_partitions(edges.sparkSession), "apex", "share")
        .sortWithinPartitions("apex", "share", "middle")
        .mapInArrow(find_cliques, schema)
    )
    candidates = snapshot(
        search_results.unionByName(cones.where("complete").drop("complete")).selectExpr(
            "apex AS middle", "sort_array(array_append(others, apex)) AS members"
        )
    )
    # A clique is not maximal if a lower-ranked vertex forms a triangle with the apex and each other member.
    lower_fans = (
        get_closed_fans("middle", cones)
        .where(F.size("tops") >= min_neighbours)
        .select("middle", "tops")
        .distinct()
    )
    non_maximal = lookup_join(candidates, lower_fans, ["middle"]).where(
        "size(array_except(members, tops)) = 1"
    )
    return candidates.join(non_maximal, "members", "left_anti").select("members")


def _uncovered_cones(adjacency: Snapshot) -> DataFrame:
    """Return ``(apex, others, complete)`` for each cone not contained in a lower-ranked neighbour's cone."""
    fan_stats = close_fans(fans(adjacency), adjacency).selectExpr(
        "stack(2, apex, size(tops), false, middle, 0, size(tops) = middle_width) AS (apex, inner, covered)"
    )
    return (
        union_all(
            [fan_stats, adjacency.selectExpr("id AS apex", "size(higher) AS width")]
        )
        .groupBy("apex")
        .agg(
            F.expr("sum(inner) = max(width) * (max(width) - 1L) div 2 AS complete"),
            F.bool_or("covered").alias("covered"),
        )
        .where("NOT covered")
        .join(adjacency.selectExpr("id AS apex", "higher AS others"), "apex")
        .select("apex", "others", "complete")
    )
