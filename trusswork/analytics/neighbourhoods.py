"""Neighbourhood similarity, link prediction and ego-network components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.functions.measures import total
from trusswork.operators.components import connected_components
from trusswork.operators.edges import both_directions, degrees
from trusswork.operators.incidence import ENDPOINTS
from trusswork.operators.overlap import neighbourhoods, overlapping_pairs
from trusswork.operators.triangles import triangles
from trusswork.operators.truss import prune_edges
from trusswork.plans.joins import union_all
from trusswork.plans.ordering import top_per_group
from trusswork.plans.snapshots import snapshot


def closest_neighbours(edges: DataFrame, count: int) -> DataFrame:
    """Return each vertex's top ``count`` neighbours by Jaccard similarity (``overlap``) of their neighbourhoods."""
    edges = snapshot(edges)
    similarities = both_directions(
        ENDPOINTS.attach(snapshot(prune_edges(edges, 3)), degrees(edges)),
        "support AS common",
        "support / (src_degree + dst_degree - support) AS overlap",
    )
    top_neighbours = top_per_group(
        similarities, ["id"], [F.desc("overlap"), "neighbour"], count
    )
    return top_neighbours.select("id", "place", "neighbour", "common", "overlap")


def missing_links(edges: DataFrame, min_common: int) -> DataFrame:
    """Return non-adjacent pairs with at least ``min_common`` common neighbours, and their Adamic-Adar score."""
    edges = snapshot(edges)
    adjacency = edges.derive(neighbourhoods(edges), growth=2)
    pairs = overlapping_pairs(adjacency, min_common, score=1 / F.log("group_size"))
    return pairs.join(edges, ["src", "dst"], "left_anti").withColumnRenamed(
        "shared", "common"
    )


def neighbour_circles(edges: DataFrame) -> DataFrame:
    """Summarize the connected components of each vertex's ego network, excluding the vertex itself.

    ``circles`` counts components of two or more vertices and ``lone_neighbours`` counts singletons. Each
    triangle adds an edge to the ego network of each of its vertices, and all are labelled in one batch.
    """
    edges = snapshot(edges)
    ego_edges = triangles(edges).selectExpr(
        "stack(3, a, b, c, b, a, c, c, a, b) AS (centre, src, dst)"
    )
    component_sizes = (
        connected_components(ego_edges, by=["centre"])
        .groupBy(F.col("centre").alias("id"), "component")
        .agg(F.count("*").alias("size"))
    )
    return (
        union_all([degrees(edges), component_sizes])
        .groupBy("id")
        .agg(
            F.count("size").alias("circles"),
            (F.max("degree") - total("size")).alias("lone_neighbours"),
            F.coalesce(F.max("size"), F.lit(1)).alias("largest_piece"),
        )
    )
