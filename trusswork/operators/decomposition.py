"""Truss and core decompositions: the trussness of each edge and the core number of each vertex.

An edge's *trussness* is the largest k for which it is in the k-truss. The ``level`` column counts
triangles instead, so it equals trussness - 2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trusswork.functions.bounds import LevelScale
from trusswork.operators.dense_levels import dense_levels, is_dense
from trusswork.operators.incidence import ENDPOINTS, SIDES
from trusswork.operators.levels import Decomposition
from trusswork.operators.paths import Chains
from trusswork.operators.peeling import Subgraph
from trusswork.operators.triangles import (
    higher_neighbours,
    list_triangles,
    triangles_with_locality,
    triangles,
)
from trusswork.operators.truss import label_trusses
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.snapshots import snapshot


def trussness(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the trussness of each edge in a simple graph: ``(src, dst, trussness)``.

    Without ``by``, dense communities are decomposed as matrices to avoid enumerating their triangles.
    """
    edges = snapshot(edges)
    adjacency = higher_neighbours(edges, by)
    if is_dense(adjacency) and not by:
        return _max_trussness_per_edge(edges, dense_levels(edges))
    return edge_trussness(
        edges, Decomposition(SIDES, by).run(list_triangles(adjacency, by))
    )


def trussness_and_triangles(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`trussness` and each triangle ``(a, b, c)`` with the minimum ``level`` of its edges."""
    edges = snapshot(edges)
    decomposition = Decomposition(SIDES, keep_cells=True).run(
        triangles_with_locality(edges)
    )
    return edge_trussness(edges, decomposition), decomposition.cells.drop("home")


def edge_trussness(edges: DataFrame, decomposition: Decomposition) -> DataFrame:
    """Extract the trussness of all ``edges`` from a completed decomposition of their triangles."""
    return _max_trussness_per_edge(edges, decomposition.parts, decomposition.by)


def trussness_bounds(edges: DataFrame) -> DataFrame:
    """Compute bounds ``k_low <= trussness <= k_high``, with k_high - 2 <= 2 (k_low - 2).

    Runs the full decomposition, but stops refining a triangle once its bounds are within a factor of
    two. Nearly all triangles converge in the first pass, whereas the exact algorithm needs several.
    """
    edges = snapshot(edges)
    approximation = Decomposition(SIDES, scale=LevelScale(slack=2)).run(
        triangles_with_locality(edges)
    )
    return edge_trussness(edges, approximation).selectExpr(
        "src", "dst", "trussness AS k_low", "2 * trussness - 2 AS k_high"
    )


def innermost(edges: DataFrame) -> DataFrame:
    """Return the trusses for the largest k with a non-empty k-truss: ``(k, truss_id, src, dst)``.

    The search runs top-down, so the sparse majority of the graph is never decomposed.
    """
    edges = snapshot(edges)
    support = snapshot(Subgraph(triangles(edges)).support())
    min_support = _level_upper_bound(support)
    max_level = 0
    max_truss_edges = edges.project("src", "dst")
    while min_support and not max_level:
        min_support = max(1, min_support * 2 // 3)
        candidates = support.derive(support.where(F.col("support") >= min_support))
        edge_levels = (
            Decomposition(SIDES, scale=LevelScale(lowest=min_support))
            .run(triangles_with_locality(candidates))
            .parts
        )
        max_level = edge_levels.agg(F.max("level")).first()[0] or 0
        max_truss_edges = (
            edge_levels.where(F.col("level") == max_level).drop("level").distinct()
        )
    return label_trusses(max_truss_edges).select(F.lit(max_level + 2).alias("k"), "*")


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute, for each vertex, the largest c for which it is in a subgraph of minimum degree c.

    Chains of degree-2 vertices are contracted to single edges with a level of at most 2, because a
    dangling path would otherwise be peeled by only one vertex per pass.
    """
    chains = Chains.of(edges)
    contracted_edges = chains.links.project(
        "src", "dst", "if(length > 1, 2L, NULL) AS level"
    )
    vertex_levels = Decomposition(ENDPOINTS).run(contracted_edges).parts
    junction_levels = snapshot(
        vertex_levels.groupBy("id").agg(F.max("level").alias("level"))
    )
    chain_levels = (
        lookup_join(
            chains.walks,
            junction_levels.project("id AS goal", "level"),
            ["goal"],
            "left",
        )
        .groupBy("id")
        .agg(F.expr("least(min(level), 2) AS level"))
    )
    return junction_levels.unionByName(chain_levels).selectExpr(
        "id", "int(level) AS core_number"
    )


def _max_trussness_per_edge(
    edges: DataFrame, edge_levels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    key_cols = [*by, "src", "dst"]
    all_levels = union_all([edge_levels, edges.selectExpr(*key_cols, "0 AS level")])
    return all_levels.groupBy(*key_cols).agg(F.expr("int(max(level) + 2) AS trussness"))


def _level_upper_bound(support: DataFrame) -> int:
    """Return an upper bound on the maximum level.

    Level h requires more than h^2 / 2 edges with support of at least h, as in a clique of h + 2 vertices.
    """
    # t triangles give at most about sqrt(6t) distinct support values, so an unpartitioned window is safe.
    histogram = support.groupBy("support").count()
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("support")))
    candidate_levels = histogram.select(
        F.least("support", F.floor(F.sqrt(2 * cumulative_count))).alias("level")
    )
    return candidate_levels.agg(F.max("level")).first()[0] or 0
