"""Reports on the trusses for a given k and their connections to the rest of the graph.

A single truss can cover much of the graph, so metrics are pre-aggregated per vertex before being
grouped by truss to limit data skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.functions.measures import pair_density, total
from trusswork.operators.components import connected_components
from trusswork.operators.forest import spanning_forest
from trusswork.operators.incidence import CORNERS, ENDPOINTS
from trusswork.operators.paths import nearest_sources
from trusswork.operators.peeling import Subgraph
from trusswork.operators.triangles import (
    edge_support,
    triangles_with_locality,
    triangle_side_counts,
)
from trusswork.operators.truss import k_truss, truss_members, truss_subgraph
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.ordering import top_per_group
from trusswork.plans.snapshots import Snapshot, snapshot

_STACK_ENDPOINTS_EXPR = """stack(2, src, src_truss_id, dst_truss_id, dst, dst_truss_id, src_truss_id)
                     AS (id, truss_id, neighbour_truss_id)"""


@dataclass(frozen=True)
class TrussedGraph:
    """A graph with its k-truss and that truss's members ``(id, truss_id)``, shared by the reports."""

    k: int
    edges: Snapshot
    truss_edges: Snapshot
    members: Snapshot
    kept_triangles: DataFrame | None

    @classmethod
    def of(cls, edges: DataFrame, k: int, keep_triangles: bool = False) -> TrussedGraph:
        """Compute the trusses. Set ``keep_triangles`` to avoid re-enumerating triangles in reports."""
        edges = snapshot(edges)
        truss = truss_subgraph(edges, k) if keep_triangles else None
        truss_edges = snapshot(truss.edges if truss else k_truss(edges, k))
        return cls(
            k,
            edges,
            truss_edges,
            truss_members(truss_edges),
            truss.triangles if truss else None,
        )

    def triangles(self) -> DataFrame:
        """Return the triangles of the k-truss."""
        return (
            triangles_with_locality(self.truss_edges)
            if self.kept_triangles is None
            else self.kept_triangles
        )

    def member_stakes(self) -> DataFrame:
        """Return each member's ``inner_degree`` and ``inner_triangles`` within its truss."""
        vertex_dfs = [
            self.members,
            ENDPOINTS.explode(self.truss_edges, "1 AS edge"),
            CORNERS.explode(self.triangles(), "1 AS triangle"),
        ]
        return (
            union_all(vertex_dfs)
            .groupBy("id")
            .agg(
                F.max("truss_id").alias("truss_id"),
                F.count("triangle").alias("inner_triangles"),
                F.count("edge").alias("inner_degree"),
            )
        )

    def labelled_edges(self) -> DataFrame:
        """Return all graph edges with ``src_truss_id`` and ``dst_truss_id`` (null for non-members)."""
        return ENDPOINTS.attach(self.edges, self.members, how="left")


def truss_backbones(graph: TrussedGraph) -> DataFrame:
    """Return each truss's maximum spanning tree by support as ``(truss_id, src, dst, support)``.

    The tree path between any two members maximizes the minimum edge support over all paths in the
    truss. Ties in support are broken in favour of the smaller ``(src, dst)`` pair.
    """
    tree_edges = spanning_forest(edge_support(graph.truss_edges), [-F.col("support")])
    labelled = lookup_join(
        tree_edges, graph.members.project("id AS src", "truss_id"), ["src"]
    )
    return labelled.select("truss_id", "src", "dst", "support")


def truss_summary(graph: TrussedGraph) -> DataFrame:
    """Return each truss's size, density, boundary edge count and boundary share of total degree."""
    edges = graph.truss_edges.selectExpr("src AS id", "1 AS edges")
    sum_exprs = total("edges").alias("edges"), total("sides").alias("sides")
    internal_stats = (
        union_all([graph.members, edges, triangle_side_counts(graph.truss_edges)])
        .groupBy("id")
        .agg(F.max("truss_id").alias("truss_id"), *sum_exprs)
        .groupBy("truss_id")
        .agg(F.count("*").alias("vertices"), *sum_exprs)
        .selectExpr("* EXCEPT (sides)", "sides div 3 AS triangles")
    )
    boundary_count = F.expr("count_if(truss_id IS DISTINCT FROM neighbour_truss_id)")
    boundary_stats = (
        graph.labelled_edges()
        .selectExpr(_STACK_ENDPOINTS_EXPR)
        .groupBy("truss_id")
        .agg(
            boundary_count.alias("boundary_edges"),
            (boundary_count / F.count("*")).alias("outward_share"),
        )
    )
    return internal_stats.withColumn("density", pair_density("edges", "vertices")).join(
        boundary_stats, "truss_id"
    )


def member_areas(graph: TrussedGraph, profiles: DataFrame) -> DataFrame:
    """Count each truss's members with a known ``area`` and their share in the most common area."""
    areas = profiles.selectExpr("vertex_id AS id", "area")
    located_count = F.when(F.isnotnull("area"), F.col("count"))
    return (
        graph.members.join(areas, "id", "left")
        .groupBy("truss_id", "area")
        .count()
        .groupBy("truss_id")
        .agg(
            F.sum("count").alias("members"),
            total(located_count).alias("located"),
            F.count("area").alias("areas"),
            F.expr(
                "min(if(area IS NULL, NULL, struct(-count, area))).area AS top_area"
            ),
            (F.max(located_count) / F.sum(located_count)).alias("top_share"),
        )
    )


def key_members(graph: TrussedGraph, profiles: DataFrame, count: int) -> DataFrame:
    """Return each truss's top ``count`` members by triangle count, with their profile ``handle``."""
    order_by = [F.desc("inner_triangles"), F.desc("inner_degree"), "id"]
    return (
        top_per_group(graph.member_stakes(), ["truss_id"], order_by, count)
        .join(profiles.selectExpr("vertex_id AS id", "handle"), "id", "left")
        .select("truss_id", "place", "id", "inner_triangles", "inner_degree", "handle")
    )


def truss_links(graph: TrussedGraph) -> DataFrame:
    """Count the edges between each pair of adjacent trusses and the distinct endpoints on each side."""
    src_struct = "struct(src_truss_id AS truss_id, src AS id)"
    dst_struct = "struct(dst_truss_id AS truss_id, dst AS id)"
    return (
        graph.labelled_edges()
        .where("src_truss_id <> dst_truss_id")
        .selectExpr(
            f"least({src_struct}, {dst_struct}) AS a",
            f"greatest({src_struct}, {dst_struct}) AS b",
        )
        .groupBy(
            F.col("a.truss_id").alias("truss_a"), F.col("b.truss_id").alias("truss_b")
        )
        .agg(
            F.count("*").alias("edges"),
            F.count_distinct("a.id").alias("ends_a"),
            F.count_distinct("b.id").alias("ends_b"),
        )
    )


def truss_brokers(graph: TrussedGraph) -> DataFrame:
    """Return the vertices that belong to no truss but have neighbours in more than one.

    ``spread`` measures how evenly those neighbours are distributed across trusses (Gini-Simpson index).
    """
    return (
        graph.labelled_edges()
        .selectExpr(_STACK_ENDPOINTS_EXPR)
        .where("truss_id IS NULL AND neighbour_truss_id IS NOT NULL")
        .groupBy("id", "neighbour_truss_id")
        .count()
        .groupBy("id")
        .agg(
            F.count("*").alias("trusses"),
            F.sum("count").alias("truss_neighbours"),
            F.expr("1 - sum(pow(count, 2)) / pow(sum(count), 2) AS spread"),
        )
        .where("trusses > 1")
    )


def nearest_truss(graph: TrussedGraph) -> DataFrame:
    """Assign each vertex to its nearest truss by ``hops``, with nulls if no truss is reachable."""
    reachable = nearest_sources(
        graph.edges, graph.members.project("id", "truss_id AS label")
    )
    return (
        union_all([reachable, ENDPOINTS.explode(graph.edges)])
        .groupBy("id")
        .agg(F.max("label").alias("truss_id"), F.max("hops").alias("hops"))
    )


def triangle_communities(truss: Subgraph) -> DataFrame:
    """Split a truss's edges into triangle-connected communities (Huang et al. 2014).

    Communities that only share a vertex stay separate. Each is identified by its smallest edge.
    """
    edge_links = truss.triangles.selectExpr(
        "struct(a AS src, b AS dst) AS src",
        "explode(array(struct(a AS src, c AS dst), struct(b AS src, c AS dst))) AS dst",
    )
    return connected_components(edge_links).selectExpr(
        "id.*", "component.src AS community_src", "component.dst AS community_dst"
    )
