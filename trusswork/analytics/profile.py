"""Summary statistics for profiling a simple graph before a truss run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trusswork.functions.measures import pair_density, total
from trusswork.operators.components import connected_components
from trusswork.operators.edges import degrees, edge_degrees
from trusswork.operators.incidence import ENDPOINTS
from trusswork.operators.triangles import (
    edge_support,
    triangle_count,
    triangle_side_counts,
    vertex_triangles,
)
from trusswork.plans.joins import union_all
from trusswork.plans.ordering import with_row_number
from trusswork.plans.snapshots import snapshot

_STACK_ENDPOINTS_EXPR = "stack(2, src_degree, dst_degree, dst_degree, src_degree) AS (degree, neighbour_degree)"


def graph_summary(edges: DataFrame) -> DataFrame:
    """Return one row of graph-level counts, transitivity and degree assortativity.

    ``paths`` counts wedges (pairs of edges sharing a vertex), ``transitivity`` is the fraction of them
    that are closed, and ``assortativity`` is the correlation between the degrees of an edge's endpoints.
    """
    edges = snapshot(edges)
    vertices = snapshot(degrees(edges))
    correlation = F.try_divide(
        F.covar_pop("degree", "neighbour_degree"), F.var_pop("degree")
    )
    metrics = [
        vertices.selectExpr(
            "max(degree) AS max_degree", "sum(degree * (degree - 1) div 2) AS paths"
        ),
        triangle_count(edges),
        ENDPOINTS.attach(edges, vertices)
        .selectExpr(_STACK_ENDPOINTS_EXPR)
        .agg(correlation.alias("assortativity")),
    ]
    return union_all(metrics).agg(
        F.lit(vertices.row_count).cast("long").alias("vertices"),
        F.lit(edges.row_count).cast("long").alias("edges"),
        *(total(name).alias(name) for name in ("triangles", "max_degree", "paths")),
        F.try_divide(3 * F.sum("triangles"), F.sum("paths")).alias("transitivity"),
        F.max("assortativity").alias("assortativity"),
    )


def degree_profile(edges: DataFrame) -> DataFrame:
    """Return, per degree, the vertex count, the fraction with at least that degree and the mean neighbour degree."""
    histogram = (
        edge_degrees(edges)
        .selectExpr(_STACK_ENDPOINTS_EXPR)
        .groupBy("degree")
        .agg(
            F.expr("count(1) div degree AS vertices"),
            F.avg("neighbour_degree").alias("mean_neighbour_degree"),
        )
    )
    # m edges yield at most 2 sqrt(m) distinct degrees, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy(F.desc("degree"))
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("vertices").over(cumulative_window) / F.sum(
        "vertices"
    ).over(unbounded_window)
    return histogram.select(
        "degree",
        "vertices",
        cumulative_share.alias("share_at_least"),
        "mean_neighbour_degree",
    )


def support_distribution(edges: DataFrame) -> DataFrame:
    """Return, per support value, the edge count and the edges left after one pruning pass at k = support + 2."""
    histogram = edge_support(edges).groupBy("support").agg(F.count("*").alias("edges"))
    # t triangles yield at most about sqrt(6t) distinct support values, so an unpartitioned window is safe.
    return histogram.withColumn(
        "edges_at_least", F.sum("edges").over(Window.orderBy(F.desc("support")))
    )


def vertex_clustering(edges: DataFrame) -> DataFrame:
    """Return each vertex's degree, triangle count and local clustering coefficient."""
    return vertex_triangles(edges).withColumn(
        "clustering", pair_density("triangles", "degree")
    )


def component_summary(edges: DataFrame) -> DataFrame:
    """Return each connected component's vertex, edge and triangle counts and its 1-based ``size_rank``."""
    edges = snapshot(edges)
    count_columns = ("vertices", "edges", "sides")
    partial_counts = [
        connected_components(edges).withColumn("vertices", F.lit(1)),
        edges.selectExpr("src AS id", "1 AS edges"),
        triangle_side_counts(edges),
    ]
    component_sizes = (
        union_all(partial_counts)
        .groupBy("id")
        .agg(
            F.max("component").alias("component"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .groupBy("component")
        .agg(*(total(name).alias(name) for name in count_columns))
        .selectExpr("* EXCEPT (sides)", "sides div 3 AS triangles")
    )
    return with_row_number(
        component_sizes, [F.desc("vertices"), "component"], "size_rank"
    )
