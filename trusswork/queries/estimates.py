"""Approximate statistics for the contact graph, for sizing a full run in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trusswork.analytics import estimates
from trusswork.operators.decomposition import trussness_bounds
from trusswork.queries.inputs import contact_graph, contact_records


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges and estimate the triangle count to within 5%."""
    return estimates.estimate_triangles(contact_graph(spark, data_dir), error=0.05)


def approx_clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clustering coefficient by degree to within 0.03, including hubs."""
    return estimates.estimate_clustering_by_degree(
        contact_graph(spark, data_dir), error=0.03
    )


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct vertex and edge counts from the raw records."""
    return estimates.estimate_monthly_size(contact_records(spark, data_dir))


def approx_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hubs that cause data skew: vertices incident to at least 0.2% of edges, with degree >= 20."""
    return estimates.estimate_hubs(
        contact_records(spark, data_dir), edge_share=1 / 500, min_degree=20
    )


def approx_trussness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound each edge's trussness to within a factor of two."""
    return trussness_bounds(contact_graph(spark, data_dir))
