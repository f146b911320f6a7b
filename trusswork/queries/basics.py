"""Standalone queries for each step of the pipeline from raw edges to a k-truss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import trusswork
from trusswork.operators.records import aggregate_edge_attributes
from trusswork.queries import sql_parts as sql
from trusswork.queries.inputs import contact_graph, contact_records, named_graph


def simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the contact records into a simple undirected graph."""
    return contact_graph(spark, data_dir)


SIMPLE_EDGES_SQL = sql.build_statement(sql.graph(), "SELECT src, dst FROM edges")


def merged_edge_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record weight, time range and direction per edge, for joining onto results."""
    return aggregate_edge_attributes(contact_records(spark, data_dir))


MERGED_EDGE_ATTRIBUTES_SQL = sql.build_statement(
    sql.RECORDS,
    """SELECT least(r.src, r.dst) AS src, greatest(r.src, r.dst) AS dst, count(*) AS records,
              sum(weight)::BIGINT AS total_weight, min(seen_at) AS first_seen,
              max(seen_at) AS last_seen, count(DISTINCT r.src) = 2 AS mutual
       FROM records r GROUP BY 1, 2""",
)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct neighbours of every vertex."""
    return trusswork.degrees(contact_graph(spark, data_dir))


VERTEX_DEGREES_SQL = sql.build_statement(
    sql.graph(), sql.arcs(), "SELECT id, degree FROM degrees"
)


def edge_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the degrees of both endpoints to every edge."""
    return trusswork.edge_degrees(contact_graph(spark, data_dir))


EDGE_DEGREES_SQL = sql.build_statement(
    sql.graph(),
    sql.arcs(),
    """SELECT src, dst, s.degree AS src_degree, d.degree AS dst_degree
       FROM edges JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst""",
)


def oriented_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate triangles: pairs of edges that meet at their lowest-degree vertex."""
    return trusswork.wedges(contact_graph(spark, data_dir))


ORIENTED_WEDGES_SQL = sql.build_statement(
    sql.graph(),
    sql.arcs(),
    """upward AS (
       SELECT arcs.id, neighbour
       FROM arcs JOIN degrees low ON low.id = arcs.id JOIN degrees high ON high.id = neighbour
       WHERE (low.degree, low.id) < (high.degree, high.id))""",
    """SELECT id AS apex, x.neighbour AS src, y.neighbour AS dst
       FROM upward x JOIN upward y USING (id) WHERE x.neighbour < y.neighbour""",
)


def named_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each triangle in the named graph exactly once."""
    return trusswork.triangles(named_graph(spark, data_dir))


NAMED_TRIANGLES_SQL = sql.build_statement(
    sql.graph("named_edges"), sql.triangles(), "SELECT a, b, c FROM triangles"
)


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each edge, including edges with zero support."""
    return trusswork.edge_support(contact_graph(spark, data_dir))


EDGE_SUPPORT_SQL = sql.build_statement(
    sql.graph(), sql.support(), "SELECT src, dst, support FROM supports"
)


def prune_once(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Drop edges with support below ``k - 2`` in one pass, as a cheap prefilter for a full run."""
    return trusswork.prune_edges(contact_graph(spark, data_dir), k)


PRUNE_ONCE_SQL = sql.build_statement(
    sql.graph(),
    sql.support(),
    "SELECT src, dst, support FROM supports WHERE support >= 2",
)


def truss_edges(
    spark: SparkSession, data_dir: str, k: int = 4, max_rounds: int | None = None
) -> DataFrame:
    """Compute the k-truss by pruning until every remaining edge is in at least ``k - 2`` triangles."""
    return trusswork.k_truss(contact_graph(spark, data_dir), k, max_rounds=max_rounds)


TRUSS_EDGES_SQL = sql.build_statement(
    sql.graph(), sql.truss_sql(4), "SELECT src, dst FROM truss"
)


def pruning_rounds(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Return the round in which each edge was pruned, if any, and its final support."""
    return trusswork.pruning_history(contact_graph(spark, data_dir), k)


PRUNING_ROUNDS_SQL = sql.build_statement(
    sql.graph(),
    sql.truss_sql(7),
    """SELECT src, dst, if(support < 5, n, NULL) AS dropped_round, support AS last_support
       FROM truss_fates""",
)


def named_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex of the named graph with the smallest name in its connected component."""
    return trusswork.connected_components(named_graph(spark, data_dir))


NAMED_COMPONENTS_SQL = sql.build_statement(
    sql.graph("named_edges"), sql.components(), "SELECT id, component FROM components"
)


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contact graph's connected components by star contraction, without Python workers."""
    return trusswork.connected_components(contact_graph(spark, data_dir), stars=True)


CONTACT_COMPONENTS_SQL = sql.build_statement(
    sql.graph(), sql.components(), "SELECT id, component FROM components"
)
