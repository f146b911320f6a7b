"""Reports on truss membership, connectivity and resilience in the contact graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.analytics import resilience, truss_reports
from trusswork.analytics.reinforcement import recommend_reinforcing_edges
from trusswork.operators.truss import truss_subgraph
from trusswork.plans.ordering import top_rows
from trusswork.queries import sql_parts as sql
from trusswork.queries.inputs import contact_graph
from trusswork.sources.tables import read_table

_TRUSSES = f"{sql.graph()}, {sql.arcs()}, {sql.trusses(4)}"
_LABELLED_ARCS = """labelled_arcs AS (
  SELECT arcs.id, neighbour, own.truss_id, other.truss_id AS other_id
  FROM arcs LEFT JOIN members own ON own.id = arcs.id
  LEFT JOIN members other ON other.id = neighbour)"""


def truss_summary(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Report the size, density and boundary edge statistics of each truss."""
    return truss_reports.truss_summary(_build_trussed_graph(spark, data_dir, k))


TRUSS_SUMMARY_SQL = sql.build_statement(
    _TRUSSES,
    _LABELLED_ARCS,
    sql.triangles("truss"),
    """closed AS (
       SELECT truss_id, count(*) AS n FROM triangles JOIN members ON id = a GROUP BY truss_id)""",
    """leaving AS (
       SELECT truss_id, count(*) FILTER (other_id IS DISTINCT FROM truss_id) AS boundary_edges,
              count(*) AS volume
       FROM labelled_arcs GROUP BY truss_id)""",
    """SELECT truss_id, vertices, s.edges, n AS triangles,
              2 * s.edges / (vertices * (vertices - 1)) AS density,
              boundary_edges, boundary_edges / volume AS outward_share
       FROM sizes s JOIN closed USING (truss_id) JOIN leaving USING (truss_id)""",
)


def truss_backbones(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Compute the maximum spanning tree of each truss, weighted by edge support."""
    return truss_reports.truss_backbones(_build_trussed_graph(spark, data_dir, k))


TRUSS_BACKBONES_SQL = sql.build_statement(
    sql.graph(),
    sql.trusses(5),
    """ties AS MATERIALIZED (
       SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS other, src, dst, support
       FROM truss_fates WHERE support >= 3)""",
    """grown(id, truss_id, src, dst, support) USING KEY (id) AS (
       SELECT truss_id, truss_id, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT FROM sizes
       UNION ALL
       SELECT other, truss_id, t.src, t.dst, t.support
       FROM ties t JOIN recurring.grown inside USING (id)
       WHERE other NOT IN (SELECT id FROM recurring.grown) AND truss_id IN (SELECT truss_id FROM grown)
       QUALIFY row_number() OVER (PARTITION BY truss_id ORDER BY t.support DESC, t.src, t.dst) = 1)""",
    "SELECT truss_id, src, dst, support FROM grown WHERE id <> truss_id",
)


def truss_member_areas(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Measure how concentrated each truss's members are in its most common area."""
    return truss_reports.member_areas(
        _build_trussed_graph(spark, data_dir, k), _read_vertex_profiles(spark, data_dir)
    )


TRUSS_MEMBER_AREAS_SQL = sql.build_statement(
    _TRUSSES,
    """places AS (
       SELECT truss_id, area, count(*) AS n FROM members JOIN vertex_profiles ON vertex_id = id
       WHERE area IS NOT NULL GROUP BY ALL)""",
    """SELECT truss_id, vertices AS members, coalesce(sum(n), 0)::BIGINT AS located,
              count(area) AS areas, first(area ORDER BY n DESC, area) AS top_area,
              max(n) / sum(n) AS top_share
       FROM sizes LEFT JOIN places USING (truss_id) GROUP BY ALL""",
)


def truss_key_members(
    spark: SparkSession, data_dir: str, k: int = 4, count: int = 3
) -> DataFrame:
    """Return the top ``count`` members of each truss by internal triangle count, then internal degree."""
    graph = _build_trussed_graph(spark, data_dir, k, keep_triangles=True)
    return truss_reports.key_members(
        graph, _read_vertex_profiles(spark, data_dir), count
    )


TRUSS_KEY_MEMBERS_SQL = sql.build_statement(
    _TRUSSES,
    """stakes AS (
       SELECT id, (sum(support) // 2)::BIGINT AS inner_triangles, count(*) AS inner_degree
       FROM (SELECT unnest([src, dst]) AS id, support FROM truss_fates WHERE support >= 2)
       GROUP BY id)""",
    """SELECT truss_id, row_number() OVER ranking::INT AS place, id, inner_triangles, inner_degree,
              handle
       FROM members JOIN stakes USING (id) LEFT JOIN vertex_profiles ON vertex_id = id
       WINDOW ranking AS (PARTITION BY truss_id ORDER BY inner_triangles DESC, inner_degree DESC, id)
       QUALIFY place <= 3""",
)


def truss_links(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Count the edges and distinct endpoints between each pair of adjacent trusses."""
    return truss_reports.truss_links(_build_trussed_graph(spark, data_dir, k))


TRUSS_LINKS_SQL = sql.build_statement(
    _TRUSSES,
    _LABELLED_ARCS,
    """SELECT truss_id AS truss_a, other_id AS truss_b, count(*) AS edges,
              count(DISTINCT id) AS ends_a, count(DISTINCT neighbour) AS ends_b
       FROM labelled_arcs WHERE truss_id < other_id GROUP BY ALL""",
)


def truss_brokers(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Find the vertices that belong to no truss but are adjacent to at least two."""
    return truss_reports.truss_brokers(_build_trussed_graph(spark, data_dir, k))


TRUSS_BROKERS_SQL = sql.build_statement(
    _TRUSSES,
    _LABELLED_ARCS,
    """ties AS (
       SELECT id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY id) AS part
       FROM labelled_arcs WHERE truss_id IS NULL AND other_id IS NOT NULL GROUP BY id, other_id)""",
    """SELECT id, count(*) AS trusses, sum(n)::BIGINT AS truss_neighbours,
              1 - sum(part * part) AS spread
       FROM ties GROUP BY id HAVING trusses > 1""",
)


def nearest_truss(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster the whole graph by assigning each vertex to its nearest truss."""
    return truss_reports.nearest_truss(_build_trussed_graph(spark, data_dir, k))


NEAREST_TRUSS_SQL = sql.build_statement(
    _TRUSSES,
    """reached(id, truss_id, hops) USING KEY (id) AS (
       SELECT id, truss_id, 0 FROM members
       UNION ALL
       SELECT neighbour, min(truss_id), min(hops) + 1 FROM reached JOIN arcs USING (id)
       WHERE neighbour NOT IN (SELECT id FROM recurring.reached) GROUP BY neighbour)""",
    "SELECT id, truss_id, hops FROM degrees LEFT JOIN reached USING (id)",
)


def triangle_connected_communities(
    spark: SparkSession, data_dir: str, k: int = 4
) -> DataFrame:
    """Split the truss into triangle-connected communities, which can share a hub without being merged."""
    return truss_reports.triangle_communities(
        truss_subgraph(contact_graph(spark, data_dir), k)
    )


TRIANGLE_CONNECTED_COMMUNITIES_SQL = sql.build_statement(
    sql.graph(),
    sql.truss_sql(4),
    sql.triangles("truss"),
    "links AS (SELECT g, [a, b] AS src, unnest([[a, c], [b, c]]) AS dst FROM triangles)",
    sql.components("links"),
    """SELECT id[1] AS src, id[2] AS dst, component[1] AS community_src, component[2] AS community_dst
       FROM components""",
)


def truss_loss_after_suspensions(
    spark: SparkSession, data_dir: str, k: int = 4
) -> DataFrame:
    """Measure how trusses shrink, split or collapse when suspended vertices are removed."""
    suspended_df = (
        _read_vertex_profiles(spark, data_dir)
        .where("status = 'suspended'")
        .selectExpr("vertex_id AS id")
    )
    return resilience.vertex_removal_impact(
        _build_trussed_graph(spark, data_dir, k, keep_triangles=True), suspended_df
    )


TRUSS_LOSS_AFTER_SUSPENSIONS_SQL = sql.build_statement(
    _TRUSSES,
    "gone AS (SELECT vertex_id AS id FROM vertex_profiles WHERE status = 'suspended')",
    "intact AS MATERIALIZED (FROM edges WHERE src NOT IN (FROM gone) AND dst NOT IN (FROM gone))",
    sql.truss_sql(4, "intact", "reduced"),
    sql.components("reduced"),
    """SELECT truss_id, count(*) AS members, count(gone.id) AS suspended,
              count(component) AS remaining, count(*) - count(gone.id) - count(component) AS lost,
              count(DISTINCT component) AS pieces
       FROM members LEFT JOIN gone USING (id) LEFT JOIN components USING (id) GROUP BY truss_id""",
)


def critical_edges(
    spark: SparkSession, data_dir: str, k: int = 7, count: int = 100
) -> DataFrame:
    """Find the edges whose individual removal triggers the largest pruning cascade in the truss."""
    followers_df = resilience.edge_followers(contact_graph(spark, data_dir), k)
    return top_rows(followers_df, [F.desc("followers"), "src", "dst"], count)


def truss_reinforcement(
    spark: SparkSession, data_dir: str, k: int = 7, budget: int = 10
) -> DataFrame:
    """Recommend up to ``budget`` new edges that would add many existing edges to the k-truss."""
    return recommend_reinforcing_edges(contact_graph(spark, data_dir), k, budget)


def _build_trussed_graph(
    spark: SparkSession, data_dir: str, k: int, keep_triangles: bool = False
) -> truss_reports.TrussedGraph:
    return truss_reports.TrussedGraph.of(
        contact_graph(spark, data_dir), k, keep_triangles
    )


def _read_vertex_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vertex_profiles")
