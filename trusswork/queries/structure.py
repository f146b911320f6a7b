"""Structural queries on the contact graph: degrees, components, neighbourhoods and triangle patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trusswork.analytics import circuits, neighbourhoods, profile, triangle_patterns
from trusswork.queries import sql_parts as sql
from trusswork.queries.inputs import contact_graph, contact_records

_DEGREE_PAIRS = """degree_pairs AS (
  SELECT arcs.id, own.degree, other.degree AS neighbour_degree
  FROM arcs JOIN degrees own ON own.id = arcs.id JOIN degrees other ON other.id = neighbour)"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graph-level counts, transitivity and degree assortativity."""
    return profile.graph_summary(contact_graph(spark, data_dir))


GRAPH_SUMMARY_SQL = sql.build_statement(
    sql.graph(),
    sql.arcs(),
    sql.triangles(),
    _DEGREE_PAIRS,
    """counts AS (
       SELECT count(*) AS vertices, (SELECT count(*) FROM edges) AS edges,
              (SELECT count(*) FROM triangles) AS triangles, coalesce(max(degree), 0) AS max_degree,
              coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS paths
       FROM degrees)""",
    """SELECT *, 3 * triangles / nullif(paths, 0) AS transitivity,
              (SELECT if(min(degree) < max(degree), corr(degree, neighbour_degree), NULL)
               FROM degree_pairs) AS assortativity
       FROM counts""",
)


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree distribution with its tail fraction and mean neighbour degree, to assess skew."""
    return profile.degree_profile(contact_graph(spark, data_dir))


DEGREE_PROFILE_SQL = sql.build_statement(
    sql.graph(),
    sql.arcs(),
    _DEGREE_PAIRS,
    "means AS (SELECT id, degree, avg(neighbour_degree) AS mean FROM degree_pairs GROUP BY ALL)",
    """SELECT degree, count(*) AS vertices,
              sum(count(*)) OVER (ORDER BY degree DESC) / sum(count(*)) OVER () AS share_at_least,
              avg(mean) AS mean_neighbour_degree
       FROM means GROUP BY degree""",
)


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components ranked by size, with their edge and triangle counts."""
    return profile.component_summary(contact_graph(spark, data_dir))


COMPONENT_SUMMARY_SQL = sql.build_statement(
    sql.graph(),
    sql.vertex_counts_sql(),
    sql.components(),
    """SELECT component, count(*) AS vertices, (sum(degree) // 2)::BIGINT AS edges,
              (sum(triangles) // 3)::BIGINT AS triangles,
              row_number() OVER (ORDER BY count(*) DESC, component) AS size_rank
       FROM components JOIN vertex_counts USING (id) GROUP BY component""",
)


def vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's triangle count and local clustering coefficient."""
    return profile.vertex_clustering(contact_graph(spark, data_dir))


VERTEX_CLUSTERING_SQL = sql.build_statement(
    sql.graph(),
    sql.vertex_counts_sql(),
    """SELECT *, if(degree > 1, 2 * triangles / (degree * (degree - 1)), 0) AS clustering
       FROM vertex_counts""",
)


def support_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of triangle support across edges, to help choose k before pruning."""
    return profile.support_distribution(contact_graph(spark, data_dir))


SUPPORT_DISTRIBUTION_SQL = sql.build_statement(
    sql.graph(),
    sql.support(),
    """SELECT support, count(*) AS edges,
              (sum(count(*)) OVER (ORDER BY support DESC))::BIGINT AS edges_at_least
       FROM supports GROUP BY support""",
)


def closest_neighbours(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return each vertex's top ``count`` neighbours by neighbourhood overlap (Jaccard similarity)."""
    return neighbourhoods.closest_neighbours(contact_graph(spark, data_dir), count)


CLOSEST_NEIGHBOURS_SQL = sql.build_statement(
    sql.graph(),
    sql.arcs(),
    sql.support(),
    """ties AS (
       SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS neighbour, support AS common,
              support / (s.degree + d.degree - support) AS overlap
       FROM supports JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst WHERE support > 0)""",
    """SELECT id, row_number() OVER (PARTITION BY id ORDER BY overlap DESC, neighbour)::INT AS place,
              neighbour, common, overlap
       FROM ties QUALIFY place <= 3""",
)


def missing_links(spark: SparkSession, data_dir: str, min_common: int = 4) -> DataFrame:
    """Predict links between non-adjacent vertices with at least ``min_common`` common neighbours."""
    return neighbourhoods.missing_links(contact_graph(spark, data_dir), min_common)


MISSING_LINKS_SQL = sql.build_statement(
    sql.graph(),
    sql.arcs(),
    """pairs AS (
       SELECT x.neighbour AS src, y.neighbour AS dst, count(*) AS common,
              sum(1 / ln(degree)) AS score
       FROM arcs x JOIN arcs y USING (id) JOIN degrees USING (id)
       WHERE x.neighbour < y.neighbour GROUP BY ALL HAVING common >= 4)""",
    "FROM pairs ANTI JOIN edges USING (src, dst)",
)


def neighbour_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connected components of each vertex's ego network, excluding the vertex itself."""
    return neighbourhoods.neighbour_circles(contact_graph(spark, data_dir))


NEIGHBOUR_CIRCLES_SQL = sql.build_statement(
    sql.graph(),
    sql.arcs(),
    sql.triangles(),
    """around(g, src, dst) AS (
       SELECT unnest([a, b, c]), unnest([b, a, a]), unnest([c, c, b]) FROM triangles
       UNION ALL SELECT id, neighbour, neighbour FROM arcs)""",
    sql.components("around"),
    """SELECT g AS id, count(*) FILTER (size > 1) AS circles,
              count(*) FILTER (size = 1) AS lone_neighbours, max(size) AS largest_piece
       FROM (SELECT g, component, count(*) AS size FROM components GROUP BY ALL) GROUP BY g""",
)


def directed_triangle_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all triangles by the directions of their contacts."""
    return triangle_patterns.directed_triangle_census(contact_records(spark, data_dir))


DIRECTED_TRIANGLE_CENSUS_SQL = sql.build_statement(
    sql.graph(),
    sql.triangles(),
    "directed AS (SELECT DISTINCT src, dst FROM raw_edges)",
    "one_way AS (FROM directed EXCEPT SELECT dst, src FROM directed)",
    """shapes AS (
       SELECT count(o.src) AS arrows, count(DISTINCT o.src) AS senders,
              count(DISTINCT o.dst) AS receivers
       FROM (SELECT *, unnest([a, b, a, c, b, c]) AS x, unnest([b, a, c, a, c, b]) AS y FROM triangles)
       LEFT JOIN one_way o ON o.src = x AND o.dst = y GROUP BY a, b, c)""",
    """kinds(kind, arrows, senders, receivers) AS (VALUES
       ('cycle', 3, 3, 3), ('transitive', 3, 2, 2), ('third_sends', 2, 1, 2),
       ('third_receives', 2, 2, 1), ('third_relays', 2, 2, 2), ('two_mutual', 1, 1, 1),
       ('all_mutual', 0, 0, 0))""",
    """SELECT kind, count(shapes.arrows) AS triangles
       FROM kinds LEFT JOIN shapes USING (arrows, senders, receivers) GROUP BY kind""",
)


def heaviest_triangles(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top ``count`` triangles by minimum edge weight."""
    return triangle_patterns.heaviest_triangles(contact_records(spark, data_dir), count)


HEAVIEST_TRIANGLES_SQL = sql.build_statement(
    sql.RECORDS,
    """weights(src, dst, weight) AS (
       SELECT least(src, dst), greatest(src, dst), coalesce(sum(weight), 0)::BIGINT
       FROM records GROUP BY ALL)""",
    """weighed AS (
       SELECT x.src AS a, x.dst AS b, y.dst AS c, least(x.weight, y.weight, z.weight) AS strength
       FROM weights x JOIN weights y ON y.src = x.dst
       JOIN weights z ON z.src = x.src AND z.dst = y.dst)""",
    """SELECT row_number() OVER (ORDER BY strength DESC, a, b, c)::INT AS place, *
       FROM weighed QUALIFY place <= 100""",
)


def temporal_cycles(spark: SparkSession, data_dir: str, hours: int = 72) -> DataFrame:
    """Find triangles whose contacts form a time-ordered directed cycle within ``hours`` hours."""
    return circuits.timed_cycles(contact_records(spark, data_dir), hours)


TIMED_CYCLES_SQL = sql.build_statement(
    sql.RECORDS,
    """SELECT x.src AS a, y.src AS b, z.src AS c, count(*) AS circuits, min(x.seen_at) AS first_start
       FROM records x
       JOIN records y ON y.src = x.dst AND y.seen_at > x.seen_at
       JOIN records z ON z.src = y.dst AND z.dst = x.src AND z.seen_at > y.seen_at
       WHERE z.seen_at <= x.seen_at + INTERVAL 72 HOURS GROUP BY ALL""",
)
