"""Triangle listing and counting.

Vertices are ranked by ``(degree, id)`` and each edge is oriented from its lower-ranked endpoint (Cohen 2009;
Schank and Wagner 2005). In a graph with m edges, no vertex has more than sqrt(2m) higher-ranked neighbours,
so the adjacency lists stay short regardless of hub size, and pairs of a hub's neighbours are never enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.functions.measures import total
from trusswork.operators.adjacency import Adjacency, as_adjacency
from trusswork.operators.edges import degrees
from trusswork.operators.incidence import CORNERS, ENDPOINTS, SIDES, sort_corners
from trusswork.operators.pockets import DenseClusters, assign_clusters
from trusswork.operators.strips import StripedGraph
from trusswork.operators.tiles import DenseCore
from trusswork.plans.joins import lookup_join, materialize_for_lookup, union_all
from trusswork.plans.snapshots import Snapshot, get_shuffle_partitions, snapshot

# A neighbour whose degree exceeds this multiple of a vertex's own counts as a hub, outside its community.
_HUB_RATIO = 4
# Above this many wedges per edge, the size of the adjacency lists is a poor estimate of their workload.
_DENSE_WEDGE_RATIO = 4
# Above this fraction of the edges, searching edge by edge costs more than listing all triangles.
_MAX_SEARCHED_FRACTION = 0.3

_ARC_KEY = ["id", "neighbour"]


def wedges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """List candidate triangles ``(apex, src, dst)``: pairs of edges that share their lowest-ranked vertex."""
    return (
        fans(higher_neighbours(edges, by), by)
        .selectExpr(*by, "apex", "middle", "explode(beyond) AS top")
        .selectExpr(
            *by, "apex", "least(middle, top) AS src", "greatest(middle, top) AS dst"
        )
    )


def triangles_with_locality(
    edges: DataFrame, by: Sequence[str] = (), min_degree: int = 2
) -> DataFrame:
    """List each triangle once as ``a < b < c``, with a locality key ``home`` shared by most of its community.

    Triangles containing a vertex with degree below ``min_degree`` are excluded.
    """
    return list_triangles(higher_neighbours(edges, by, min_degree), by)


def list_triangles(adj_lists: Snapshot, by: Sequence[str] = ()) -> DataFrame:
    """List triangles by closing wedges. If that needs a shuffle, dense parts use clusters or tiles instead."""
    sparse, dense = (
        (adj_lists, []) if adj_lists.is_small else split_by_density(adj_lists, by)
    )
    return union_all(
        [
            fan_triangles(fans(sparse, by), adj_lists, by),
            *(part.triangles() for part in dense),
        ]
    )


def split_by_density(
    adj_lists: Snapshot, by: Sequence[str] = ()
) -> tuple[Snapshot, list[DenseClusters | DenseCore]]:
    """Split the adjacency lists into sparse ones, cheapest to process wedge by wedge, and dense parts."""
    clustered = assign_clusters(adj_lists, by)
    if clustered is None:
        core = DenseCore.find(adj_lists, by)
        return (core.rest, [core]) if core else (adj_lists, [])
    # A core takes every vertex above a degree threshold, so its savings must exclude what clusters already save.
    core = DenseCore.find(clustered, by, is_open="pocket IS NULL")
    non_core = core.rest if core else clustered
    clusters = DenseClusters(non_core.where("pocket IS NOT NULL"), adj_lists, by)
    return non_core.narrow("pocket IS NULL"), [clusters, core] if core else [clusters]


def triangles(
    edges: DataFrame, by: Sequence[str] = (), min_degree: int = 2
) -> DataFrame:
    """List each triangle once as ``a < b < c``."""
    return triangles_with_locality(edges, by, min_degree).drop("home")


def triangles_through(
    seeds: DataFrame, edges: DataFrame | Adjacency, keep: Sequence[str] = ()
) -> DataFrame:
    """List the triangles of ``edges`` that contain at least one edge from its subset ``seeds``.

    Each seed edge is searched from its lower-degree endpoint, so an edge incident to a hub costs no more than
    any other. For a stored graph, only the buckets of the seed endpoints are read. If the seeds cover a large
    fraction of the graph, this falls back to listing all triangles.

    Each seed column ``x`` named in ``keep`` is returned as ``ab_x``, ``ac_x`` and ``bc_x``,
    with nulls for sides that are not seed edges.
    """
    seed_flags = snapshot(seeds).project("src", "dst", "true AS chosen", *keep)
    graph = as_adjacency(edges)
    seeds = seed_flags.project("src", "dst")
    edge_count = graph.edge_count
    columns = [
        "a",
        "b",
        "c",
        *(name for column in keep for name in SIDES.attached(column)),
    ]
    if seeds.row_count > _MAX_SEARCHED_FRACTION * edge_count:
        triangle_rows = triangles(graph.edges)
        # A snapshot's row count may be only an upper bound.
        if not keep and seeds.row_count >= edge_count and seeds.count() == edge_count:
            return triangle_rows
        flagged = SIDES.attach(
            materialize_for_lookup(triangle_rows, seed_flags), seed_flags, how="left"
        )
        return flagged.where("ab_chosen OR ac_chosen OR bc_chosen").select(*columns)

    endpoints = seeds.derive(ENDPOINTS.explode(seeds).select("id").distinct(), growth=2)
    oriented_seeds = snapshot(
        ENDPOINTS.attach(seeds, endpoints.derive(graph.degrees(endpoints))).selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS id",
            "if(src_degree <= dst_degree, dst, src) AS other",
        )
    )
    probes = snapshot(
        lookup_join(graph.arcs(oriented_seeds.project("id")), oriented_seeds, ["id"])
        .where("neighbour <> other")
        .selectExpr("id AS start", "other AS id", "neighbour")
    )
    # Deduplicate large probe sets: many probes may look up the same edge, such as one between two hubs.
    probe_keys = (
        probes.project(*_ARC_KEY)
        if probes.is_small
        else snapshot(probes.select(*_ARC_KEY).distinct())
    )
    matched = lookup_join(
        probes,
        probe_keys.derive(graph.arcs(probe_keys).select(*_ARC_KEY)),
        _ARC_KEY,
        "left_semi",
    )
    triangle_rows = probes.derive(
        sort_corners(matched, ("start", *_ARC_KEY), ["neighbour AS third"])
    )
    # A triangle is found once per seed edge it contains. Deduplicate by keeping the match from the first.
    is_first_seed = (
        "third = CASE WHEN ab_chosen THEN c WHEN ac_chosen THEN b ELSE a END"
    )
    return (
        SIDES.attach(triangle_rows, seed_flags, how="left")
        .where(is_first_seed)
        .select(*columns)
    )


def edge_support(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the triangles containing each edge, including edges with none: ``(src, dst, support)``.

    Triangles in dense parts are counted with matrix products or bitsets and are never materialized as rows.
    """
    edges = snapshot(edges)
    edge_key = [*by, "src", "dst"]
    if strips := StripedGraph.if_dense(edges, by):
        return strips.support()
    adj_lists = higher_neighbours(edges, by)
    sparse, dense = split_by_density(adj_lists, by)
    sparse_support = SIDES.explode(
        fan_triangles(fans(sparse, by), adj_lists, by), *by, "1L AS support"
    )
    counts = [
        sparse_support,
        edges.select(*edge_key),
        *(part.support() for part in dense),
    ]
    return union_all(counts).groupBy(*edge_key).agg(total("support").alias("support"))


def vertex_triangles(edges: DataFrame) -> DataFrame:
    """Compute the degree and triangle count of each vertex: ``(id, degree, triangles)``.

    A triangle has two edges at each of its vertices, so counts in dense parts are derived from edge support.
    """
    edges = snapshot(edges)
    if strips := StripedGraph.if_dense(edges):
        return strips.vertex_triangles()
    adj_lists = higher_neighbours(edges)
    sparse, dense = split_by_density(adj_lists)
    counts = [
        ENDPOINTS.explode(edges, "1L AS degree"),
        CORNERS.explode(fan_triangles(fans(sparse), adj_lists), "2L AS sides"),
        *(ENDPOINTS.explode(part.support(), "support AS sides") for part in dense),
    ]
    num_triangles = F.expr("zeroifnull(sum(sides)) div 2 AS triangles")
    return (
        union_all(counts)
        .groupBy("id")
        .agg(total("degree").alias("degree"), num_triangles)
    )


def triangle_side_counts(edges: DataFrame) -> DataFrame:
    """Count each side of a triangle at one of its vertices, without materializing triangles: ``(id, sides)``.

    The sum over a connected component or the whole graph is three times its triangle count.
    """
    adj_lists = higher_neighbours(edges)
    sparse, dense = split_by_density(adj_lists)
    counts = [
        close_fans(fans(sparse), adj_lists).selectExpr(
            "apex AS id", "3L * size(tops) AS sides"
        ),
        *(part.support().selectExpr("src AS id", "support AS sides") for part in dense),
    ]
    return union_all(counts).groupBy("id").agg(F.sum("sides").alias("sides"))


def triangle_count(edges: DataFrame) -> DataFrame:
    """Return a single row with the exact number of ``triangles``, without listing them."""
    return triangle_side_counts(edges).selectExpr(
        "zeroifnull(sum(sides)) div 3 AS triangles"
    )


def higher_neighbours(
    edges: DataFrame, by: Sequence[str] = (), min_degree: int = 2
) -> Snapshot:
    """Build oriented adjacency lists: each vertex's ``id``, ``degree`` and ``higher`` neighbours in rank order.

    The first ``peers`` neighbours in a list are not hubs. The snapshot's metrics are the number of ``edges``,
    the number of ``wedges`` and the maximum list length, ``widest``.
    """
    edges = snapshot(edges)
    vertex_degrees = edges.derive(
        degrees(edges, by).where(f"degree >= {min_degree}"), growth=2
    )
    adj_lists = (
        ENDPOINTS.attach(edges.select(*by, "src", "dst"), vertex_degrees, by)
        .selectExpr(
            *by,
            "if(src_degree <= dst_degree, src, dst) AS id",
            "if(src_degree <= dst_degree, dst, src) AS neighbour",
            "least(src_degree, dst_degree) AS own_degree",
            "greatest(src_degree, dst_degree) AS degree",
        )
        # Repartition first: map-side aggregation would not shrink the shuffle, and all lists are short.
        .repartition("id", *by)
        .groupBy("id", *by)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(degree, neighbour))).neighbour AS higher"
            ),
            F.expr(f"int(count_if(degree <= {_HUB_RATIO} * own_degree)) AS peers"),
            F.max("own_degree").alias("degree"),
        )
    )
    return snapshot(
        adj_lists,
        edges=F.expr("zeroifnull(sum(size(higher)))"),
        wedges=F.expr("zeroifnull(sum(size(higher) * (size(higher) - 1L) div 2))"),
        widest=F.expr("coalesce(max(size(higher)), 1)"),
    )


def fans(adj_lists: Snapshot, by: Sequence[str] = ()) -> DataFrame:
    """Group wedges into fans: an edge ``(apex, middle)`` with the apex's ``hubs`` and neighbours ``beyond`` middle."""
    is_dense = (
        adj_lists.metrics["wedges"] > _DENSE_WEDGE_RATIO * adj_lists.metrics["edges"]
    )
    balanced = (
        adj_lists.repartition(get_shuffle_partitions(adj_lists.sparkSession), "id", *by)
        if is_dense
        else adj_lists
    )
    middle_expr = "posexplode(slice(higher, 1, size(higher) - 1)) AS (position, middle)"
    return balanced.selectExpr("*", middle_expr).selectExpr(
        *by,
        "id AS apex",
        "middle",
        "slice(higher, position + 2, size(higher)) AS beyond",
        "slice(higher, peers + 1, size(higher)) AS hubs",
    )


def close_fans(
    open_fans: DataFrame, adj_lists: Snapshot, by: Sequence[str] = ()
) -> DataFrame:
    """Add to each fan the array ``tops`` of vertices that form a triangle with its apex and middle."""
    joined = lookup_join(
        open_fans, adj_lists.project(*by, "id AS middle", "higher"), [*by, "middle"]
    )
    return joined.selectExpr(
        "* EXCEPT (higher, beyond)",
        "array_intersect(higher, beyond) AS tops",
        "size(higher) AS middle_width",
    )


def fan_triangles(
    open_fans: DataFrame,
    adj_lists: Snapshot,
    by: Sequence[str] = (),
    salt: Sequence[Column] = (),
) -> DataFrame:
    """List each fan's triangles, with a locality key ``home`` hashed from its highest-ranked non-hub vertex."""
    highest_non_hub = F.expr(
        "element_at(array_except(array(apex, middle) || tops, hubs), -1)"
    )
    closed_fans = close_fans(open_fans, adj_lists, by).withColumn(
        "home", F.xxhash64(*by, highest_non_hub, *salt)
    )
    return sort_corners(
        explode_triangles(closed_fans), ("apex", "middle", "top"), [*by, "home"]
    )


def explode_triangles(closed_fans: DataFrame) -> DataFrame:
    """Return one ``(apex, middle, top)`` row per triangle, with the vertices in ascending rank."""
    # With a plain explode, Spark would add an empty-array filter that evaluates the intersection again.
    return closed_fans.selectExpr(
        "* EXCEPT (tops)", "explode_outer(tops) AS top"
    ).where("top IS NOT NULL")
