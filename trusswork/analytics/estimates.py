"""Approximate graph statistics with error bounds, for profiling a graph cheaply before a full run.

Sampling is based on id hashes, so results are deterministic and independent of partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trusswork.functions.dates import utc_month
from trusswork.functions.measures import hash_fraction, power_of_two_floor, total
from trusswork.operators.edges import both_directions, degrees, canonicalize_edges
from trusswork.operators.incidence import ENDPOINTS
from trusswork.operators.triangles import triangle_count
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.snapshots import Snapshot, snapshot

# Maximum probability that a sampled estimate exceeds its error bound.
_FAILURE_PROBABILITY = 1e-6
# HyperLogLog sketches of 2^15 registers have a standard error of about half a percent.
_SKETCH_BITS = 15
# Minimum expected number of neighbours retained when a vertex's adjacency list is downsampled.
_MIN_NEIGHBOURS = 64
# The initial edge sample is this multiple of the required hit count. Above the maximum fraction,
# a sample touches most vertices and is no cheaper than an exact count.
_INITIAL_SAMPLE_FACTOR = 4
_MAX_SAMPLE_FRACTION = 0.2


def estimate_triangles(edges: DataFrame, error: float = 0.05) -> DataFrame:
    """Return one row with the exact ``edges`` count and a ``triangles`` estimate within a relative error.

    Each triangle is owned by the edge between its two lowest-ranked vertices, which keeps the count per
    edge low, even between hubs. The edge sample grows until an empirical Bernstein bound holds, and
    adjacency lists are built only for the sampled endpoints. Small graphs are counted exactly.
    """
    edges = snapshot(edges)
    fraction = (
        _INITIAL_SAMPLE_FACTOR * _chernoff_sample_size(error) / max(edges.row_count, 1)
    )
    if fraction < _MAX_SAMPLE_FRACTION:
        vertex_degrees = snapshot(degrees(edges))
        max_per_edge = _h_index(vertex_degrees)
    while fraction < _MAX_SAMPLE_FRACTION:
        sample = edges.derive(
            edges.where(hash_fraction("triangles", "src", "dst") < fraction)
        )
        owned_counts = _count_owned_triangles(sample, edges, vertex_degrees)
        hits, sum_of_squares = owned_counts.agg(
            total("owned"), total(F.expr("bigint(owned) * owned"))
        ).first()
        bernstein_factor = (
            2 * sum_of_squares / max(hits, 1) / error**2 + 7 / 3 * max_per_edge / error
        )
        required_hits = (
            math.log(4 / _FAILURE_PROBABILITY) * bernstein_factor * (1 + error)
        )
        if hits >= required_hits:
            return edges.agg(
                F.count("*").alias("edges"),
                F.expr(f"{round(hits / fraction)}L AS triangles"),
            )
        fraction *= 1.5 * required_hits / max(hits, 1)
    return triangle_count(edges).selectExpr(f"{edges.row_count}L AS edges", "triangles")


def estimate_clustering_by_degree(edges: DataFrame, error: float = 0.03) -> DataFrame:
    """Return the vertex count and estimated mean clustering coefficient per ``degree_band`` (2, 4, 8, ...).

    ``error`` is absolute. Uses wedge sampling (Seshadhri, Pinar and Kolda 2013) instead of enumerating
    triangles: each band samples a fixed number of neighbour pairs, spread evenly over its vertices,
    and counts how many are adjacent.
    """
    edges = snapshot(edges)
    degree_band = power_of_two_floor("degree")
    vertices = snapshot(
        degrees(edges).where("degree > 1").withColumn("degree_band", degree_band)
    )
    band_sizes = snapshot(
        vertices.groupBy("degree_band").agg(F.count("*").alias("vertices"))
    )
    # Use twice the Hoeffding sample size because a hub's samples share one downsampled adjacency list.
    samples_per_band = math.ceil(math.log(2 / _FAILURE_PROBABILITY) / error**2)
    quotas = (
        lookup_join(vertices, band_sizes, ["degree_band"])
        .withColumn(
            "draws",
            F.floor(
                samples_per_band / F.col("vertices") + hash_fraction("quota", "id")
            ),
        )
        .where("draws > 0")
    )
    pairs = snapshot(_sample_neighbour_pairs(edges, quotas))
    closed_wedges = edges.join(pairs.sized_for_join(), ["src", "dst"]).selectExpr(
        "degree_band", "1 AS closed"
    )
    return (
        union_all(
            [band_sizes, pairs.selectExpr("degree_band", "1 AS drawn"), closed_wedges]
        )
        .groupBy("degree_band")
        .agg(
            F.max("vertices").alias("vertices"),
            F.expr("count(closed) / count(drawn) AS mean_clustering"),
        )
    )


def estimate_monthly_size(records: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct vertex and edge counts by UTC month of ``seen_at``, in one scan."""
    monthly_sketches = (
        canonicalize_edges(records.where("seen_at IS NOT NULL"))
        .groupBy(utc_month("seen_at").alias("month_start"))
        .agg(
            F.hll_union(_hll_sketch("src"), _hll_sketch("dst")).alias("ends"),
            _hll_sketch("src", "dst").alias("pairs"),
        )
    )
    cumulative_window = Window.orderBy("month_start")
    return monthly_sketches.select(
        "month_start",
        F.hll_sketch_estimate("ends").alias("vertices"),
        F.hll_sketch_estimate("pairs").alias("edges"),
        F.hll_sketch_estimate(F.hll_union_agg("ends").over(cumulative_window)).alias(
            "vertices_so_far"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("pairs").over(cumulative_window)).alias(
            "edges_so_far"
        ),
    )


def estimate_hubs(
    records: DataFrame, edge_share: float, min_degree: int, error: float = 0.1
) -> DataFrame:
    """Find vertices whose estimated degree roughly reaches both ``min_degree`` and ``edge_share`` of all edges.

    Pairs are hash-sampled before deduplication, so the shuffle size is independent of the input size.
    Vertices down to 75% of the threshold are reported to avoid false negatives.
    """
    pairs = canonicalize_edges(records.select("src", "dst"))
    edge_count = pairs.agg(F.hll_sketch_estimate(_hll_sketch("src", "dst"))).first()[0]
    degree_cutoff = 0.75 * max(min_degree, edge_share * edge_count)
    fraction = min(1.0, _chernoff_sample_size(error) / degree_cutoff)
    sample = pairs.where(hash_fraction("hubs", "src", "dst") < fraction).distinct()
    estimated_degrees = degrees(sample).withColumn(
        "degree", F.round(F.col("degree") / fraction).cast("long")
    )
    return estimated_degrees.where(F.col("degree") >= degree_cutoff)


def _h_index(vertex_degrees: DataFrame) -> int:
    """Return the largest h such that h vertices have degree >= h. No vertex has more higher-ranked neighbours."""
    # m edges yield fewer than 2 sqrt(m) distinct degrees, so an unpartitioned window is safe.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("degree")))
    h_candidates = (
        vertex_degrees.groupBy("degree")
        .count()
        .select(F.least("degree", cumulative_count).alias("h"))
    )
    return h_candidates.agg(F.max("h")).first()[0]


def _count_owned_triangles(
    sample: Snapshot, edges: DataFrame, vertex_degrees: Snapshot
) -> DataFrame:
    """For each sampled edge, count the common neighbours that rank above both endpoints, as ``owned``."""
    endpoint_ids = sample.derive(
        ENDPOINTS.explode(sample).select("id").distinct(), growth=2
    )
    endpoint_degrees = endpoint_ids.derive(
        vertex_degrees.join(endpoint_ids.sized_for_join(), "id"), growth=2
    )
    neighbour_degrees = vertex_degrees.project(
        "id AS neighbour", "degree AS their_degree"
    )
    adjacency_lists = (
        lookup_join(
            lookup_join(both_directions(edges), endpoint_degrees, ["id"]),
            neighbour_degrees,
            ["neighbour"],
        )
        .where("degree < their_degree OR degree = their_degree AND id < neighbour")
        .groupBy("id")
        .agg(F.collect_list("neighbour").alias("higher"))
    )
    return ENDPOINTS.attach(sample, adjacency_lists).selectExpr(
        "size(array_intersect(src_higher, dst_higher)) AS owned"
    )


def _chernoff_sample_size(error: float) -> float:
    """Return the number of independent hits needed to estimate a count within a relative error."""
    return 3 * math.log(2 / _FAILURE_PROBABILITY) / error**2


def _hll_sketch(*columns: str) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)


def _sample_neighbour_pairs(edges: DataFrame, quotas: DataFrame) -> DataFrame:
    """Sample each vertex's quota of neighbour pairs from an adjacency list downsampled according to that quota."""
    pool_fraction = F.greatest(2 * F.col("draws"), F.lit(_MIN_NEIGHBOURS)) / F.col(
        "degree"
    )
    pools = (
        lookup_join(both_directions(edges), quotas, ["id"])
        .where(hash_fraction("pool", "id", "neighbour") < pool_fraction)
        .groupBy("id", "degree_band", "draws")
        .agg(F.expr("sort_array(collect_list(neighbour)) AS pool"))
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "draws")))
    )
    pool_size = F.size("pool")
    first_index = (hash_fraction("first", "id", "draw") * pool_size).cast("int")
    second_index = (
        first_index
        + 1
        + (hash_fraction("second", "id", "draw") * (pool_size - 1)).cast("int")
    ) % pool_size
    endpoints = (
        F.get("pool", first_index).alias("src"),
        F.get("pool", second_index).alias("dst"),
    )
    return canonicalize_edges(pools.select("degree_band", *endpoints))
