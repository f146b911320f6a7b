import math
import random
from collections import Counter
from itertools import chain

import trusswork
from tests import brute_force
from tests.costs import collect_plan_metric
from tests.graphs import clique, canonical_edge, make_df, random_graph, rows, star
from trusswork.analytics.profile import component_summary
from trusswork.operators import pockets, tiles
from trusswork.operators.pockets import DenseClusters, assign_clusters
from trusswork.operators.tiles import DenseCore
from trusswork.operators.triangles import (
    higher_neighbours,
    split_by_density,
    vertex_triangles,
)


def make_dense_communities(seed):
    """Build overlapping dense communities with random noise edges, a shared hub and a sparse periphery."""
    rng = random.Random(seed)
    clique_edges = set().union(
        *(clique(*range(start, start + 90)) for start in (0, 75, 200))
    )
    noise_edges = {canonical_edge(*rng.sample(range(400), 2)) for _ in range(300)}
    sampled_edges = {edge for edge in sorted(clique_edges) if rng.random() < 0.9}
    return sampled_edges | noise_edges | star(-1, range(1500)) | random_graph(seed)


def make_disjoint_cliques(spark, count, size):
    cells = spark.range(count * size * size).selectExpr(
        f"id div {size * size} AS number", "id"
    )
    endpoint_exprs = (
        f"xxhash64(number, {index_expr} % {size})"
        for index_expr in (f"(id div {size})", "id")
    )
    return trusswork.simplify(cells.selectExpr(*endpoint_exprs).toDF("src", "dst"))


def test_cluster_tile_and_wedge_plans_together_find_each_triangle_once(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(pockets, "_MOST_VERTICES", 128)
    monkeypatch.setattr(tiles, "_WEDGES_PER_COPY", 6)
    graph = make_dense_communities(1) | clique(*range(280, 440))
    edges = make_df(spark, graph)
    sparse, (clusters, core) = split_by_density(higher_neighbours(edges))
    assert isinstance(core, DenseCore) and not (
        sparse.isEmpty() or clusters.apexes.isEmpty()
    )
    actual = trusswork.triangles(edges).toArrow()
    assert sorted(zip(*actual.to_pydict().values())) == sorted(
        brute_force.triangles(graph)
    )
    assert rows(trusswork.edge_support(edges)) == brute_force.flat(
        brute_force.support(graph)
    )


def test_counts_per_vertex_and_component_match_brute_force(spark):
    graph = make_dense_communities(2) | clique(*range(-90, -10))
    edges = make_df(spark, graph)
    triangles = brute_force.triangles(graph)
    labels = brute_force.components(graph)
    assert isinstance(split_by_density(higher_neighbours(edges))[1][0], DenseClusters)
    triangle_counts = Counter(chain(*triangles))
    expected = {
        (id, len(neighbours), triangle_counts[id])
        for id, neighbours in brute_force.neighbours(graph).items()
    }
    assert rows(vertex_triangles(edges)) == expected
    summary = (
        component_summary(edges).where("triangles > 0").select("component", "triangles")
    )
    assert rows(summary) == set(Counter(labels[a] for a, _, _ in triangles).items())


def test_graphs_with_shared_vertex_ids_are_clustered_separately(spark, as_if_huge):
    graphs = {
        "x": clique("", "é", "😀", *map(str, range(60))),
        "y": clique(*map(str, range(55))),
    }
    edge_rows = [(name, *edge) for name, graph in graphs.items() for edge in graph]
    edges = make_df(spark, edge_rows, "g string, src string, dst string")
    assert assign_clusters(higher_neighbours(edges, ["g"]), ["g"]) is not None
    expected = {
        (name, *triangle)
        for name, graph in graphs.items()
        for triangle in brute_force.triangles(graph)
    }
    assert rows(trusswork.triangles(edges, by=["g"])) == expected
    support = trusswork.edge_support(edges, by=["g"])
    assert rows(support) == {(*row, {"x": 61, "y": 53}[row[0]]) for row in edge_rows}


def test_long_adjacency_lists_with_low_overlap_are_not_clustered(spark):
    random_edges = spark.range(150_000).selectExpr(
        *(f"pmod(xxhash64(id, {salt}), 3000)" for salt in (0, 1))
    )
    adjacency = higher_neighbours(trusswork.simplify(random_edges.toDF("src", "dst")))
    assert adjacency.metrics["widest"] > 60 and assign_clusters(adjacency) is None


def test_many_cliques_produce_few_rows_per_edge_when_tiling_is_skipped(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "_TILE_EDGES", 1000)
    count, size = 20, 200
    edges = make_disjoint_cliques(spark, count, size)
    edge_count = count * math.comb(size, 2)
    assert DenseCore.find(higher_neighbours(edges)) is None
    support = trusswork.edge_support(edges)
    # Emitting one row per edge of each triangle would produce 198 rows per edge.
    assert max(collect_plan_metric(support, "numOutputRows")) <= 8 * edge_count
    assert rows(support.groupBy("support").count()) == {(size - 2, edge_count)}
