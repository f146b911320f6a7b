import itertools
import math
import random

import pytest

import trusswork
from tests import brute_force
from tests.costs import collect_plan_metric
from tests.graphs import clique, make_df, random_graph, rows, star
from trusswork.operators import pockets, tiles
from trusswork.operators.tiles import DenseCore
from trusswork.operators.triangles import (
    higher_neighbours,
    triangle_count,
    vertex_triangles,
)


@pytest.fixture(autouse=True)
def without_pockets(monkeypatch):
    """Disable the `pockets` optimisation so that the small test cores simulate ones too large for it."""
    monkeypatch.setattr(pockets, "_NARROW_LIST", math.inf)


def make_dense_core_graph(seed):
    """Return a dense cluster and a triangle-free bipartite block, connected to a hub and a sparse periphery."""
    rng = random.Random(seed)
    dense_cluster = {
        pair for pair in sorted(clique(*range(140))) if rng.random() < 0.85
    }
    bipartite = set(itertools.product(range(200, 270), range(300, 370)))
    periphery = {
        (inner_vertex, outer_vertex)
        for outer_vertex in range(1000, 1200)
        for inner_vertex in rng.sample(range(370), 4)
    }
    return (
        dense_cluster
        | bipartite
        | periphery
        | star(-1, range(0, 1200, 2))
        | random_graph(seed)
    )


def make_complete_graph(spark, num_vertices):
    pairs_df = spark.range(num_vertices * num_vertices).selectExpr(
        f"xxhash64(id div {num_vertices})", f"xxhash64(id % {num_vertices})"
    )
    return trusswork.simplify(pairs_df.toDF("src", "dst"))


@pytest.mark.parametrize(("tile_edges", "colours"), [(10**6, 3), (2000, 7)])
def test_tiles_and_wedges_together_match_brute_force(
    spark, as_if_huge, monkeypatch, tile_edges, colours
):
    monkeypatch.setattr(tiles, "_TILE_EDGES", tile_edges)
    monkeypatch.setattr(tiles, "_WEDGES_PER_COPY", 3)
    graph = make_dense_core_graph(colours)
    edges_df = make_df(spark, graph)
    core = DenseCore.find(higher_neighbours(edges_df))
    assert (core.min_degree, core.colours) == (64, colours)
    assert rows(trusswork.triangles(edges_df)) == brute_force.triangles(graph)
    assert rows(trusswork.edge_support(edges_df)) == brute_force.flat(
        brute_force.support(graph)
    )


def test_grouped_dense_graphs_with_string_ids(spark, as_if_huge):
    graphs = {
        "x": clique("", "é", "😀", *map(str, range(90))),
        "y": clique(*map(str, range(85))),
    }
    grouped_edges = [(name, *pair) for name, graph in graphs.items() for pair in graph]
    edges_df = make_df(spark, grouped_edges, "g string, src string, dst string")
    assert DenseCore.find(higher_neighbours(edges_df, ["g"]), ["g"])
    assert rows(trusswork.trussness(edges_df, by=["g"])) == {
        (*row, {"x": 93, "y": 85}[row[0]]) for row in grouped_edges
    }
    support_df = trusswork.edge_support(edges_df, by=["g"])
    assert rows(support_df) == {
        (*row, {"x": 91, "y": 83}[row[0]]) for row in grouped_edges
    }


def test_sparse_graph_has_no_dense_core(spark):
    assert DenseCore.find(higher_neighbours(make_df(spark, random_graph(1)))) is None


def test_clique_support_row_count_scales_with_edges_not_triangles(spark):
    num_vertices = 700
    support_df = trusswork.edge_support(make_complete_graph(spark, num_vertices))
    assert max(collect_plan_metric(support_df, "numOutputRows")) <= 4 * math.comb(
        num_vertices, 2
    )
    assert rows(support_df.groupBy("support").count()) == {
        (num_vertices - 2, math.comb(num_vertices, 2))
    }


def test_tiles_compute_per_vertex_and_total_triangle_counts(spark):
    num_vertices = 100
    edges_df = make_complete_graph(spark, num_vertices)
    assert rows(vertex_triangles(edges_df).drop("id").distinct()) == {
        (num_vertices - 1, math.comb(num_vertices - 1, 2))
    }
    assert rows(triangle_count(edges_df)) == {(math.comb(num_vertices, 3),)}


def test_shuffle_size_scales_with_edges_not_wedges(spark, as_if_huge):
    def bytes_per_edge(num_vertices):
        triangles_df = trusswork.triangles(make_complete_graph(spark, num_vertices))
        return sum(collect_plan_metric(triangles_df, "dataSize")) / math.comb(
            num_vertices, 2
        )

    assert 0 < bytes_per_edge(300) < 1.1 * bytes_per_edge(100)
