import math
import random

import pytest

import trusswork
from tests import brute_force
from tests.costs import collect_plan_metric
from tests.graphs import clique, canonical_edge, make_df, rows, star
from trusswork.operators import pockets, strips, tiles
from trusswork.operators.strips import StripedGraph
from trusswork.operators.triangles import vertex_triangles


def make_gnp_graph(num_vertices, edge_probability):
    rng = random.Random(num_vertices)
    return {
        pair
        for pair in sorted(clique(*range(num_vertices)))
        if rng.random() < edge_probability
    }


def make_sparse_graph():
    """Return a graph with enough low-degree vertices that adjacency lists are smaller than bitsets."""
    return (
        make_gnp_graph(14, 0.8)
        | star(0, range(20, 900))
        | {canonical_edge(vertex, vertex + 1) for vertex in range(20, 60)}
    )


@pytest.mark.parametrize(
    "graph", [make_gnp_graph(90, 0.5), make_sparse_graph()], ids=["bit sets", "lookups"]
)
def test_strips_compute_support_once_per_edge(spark, monkeypatch, graph):
    monkeypatch.setattr(strips, "_STRIP_ARCS", 0.7 * len(graph))
    striped_graph = StripedGraph.of(make_df(spark, graph), len(graph))
    assert striped_graph.count == 3
    assert rows(striped_graph.support()) == brute_force.flat(brute_force.support(graph))


def test_dense_core_support_does_not_replicate_edges_per_colour(spark, monkeypatch):
    monkeypatch.setattr(pockets, "_NARROW_LIST", math.inf)
    monkeypatch.setattr(tiles, "_TILE_EDGES", 300)
    monkeypatch.setattr(tiles, "_WEDGES_PER_COPY", 1)
    graph = clique(*range(120))
    support_df = trusswork.edge_support(make_df(spark, graph))
    assert max(collect_plan_metric(support_df, "numOutputRows")) <= 2 * len(graph)
    assert rows(support_df) == {(*pair, 118) for pair in graph}


def test_uniformly_dense_graph_shuffles_only_per_vertex_counts(spark, monkeypatch):
    for name, value in {
        "_FEWEST_VERTICES": 20,
        "_LEAST_MEAN_DEGREE": 20,
        "_STRIP_ARCS": 1500,
    }.items():
        monkeypatch.setattr(strips, name, value)
    graph = make_gnp_graph(90, 0.5) | {(0, 100)}
    triangles = brute_force.triangles(graph)
    adjacency = brute_force.neighbours(graph)
    counts_df = vertex_triangles(make_df(spark, graph))
    assert sum(collect_plan_metric(counts_df, "shuffleRecordsWritten")) <= 3 * len(
        adjacency
    )
    expected = {
        (vertex, len(neighbours), sum(vertex in triangle for triangle in triangles))
        for vertex, neighbours in adjacency.items()
    }
    assert rows(counts_df) == expected
    assert rows(trusswork.edge_support(make_df(spark, graph))) == brute_force.flat(
        brute_force.support(graph)
    )
