import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import trusswork
from tests import brute_force
from tests.graphs import clique, make_df, parse_edges, random_graph, rows, cylinder_mesh
from trusswork.functions.blocks import blocks
from trusswork.functions.bounds import MAX_LEVEL, LevelScale, local_bounds
from trusswork.operators import dense
from trusswork.operators.incidence import SIDES
from trusswork.operators.levels import Decomposition
from trusswork.operators.peeling import Subgraph
from trusswork.operators.pruning import (
    prune_listed_edges,
    prune_triangles,
    surviving_edges,
)
from trusswork.operators.triangles import fan_triangles, triangles_with_locality
from trusswork.plans.snapshots import snapshot

SIDE_KEYS = {"ab": ["a", "b"], "ac": ["a", "c"], "bc": ["b", "c"]}

graph_strategy = st.sets(st.sampled_from(sorted(clique(*range(9)))), min_size=12)


def compute_single_task_bounds(
    local_triangles: list[tuple], graph: set[tuple]
) -> tuple[Counter, Counter]:
    """Return the edge lower bounds and triangle upper bounds computed from a subset of the graph's triangles."""
    support = brute_force.support(graph)
    input_rows = [
        {"a": a, "b": b, "c": c, "home": 0, "level": MAX_LEVEL}
        | {
            "ab_cells": support[a, b],
            "ac_cells": support[a, c],
            "bc_cells": support[b, c],
        }
        for a, b, c in local_triangles
    ]
    batches = local_bounds(
        pa.Table.from_pylist(input_rows).to_batches(5),
        SIDE_KEYS,
        LevelScale(),
        keep_cells=True,
    )
    output_rows = [row for batch in batches for row in batch.to_pylist()]
    lower_bounds = {
        (row["a"], row["b"]): row["level"] for row in output_rows if row["open"] is None
    }
    upper_bounds = {
        (row["a"], row["b"], row["c"]): row["level"]
        for row in output_rows
        if row["open"] is not None
    }
    return Counter(lower_bounds), Counter(upper_bounds)


@settings(deadline=None, database=None)
@given(graph_strategy, st.randoms())
def test_local_bounds_are_valid_for_any_subset_of_triangles(graph, rng):
    local_triangles = [
        triangle
        for triangle in sorted(brute_force.triangles(graph))
        if rng.random() < 0.7
    ]
    exact = {pair: k - 2 for pair, k in brute_force.trussness(graph).items()}
    lower_bounds, upper_bounds = compute_single_task_bounds(local_triangles, graph)
    assert all(lower_bounds[pair] <= exact[pair] for pair in graph)
    assert all(
        upper_bounds[triangle] >= min(exact[edge] for edge in clique(*triangle))
        for triangle in local_triangles
    )


@settings(deadline=None, database=None)
@given(graph_strategy)
def test_local_bounds_are_exact_when_task_has_all_triangles(graph):
    lower_bounds, _ = compute_single_task_bounds(
        sorted(brute_force.triangles(graph)), graph
    )
    assert {pair: lower_bounds[pair] + 2 for pair in graph} == brute_force.trussness(
        graph
    )


def test_level_scale_rounds_down_to_nearest_level():
    levels = np.array([0, 1, 2, 3, 6, 7, 20])
    assert list(LevelScale(2, 6).round_down(levels)) == [0, 0, 2, 3, 6, 6, 6]


def test_slack_respects_approximation_bound_and_leaves_fewer_unresolved_triangles(
    spark, as_if_huge
):
    graph = random_graph(32, communities=60)
    triangles_df = snapshot(triangles_with_locality(make_df(spark, graph)))
    approx_result = Decomposition(SIDES, scale=LevelScale(slack=2)).run(triangles_df)
    lower_bounds = {
        (src, dst): level
        for src, dst, level in rows(
            approx_result.parts.groupBy("src", "dst").max("level")
        )
    }
    assert all(
        lower_bounds.get(pair, 0) <= k - 2 <= 2 * lower_bounds.get(pair, 0)
        for pair, k in brute_force.trussness(graph).items()
    )
    assert (
        approx_result.passes[0].metrics["open"]
        < Decomposition(SIDES).start(triangles_df).passes[0].metrics["open"]
    )


def test_blocks_are_size_bounded_and_preserve_all_rows():
    batches = pa.table({"id": range(100)}).to_batches(10)
    output_blocks = list(blocks([batches[0][:0], *batches], most_bytes=200))
    assert [len(block) for block in output_blocks] == [30, 30, 30, 10]


def test_pruning_converges_quickly_on_scattered_communities(spark, as_if_huge):
    graph = random_graph(31, communities=150)
    pruning = prune_triangles(
        triangles_with_locality(make_df(spark, graph)), 3, keep_triangles=True
    )
    truss = brute_force.k_truss(graph, 5)
    assert rows(surviving_edges(pruning)) == truss
    assert rows(pruning.cells.select("a", "b", "c")) == brute_force.triangles(truss)
    assert 2 < len(pruning.passes)
    assert sum(pass_result.metrics["open"] for pass_result in pruning.passes) < len(
        brute_force.triangles(graph)
    )


def test_mesh_spanning_many_tasks_is_fully_pruned_in_few_passes(spark, as_if_huge):
    torus = cylinder_mesh(20, first=0, closed=True)
    graph = torus | cylinder_mesh(500, first=100, closed=False)
    pruning = prune_triangles(triangles_with_locality(make_df(spark, graph)), 2)
    assert rows(surviving_edges(pruning)) == torus
    assert len(pruning.passes) < 12


def test_mesh_decomposition_converges_after_home_groups_are_merged(spark, as_if_huge):
    graph = cylinder_mesh(500, first=0, closed=False)
    result = Decomposition(SIDES).run(triangles_with_locality(make_df(spark, graph)))
    assert rows(result.parts.distinct()) == {(*pair, 1) for pair in graph}
    assert len(result.passes) < 10


def test_triangles_sharing_a_hub_edge_get_distinct_home_keys(spark):
    book_graph_df = trusswork.simplify(
        spark.range(3000).selectExpr("id AS src", "explode(array(5, 9)) AS dst")
    )
    pruning = prune_triangles(
        triangles_with_locality(book_graph_df), 1, keep_triangles=True
    )
    assert pruning.cells.select("home").distinct().count() == 2998


@pytest.mark.parametrize("k", [3, 5])
def test_deferring_long_adjacency_lists_does_not_change_result(spark, monkeypatch, k):
    monkeypatch.setattr(dense, "_WIDE_LIST", 0)
    rng = random.Random(k)
    dense_edges = {pair for pair in sorted(clique(*range(80))) if rng.random() < 0.5}
    bipartite_edges = set(itertools.product(range(100, 160), range(200, 230)))
    left_edges = {
        pair for pair in sorted(clique(*range(100, 160))) if rng.random() < 0.1
    }
    # The small clique's highest-ranked neighbours form no triangles, so only its deferred neighbours can.
    decoy_edges = {
        (member, 1000 + 30 * (member % 6) + offset)
        for member in range(300, 306)
        for offset in range(30)
    }
    hub_edges = set(itertools.product(range(1000, 1180), range(2000, 2040)))
    graph = (
        dense_edges
        | bipartite_edges
        | left_edges
        | clique(*range(300, 306))
        | decoy_edges
        | hub_edges
        | random_graph(k)
    )
    assert rows(trusswork.k_truss(make_df(spark, graph), k)) == brute_force.k_truss(
        graph, k
    )


def test_large_clique_is_confirmed_without_enumerating_most_triangles(
    spark, monkeypatch
):
    triangle_counts = []

    def spy_fan_triangles(*args, **kwargs):
        triangles_df = fan_triangles(*args, **kwargs)
        triangle_counts.append(triangles_df.count())
        return triangles_df

    monkeypatch.setattr(dense, "fan_triangles", spy_fan_triangles)
    graph = clique(*range(250))
    assert rows(trusswork.k_truss(make_df(spark, graph), 4)) == graph
    assert sum(triangle_counts) < math.comb(250, 3) / 8


def test_unlisted_edges_are_never_pruned(spark):
    graph = parse_edges("1-2 1-3 2-3 2-4 3-4 4-5 3-5")
    listed_edges = parse_edges("2-3 3-4 4-5")
    triangles_df = make_df(
        spark, brute_force.triangles(graph), "a bigint, b bigint, c bigint"
    )
    assert (
        rows(
            prune_listed_edges(Subgraph(triangles_df, make_df(spark, listed_edges)), 2)
        )
        == set()
    )
    assert rows(
        prune_listed_edges(
            Subgraph(triangles_df, make_df(spark, listed_edges - {(4, 5)})), 2
        )
    ) == parse_edges("2-3 3-4")


def test_trussness_supports_string_ids_grouped_by_graph(spark):
    names = {"x": ["", "é", "10", "9", "😀"], "y": ["", "é", "10"]}
    edges = [
        (graph, *pair)
        for graph in names
        for pair in itertools.combinations(sorted(names[graph]), 2)
    ]
    trussness_df = trusswork.trussness(
        make_df(spark, edges, "graph string, src string, dst string"), by=["graph"]
    )
    assert rows(trussness_df) == {(*edge, len(names[edge[0]])) for edge in edges}
