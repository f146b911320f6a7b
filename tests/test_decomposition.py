import random

import pytest

import trusswork
from tests import brute_force
from tests.graphs import clique, make_df, parse_edges, path, random_graph, rows, star
from trusswork.operators import cliques
from trusswork.operators.decomposition import trussness_bounds


def test_trussness_matches_brute_force(spark, either_size):
    graph = random_graph(10, communities=30)
    assert rows(trusswork.trussness(make_df(spark, graph))) == brute_force.flat(
        brute_force.trussness(graph)
    )


def test_bounds_bracket_trussness_within_a_factor_of_two(spark):
    graph = random_graph(11, communities=30) | clique(*range(20))
    exact = brute_force.trussness(graph)
    bounds = rows(trussness_bounds(make_df(spark, graph)))
    assert len(bounds) == len(graph)
    for src, dst, low, high in bounds:
        assert 2 <= low <= exact[src, dst] <= high
        assert high - 2 <= 2 * (low - 2)


@pytest.mark.parametrize(
    "graph",
    [
        random_graph(12),
        parse_edges("1-2 2-3 7-8"),
        parse_edges(""),
        # Each pair of the twelve vertices has many common neighbours, but those are not adjacent to each other.
        clique(*range(12)) - path(range(12))
        | {(n % 12, n // 3 + 100) for n in range(300)},
    ],
    ids=["random", "no_triangles", "empty", "inflated_support"],
)
def test_innermost_returns_trusses_with_maximum_k(spark, graph):
    k = max(brute_force.trussness(graph).values(), default=2)
    expected = {(k, *row) for row in brute_force.trusses(graph, k)}
    assert rows(trusswork.innermost(make_df(spark, graph))) == expected


def test_core_numbers_match_brute_force(spark, either_size):
    lasso = path([1, 2, 3, 4, 5, 6, 7, 4])
    dumbbell = clique(10, 11, 12, 13) | path(range(13, 40)) | clique(39, 40, 41, 42)
    theta = (
        path([50, 51, 59])
        | path([50, 52, 53, 59])
        | path([50, 54, 59])
        | path([50, 59])
    )
    graph = (
        random_graph(13)
        | lasso
        | dumbbell
        | theta
        | star(60, range(61, 66))
        | path(range(100, 400))
    )
    assert rows(trusswork.core_numbers(make_df(spark, graph))) == set(
        brute_force.core_numbers(graph).items()
    )


@pytest.mark.parametrize("min_size", [3, 6])
def test_maximal_cliques_match_brute_force(spark, min_size):
    graph = random_graph(14, communities=30)
    actual = [
        tuple(row.members)
        for row in trusswork.maximal_cliques(make_df(spark, graph), min_size).collect()
    ]
    expected = [
        members
        for members in brute_force.maximal_cliques(graph)
        if len(members) >= min_size
    ]
    assert expected and sorted(actual) == sorted(expected)


def test_large_clique_is_not_searched_from_every_vertex(spark, written_rows):
    graph = clique(*range(500)) - parse_edges("3-4")
    actual = trusswork.maximal_cliques(make_df(spark, graph), 7).collect()
    assert sorted(row.members for row in actual) == [
        [n for n in range(500) if n != excluded] for excluded in (4, 3)
    ]
    assert max(written_rows) < 3 * len(graph)


def test_clique_search_split_across_tasks_finds_each_clique_once(spark, monkeypatch):
    monkeypatch.setattr(cliques, "_SHARE_VERTICES", 5)
    rng = random.Random(14)
    graph = {pair for pair in sorted(clique(*range(26))) if rng.random() < 0.7}
    expected = sorted(
        members for members in brute_force.maximal_cliques(graph) if len(members) >= 4
    )
    actual = trusswork.maximal_cliques(make_df(spark, graph), 4).collect()
    assert sorted(tuple(row.members) for row in actual) == expected
