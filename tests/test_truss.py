import itertools
import random

import pytest

import trusswork
from tests import brute_force
from tests.graphs import (
    clique,
    canonical_edge,
    make_df,
    parse_edges,
    path,
    random_graph,
    rows,
    star,
    cylinder_mesh,
)
from trusswork.operators import rounds
from trusswork.operators.truss import probabilistic_truss

CASCADE = clique(1, 2, 3, 4) | parse_edges("3-5 4-5 4-6 5-6 5-7 6-7 4-8 6-8")
DIAMOND = parse_edges("1-2 1-3 2-3 2-4 3-4")

# Each graph with its expected (remaining edge count, truss count) for k = 3, 4 and 5.
KNOWN_CASES = {
    "square": (parse_edges("1-2 2-3 3-4 1-4"), (0, 0), (0, 0), (0, 0)),
    "triangle_tail": (clique(1, 2, 3) | parse_edges("3-4"), (3, 1), (0, 0), (0, 0)),
    "diamond": (DIAMOND, (5, 1), (0, 0), (0, 0)),
    "four_clique": (clique(1, 2, 3, 4), (6, 1), (6, 1), (0, 0)),
    "five_clique": (clique(1, 2, 3, 4, 5), (10, 1), (10, 1), (10, 1)),
    "bowtie": (clique(1, 2, 3) | clique(3, 4, 5), (6, 1), (0, 0), (0, 0)),
    "bridge": (
        clique(1, 2, 3, 4) | clique(5, 6, 7, 8) | parse_edges("4-5"),
        (12, 2),
        (12, 2),
        (0, 0),
    ),
    "octahedron": (
        clique(*range(1, 7)) - parse_edges("1-2 3-4 5-6"),
        (12, 1),
        (12, 1),
        (0, 0),
    ),
    "cascade": (CASCADE, (14, 1), (6, 1), (0, 0)),
    "star": (star(0, range(1, 1001)), (0, 0), (0, 0), (0, 0)),
    "long_path": (path(range(1001)), (0, 0), (0, 0), (0, 0)),
}


@pytest.mark.parametrize("k", [3, 4, 5])
def test_grouped_known_graphs_match_expected_counts(spark, k):
    grouped_edges = [
        (name, *pair) for name, (graph, *_) in KNOWN_CASES.items() for pair in graph
    ]
    edges_df = make_df(spark, grouped_edges, "graph string, src bigint, dst bigint")
    actual = rows(trusswork.trusses(edges_df, k, by=["graph"]))
    for name, (_, *expected_counts) in KNOWN_CASES.items():
        labels = [truss_id for graph, truss_id, _, _ in actual if graph == name]
        assert (len(labels), len(set(labels))) == expected_counts[k - 3], name


@pytest.mark.parametrize("k", [2, 4, 6])
def test_trusses_match_brute_force(spark, either_size, k):
    graph = random_graph(k, communities=30)
    assert rows(trusswork.trusses(make_df(spark, graph), k)) == brute_force.trusses(
        graph, k
    )


def test_trusses_with_string_ids_preserve_edge_attributes(spark):
    weighted_edges = [(*pair, 0.5) for pair in clique("9", "10", "a")] + [
        ("a", "b", 2.0)
    ]
    trusses_df = trusswork.trusses(
        make_df(spark, weighted_edges, "src string, dst string, weight double"), 3
    )
    assert rows(trusses_df) == {("10", *pair, 0.5) for pair in clique("9", "10", "a")}


def test_preserves_map_columns_and_overwrites_existing_truss_id(spark, either_size):
    graph = clique(*range(14)) | clique(0, 20, 21, 22)
    edges_df = make_df(spark, graph).selectExpr(
        "-1 AS truss_id", "*", "map('sum', src + dst) AS `more.tags`"
    )
    trusses_df = trusswork.trusses(edges_df, 5)
    assert trusses_df.columns == edges_df.columns
    expected = {(0, src, dst, src + dst) for src, dst in clique(*range(14))}
    assert (
        rows(trusses_df.selectExpr("truss_id", "src", "dst", "`more.tags`.sum"))
        == expected
    )
    assert trusswork.edge_degrees(edges_df).where(
        "`more.tags`.sum = src + dst"
    ).count() == len(graph)


def test_single_pruning_pass_keeps_edge_that_k_truss_drops(spark):
    assert rows(trusswork.prune_edges(make_df(spark, DIAMOND), 4)) == {(2, 3, 2)}
    assert rows(trusswork.k_truss(make_df(spark, DIAMOND), 4)) == set()


def test_empty_graph_preserves_schema(spark):
    trusses_df = trusswork.trusses(make_df(spark, []), 3)
    assert trusses_df.dtypes == [
        ("truss_id", "bigint"),
        ("src", "bigint"),
        ("dst", "bigint"),
    ]
    assert trusses_df.isEmpty()


@pytest.mark.parametrize("k", [1, 0, -3, 3.0, "4", True, None])
def test_rejects_invalid_k(spark, k):
    with pytest.raises(ValueError, match="k must be"):
        trusswork.k_truss(make_df(spark, []), k)


def test_max_rounds_counts_only_rounds_that_remove_edges(spark):
    assert rows(trusswork.k_truss(make_df(spark, CASCADE), 4, max_rounds=2)) == clique(
        1, 2, 3, 4
    )
    for graph in (CASCADE, DIAMOND):
        with pytest.raises(trusswork.RoundLimitExceeded):
            trusswork.k_truss(make_df(spark, graph), 4, max_rounds=1)


@pytest.mark.parametrize(
    "graph",
    [cylinder_mesh(100, first=0, closed=False), clique(*range(300))],
    ids=["mesh", "clique"],
)
def test_max_rounds_adds_bounded_write_overhead(spark, written_rows, graph):
    expected = rows(trusswork.k_truss(make_df(spark, graph), 4))
    baseline_writes = list(written_rows)
    written_rows.clear()
    assert (
        rows(trusswork.k_truss(make_df(spark, graph), 4, max_rounds=1000)) == expected
    )
    assert len(written_rows) <= 2 * len(baseline_writes) and max(
        written_rows
    ) <= 2 * max(baseline_writes)


def test_long_mesh_converges_in_few_pruning_rounds(spark, caplog):
    torus = cylinder_mesh(20, first=0, closed=True)
    graph = torus | cylinder_mesh(2000, first=100, closed=False)
    with caplog.at_level("INFO", "trusswork"):
        assert rows(trusswork.k_truss(make_df(spark, graph), 4)) == torus
    assert sum("pruning round" in message for message in caplog.messages) < 20


def history(edges: set[tuple], k: int) -> set[tuple]:
    expected = set()
    for round_number in itertools.count(1):
        pruned = {
            pair: count
            for pair, count in brute_force.support(edges).items()
            if count < k - 2
        }
        if not pruned:
            break
        expected |= {(*pair, round_number, count) for pair, count in pruned.items()}
        edges = edges - pruned.keys()
    return expected | {
        (*pair, None, count) for pair, count in brute_force.support(edges).items()
    }


@pytest.mark.parametrize("k", [2, 5])
def test_pruning_history_matches_brute_force(spark, k):
    graph = random_graph(7)
    assert rows(trusswork.pruning_history(make_df(spark, graph), k)) == history(
        graph, k
    )


def test_distributed_and_task_local_pruning_rounds_match(
    spark, as_if_huge, monkeypatch, caplog
):
    # The longer mesh fits in a single task only after a second series of pruning rounds has shrunk it.
    monkeypatch.setattr(rounds, "_MOST_REGION_ROWS", 850)
    graph = (
        random_graph(7)
        | cylinder_mesh(40, first=0, closed=False)
        | cylinder_mesh(12, first=1000, closed=False)
    )
    with caplog.at_level("INFO", "trusswork.operators.peeling"):
        assert rows(trusswork.pruning_history(make_df(spark, graph), 4)) == history(
            graph, 4
        )
    assert sum("removed" in message for message in caplog.messages) == 8


def edge_probabilities(probabilities: dict[tuple, float]) -> dict[tuple, float]:
    adjacency = brute_force.neighbours(set(probabilities))
    result = {}
    for (src, dst), p_edge in probabilities.items():
        p_zero, p_one = 1.0, 0.0
        for neighbour in adjacency[src] & adjacency[dst]:
            p_triangle = (
                probabilities[canonical_edge(src, neighbour)]
                * probabilities[canonical_edge(dst, neighbour)]
            )
            p_zero, p_one = (
                p_zero * (1 - p_triangle),
                p_one * (1 - p_triangle) + p_zero * p_triangle,
            )
        result[src, dst] = p_edge * (1 - p_zero - p_one)
    return result


def test_probabilistic_truss_matches_exact_probabilities(spark, either_size):
    rng = random.Random(8)
    initial = remaining = {
        pair: min(1.0, rng.uniform(0.6, 1.2)) for pair in sorted(random_graph(8))
    }
    while pruned := {
        pair
        for pair, probability in edge_probabilities(remaining).items()
        if probability < 2 / 3
    }:
        remaining = {
            pair: value for pair, value in remaining.items() if pair not in pruned
        }
    edges_df = make_df(
        spark, brute_force.flat(initial), "src bigint, dst bigint, probability double"
    )
    actual = {
        (src, dst): probability
        for src, dst, probability in rows(probabilistic_truss(edges_df, 2 / 3))
    }
    assert remaining and actual == pytest.approx(edge_probabilities(remaining))
