import random

import pytest

from tests import brute_force
from tests.costs import counted_jobs
from tests.graphs import clique, make_df, parse_edges, random_graph, rows
from trusswork.analytics import reinforcement
from trusswork.analytics.reinforcement import edge_gains, recommend_reinforcing_edges
from trusswork.analytics.resilience import edge_followers, vertex_removal_impact
from trusswork.analytics.truss_reports import TrussedGraph
from trusswork.functions import completions, rescues


def test_vertex_removal_shrinks_splits_and_collapses_trusses(spark):
    graph = (
        clique(*range(1, 6))
        | clique(*range(5, 10))
        | clique(*range(20, 24))
        | clique(*range(30, 34))
    )
    removed_vertices = make_df(spark, [(5,), (5,), (20,), (99,)], "id bigint")
    report = vertex_removal_impact(
        TrussedGraph.of(make_df(spark, graph), 4), removed_vertices
    )
    assert rows(report) == {
        (1, 9, 1, 8, 0, 2),
        (20, 4, 1, 0, 3, 0),
        (30, 4, 0, 4, 0, 1),
    }


@pytest.mark.parametrize("k", [3, 5, 30])
def test_followers_match_recomputing_truss_without_each_edge(spark, k):
    graph = random_graph(26, communities=20)
    truss = brute_force.k_truss(graph, k)
    expected = {
        edge: len(truss) - 1 - len(brute_force.k_truss(truss - {edge}, k))
        for edge in truss
    }
    assert rows(edge_followers(make_df(spark, graph), k)) == brute_force.flat(expected)


@pytest.mark.parametrize("k", [3, 5])
def test_gains_match_recomputing_truss_with_each_candidate_edge(spark, k):
    graph = random_graph(27, communities=7)
    truss = brute_force.k_truss(graph, k)
    candidates = (
        set().union(
            *(
                clique(*neighbours)
                for neighbours in brute_force.neighbours(graph).values()
            )
        )
        - graph
    )
    non_truss_edges = graph - truss
    expected = {
        (*candidate, *gained)
        for candidate in candidates
        for gained in brute_force.k_truss(graph | {candidate}, k) & non_truss_edges
    }
    assert expected and rows(edge_gains(make_df(spark, graph), k)) == expected


@pytest.mark.parametrize("most_planned", [20_000, 25])
def test_recommendations_achieve_reported_gain_and_at_least_greedy_baseline(
    spark, monkeypatch, most_planned
):
    monkeypatch.setattr(reinforcement, "_MOST_PLANNED_EDGES", most_planned)
    graph = random_graph(28, communities=20)
    recommendations = sorted(
        rows(recommend_reinforcing_edges(make_df(spark, graph), k=6, budget=3))
    )
    initial_truss = brute_force.k_truss(graph, 6)
    assert [rank for rank, *_ in recommendations] == [1, 2, 3]

    added = set()
    for rank, src, dst, _, total_gained in recommendations:
        added.add((src, dst))
        assert len(added - graph) == rank and total_gained == sum(
            row[3] for row in recommendations[:rank]
        )
        assert (
            len(brute_force.k_truss(graph | added, 6) - added - initial_truss)
            >= total_gained
        )

    outer_truss = brute_force.k_truss(graph, 5)
    candidates = (
        set().union(
            *(
                clique(*neighbours)
                for neighbours in brute_force.neighbours(outer_truss).values()
            )
        )
        - graph
    )
    gains, greedy_gained = [
        brute_force.k_truss(outer_truss | {edge}, 6) - initial_truss - {edge}
        for edge in candidates
    ], set()
    for _ in recommendations:
        greedy_gained |= max(gains, key=lambda gain: len(gain - greedy_gained))
    assert recommendations[-1][-1] >= len(greedy_gained) > 0


def test_edges_with_only_joint_gain_are_recommended_together(spark):
    graph = clique(*range(7)) - parse_edges("0-1 2-3")
    assert rows(recommend_reinforcing_edges(make_df(spark, graph), k=7, budget=10)) == {
        (1, 0, 1, 0, 0),
        (2, 2, 3, 19, 19),
    }


def test_small_budget_selects_highest_gain_per_edge(spark):
    graph = clique(*range(7)) - parse_edges("0-1 2-3") | clique(
        *range(10, 17)
    ) - parse_edges("10-11")
    assert rows(recommend_reinforcing_edges(make_df(spark, graph), k=7, budget=1)) == {
        (1, 10, 11, 20, 20)
    }


def chain_of_near_cliques(count):
    """Build a chain of 7-cliques, each missing two disjoint edges and sharing one edge with the next."""
    start_ids = range(0, 5 * count, 5)
    return set().union(
        *(clique(*range(n, n + 7)) - {(n, n + 2), (n + 3, n + 4)} for n in start_ids)
    )


def test_region_too_large_for_one_task_gets_same_gain_from_edge_bundles(
    spark, monkeypatch
):
    small = chain_of_near_cliques(18)
    large = chain_of_near_cliques(19)
    monkeypatch.setattr(reinforcement, "_MOST_PLANNED_EDGES", len(small))
    recommendations = rows(
        recommend_reinforcing_edges(make_df(spark, large), k=7, budget=2)
    )
    assert recommendations == rows(
        recommend_reinforcing_edges(make_df(spark, small), k=7, budget=2)
    )
    added = {(src, dst) for _, src, dst, _, _ in recommendations}
    assert (
        max(recommendations)[-1]
        == len(brute_force.k_truss(large | added, 7) - added)
        == 19
    )


def test_remaining_budget_is_used_for_bundles_enabled_by_earlier_recommendations(spark):
    graph = (clique(*range(7)) | clique(0, 1, *range(7, 12))) - parse_edges(
        "0-1 2-3 0-7 0-8"
    )
    recommendations = rows(
        recommend_reinforcing_edges(make_df(spark, graph), k=7, budget=4)
    )
    assert recommendations == {
        (1, 0, 1, 0, 0),
        (2, 2, 3, 19, 19),
        (3, 0, 7, 0, 19),
        (4, 0, 8, 18, len(graph)),
    }


def make_region_rows(graph, k):
    trusses = {level: brute_force.k_truss(graph, level) for level in range(2, k + 1)}
    trussness = {
        edge: max(level for level in trusses if edge in trusses[level])
        for edge in graph
    }
    return [
        dict(src=src, dst=dst, trussness=n, own=k - 2 <= n < k)
        for (src, dst), n in trussness.items()
    ]


@pytest.mark.parametrize("seed", range(30))
def test_local_planner_matches_full_region_recomputation(seed):
    rng, k = random.Random(seed), 5 + seed % 3
    band = {
        (src, src + offset)
        for src in range(30)
        for offset in range(1, k + 2)
        if rng.random() < 0.65
    }
    region = make_region_rows(band, k)
    levels = range(k - 1, k + 1)
    expected = list(
        completions._greedy_matrix_steps(
            region, sorted(brute_force.neighbours(band)), levels, 8
        )
    )
    assert expected and list(rescues.plan_local_steps(region, levels, 8)) == expected


def test_only_candidates_near_last_selected_edge_are_rescored(monkeypatch):
    scored, original_rate = [], rescues._Region.rate
    monkeypatch.setattr(
        rescues._Region,
        "rate",
        lambda region, candidate: scored.append(candidate)
        or original_rate(region, candidate),
    )

    def count_rescores(chain_length):
        scored.clear()
        region = make_region_rows(chain_of_near_cliques(chain_length), 7)
        assert len(list(rescues.plan_local_steps(region, range(6, 8), 10))) == 10
        return len(scored) - len(set(scored))

    assert 0 < count_rescores(20) == count_rescores(400)


def test_thousand_vertex_region_does_not_run_jobs_per_recommendation(spark):
    def recommend_and_count_jobs(chain_length):
        with counted_jobs(spark) as jobs:
            recommendations = rows(
                recommend_reinforcing_edges(
                    make_df(spark, chain_of_near_cliques(chain_length)), k=7, budget=10
                )
            )
        return recommendations, len(jobs)

    (small_result, small_job_count), (large_result, large_job_count) = (
        recommend_and_count_jobs(18),
        recommend_and_count_jobs(200),
    )
    assert len(large_result) == 10 and large_result == small_result
    assert large_job_count <= 1.5 * small_job_count
