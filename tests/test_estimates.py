from collections import defaultdict
from datetime import date
from statistics import mean

import pytest

import trusswork
from tests import brute_force
from tests.graphs import make_df, path, random_graph, make_records_df, rows
from trusswork.analytics import estimates


def test_triangle_estimate_is_exact_on_small_graphs(spark):
    for graph in (random_graph(29), path(range(9)), set()):
        expected = (len(graph), len(brute_force.triangles(graph)))
        assert rows(estimates.estimate_triangles(make_df(spark, graph))) == {expected}


def test_triangle_estimate_is_accurate_when_one_edge_is_in_half_the_triangles(spark):
    page_edges_df = spark.range(2, 150_002).selectExpr(
        "id AS src", "explode(array(0, 1, id - id % 2)) AS dst"
    )
    book_graph_df = trusswork.simplify(page_edges_df.union(make_df(spark, [(0, 1)])))
    estimate = estimates.estimate_triangles(book_graph_df).first()
    assert estimate.edges == 375_001
    assert (
        estimate.triangles == pytest.approx(300_000, rel=0.05)
        and estimate.triangles != 300_000
    )
    assert (
        estimates.estimate_triangles(book_graph_df.repartition(3)).first() == estimate
    )


def test_clustering_by_degree_is_within_tolerance(spark):
    graph = random_graph(30, communities=2500)
    adjacency = brute_force.neighbours(graph)
    coefficients_by_band = defaultdict(list)
    for neighbours in adjacency.values():
        if (degree := len(neighbours)) > 1:
            closed_wedges = sum(
                len(adjacency[neighbour] & neighbours) for neighbour in neighbours
            )
            coefficients_by_band[2 ** (degree.bit_length() - 1)].append(
                closed_wedges / (degree * (degree - 1))
            )
    actual = rows(estimates.estimate_clustering_by_degree(make_df(spark, graph)))
    assert {band: size for band, size, _ in actual} == {
        band: len(values) for band, values in coefficients_by_band.items()
    }
    for band, _, estimate in actual:
        assert estimate == pytest.approx(mean(coefficients_by_band[band]), abs=0.03)


def test_monthly_sizes_ignore_duplicates_and_direction(spark):
    january = [(n, n + 1, 743) for n in range(20_000)]
    february = [(n + 1, n, 744) for n in range(10_000, 40_000)]
    records_df = make_records_df(
        spark, [*january, *january, *february, (1, 1, 3000), (1, 2, None)]
    )
    assert {
        month: sizes
        for month, *sizes in rows(estimates.estimate_monthly_size(records_df))
    } == {
        date(2025, 1, 1): pytest.approx([20_001, 20_000, 20_001, 20_000], rel=0.05),
        date(2025, 2, 1): pytest.approx([30_001, 30_000, 40_001, 40_000], rel=0.05),
    }


def test_hub_detection_counts_distinct_neighbours_not_records(spark):
    contacts_df = spark.range(400_000).selectExpr(
        """CASE WHEN id < 100000 THEN -1 WHEN id < 140000 THEN -2 WHEN id < 150000 THEN -3
                ELSE id + 1 END AS src""",
        "id AS dst",
    )
    duplicates_df = spark.range(200_000).selectExpr("-4L AS src", "-5L AS dst")
    hubs = dict(
        rows(
            estimates.estimate_hubs(
                contacts_df.union(duplicates_df), edge_share=0.1, min_degree=20
            )
        )
    )
    assert hubs == pytest.approx({-1: 100_000, -2: 40_000}, rel=0.1)
