import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import trusswork
from tests import brute_force
from tests.graphs import (
    clique,
    make_df,
    timestamp_at_hour,
    random_graph,
    make_records_df,
    rows,
)
from trusswork.analytics import triangle_patterns
from trusswork.analytics.circuits import timed_cycles
from trusswork.analytics.triangle_patterns import (
    TRIANGLE_KINDS,
    directed_triangle_census,
)
from trusswork.operators import pockets
from trusswork.operators.triangles import triangle_side_counts, triangles_through
from trusswork.plans.snapshots import snapshot


def test_triangles_and_support_match_brute_force(spark, either_size):
    graph = random_graph(2)
    assert rows(trusswork.triangles(make_df(spark, graph))) == brute_force.triangles(
        graph
    )
    assert rows(trusswork.edge_support(make_df(spark, graph))) == brute_force.flat(
        brute_force.support(graph)
    )


def test_wedge_apex_is_lowest_ranked_vertex(spark):
    graph = random_graph(3)
    adjacency = brute_force.neighbours(graph)
    rank = {
        vertex: (len(neighbours), vertex) for vertex, neighbours in adjacency.items()
    }
    assert rows(trusswork.wedges(make_df(spark, graph))) == {
        (apex, *pair)
        for apex, neighbours in adjacency.items()
        for pair in clique(
            *(neighbour for neighbour in neighbours if rank[neighbour] > rank[apex])
        )
    }


def test_star_graph_has_no_wedges(spark):
    star_df = spark.range(1, 200_000).select(
        F.lit(0).cast("long").alias("src"), F.col("id").alias("dst")
    )
    assert trusswork.wedges(star_df).isEmpty()


def test_triangle_listing_scales_to_two_hubs_with_shared_neighbours(spark):
    book_graph_df = trusswork.simplify(
        spark.range(100_002).selectExpr("id AS src", "explode(array(500, 900)) AS dst")
    )
    assert trusswork.triangles(book_graph_df).count() == 100_000


def test_triangle_string_ids_are_ordered_bytewise(spark):
    raw_df = make_df(
        spark, [("9", "10"), ("10", "a"), ("a", "9")], "src string, dst string"
    )
    assert rows(trusswork.triangles(trusswork.simplify(raw_df))) == {("10", "9", "a")}


@pytest.mark.parametrize("share", [4, 2])
def test_triangles_through_selected_edges_have_no_duplicates(spark, either_size, share):
    graph = random_graph(4)
    selected_edges = set(random.Random(4).sample(sorted(graph), len(graph) // share))
    expected = {
        triangle
        for triangle in brute_force.triangles(graph)
        if clique(*triangle) & selected_edges
    }
    assert (
        rows(triangles_through(make_df(spark, selected_edges), make_df(spark, graph)))
        == expected
    )


def test_triangles_through_distinguishes_full_and_filtered_snapshots(spark):
    graph = clique(1, 2, 3, 4)
    edges = snapshot(make_df(spark, graph))
    assert rows(triangles_through(edges, edges)) == set(brute_force.triangles(graph))
    assert rows(triangles_through(edges.narrow("dst = 2"), edges)) == {
        (1, 2, 3),
        (1, 2, 4),
    }


def test_counts_triangles_at_lowest_vertex_without_materialising_them(
    spark, written_rows, monkeypatch
):
    monkeypatch.setattr(pockets, "_MOST_VERTICES", 0)
    num_vertices = 60
    expected = {
        (vertex, 3 * math.comb(num_vertices - 1 - vertex, 2))
        for vertex in range(num_vertices - 2)
    }
    assert (
        rows(triangle_side_counts(make_df(spark, clique(*range(num_vertices)))))
        == expected
    )
    assert max(written_rows) <= math.comb(num_vertices, 2)


def test_directed_census_covers_all_triangle_orientations(spark):
    arcs = []
    for index, directions in enumerate(
        itertools.product(("there", "back", "both"), repeat=3)
    ):
        for (src, dst), direction in zip(
            sorted(clique(*range(3 * index, 3 * index + 3))), directions
        ):
            arcs += [(src, dst, 0)] * (direction != "back") + [(dst, src, 0)] * (
                direction != "there"
            )
    census_df = directed_triangle_census(
        make_records_df(spark, [*arcs, (1, 1, 0), (None, 1, 0)])
    )
    assert rows(census_df) == set(zip(TRIANGLE_KINDS, (2, 6, 3, 3, 6, 6, 1)))


@pytest.mark.parametrize("count", [3, 500])
def test_searching_heavy_edges_first_finds_the_heaviest_triangles(
    spark, monkeypatch, count
):
    monkeypatch.setattr(triangle_patterns, "_FEWEST_HEAVY_EDGES", 10)
    rng = random.Random(6)
    weights = {pair: rng.randint(-20, 20) for pair in sorted(clique(*range(50)))}
    records = [
        (record_id, *pair, weight or None)
        for record_id, (pair, weight) in enumerate(weights.items())
    ]
    records_df = make_df(
        spark,
        records + records[:99],
        "record_id bigint, src bigint, dst bigint, weight int",
    )
    triangles = brute_force.triangles(set(weights))
    ranking = sorted(
        (-min(weights[edge] for edge in clique(*triangle)), triangle)
        for triangle in triangles
    )
    expected = {
        (rank, *triangle, -negated_weight)
        for rank, (negated_weight, triangle) in enumerate(ranking[:count], 1)
    }
    assert rows(triangle_patterns.heaviest_triangles(records_df, count)) == expected


def test_timed_cycles_match_brute_force(spark, either_size):
    rng = random.Random(5)
    contacts = [
        (rng.randrange(5), rng.randrange(5), rng.randrange(-15, 15)) for _ in range(160)
    ]
    start_hours = defaultdict(list)
    for (a, b, t1), (b2, c, t2), (c2, a2, t3) in itertools.product(contacts, repeat=3):
        if (a, b, c) == (a2, b2, c2) and len({a, b, c}) == 3 and t1 < t2 < t3 <= t1 + 6:
            start_hours[a, b, c].append(t1)
    records_df = make_records_df(spark, [*contacts, (0, 1, None)])
    with_duplicates_df = records_df.union(records_df.where("record_id < 40"))
    expected = {
        (*cycle, len(times), timestamp_at_hour(min(times)))
        for cycle, times in start_hours.items()
    }
    assert rows(timed_cycles(with_duplicates_df, hours=6)) == expected


def test_skewed_edge_records_are_not_replicated_per_cycle(spark):
    def make_contacts_df(count, src, dst, epoch_seconds):
        endpoint_exprs = (f"bigint({src}) AS src", f"bigint({dst}) AS dst")
        return spark.range(count).selectExpr(
            *endpoint_exprs, f"timestamp_seconds({epoch_seconds}) AS seen_at"
        )

    skewed_df = make_contacts_df(100_000, -1, -2, "id + 1")
    records_df = skewed_df.union(make_contacts_df(20_000, "id", -1, 0)).union(
        make_contacts_df(20_000, -2, "id", 200_000)
    )
    cycles_df = timed_cycles(
        records_df.withColumn("record_id", F.xxhash64(*records_df.columns)), hours=72
    )
    assert rows(cycles_df.groupBy("b", "c", "circuits").count()) == {
        (-1, -2, 100_000, 20_000)
    }
