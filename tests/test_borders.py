import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import trusswork
from tests import brute_force
from tests.graphs import (
    canonical_edge,
    make_df,
    path,
    random_graph,
    rows,
    star,
    cylinder_mesh,
)
from tests.test_truss import history
from trusswork.operators import levels, pruning, rounds
from trusswork.operators.borders import peel_partitioned
from trusswork.operators.incidence import SIDES
from trusswork.operators.locality import partition_by_locality
from trusswork.operators.peeling import Subgraph
from trusswork.operators.triangles import triangles_with_locality

TRIANGLE_SCHEMA = "a bigint, b bigint, c bigint"


def count_log_messages(caplog, substring):
    return sum(substring in message for message in caplog.messages)


def test_partitions_have_bounded_weight_and_small_edge_cut(spark):
    rng = random.Random(4)
    path_nodes = rng.sample(range(10**9), 600)
    edges = path(path_nodes) | star(-1, range(-300, -1)) | {(-500, path_nodes[0])}
    weights = {
        node: rng.randint(1, 3) for node in sorted(brute_force.neighbours(edges))
    }
    weights |= {-500: 999, -600: 1}
    nodes_df = make_df(spark, weights.items(), "id bigint, weight bigint")
    partition_ids = dict(
        rows(partition_by_locality(nodes_df, make_df(spark, edges), 90))
    )

    partition_weights = Counter()
    for node, weight in weights.items():
        partition_weights[partition_ids[node]] += weight
    assert (
        partition_weights.pop(partition_ids[-500]) == 999
        and partition_weights.pop(partition_ids[-600]) == 1
    )
    assert (
        max(partition_weights.values()) <= 90
        and len(partition_weights) <= 1.2 * sum(partition_weights.values()) / 30
    )
    assert (
        sum(partition_ids[src] != partition_ids[dst] for src, dst in path(path_nodes))
        < 50
    )


def test_mesh_exchange_count_scales_with_partitions_not_rounds(spark, caplog):
    graph = (
        cylinder_mesh(300, first=0, closed=False)
        | cylinder_mesh(10, first=5000, closed=True)
        | random_graph(5)
    )
    subgraph = Subgraph(
        make_df(spark, brute_force.triangles(graph), TRIANGLE_SCHEMA),
        make_df(spark, graph),
    )
    with caplog.at_level("INFO", "trusswork.operators.borders"):
        peeled = rows(peel_partitioned(subgraph, 2, most_rows=3000))
    assert peeled == {row for row in history(graph, 4) if row[2]}
    assert (
        max(round_number for _, _, round_number, _ in peeled) > 290
        and 2 < count_log_messages(caplog, "exchange") < 12
    )


def test_partitioned_peeling_matches_single_task_on_grouped_probabilistic_and_missing_edges(
    spark,
):
    rng = random.Random(6)
    graph = {
        canonical_edge(n, n + step)
        for n in range(60)
        for step in range(1, 6)
        if rng.random() < 0.9
    }
    graph_key_expr = "explode(array('0.3', '0.6')) AS g"
    triangles_df = make_df(
        spark, brute_force.triangles(graph), TRIANGLE_SCHEMA
    ).selectExpr(graph_key_expr, "*")
    edge_rows = [
        (*edge, rng.uniform(0.7, 1)) for edge in sorted(graph) if rng.random() < 0.85
    ]
    edges_df = make_df(
        spark, edge_rows, "src bigint, dst bigint, probability double"
    ).selectExpr(graph_key_expr, "*")
    subgraph = Subgraph(triangles_df, edges_df, ["g"])
    min_support = F.col("g").cast("double")

    expected = {
        row[:-1]: row[-1] for row in rows(rounds.peeled_edges(subgraph, min_support))
    }
    assert max(round_number for *_, round_number in expected) > 3
    actual = {
        row[:-1]: row[-1]
        for row in rows(peel_partitioned(subgraph, min_support, most_rows=150))
    }
    assert actual == pytest.approx(expected)
    assert peel_partitioned(subgraph, min_support, most_rows=3) is None


def test_slow_pruning_falls_back_to_partitioned_peeling(
    spark, monkeypatch, caplog, as_if_huge
):
    monkeypatch.setattr(pruning, "_PASSES_BEFORE_PLAYING_OUT", 1)
    monkeypatch.setattr(rounds, "_ROUNDS_BEFORE_SPLITTING", 1)
    monkeypatch.setattr(rounds, "_ROUNDS_BEFORE_CUTTING", 1)
    monkeypatch.setattr(rounds, "_MOST_REGION_ROWS", 900)
    torus = cylinder_mesh(6, first=0, closed=True)
    with caplog.at_level("INFO", "trusswork"):
        assert (
            rows(
                trusswork.k_truss(
                    make_df(spark, torus | cylinder_mesh(60, first=100, closed=False)),
                    4,
                )
            )
            == torus
        )
    assert (
        count_log_messages(caplog, "pruning round") < 5
        and 1 < count_log_messages(caplog, "exchange") < 8
    )


def test_decomposition_partitions_mesh_too_large_for_one_task(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(levels, "_MOST_MERGED_CELLS", 900)
    graph = cylinder_mesh(120, first=0, closed=False)
    result = levels.Decomposition(SIDES).run(
        triangles_with_locality(make_df(spark, graph))
    )
    assert rows(result.parts.distinct()) == {(*edge, 1) for edge in graph}
    assert len(result.passes) < 12
