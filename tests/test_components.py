import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import trusswork
from tests import brute_force
from tests.conftest import LARGE_SCALE_CONF
from tests.conftest import settings as spark_settings
from tests.graphs import make_df, parse_edges, path, random_graph, rows, star
from trusswork.functions.forests import local_roots
from trusswork.operators import stars
from trusswork.plans.joins import lookup_join, rebalance_by_key


def test_components_match_brute_force(spark, either_size):
    graph = random_graph(9) | star(2**50, range(2**45, 2**45 + 300))
    labels = trusswork.connected_components(make_df(spark, graph))
    assert rows(labels) == set(brute_force.components(graph).items())


def test_long_path_converges_in_few_rounds(spark, as_if_huge):
    labels = trusswork.connected_components(
        make_df(spark, path(range(1001))), max_rounds=20
    )
    assert rows(labels) == {(vertex, 0) for vertex in range(1001)}


def test_raises_if_not_converged_within_max_rounds(spark, as_if_huge):
    with pytest.raises(trusswork.RoundLimitExceeded):
        trusswork.connected_components(make_df(spark, path(range(1001))), max_rounds=1)


def test_round_limit_is_independent_of_partitioning(spark):
    def try_components(max_rounds):
        try:
            return rows(
                trusswork.connected_components(
                    make_df(spark, path(range(12))), max_rounds=max_rounds
                )
            )
        except trusswork.RoundLimitExceeded:
            return None

    required_rounds = next(limit for limit in range(1, 12) if try_components(limit))
    with spark_settings(spark, LARGE_SCALE_CONF):
        assert required_rounds > 1 and try_components(required_rounds - 1) is None
        assert try_components(required_rounds) == {(vertex, 0) for vertex in range(12)}


def test_star_algorithm_matches_brute_force_with_self_loops_duplicates_and_multiple_graphs(
    spark,
):
    graphs = {
        "mixed": random_graph(10) | {(7, 7)},
        "path": path([5, 3, 8, 1, 9, 2, 7]) | {(3, 3)},
    }
    edge_rows = [
        (name, *edge[::direction])
        for name, graph in graphs.items()
        for edge in graph
        for direction in (1, -1)
    ]
    edges_df = make_df(spark, edge_rows, "g string, src bigint, dst bigint")
    expected = {
        (name, *item)
        for name in graphs
        for item in brute_force.components(graphs[name]).items()
    }
    assert (
        rows(
            trusswork.connected_components(edges_df, by=["g"], stars=True, max_rounds=6)
        )
        == expected
    )
    with pytest.raises(trusswork.RoundLimitExceeded):
        trusswork.connected_components(edges_df, by=["g"], stars=True, max_rounds=1)


def test_skewed_star_graph_is_balanced_without_aqe(spark, monkeypatch):
    num_leaves, partition_sizes = 40_000, []

    def lookup_join_spy(*args):
        joined_df = lookup_join(*args)
        partition_sizes.extend(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return joined_df

    monkeypatch.setattr(stars, "lookup_join", lookup_join_spy)
    edges_df = spark.range(num_leaves).selectExpr(f"{num_leaves}L AS src", "id AS dst")
    no_aqe_conf = LARGE_SCALE_CONF | {
        "spark.sql.adaptive.enabled": "false",
        "spark.trusswork.hotKeyRows": "200",
    }
    with spark_settings(spark, no_aqe_conf):
        assert rows(
            trusswork.connected_components(edges_df).groupBy("component").count()
        ) == {(0, num_leaves + 1)}
        partition_counts_df = (
            rebalance_by_key(edges_df, "src").groupBy(F.spark_partition_id()).count()
        )
        assert max(count for _, count in partition_counts_df.collect()) < num_leaves / 4
    assert (
        sum(partition_sizes) == 2 * num_leaves and max(partition_sizes) < num_leaves / 4
    )


def test_supports_string_vertex_ids_and_graph_keys(spark, as_if_huge):
    edge_rows = [("x", "😀", "ｚ"), ("x", "é", ""), ("y", "😀", "é"), ("y", "é", "😀")]
    labels = trusswork.connected_components(
        make_df(spark, edge_rows, "g string, src string, dst string"), by=["g"]
    )
    assert rows(labels) == {
        *(("x", name, "ｚ") for name in ("😀", "ｚ")),
        *(("x", name, "") for name in ("é", "")),
        *(("y", name, "é") for name in ("😀", "é")),
    }


def test_empty_graph_has_no_components(spark):
    assert (
        rows(
            trusswork.connected_components(
                make_df(spark, parse_edges("")), max_rounds=0
            )
        )
        == set()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_local_roots_match_brute_force(edges):
    table = pa.table(dict(zip(("src", "dst"), zip(*edges))))
    roots = pa.Table.from_batches(local_roots(table.to_batches(3))).to_pydict()
    assert dict(zip(roots["id"], roots["root"])) == brute_force.components(set(edges))
