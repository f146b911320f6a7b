from itertools import combinations

from tests import brute_force
from tests.conftest import settings
from tests.costs import collect_plan_metric
from tests.graphs import clique, make_df, rows
from trusswork.analytics.resilience import edge_followers
from trusswork.operators.triangles import triangles_through
from trusswork.plans.joins import join_by_size
from trusswork.plans.snapshots import snapshot


def test_small_lookup_does_not_shuffle_large_table(spark):
    broadcast_conf = {
        "spark.trusswork.broadcastBytes": "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, broadcast_conf):
        table = snapshot(spark.range(5000).selectExpr("id", "-id AS value"))
        joined = join_by_size(spark.range(4998, 5003), table, ["id"])
        assert not collect_plan_metric(joined, "shuffleRecordsWritten")
        assert rows(joined) == {(4998, -4998), (4999, -4999)}


def test_cascade_is_skipped_when_no_adjacent_edge_is_at_min_support(
    spark, written_rows
):
    graph = clique(*range(12))
    assert rows(edge_followers(make_df(spark, graph), 5)) == {
        (*edge, 0) for edge in graph
    }
    assert max(written_rows) <= 3 * len(brute_force.triangles(graph))


def test_triangles_include_values_of_selected_edges(spark):
    graph = clique(*range(6))
    for selected_edges in ({(0, 1), (1, 2)}, graph):
        values = {(src, dst): 10 * src + dst for src, dst in selected_edges}
        selected_df = make_df(
            spark, brute_force.flat(values), "src bigint, dst bigint, value int"
        )
        values_by_triangle = {
            triangle: list(map(values.get, combinations(triangle, 2)))
            for triangle in brute_force.triangles(graph)
        }
        expected = {
            (*triangle, *edge_values)
            for triangle, edge_values in values_by_triangle.items()
            if any(edge_values)
        }
        assert (
            rows(triangles_through(selected_df, make_df(spark, graph), keep=["value"]))
            == expected
        )
