import random

import trusswork
from tests import brute_force
from tests.conftest import settings
from tests.costs import measure_bytes_read
from tests.graphs import (
    clique,
    canonical_edge,
    make_change_feed_df,
    make_df,
    random_graph,
    rows,
)
from trusswork.jobs.edge_store import EdgeStore
from trusswork.jobs.maintained import SupportTable, TrussTracker
from trusswork.operators.triangles import triangles_through
from trusswork.plans.snapshots import snapshot
from trusswork.sources import buckets
from trusswork.sources.adjacency_table import AdjacencyTable
from trusswork.sources.buckets import BucketedFolder

HASH_MULTIPLIER = 2_654_435_761


def vertex(number: int) -> int:
    """Hash a number to a vertex ID. Like real IDs, the results are scattered and compress poorly."""
    return number * HASH_MULTIPLIER % 2**32 + 1


def make_windmill_graph(spark, count):
    """Build a graph of `count` 4-cliques that share hub vertex 0."""
    endpoint_exprs = {"own": "id", "next": "id div 3 * 3 + (id + 1) % 3"}
    hashed_exprs = (
        f"({expr}) * {HASH_MULTIPLIER} % {2**32} + 1 AS {name}"
        for name, expr in endpoint_exprs.items()
    )
    edges_df = (
        spark.range(3 * count)
        .selectExpr(*hashed_exprs)
        .selectExpr("own", "explode(array(0L, next))")
    )
    return trusswork.simplify(edges_df.toDF("src", "dst"))


def test_as_of_returns_graph_state_at_each_batch(spark, tmp_path, either_size):
    rng = random.Random(3)
    all_edges = sorted(random_graph(3, communities=8))
    old_edges, new_edges = (
        set(rng.sample(all_edges, len(all_edges) - 30)) for _ in range(2)
    )
    table = AdjacencyTable(spark, str(tmp_path))
    table.replace(0, snapshot(make_df(spark, old_edges)))
    deltas = [(*edge, 1 if edge in new_edges else -1) for edge in old_edges ^ new_edges]
    for _ in range(2):
        table.apply(
            1, snapshot(make_df(spark, deltas, "src bigint, dst bigint, shift int"))
        )

    assert table.as_of(-1).edge_count == 0
    changed_vertices = {endpoint for edge in old_edges ^ new_edges for endpoint in edge}
    for batch, edges in enumerate([old_edges, new_edges]):
        graph, neighbours = table.as_of(batch), brute_force.neighbours(edges)
        assert rows(graph.edges) == edges and graph.edge_count == len(edges)
        degrees = graph.degrees(
            snapshot(make_df(spark, zip(changed_vertices), "id bigint"))
        )
        assert rows(degrees) == {
            (vertex_id, len(neighbours[vertex_id]))
            for vertex_id in changed_vertices & neighbours.keys()
        }
        changed_edges = edges & (old_edges ^ new_edges)
        expected = {
            triangle
            for triangle in brute_force.triangles(edges)
            if clique(*triangle) & changed_edges
        }
        assert (
            expected
            and rows(triangles_through(make_df(spark, changed_edges), graph))
            == expected
        )


def test_lookup_bytes_read_stay_nearly_constant_as_graph_grows(
    spark, tmp_path, monkeypatch
):
    # Even the smaller graph must have more buckets and Parquet pages than there are changed vertices.
    monkeypatch.setitem(buckets._OPTIONS, "parquet.page.row.count.limit", "200")
    changed_df = snapshot(make_df(spark, [(0, vertex(30 * n)) for n in range(10)]))

    def measure_lookup_and_scan(count):
        table = AdjacencyTable(spark, f"{tmp_path}/{count}")
        with settings(spark, {"spark.trusswork.bucketRows": "4096"}):
            table.replace(0, snapshot(make_windmill_graph(spark, count)))
        graph, triangles = table.as_of(0), []
        lookup_bytes = measure_bytes_read(
            spark,
            lambda: triangles.extend(triangles_through(changed_df, graph).collect()),
        )
        assert len(triangles) == 20
        return lookup_bytes, measure_bytes_read(spark, graph.edges.count)

    (small_lookup, small_scan), (large_lookup, large_scan) = measure_lookup_and_scan(
        6000
    ), measure_lookup_and_scan(60_000)
    assert large_scan > 7 * small_scan
    assert large_lookup < 1.6 * small_lookup


def test_small_batch_avoids_full_scans_and_relabels_only_affected_vertices(
    spark, tmp_path, monkeypatch
):
    store = EdgeStore(spark, f"{tmp_path}/graph")
    edges_df = snapshot(make_windmill_graph(spark, 500))
    support = SupportTable(store, f"{tmp_path}/support")
    tracker = TrussTracker(store, f"{tmp_path}/trusses", k=4)
    with settings(spark, {"spark.trusswork.bucketRows": "1000"}):
        store.create(edges_df)
        support.refresh(0)
        tracker.refresh(0)

    lookups, original_paths = [], BucketedFolder.paths

    def paths_spy(folder, bucket_filter):
        if folder.metrics["row_count"] > 100:
            lookups.append(bucket_filter)
        return original_paths(folder, bucket_filter)

    changed_edges = [(0, vertex(7)), canonical_edge(vertex(30), vertex(60))]
    with monkeypatch.context() as patch:
        patch.setattr(BucketedFolder, "paths", paths_spy)
        store.merge(
            1,
            make_change_feed_df(
                spark,
                [(1, "remove", *changed_edges[0], 1), (2, "add", *changed_edges[1], 1)],
            ),
        )
        support.refresh(1)
        tracker.refresh(1)
    assert lookups and None not in lookups
    relabelled_df = spark.read.parquet(f"{tmp_path}/trusses/vertices/*1_added/*")
    assert {row.id for row in relabelled_df.collect()} == set(map(vertex, (6, 7, 8)))

    graph = rows(edges_df) ^ set(changed_edges)
    assert rows(tracker.trusses(1)) == brute_force.trusses(graph, 4)
    assert rows(support.read()) == brute_force.flat(brute_force.support(graph))
