import random

import pytest

from tests import brute_force
from tests.conftest import settings
from tests.graphs import (
    clique,
    canonical_edge,
    make_change_feed_df,
    make_df,
    random_graph,
    rows,
    star,
    cylinder_mesh,
)
from trusswork.jobs.edge_store import EdgeStore
from trusswork.jobs.maintained import TrussnessTable
from trusswork.operators import repairs
from trusswork.operators.changes import EdgeDelta
from trusswork.operators.level_repairs import trussness_changes
from trusswork.sources.buckets import BucketedFolder
from trusswork.sources.tables import CHANGE_SCHEMA
from trusswork.streaming.runner import read_parquet_stream
from trusswork.streaming.trusses import TrussnessUpdater


@pytest.fixture
def patient(monkeypatch):
    """Raise the incremental search limits so that small graphs do not fall back to a full decomposition."""
    monkeypatch.setattr(repairs, "_MOST_EXAMINED_SHARE", 10)
    monkeypatch.setattr(repairs, "_FEWEST_WAVES", 50)


def expected_level_changes(old_edges, new_edges):
    before = brute_force.trussness(old_edges)
    after = brute_force.trussness(new_edges)
    edge_levels = (
        (*pair, before.get(pair), after.get(pair)) for pair in old_edges | new_edges
    )
    return {row for row in edge_levels if row[2] != row[3]}


def run_repair(spark, old_edges, new_edges, id_type="bigint"):
    edge_schema = f"src {id_type}, dst {id_type}"
    stored_df = make_df(
        spark,
        brute_force.flat(brute_force.trussness(old_edges)),
        f"{edge_schema}, trussness int",
    )
    delta_df = make_df(
        spark,
        [(*edge, edge in new_edges) for edge in old_edges ^ new_edges],
        f"{edge_schema}, is_new boolean",
    )

    def lookup(keys_df):
        return stored_df.join(keys_df, ["src", "dst"], "left_semi")

    graph_dfs = (make_df(spark, edges, edge_schema) for edges in (old_edges, new_edges))
    changes_df = trussness_changes(*graph_dfs, lookup, EdgeDelta.of(delta_df, "is_new"))
    return None if changes_df is None else rows(changes_df)


def make_diff_feed(spark, old_edges, new_edges, hour):
    changes = enumerate(sorted(old_edges ^ new_edges), start=1000 * hour)
    return make_change_feed_df(
        spark,
        [
            (seq, "add" if pair in new_edges else "remove", *pair, hour)
            for seq, pair in changes
        ],
    )


def test_repair_after_random_inserts_and_deletes_matches_full_recompute(spark, patient):
    rng = random.Random(0)
    all_edges = set().union(*(random_graph(seed, communities=3) for seed in range(20)))
    for start in range(0, 1200, 12):
        all_edges |= {
            pair
            for pair in sorted(clique(*range(start, start + 12)))
            if rng.random() < 0.75
        }
    old_edges, new_edges = (
        {pair for pair in sorted(all_edges) if rng.random() < 0.93} for _ in range(2)
    )
    expected = expected_level_changes(old_edges, new_edges)
    assert {-2, -1, 1, 2} <= {
        after - before for *_, before, after in expected if before and after
    }
    assert run_repair(spark, old_edges, new_edges) == expected


def test_repair_supports_string_ids_with_large_table_plans(spark, patient, as_if_huge):
    old_edges = clique(*"abcdé") | clique(*"vwxyz") - {("v", "w")}
    new_edges = old_edges ^ {("a", "b"), ("v", "w"), ("", "a")}
    assert run_repair(spark, old_edges, new_edges, "string") == expected_level_changes(
        old_edges, new_edges
    )


def test_repair_handles_empty_delta_and_changes_outside_triangles(spark, patient):
    old_edges = clique(1, 2, 3) | {(3, 4)}
    assert run_repair(spark, old_edges, old_edges) == set()
    assert run_repair(spark, old_edges, old_edges ^ {(3, 4), (8, 9)}) == {
        (3, 4, 2, None),
        (8, 9, None, 2),
    }


def test_search_through_hub_edge_expands_only_to_edges_whose_trussness_can_increase(
    spark, written_rows
):
    hub_cliques = {
        pair for start in range(100, 3100, 2) for pair in clique(0, 1, start, start + 1)
    }
    old_edges = hub_cliques | clique(0, 1, 2) | clique(0, 1, 3)
    new_edges = old_edges | {(2, 3)}
    assert run_repair(spark, old_edges, new_edges) == expected_level_changes(
        old_edges, new_edges
    )
    assert max(written_rows) < 20


def test_long_cascade_falls_back_to_full_decomposition(spark):
    torus = cylinder_mesh(40, first=0, closed=True)
    assert run_repair(spark, torus, torus - {min(torus)}) is None


def test_small_batch_avoids_full_scans_and_writes_only_changed_rows(
    spark, tmp_path, monkeypatch
):
    old_edges = {
        pair
        for start in range(10, 4010, 4)
        for pair in clique(0, *range(start, start + 4))
    } - {(50, 51)}
    new_edges = old_edges ^ {(0, 10), (50, 51)}
    store = EdgeStore(spark, f"{tmp_path}/graph")
    trussness_table = TrussnessTable(store, f"{tmp_path}/trussness")
    with settings(spark, {"spark.trusswork.bucketRows": "500"}):
        store.create(make_df(spark, old_edges))
        trussness_table.refresh(0)
        store.graph(0)

    lookups, original_paths = [], BucketedFolder.paths

    def spy_paths(folder, buckets):
        if folder.metrics["row_count"] > 100:
            lookups.append(buckets)
        return original_paths(folder, buckets)

    with monkeypatch.context() as patch:
        patch.setattr(BucketedFolder, "paths", spy_paths)
        store.merge(1, make_diff_feed(spark, old_edges, new_edges, hour=1))
        for _ in range(2):
            assert rows(trussness_table.refresh(1)) == expected_level_changes(
                old_edges, new_edges
            )
    assert lookups and None not in lookups
    for batch_id, graph in enumerate([old_edges, new_edges]):
        assert rows(trussness_table.read(batch_id)) == brute_force.flat(
            brute_force.trussness(graph)
        )
    assert rows(trussness_table.trusses(1, k=5)) == brute_force.trusses(new_edges, 5)


def test_restarted_stream_keeps_trussness_up_to_date(spark, tmp_path):
    graphs = [random_graph(1, communities=3)]
    graphs.append(graphs[0] | clique(1, 2, 3, 4, 5) | star(1, range(6, 9)))
    graphs.append(graphs[1] - {canonical_edge(1, 2), *sorted(graphs[0])[::4]})
    TrussnessUpdater(spark, f"{tmp_path}/state").store.create(make_df(spark, graphs[0]))
    for hour in (1, 2):
        make_diff_feed(spark, graphs[hour - 1], graphs[hour], hour).write.parquet(
            f"{tmp_path}/inbox/{hour}"
        )
        job = TrussnessUpdater(spark, f"{tmp_path}/state")
        job.start(
            read_parquet_stream(spark, f"{tmp_path}/inbox", CHANGE_SCHEMA)
        ).awaitTermination()
        assert rows(job.read()) == brute_force.flat(brute_force.trussness(graphs[hour]))
    assert rows(job.levels.refresh(2)) == expected_level_changes(*graphs[1:])
