import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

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
)
from trusswork.functions.forests import first_links
from trusswork.jobs.stored_components import StoredComponents
from trusswork.operators import cuts
from trusswork.operators.changes import EdgeDelta
from trusswork.plans.snapshots import snapshot
from trusswork.sources.folders import Folder


def delta(spark, old_edges, new_edges, id_type="bigint"):
    changes = [(*edge, edge in new_edges) for edge in old_edges ^ new_edges]
    return EdgeDelta.of(
        make_df(spark, changes, f"src {id_type}, dst {id_type}, is_new boolean"),
        "is_new",
    )


def assert_stored_state(store, batch_id, graph):
    """Assert that the stored labels match a full recomputation and the flagged edges form a spanning forest."""
    labels = brute_force.components(graph)
    assert rows(store.read(batch_id)) == set(labels.items())
    edge_rows = rows(store.graph(batch_id).edges)
    forest = {(src, dst) for src, dst, in_forest in edge_rows if in_forest}
    assert {row[:2] for row in edge_rows} == graph and store.graph(
        batch_id
    ).edge_count == len(graph)
    assert brute_force.components(forest) == labels and len(forest) == len(
        labels
    ) - len({*labels.values()})


def read_relabelled_ids(spark, folder, batch_id):
    return {
        row.id
        for row in spark.read.parquet(
            f"{folder}/vertices/{batch_id:012d}_added/*"
        ).collect()
    }


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=1))
def test_first_links_keeps_only_spanning_forest_edges(edges):
    table = pa.table(dict(zip(("src", "dst"), zip(*edges))))
    forest = pa.Table.from_batches(
        first_links(table.to_batches(3)), table.schema
    ).to_pydict()
    assert sorted(zip(forest["src"], forest["dst"])) == sorted(
        brute_force.spanning_forest(edges)
    )


def test_minimum_spanning_forest_is_identical_across_plans(spark, either_size):
    rng = random.Random(1)
    weights = {
        edge: rng.randrange(4) for edge in sorted(random_graph(1, communities=3))
    }
    edges = make_df(
        spark, brute_force.flat(weights), "src bigint, dst bigint, rank int"
    )
    expected = brute_force.spanning_forest(sorted(weights, key=weights.get))
    assert rows(trusswork.spanning_forest(edges, [F.col("rank")])) == {
        (*e, weights[e]) for e in expected
    }


def test_labels_and_forest_stay_correct_after_random_updates(spark, tmp_path):
    rng = random.Random(2)
    store = StoredComponents(spark, str(tmp_path))
    graphs = [
        {canonical_edge(*rng.sample(range(400), 2)) for _ in range(260)}
        | star(200, range(300, 400, 3))
    ]
    store.rebuild(0, make_df(spark, graphs[0]))
    for batch_id, (num_deletes, num_inserts) in enumerate(
        [(60, 60), (0, 90), (200, 15), (0, 0)], start=1
    ):
        remaining_edges = graphs[-1] - set(rng.sample(sorted(graphs[-1]), num_deletes))
        graphs.append(
            remaining_edges
            | {
                canonical_edge(*rng.sample(range(-20, 400), 2))
                for _ in range(num_inserts)
            }
        )
        store.update(batch_id, delta(spark, *graphs[-2:]))
    for batch_id, graph in enumerate(graphs):
        assert_stored_state(store, batch_id, graph)
    expected_labels = {
        vertex: label
        for vertex, label in brute_force.components(graphs[2]).items()
        if 0 <= vertex < 30
    }
    assert rows(store.read(2, snapshot(spark.range(30)))) == set(
        expected_labels.items()
    )


def test_removing_bridge_relabels_only_the_detached_component(
    spark, tmp_path, written_rows
):
    windmill_edges = {
        edge for i in range(2, 600) for edge in clique(10, *range(10 * i, 10 * i + 3))
    }
    # The minimum vertex id ends up in the small component, so the large component's label changes.
    old_edges = windmill_edges | clique(1, 2, 3, 4) | {(4, 21)}
    new_edges = old_edges - {(4, 21), (10, 500)}
    store = StoredComponents(spark, str(tmp_path))
    store.rebuild(0, make_df(spark, old_edges))
    assert (10, 500, True) in rows(store.graph(0).edges)

    written_rows.clear()
    store.update(1, delta(spark, old_edges, new_edges))
    store.update(2, delta(spark, new_edges, old_edges))
    assert max(written_rows) < 30
    assert (
        read_relabelled_ids(spark, tmp_path, 1)
        == read_relabelled_ids(spark, tmp_path, 2)
        == {1, 2, 3, 4}
    )
    assert_stored_state(store, 1, new_edges)
    assert_stored_state(store, 2, old_edges)


def test_only_the_affected_deep_tree_is_read_in_full(
    spark, tmp_path, monkeypatch, written_rows
):
    monkeypatch.setattr(cuts, "_FEWEST_WAVES", 1)
    old_edges = path(range(100)) | star(1000, range(2000, 4000))
    store = StoredComponents(spark, str(tmp_path))
    store.rebuild(0, make_df(spark, old_edges))
    written_rows.clear()
    store.update(1, delta(spark, old_edges, old_edges - {(69, 70)}))
    assert max(written_rows) < 200 and read_relabelled_ids(spark, tmp_path, 1) == set(
        range(70, 100)
    )
    assert_stored_state(store, 1, old_edges - {(69, 70)})


def test_large_table_plans_support_string_ids(spark, tmp_path, request):
    old_edges = path(["", "é", "10", "9"]) | star("hub", "abc") | clique("x", "y", "z")
    new_edges = old_edges - star("hub", "abc") - {("10", "é"), ("x", "y")} | {
        ("9", "z"),
        ("a", "😀"),
    }
    store = StoredComponents(spark, str(tmp_path), id_type="string")
    store.update(3, delta(spark, set(), old_edges, "string"))
    request.getfixturevalue("as_if_huge")
    store.update(7, delta(spark, old_edges, new_edges, "string"))
    assert_stored_state(store, 7, new_edges)


def test_failed_batch_stays_uncommitted_until_replayed(spark, tmp_path, monkeypatch):
    old_edges = parse_edges("1-2 2-3 4-5")
    new_edges = parse_edges("2-3 3-4 4-5")
    original_touch = Folder.touch
    StoredComponents(spark, str(tmp_path)).rebuild(0, make_df(spark, old_edges))

    def fail_on_members_commit(folder, name):
        if "/members/" in folder.uri:
            raise RuntimeError("stopped")
        original_touch(folder, name)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Folder, "touch", fail_on_members_commit)
        StoredComponents(spark, str(tmp_path)).update(
            1, delta(spark, old_edges, new_edges)
        )
    restarted = StoredComponents(spark, str(tmp_path))
    assert restarted.latest == 0
    with pytest.raises(ValueError, match="must be given again"):
        restarted.update(2, delta(spark, new_edges, new_edges))
    restarted.update(1, delta(spark, old_edges, new_edges))
    restarted.update(1, delta(spark, old_edges, set()))
    assert restarted.latest == 1
    assert_stored_state(restarted, 1, new_edges)
