import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.graphs import (
    clique,
    canonical_edge,
    make_change_feed_df,
    make_df,
    timestamp_at_hour,
    parse_edges,
    random_graph,
    make_records_df,
    rows,
)
from trusswork import ProgressMismatch
from trusswork.jobs import monthly_load
from trusswork.jobs.edge_store import EdgeStore
from trusswork.jobs.maintained import MembershipTable, SupportTable, TrussTracker
from trusswork.operators import repairs
from trusswork.operators.changes import EdgeDelta, edge_periods, edges_as_of
from trusswork.plans.snapshots import snapshot
from trusswork.sources.folders import Folder


def test_merge_applies_latest_change_regardless_of_arrival_order(spark, tmp_path):
    store = EdgeStore(spark, str(tmp_path))
    store.create(make_df(spark, parse_edges("1-2 2-3 3-4")))
    store.merge(
        1,
        make_change_feed_df(
            spark,
            [(1, " REMOVE", 2, 1, 5), (2, "add", 5, 6, 5), (3, "remove", 7, 8, 5)],
        ),
    )
    late_changes = [
        (4, "add", 1, 2, 4),
        (0, "remove", 6, 5, 5),
        (5, "Add ", 3, 2, 1),
        (6, "add", 8, 7, 5),
    ]
    invalid_changes = [
        (7, "touch", 3, 4, 9),
        (8, None, 3, 4, 9),
        (9, "remove", 3, 4, None),
        (10, "add", 9, 9, 9),
    ]
    for _ in range(2):
        store.merge(
            2,
            make_change_feed_df(
                spark, [*late_changes, *late_changes, *invalid_changes]
            ),
        )
    store.merge(3, make_change_feed_df(spark, late_changes))

    assert rows(store.edges()) == {(2, 3, 5), (3, 4, None), (5, 6, 2), (7, 8, 6)}
    quarantined_df = store.quarantine.read().select("change_id", "problem")
    assert rows(quarantined_df) == {
        (7, "unknown_op"),
        (8, "unknown_op"),
        (9, "no_time"),
        (10, "loop"),
    }


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    store = EdgeStore(spark, str(tmp_path))
    store.create(make_df(spark, parse_edges("1-2")))
    original_touch = Folder.touch

    def fail_on_edges_commit(folder, name):
        if "/edges/" in folder.uri:
            raise RuntimeError("stopped")
        original_touch(folder, name)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Folder, "touch", fail_on_edges_commit)
        store.merge(1, make_change_feed_df(spark, [(1, "remove", 1, 2, 0)]))
    assert rows(store.edges()) == {(1, 2, None)}
    store.merge(1, make_change_feed_df(spark, [(1, "remove", 1, 2, 0)]))
    assert rows(store.edges()) == set()


def test_validity_periods_match_change_feed_replay(spark, either_size):
    rng = random.Random(21)
    initial_edges = parse_edges("1-2 1-3 8-9")
    pairs = [(1, 2), (2, 1), (1, 2), (1, 3), (4, 5)]
    ops = rng.choices(["add", "remove"], k=200)
    changes = [
        (change_id, op, *rng.choice(pairs), rng.randrange(30))
        for change_id, op in enumerate(ops)
    ]
    periods = {pair: [[None, None]] for pair in initial_edges}
    for _, op, src, dst, hour in sorted(
        changes, key=lambda change: (change[4], change[0])
    ):
        history = periods.setdefault(canonical_edge(src, dst), [])
        is_open = bool(history) and history[-1][1] is None
        if op == "add" and not is_open:
            history.append([timestamp_at_hour(hour), None])
        elif op == "remove" and is_open:
            history[-1][1] = timestamp_at_hour(hour)

    periods_df = edge_periods(
        make_df(spark, initial_edges),
        make_change_feed_df(spark, changes + changes[:50]),
    )
    expected = {
        (*pair, n, *interval)
        for pair, intervals in periods.items()
        for n, interval in enumerate(intervals, 1)
    }
    assert rows(periods_df) == expected
    assert rows(edges_as_of(periods_df, F.lit(timestamp_at_hour(-1)))) == initial_edges
    current_edges = {
        (src, dst) for src, dst, _, _, valid_to in expected if valid_to is None
    }
    assert rows(edges_as_of(periods_df, F.lit(timestamp_at_hour(29)))) == current_edges


def test_support_and_membership_tables_refresh_incrementally(spark, tmp_path):
    rng, graph = random.Random(22), random_graph(22, communities=6)
    adjacency = brute_force.neighbours(graph)
    candidate_edges = sorted(
        {
            pair
            for neighbours in adjacency.values()
            if len(neighbours) < 10
            for pair in clique(*neighbours)
        }
    )
    store = EdgeStore(spark, f"{tmp_path}/graph")
    store.create(make_df(spark, graph))
    support = SupportTable(store, f"{tmp_path}/support")
    membership = MembershipTable(store, f"{tmp_path}/membership", k=4)
    support.refresh(0)
    membership.refresh(0)

    for batch_id in (1, 2):
        toggled_edges = set(rng.sample(candidate_edges, len(candidate_edges) // 3))
        old_graph, graph = graph, graph ^ toggled_edges
        ops = {pair: "add" if pair in graph else "remove" for pair in toggled_edges}
        store.merge(
            batch_id,
            make_change_feed_df(
                spark,
                [(n, op, *pair, batch_id) for n, (pair, op) in enumerate(ops.items())],
            ),
        )

        old_support, new_support = brute_force.support(old_graph), brute_force.support(
            graph
        )
        support_changes = {
            (*pair, old_support.get(pair), new_support.get(pair))
            for pair, _ in old_support.items() ^ new_support.items()
        }
        old_labels, new_labels = (
            brute_force.components(brute_force.k_truss(edges, 4))
            for edges in (old_graph, graph)
        )
        for _ in range(2):
            assert rows(support.refresh(batch_id)) == support_changes
            assert rows(membership.refresh(batch_id)) == {
                (vertex, old_labels.get(vertex), new_labels.get(vertex))
                for vertex in old_labels | new_labels
            }
        assert rows(support.read()) == brute_force.flat(new_support)
        assert rows(membership.read()) == set(new_labels.items())


def test_monthly_loads_are_resumable_and_idempotent(spark, tmp_path, monkeypatch):
    february, april = 31 * 24, 90 * 24
    contacts = [(1, 2, 0), (2, 3, february - 1), (5, 5, april)]
    contacts += [(3, 1, february), (2, 1, february), (3, 4, february)]
    records_df = make_records_df(spark, contacts).union(
        make_records_df(spark, contacts)
    )
    graph = monthly_load.MonthlyGraph(spark, str(tmp_path))
    assert graph.load(records_df, most_loads=1) == 1

    def simulate_failure(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(monthly_load, "triangles_through", simulate_failure)
        graph.load(records_df)
    assert (graph.load(records_df), graph.load(records_df)) == (2, 0)
    assert rows(graph.edges.read()) == parse_edges("1-2 2-3 1-3 3-4")
    assert {(str(month), *counts) for month, *counts in rows(graph.log.read())} == {
        ("2025-01-01", 2, 0, 2, 3, 0, 2),
        ("2025-02-01", 3, 0, 2, 1, 1, 4),
        ("2025-04-01", 1, 1, 0, 0, 0, 4),
    }


def test_loads_only_complete_months_and_rejects_late_records(spark, tmp_path):
    records_df = make_records_df(spark, [(1, 2, 0), (2, 3, 48)]).withColumns(
        {column: F.col(column).cast("string") for column in ("src", "dst")}
    )
    graph = monthly_load.MonthlyGraph(spark, str(tmp_path), id_type="string")
    assert graph.load(records_df, complete_until=date(2025, 1, 31)) == 0
    assert (
        graph.load(records_df.where("record_id = 0"), complete_until=date(2025, 2, 1))
        == 1
    )
    for with_late_record_df in (records_df, records_df.where("record_id = 1")):
        with pytest.raises(ProgressMismatch, match="2025-01"):
            graph.load(with_late_record_df)
    assert rows(graph.edges.read()) == {("1", "2")}


def test_hub_update_does_not_recompute_neighbourhood_or_other_communities(
    spark, tmp_path, written_rows
):
    hub_cliques = {
        pair for i in range(1, 500) for pair in clique(0, *range(10 * i, 10 * i + 3))
    }
    # The old graph omits one edge of this mesh, so adding it also restores non-adjacent edges to the truss.
    octahedron = clique(0, *range(-5, 0)) - {(-5, 0), (-4, -3), (-2, -1)}
    old_graph = hub_cliques | octahedron - {(-1, 0)}
    new_graph = hub_cliques - {(0, 10)} | octahedron
    store = EdgeStore(spark, f"{tmp_path}/graph")
    store.create(make_df(spark, old_graph))
    support = SupportTable(store, f"{tmp_path}/support")
    tracker = TrussTracker(store, f"{tmp_path}/truss", k=4)
    support.refresh(0)
    tracker.truss_edges(0)

    written_rows.clear()
    store.merge(
        1, make_change_feed_df(spark, [(1, "remove", 0, 10, 1), (2, "add", 0, -1, 1)])
    )
    support.refresh(1)
    assert (
        rows(tracker.truss_edges(1)) == brute_force.k_truss(new_graph, 4) > octahedron
    )
    assert rows(support.read()) == brute_force.flat(brute_force.support(new_graph))
    assert max(written_rows) < 50


@pytest.mark.parametrize("k", [2, 5])
def test_incremental_truss_changes_match_full_recompute(spark, monkeypatch, k):
    monkeypatch.setattr(repairs, "_MOST_EXAMINED_SHARE", 1)
    rng = random.Random(k)
    full_graph = random_graph(33, communities=30)
    added, removed = (
        set(rng.sample(sorted(full_graph)[offset::2], 20)) for offset in (0, 1)
    )
    old_truss, new_truss = (
        brute_force.k_truss(full_graph - excluded, k) for excluded in (added, removed)
    )
    delta = EdgeDelta(
        snapshot(make_df(spark, added)), snapshot(make_df(spark, removed))
    )
    truss_changes = repairs.truss_changes(
        snapshot(make_df(spark, full_graph - removed)),
        snapshot(make_df(spark, old_truss)),
        delta,
        k,
    )
    assert rows(truss_changes) == {
        (*pair, pair in new_truss) for pair in old_truss ^ new_truss
    }


def test_affected_edge_between_hubs_does_not_propagate_to_their_other_edges(spark):
    hub_edges = {(hub, neighbour) for hub in (0, 1) for neighbour in range(100, 1100)}
    old_graph = hub_edges | clique(0, 1, 2, 3) | clique(0, 1, 4, 5)
    delta = EdgeDelta(snapshot(make_df(spark, [])), snapshot(make_df(spark, [(0, 2)])))
    old_truss = snapshot(make_df(spark, brute_force.k_truss(old_graph, 4)))
    truss_changes = repairs.truss_changes(
        snapshot(make_df(spark, old_graph - {(0, 2)})), old_truss, delta, 4
    )
    assert rows(truss_changes) == {
        (*pair, False) for pair in clique(0, 1, 2, 3) - {(0, 1)}
    }
