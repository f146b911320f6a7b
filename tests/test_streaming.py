import random
from datetime import date
from pathlib import Path

import pytest

from tests import brute_force
from tests.conftest import settings
from tests.graphs import (
    clique,
    canonical_edge,
    make_change_feed_df,
    make_df,
    timestamp_at_hour,
    parse_edges,
    random_graph,
    make_records_df,
    row_counts,
    rows,
)
from trusswork.sources.tables import CHANGE_SCHEMA, RECORD_SCHEMA
from trusswork.streaming.components import ComponentTracker
from trusswork.streaming.edges import EdgeCollector
from trusswork.streaming.graphs import GraphUpdater
from trusswork.streaming.monitors import ActivityMonitor, DegreeMonitor
from trusswork.streaming.runner import read_text_stream, read_parquet_stream
from trusswork.streaming.triangles import TriangleReporter
from trusswork.streaming.trusses import TrussUpdater


def delete_last_commit(state_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just before it, so that Spark replays the batch."""
    commits_dir = state_dir / "checkpoint" / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a DataFrame to the source directory and restart a job, forcing it to replay its last batch first."""

    def append_and_run(job, df, schema=RECORD_SCHEMA):
        if (tmp_path / "state" / "checkpoint").exists():
            delete_last_commit(tmp_path / "state")
        df.write.mode("append").parquet(f"{tmp_path}/inbox")
        job.start(
            read_parquet_stream(spark, f"{tmp_path}/inbox", schema)
        ).awaitTermination()
        return rows(job.read())

    return append_and_run


def make_contact_batches(seed: int) -> list[list[tuple]]:
    """Return three time-ordered batches of contacts with duplicates, reversed edges, self-loops and nulls."""
    rng = random.Random(seed)
    pairs = sorted(random_graph(seed, communities=5))
    return [
        [
            (*rng.sample(pair, 2), 100 * batch_id + rng.randrange(100))
            for pair in rng.choices(pairs, k=150)
        ]
        + [(1, 1, 100 * batch_id), (None, 2, 100 * batch_id)]
        for batch_id in range(3)
    ]


def test_deduplicates_edges_and_quarantines_malformed_lines(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = EdgeCollector(spark, f"{tmp_path}/state")
    input_dir.mkdir()
    # The malformed line is synthetic test data.
    (input_dir / "one.txt").write_text("1 2\n2 1\n3 3\nbroken\n")
    (input_dir / "two.txt").write_text("# note\n2 3\n")
    job.start(
        read_text_stream(spark, str(input_dir), files_per_batch=1)
    ).awaitTermination()
    delete_last_commit(tmp_path / "state")
    (input_dir / "three.txt").write_text("+02 1\n4 3\nbroken\n")
    job.start(read_text_stream(spark, str(input_dir))).awaitTermination()

    assert rows(job.read()) == parse_edges("1-2 2-3 3-4")
    assert row_counts(job.quarantine.read().select("line_text", "copies")) == {
        ("broken", 1): 2
    }


@pytest.mark.parametrize("chosen", [None, "HDFSBacked"])
def test_state_store_holds_only_edges_and_defaults_to_rocksdb(spark, tmp_path, chosen):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    provider = (
        f"org.apache.spark.sql.execution.streaming.state.{chosen}StateStoreProvider"
    )
    overrides = {conf_key: provider} if chosen else {}
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "one.txt").write_text("ann bo\nbo ann\nbroken\n")
    job = EdgeCollector(spark, f"{tmp_path}/state", id_type="string")
    with settings(spark, overrides):
        query = job.start(read_text_stream(spark, f"{tmp_path}/inbox"))
        query.awaitTermination()
        assert spark.conf.get(conf_key, None) == overrides.get(conf_key)
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == 1 and rows(job.read()) == {("ann", "bo")}
    assert any("rocksdb" in name for name in state_operator.customMetrics) == (
        chosen is None
    )


def test_degrees_ignore_duplicates_and_keep_latest_timestamp(spark, tmp_path, deliver):
    job = DegreeMonitor(spark, f"{tmp_path}/state")
    deliver(
        job, make_records_df(spark, [(1, 2, 5), (2, 1, 3), (3, 4, None), (9, 9, 1)])
    )
    assert deliver(
        job, make_records_df(spark, [(2, 1, 8), (1, 3, 2), (None, 1, 50)])
    ) == {
        (1, 2, timestamp_at_hour(8)),
        (2, 1, timestamp_at_hour(8)),
        (3, 2, timestamp_at_hour(2)),
        (4, 1, None),
    }


def test_late_records_update_their_event_date(spark, tmp_path, deliver):
    def make_batch_df(*records):
        full_rows = (
            (
                *ids,
                1,
                1.0,
                None,
                timestamp_at_hour(seen_hour),
                timestamp_at_hour(loaded_hour),
            )
            for *ids, seen_hour, loaded_hour in records
        )
        return make_df(spark, full_rows, RECORD_SCHEMA)

    job = ActivityMonitor(spark, f"{tmp_path}/state")
    deliver(job, make_batch_df((1, 1, 2, 0, 24), (2, 3, 3, 24, 24)))
    daily_counts = deliver(
        job,
        make_batch_df(
            (1, 1, 2, 0, 24), (3, 2, 1, 23, 400), (4, None, 1, 23, 400), (5, 2, 3, 5, 6)
        ),
    )
    assert daily_counts == {
        (date(2025, 1, 1), 4, 1, 2, 2),
        (date(2025, 1, 2), 1, 1, 0, 0),
    }


def test_triangles_are_reported_in_the_batch_that_closes_them(spark, tmp_path, deliver):
    job = TriangleReporter(spark, f"{tmp_path}/state")
    first_seen = {}
    for contacts in make_contact_batches(23):
        for src, dst, hour in sorted(contacts[:-2], key=lambda contact: contact[2]):
            first_seen.setdefault(canonical_edge(src, dst), timestamp_at_hour(hour))
        triangles = brute_force.triangles(set(first_seen))
        expected = {
            (*triangle, max(first_seen[edge] for edge in clique(*triangle)))
            for triangle in triangles
        }
        assert deliver(job, make_records_df(spark, contacts)) == expected


def test_triangle_uses_latest_edge_timestamp_with_out_of_order_batches(
    spark, tmp_path, deliver
):
    job = TriangleReporter(spark, f"{tmp_path}/state")
    deliver(job, make_records_df(spark, [(1, 2, 50), (2, 3, 60)]))
    deliver(job, make_records_df(spark, [(2, 1, 70)]))
    assert deliver(job, make_records_df(spark, [(1, 3, 10)])) == {
        (1, 2, 3, timestamp_at_hour(60))
    }


def test_maintains_support_and_trusses_with_string_ids(spark, tmp_path, deliver):
    schema = "src string, dst string"
    full_graph = clique("", "10", "9", "é") | {("É", "é")}
    job = GraphUpdater(spark, f"{tmp_path}/state", k=4, id_type="string")
    assert rows(job.read()) == set()
    for graph in (full_graph - {("10", "9"), ("É", "é")}, full_graph):
        raw_edges = [*graph, *(pair[::-1] for pair in graph), (None, ""), ("x", "x")]
        labels = {
            (src, dst): label for label, src, dst in brute_force.trusses(graph, 4)
        }
        expected = {
            (*pair, count, labels.get(pair))
            for pair, count in brute_force.support(graph).items()
        }
        assert deliver(job, make_df(spark, raw_edges, schema), schema) == expected


def test_components_merge_across_batches(spark, tmp_path, deliver):
    job = ComponentTracker(spark, f"{tmp_path}/state")
    graph = set()
    for contacts in make_contact_batches(24):
        graph |= {canonical_edge(src, dst) for src, dst, _ in contacts[:-2]}
        assert deliver(job, make_records_df(spark, contacts)) == set(
            brute_force.components(graph).items()
        )


def test_trusses_are_published_after_every_batch(spark, tmp_path, deliver):
    full_graph = clique(1, 2, 3, 4) | clique(5, 6, 7, 8)
    job = TrussUpdater(spark, f"{tmp_path}/state", k=4)
    job.store.create(make_df(spark, full_graph - parse_edges("5-6")))
    assert rows(job.read()) == {(1, *pair) for pair in clique(1, 2, 3, 4)}

    swap_df = make_change_feed_df(spark, [(1, "remove", 2, 1, 5), (2, "add", 6, 5, 5)])
    assert deliver(job, swap_df, CHANGE_SCHEMA) == {
        (5, *pair) for pair in clique(5, 6, 7, 8)
    }
    restore_df = make_change_feed_df(
        spark, [(3, "add", 1, 2, 6), (4, "remove", 5, 6, 4)]
    )
    assert deliver(job, restore_df, CHANGE_SCHEMA) == brute_force.trusses(full_graph, 4)
