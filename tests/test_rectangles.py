import itertools
import random

import pytest

import trusswork
from tests import brute_force
from tests.conftest import settings
from tests.costs import counted_jobs
from tests.graphs import make_df, rows
from trusswork.operators import rectangles

SCHEMA = "group_id bigint, id bigint"


def brute_force_reference(edges: set[tuple], min_support: int) -> set[tuple]:
    def count_rectangles(group, member):
        disjoint_edges = ((g, m) for g, m in edges if g != group and m != member)
        return sum(
            (g, member) in edges and (group, m) in edges for g, m in disjoint_edges
        )

    while low_support_edges := {
        edge for edge in edges if count_rectangles(*edge) < min_support
    }:
        edges = edges - low_support_edges
    labels = brute_force.components(
        {((0, member), (1, group)) for group, member in edges}
    )
    return {
        (labels[0, member][1], group, member, count_rectangles(group, member))
        for group, member in edges
    }


def test_bipartite_trusses_match_brute_force_when_group_and_member_ids_overlap(
    spark, either_size
):
    rng = random.Random(35)
    blocks = [
        itertools.product(range(start, start + 4), range(start, start + 6))
        for start in (0, 5, 20, 40)
    ]
    edges = {edge for block in blocks for edge in block if rng.random() < 0.8}
    edges |= {(99, id) for id in range(0, 60, 3)}
    expected = brute_force_reference(edges, 4)
    assert 1 < len({row[0] for row in expected}) and len(expected) < len(edges)
    assert (
        rows(trusswork.bipartite_trusses(make_df(spark, edges, SCHEMA), 4)) == expected
    )


def test_large_groups_are_not_expanded_into_member_pairs(spark, written_rows):
    edges = set(itertools.product((1, 2), range(3000)))
    actual = trusswork.bipartite_trusses(make_df(spark, edges, SCHEMA), 4)
    assert rows(actual) == {(0, *edge, 2999) for edge in edges}
    assert max(written_rows) <= 2 * len(edges)


def make_band_graph(num_groups, first=0):
    """Build a band graph where group g has members g to g + 3. Peeling removes a few edges per round from both ends."""
    return {
        (first + group, first + group + offset)
        for group in range(num_groups)
        for offset in range(4)
    }


def test_long_band_does_not_run_a_job_per_peeling_round(spark):
    edges = make_band_graph(48) | set(itertools.product(range(100, 104), repeat=2))
    with counted_jobs(spark) as jobs:
        assert rows(
            trusswork.bipartite_trusses(make_df(spark, edges, SCHEMA), 3)
        ) == brute_force_reference(edges, 3)
    assert len(jobs) < 60


def test_support_is_decremented_until_region_fits_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(rectangles, "_ROUNDS_BEFORE_SPLITTING", 1)
    monkeypatch.setattr(rectangles, "_MOST_REGION_WEDGES", 60)
    rng = random.Random(36)
    block = {
        edge for edge in itertools.product(range(-9, 1), repeat=2) if rng.random() < 0.8
    }
    edges = (
        block
        | make_band_graph(6, first=-2)
        | make_band_graph(9, first=100)
        | set(itertools.product(range(200, 203), repeat=2))
    )
    subtract_calls = []
    original_subtract = rectangles._subtract
    monkeypatch.setattr(
        rectangles,
        "_subtract",
        lambda *args: subtract_calls.append(1) or original_subtract(*args),
    )
    with settings(spark, {"spark.trusswork.broadcastBytes": "8000"}):
        assert rows(
            trusswork.bipartite_trusses(make_df(spark, edges, SCHEMA), 3)
        ) == brute_force_reference(edges, 3)
    assert len(subtract_calls) > 2


def test_rejects_min_support_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        trusswork.bipartite_trusses(make_df(spark, [], SCHEMA), 0)
