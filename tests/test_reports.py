"""Compare the built-in queries with plain Python reference implementations on a small synthetic dataset.

Equal-sized cliques exercise tie-breaking, and the tables contain nulls, self-loops, duplicates and orphan ids.
"""

import math
import random
import statistics
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests import brute_force
from tests.graphs import (
    clique,
    canonical_edge,
    make_df,
    timestamp_at_hour,
    parse_edges,
    random_graph,
    rows,
)
from tests.test_truss import edge_probabilities
from trusswork.queries.catalog import discover_queries
from trusswork.sources.tables import RECORD_SCHEMA

QUERIES = discover_queries()

TWINS = clique(1, 2, 3, 4) | clique(5, 6, 7, 8) | parse_edges("4-5 4-6 1-9 8-9 9-10")
GRAPH = (
    random_graph(34, communities=8)
    | TWINS
    | clique(*range(20, 28))
    | clique(*range(30, 37)) - {(30, 31)}
)
AROUND = brute_force.neighbours(GRAPH)
SUPPORT = brute_force.support(GRAPH)
TRIANGLES = brute_force.triangles(GRAPH)
TRUSSNESS = brute_force.trussness(GRAPH)
TRUSS = brute_force.k_truss(GRAPH, 4)
LABELS = brute_force.components(TRUSS)

_rng = random.Random(34)
# The last hour of January, the first hour of February, and an hour in April.
_HOURS = [743, 744, 744, 2200, None]
CONTACTS = [
    (
        edge,
        _rng.choice([1.0, 0.93, 0.71, None, math.nan, 85.0]),
        channel,
        _rng.choice(_HOURS),
    )
    for edge in sorted(GRAPH)
    for channel in _rng.choices(["call", " CALL ", "", None, "share"], k=5)
]
PROFILES = {
    id: (_rng.choice(["kim", None]), _rng.choice(["a", "B", "", None]))
    for id in sorted(AROUND)[::2]
}
PROFILES = {id: profile for id, profile in PROFILES.items() if id not in range(1, 5)}
GROUPS = {
    1: {1, 2, 3, 4, 5, 6, 7, 8},
    2: {9, 10, 999},
    3: {999},
    4: set(_rng.sample(sorted(AROUND), 90)),
}


def write_tables(spark, folder, contacts, profiles, groups):
    contacts = [*contacts, ((1, 1), 1.0, "call", 0), ((None, 2), 1.0, "call", 0)]
    records = [
        (
            n,
            *edge[:: (-1) ** n],
            1,
            confidence,
            channel,
            None if hour is None else timestamp_at_hour(hour),
            timestamp_at_hour(0),
        )
        for n, (edge, confidence, channel, hour) in enumerate(contacts)
    ]
    membership_rows = [
        (group, id) for group, members in groups.items() for id in members
    ] * 2 + [(None, 1), (7, None)]
    profile_rows = [(id, *profile) for id, profile in profiles.items()]
    tables = {
        "raw_edges": (records + records[:9], RECORD_SCHEMA),
        "named_edges": (
            [(str(src), str(dst)) for (src, dst), *_ in contacts[:-1]],
            "src string, dst string",
        ),
        "vertex_profiles": (
            profile_rows,
            "vertex_id bigint, handle string, area string",
        ),
        "memberships": (membership_rows, "group_id bigint, vertex_id bigint"),
    }
    for name, (table_rows, schema) in tables.items():
        make_df(spark, table_rows, schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def components_by_label(edges):
    """Return the vertices and edges of each connected component, keyed by component label."""
    labels = brute_force.components(edges)
    return {
        label: (
            {id for id in labels if labels[id] == label},
            {edge for edge in edges if labels[edge[0]] == label},
        )
        for label in set(labels.values())
    }


def among(vertices):
    return clique(*vertices) & GRAPH


def clustering(id):
    return len(among(AROUND[id])) / max(1, math.comb(len(AROUND[id]), 2))


def edges_seen_in_months(*months):
    return {
        edge
        for edge, *_, hour in CONTACTS
        if hour is not None and timestamp_at_hour(hour).month in months
    }


def level(k):
    return components_by_label({edge for edge in GRAPH if TRUSSNESS[edge] >= k})


def graph_summary():
    wedge_count = sum(math.comb(len(neighbours), 2) for neighbours in AROUND.values())
    degree_pairs = [
        (len(AROUND[id]), len(AROUND[neighbour]))
        for id in AROUND
        for neighbour in AROUND[id]
    ]
    counts = (
        len(AROUND),
        len(GRAPH),
        len(TRIANGLES),
        max(map(len, AROUND.values())),
        wedge_count,
    )
    yield *counts, 3 * len(TRIANGLES) / wedge_count, statistics.correlation(
        *zip(*degree_pairs)
    )


def degree_profile():
    for degree in set(map(len, AROUND.values())):
        neighbour_sets = [
            neighbours for neighbours in AROUND.values() if len(neighbours) == degree
        ]
        share = sum(len(neighbours) >= degree for neighbours in AROUND.values()) / len(
            AROUND
        )
        yield degree, len(neighbour_sets), share, statistics.fmean(
            len(AROUND[id]) for neighbours in neighbour_sets for id in neighbours
        )


def component_summary():
    ranked = sorted(
        components_by_label(GRAPH).items(), key=lambda item: (-len(item[1][0]), item[0])
    )
    for rank, (label, (vertices, edges)) in enumerate(ranked, 1):
        yield label, len(vertices), len(edges), len(brute_force.triangles(edges)), rank


def vertex_clustering():
    return (
        (id, len(neighbours), len(among(neighbours)), clustering(id))
        for id, neighbours in AROUND.items()
    )


def support_distribution():
    for support, edge_count in Counter(SUPPORT.values()).items():
        yield support, edge_count, sum(other >= support for other in SUPPORT.values())


def closest_neighbours():
    for id, neighbours in AROUND.items():
        ranked = sorted(
            (-len(neighbours & AROUND[other]) / len(neighbours | AROUND[other]), other)
            for other in neighbours
        )
        for rank, (neg_jaccard, other) in enumerate(ranked[:3], 1):
            if neg_jaccard:
                yield id, rank, other, SUPPORT[canonical_edge(id, other)], -neg_jaccard


def missing_links():
    for src, dst in clique(*AROUND) - GRAPH:
        if len(common := AROUND[src] & AROUND[dst]) >= 4:
            yield src, dst, len(common), sum(
                1 / math.log(len(AROUND[id])) for id in common
            )


def neighbour_circles():
    for id, neighbours in AROUND.items():
        sizes = [
            len(vertices)
            for vertices, _ in components_by_label(among(neighbours)).values()
        ]
        yield id, len(sizes), len(neighbours) - sum(sizes), max(sizes, default=1)


def truss_sizes_by_level():
    for k in range(2, max(TRUSSNESS.values()) + 1):
        vertex_counts, edge_counts = zip(
            *(map(len, component) for component in level(k).values())
        )
        yield k, sum(edge_counts), sum(vertex_counts), len(vertex_counts), max(
            vertex_counts
        )


def truss_hierarchy():
    for k in range(2, max(TRUSSNESS.values()) + 1):
        for label, (vertices, edges) in level(k).items():
            (parent,) = (
                [
                    other
                    for other, (other_vertices, _) in level(k - 1).items()
                    if label in other_vertices
                ]
                if k > 2
                else [None]
            )
            yield k, label, parent, len(vertices), len(edges), len(
                vertices & level(k + 1).keys()
            )


def vertex_cohesion():
    for id, core_number in brute_force.core_numbers(GRAPH).items():
        yield id, len(AROUND[id]), core_number, max(
            TRUSSNESS[canonical_edge(id, other)] for other in AROUND[id]
        )


def group_cohesion():
    for group, members in GROUPS.items():
        k = max(brute_force.trussness(among(members)).values(), default=0)
        core = brute_force.neighbours(brute_force.k_truss(among(members), k))
        yield group, len(members), len(among(members)), k, len(core)


def group_truss_match():
    for group, members in GROUPS.items():
        matches = [
            (
                len(members & vertices) / len(members | vertices),
                k,
                -label,
                len(vertices),
                len(members & vertices),
            )
            for k in range(3, 13)
            for label, (vertices, _) in level(k).items()
        ]
        jaccard, k, neg_label, size, shared_count = max(matches)
        yield group, len(members), *(
            (k, -neg_label, size) if shared_count else [None] * 3
        ), shared_count, jaccard


def truss_summary():
    for label, (vertices, edges) in components_by_label(TRUSS).items():
        cut_size = sum(len(AROUND[id] - vertices) for id in vertices)
        counts = len(vertices), len(edges), len(brute_force.triangles(edges))
        conductance = cut_size / sum(len(AROUND[id]) for id in vertices)
        yield label, *counts, len(edges) / math.comb(
            len(vertices), 2
        ), cut_size, conductance


def truss_member_areas():
    for label, (vertices, _) in components_by_label(TRUSS).items():
        areas = sorted(
            area
            for id, (_, area) in PROFILES.items()
            if id in vertices and area is not None
        )
        top_area = max(areas, key=areas.count, default=None)
        share = areas.count(top_area) / len(areas) if areas else None
        yield label, len(vertices), len(areas), len(set(areas)), top_area, share


def truss_key_members():
    for label, (_, edges) in components_by_label(TRUSS).items():
        triangle_counts = Counter(
            id for triangle in brute_force.triangles(edges) for id in triangle
        )
        ranked = sorted(
            (-triangle_counts[id], -len(neighbours), id)
            for id, neighbours in brute_force.neighbours(edges).items()
        )
        for rank, (neg_count, neg_degree, id) in enumerate(ranked[:3], 1):
            yield label, rank, id, -neg_count, -neg_degree, PROFILES.get(id, [None])[0]


def truss_links():
    links = defaultdict(list)
    for edge in among(LABELS):
        u, v = sorted(edge, key=LABELS.get)
        if LABELS[u] != LABELS[v]:
            links[LABELS[u], LABELS[v]].append((u, v))
    return (
        (*labels, len(edges), *(len(set(endpoints)) for endpoints in zip(*edges)))
        for labels, edges in links.items()
    )


def truss_brokers():
    for id in AROUND.keys() - LABELS.keys():
        if (
            len(
                label_counts := Counter(
                    LABELS[other] for other in AROUND[id] & LABELS.keys()
                )
            )
            > 1
        ):
            yield id, len(label_counts), label_counts.total(), 1 - sum(
                (n / label_counts.total()) ** 2 for n in label_counts.values()
            )


def nearest_truss():
    distances_by_label = {
        label: brute_force.bfs_distances(vertices, GRAPH)
        for label, (vertices, _) in components_by_label(TRUSS).items()
    }
    for id in AROUND:
        hops, label = min(
            (
                (distances[id], label)
                for label, distances in distances_by_label.items()
                if id in distances
            ),
            default=[None] * 2,
        )
        yield id, label, hops


def triangle_connected_communities():
    adjacent_edge_pairs = {
        ((a, b), edge)
        for a, b, c in brute_force.triangles(TRUSS)
        for edge in ((a, c), (b, c))
    }
    return (
        (*edge, *label)
        for edge, label in brute_force.components(adjacent_edge_pairs).items()
    )


def sliding_window_trusses():
    for month in range(5):
        for label, (vertices, edges) in components_by_label(
            brute_force.k_truss(edges_seen_in_months(month, month + 1), 4)
        ).items():
            yield date(2025, month, 1) if month else date(2024, 12, 1), label, len(
                vertices
            ), len(edges)


def truss_evolution():
    monthly_trusses = [
        components_by_label(brute_force.k_truss(edges_seen_in_months(month), 4))
        for month in range(6)
    ]
    for month in range(1, 5):
        for label, (members, _) in monthly_trusses[month].items():
            predecessors, successors = (
                [
                    (-len(members & vertices), other)
                    for other, (vertices, _) in monthly_trusses[n].items()
                    if members & vertices
                ]
                for n in (month - 1, month + 1)
            )
            neg_overlap, previous_label = min(predecessors, default=(0, None))
            yield date(2025, month, 1), label, len(members), len(predecessors), len(
                successors
            ), previous_label, -neg_overlap


def channel_trusses():
    for name, raw_values in {
        "call": ("call", " CALL "),
        "unknown": ("", None),
        "share": ("share",),
    }.items():
        graph = {edge for edge, _, channel, _ in CONTACTS if channel in raw_values}
        yield from ((name, *row) for row in brute_force.trusses(graph, 4))


def named_trusses():
    return brute_force.trusses(
        {canonical_edge(str(src), str(dst)) for src, dst in GRAPH}, 4
    )


def large_cliques():
    return (
        (",".join(map(str, ids)), len(ids))
        for ids in brute_force.maximal_cliques(GRAPH)
        if len(ids) >= 7
    )


def critical_edges():
    truss = brute_force.k_truss(GRAPH, 7)
    ranked = sorted(
        (len(brute_force.k_truss(truss - {edge}, 7)), edge) for edge in truss
    )
    return (
        (rank, *edge, len(truss) - 1 - remaining)
        for rank, (remaining, edge) in enumerate(ranked[:100], 1)
    )


def uncertain_truss():
    remaining = dict(
        sorted((edge, p) for edge, p, *_ in CONTACTS if p is not None and 0 < p <= 1)
    )
    while below_threshold := {
        edge
        for edge, probability in edge_probabilities(remaining).items()
        if probability < 2 / 3
    }:
        remaining = {
            edge: p for edge, p in remaining.items() if edge not in below_threshold
        }
    return brute_force.flat(edge_probabilities(remaining))


def approx_triangle_count():
    yield len(GRAPH), len(TRIANGLES)


def approx_graph_size():
    for month in (1, 2, 4):
        graphs = edges_seen_in_months(month), edges_seen_in_months(*range(month + 1))
        sizes = [
            size
            for graph in graphs
            for size in (len(brute_force.neighbours(graph)), len(graph))
        ]
        yield date(2025, month, 1), *(pytest.approx(size, abs=5) for size in sizes)


def approx_hubs():
    return (
        (id, len(neighbours))
        for id, neighbours in AROUND.items()
        if len(neighbours) >= 15
    )


def approx_clustering_by_degree():
    for bucket in (2, 4, 8, 16, 32):
        if coefficients := [
            clustering(id) for id in AROUND if bucket <= len(AROUND[id]) < 2 * bucket
        ]:
            yield bucket, len(coefficients), pytest.approx(
                statistics.fmean(coefficients), abs=0.03
            )


DEFINITIONS = {name: value for name, value in globals().items() if name in QUERIES}
ON_NO_EDGES = {
    "graph_summary": {(0, 0, 0, 0, 0, None, None)},
    "approx_triangle_count": {(0, 0)},
    **{
        name: set()
        for name in ("publish_truss_versions", "truss_backbones", "contact_components")
    },
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("tables"), CONTACTS, PROFILES, GROUPS
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries in a thread pool, since a single one leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: rows(query(spark, data_dir)), QUERIES[name])
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_implementation(results, name):
    expected = sorted(DEFINITIONS[name]())
    assert expected and sorted(results[name].result()) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]


def test_approx_trussness_bounds_contain_exact_value(spark, data_dir):
    bounds = rows(QUERIES["approx_trussness"](spark, data_dir))
    assert len(bounds) == len(GRAPH)
    assert all(
        2 <= lower <= TRUSSNESS[src, dst] <= upper <= 2 * lower - 2
        for src, dst, lower, upper in bounds
    )


def test_reinforcement_adds_missing_clique_edge(spark, data_dir):
    recommendations = sorted(
        rows(QUERIES["truss_reinforcement"](spark, data_dir, budget=3))
    )
    added = {(src, dst) for _, src, dst, *_ in recommendations}
    gained = (
        brute_force.k_truss(GRAPH | added, 7) - added - brute_force.k_truss(GRAPH, 7)
    )
    assert (30, 31) in added and len(gained) >= recommendations[-1][-1] >= 20


def test_queries_handle_empty_graph(spark, tmp_path):
    folder = write_tables(spark, tmp_path, [], {}, {})
    assert {
        name: rows(QUERIES[name](spark, folder)) for name in ON_NO_EDGES
    } == ON_NO_EDGES
