"""Brute-force reference implementations in plain Python, used to verify the Spark code."""

from __future__ import annotations

import itertools
from collections import defaultdict

from tests.graphs import Edges


def neighbours(edges: Edges) -> dict[object, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return dict(adjacency)


def triangles(edges: Edges) -> set[tuple]:
    adjacency = neighbours(edges)
    return {(a, b, c) for a, b in edges for c in adjacency[a] & adjacency[b] if c > b}


def support(edges: Edges) -> dict[tuple, int]:
    adjacency = neighbours(edges)
    return {(src, dst): len(adjacency[src] & adjacency[dst]) for src, dst in edges}


def k_truss(edges: Edges, k: int) -> Edges:
    while (
        remaining := {edge for edge, count in support(edges).items() if count >= k - 2}
    ) != edges:
        edges = remaining
    return edges


def bfs_distances(sources: set, edges: Edges) -> dict[object, int]:
    adjacency = neighbours(edges)
    distances, frontier = {}, set(sources)
    for distance in itertools.count():
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, distance)
        frontier = {
            neighbour for vertex in frontier for neighbour in adjacency[vertex]
        } - distances.keys()


def components(edges: Edges) -> dict:
    labels = {}
    for vertex in sorted(neighbours(edges)):
        if vertex not in labels:
            labels |= dict.fromkeys(bfs_distances({vertex}, edges), vertex)
    return labels


def trusses(edges: Edges, k: int) -> set[tuple]:
    truss = k_truss(edges, k)
    labels = components(truss)
    return {(labels[src], src, dst) for src, dst in truss}


def trussness(edges: Edges) -> dict[tuple, int]:
    levels = {}
    for k in itertools.count(2):
        if not (edges := k_truss(edges, k)):
            return levels
        levels |= dict.fromkeys(edges, k)


def core_numbers(edges: Edges) -> dict:
    adjacency = neighbours(edges)
    coreness = {}
    level = 0
    while adjacency:
        vertex = min(adjacency, key=lambda candidate: len(adjacency[candidate]))
        coreness[vertex] = level = max(level, len(adjacency[vertex]))
        for neighbour in adjacency.pop(vertex):
            adjacency[neighbour].remove(vertex)
    return coreness


def maximal_cliques(edges: Edges) -> set[tuple]:
    adjacency = neighbours(edges)
    maximal, candidates = set(), set(edges)
    while candidates:
        common = {
            clique: set.intersection(*(adjacency[vertex] for vertex in clique))
            for clique in candidates
        }
        maximal |= {clique for clique in candidates if not common[clique]}
        candidates = {
            (*clique, vertex)
            for clique in candidates
            for vertex in common[clique]
            if vertex > clique[-1]
        }
    return maximal


def flat(values_by_edge: dict[tuple, object]) -> set[tuple]:
    """Flatten a mapping keyed by edge into ``(src, dst, value)`` rows."""
    return {(*edge, value) for edge, value in values_by_edge.items()}


def spanning_forest(ordered_edges: list[tuple]) -> Edges:
    """Return the edges whose endpoints are not already connected by earlier edges (Kruskal's algorithm)."""
    component_by_vertex, forest = {}, set()
    for src, dst in ordered_edges:
        src_component, dst_component = (
            component_by_vertex.get(vertex, {vertex}) for vertex in (src, dst)
        )
        if src_component != dst_component:
            forest.add((src, dst))
            component_by_vertex |= dict.fromkeys(
                src_component | dst_component, src_component | dst_component
            )
    return forest
