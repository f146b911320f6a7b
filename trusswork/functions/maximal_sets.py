"""Maximal clique enumeration among the higher neighbours of a vertex."""

from __future__ import annotations

import itertools
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa

_BATCH_ROWS = 1_000
_BRANCHES_PER_SHARE = 4


def cliques_by_apex(
    batches: Iterable[pa.RecordBatch], min_others: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield ``(apex, others)`` per clique from adjacency lists ``(apex, middle, tops)`` sorted by apex.

    An apex's search may be split into ``shares`` shards. Each must receive all its lists in the same order.
    """
    chunks = (
        batch.slice(start, _BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    clique_rows = (
        {"apex": apex, "others": others}
        for (apex, shard, num_shards), adjacency_rows in itertools.groupby(
            rows, itemgetter("apex", "share", "shares")
        )
        for others in _enumerate_cliques(adjacency_rows, min_others, shard, num_shards)
    )
    while cliques := list(itertools.islice(clique_rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(cliques, schema)


def _enumerate_cliques(
    adjacency_rows: Iterable[dict], min_size: int, shard: int, num_shards: int
) -> Iterator[list]:
    """Run Bron-Kerbosch with pivoting on bitsets, pruning branches that cannot reach ``min_size``.

    All shards expand the same initial branches, breadth first, until there are enough to split among them.
    """
    vertex_bits = defaultdict(lambda: 1 << len(vertex_bits))
    adjacency = defaultdict(int)
    for row in adjacency_rows:
        middle = vertex_bits[row["middle"]]
        for top in map(vertex_bits.__getitem__, row["tops"]):
            adjacency[middle] |= top
            adjacency[top] |= middle

    branches = deque([(0, sum(adjacency), 0)])
    is_sharded = num_shards == 1
    while branches:
        if not is_sharded and len(branches) >= _BRANCHES_PER_SHARE * num_shards:
            branches = deque(list(branches)[shard::num_shards])
            is_sharded = True
        clique, candidates, excluded = (
            branches.pop() if is_sharded else branches.popleft()
        )
        if (clique | candidates).bit_count() < min_size:
            continue
        # A candidate adjacent to all other candidates is in every maximal clique of the branch.
        for bit in _iter_set_bits(candidates):
            if candidates & ~adjacency[bit] == bit:
                clique, candidates, excluded = (
                    clique | bit,
                    candidates ^ bit,
                    excluded & adjacency[bit],
                )
        if not candidates | excluded:
            if is_sharded or shard == 0:
                yield [vertex for vertex, bit in vertex_bits.items() if clique & bit]
            continue
        pivot = max(
            _iter_set_bits(candidates | excluded),
            key=lambda bit: (candidates & adjacency[bit]).bit_count(),
        )
        for bit in _iter_set_bits(candidates & ~adjacency[pivot]):
            branches.append(
                (clique | bit, candidates & adjacency[bit], excluded & adjacency[bit])
            )
            candidates, excluded = candidates ^ bit, excluded | bit


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield bitset & -bitset
        bitset &= bitset - 1
