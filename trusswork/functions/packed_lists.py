"""Adjacency list intersection between two strips. See :mod:`trusswork.operators.strips` for terminology.

With ``count`` strips, vertex number v is at index ``v // count`` of strip ``v % count``. A strip holds
the ``degrees`` of its vertices, their ``neighbours`` in ascending order, and optionally per-arc ``bounds``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from trusswork.functions.blocks import BATCH_ROWS, blocks, groups

_WORD_BITS = 64
# Number of words intersected at once, sized to fit in the CPU cache.
_WORDS_PER_CHUNK = 2**15
_PACK_CHUNK_BYTES = 4 * 1024 * 1024


def strip_pieces(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Partition numbered edges by the strips of both endpoints, yielding ``(strip, places, neighbours)``."""
    for block in blocks(batches, _PACK_CHUNK_BYTES):
        src, dst = (column.to_numpy() for column in block.columns)
        (local_indices, strips), neighbours = (
            np.divmod(np.r_[src, dst], count),
            np.r_[dst, src],
        )
        for strip, arcs in _group_indices_by_value(strips).items():
            yield _pack_row(
                strip=strip, places=local_indices[arcs], neighbours=neighbours[arcs]
            )


def whole_strips(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the chunks of each strip into one row ``(strip, degrees, neighbours)``."""
    for chunks in groups(batches, "strip"):
        local_indices = _unpack_cells(*chunks["places"])
        neighbours = _unpack_cells(*chunks["neighbours"])
        arcs = np.sort(local_indices.astype(np.int64) << 32 | neighbours)
        yield _pack_row(
            strip=chunks["strip"][0].as_py(),
            degrees=np.bincount(local_indices),
            neighbours=arcs % 2**32,
        )


def pair_support(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(src, dst, support)`` for the numbered edges between two strips."""
    for pair in _pairs(batches, count):
        src, dst = (
            pair.neighbours[arcs].astype(np.int32) for arcs in (pair.back, pair.forth)
        )
        yield from pa.table(
            {"src": src, "dst": dst, "support": pair.support()}
        ).to_batches(BATCH_ROWS)


def pair_vertex_counts(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(number, degree, sides)``: the count and total support of a vertex's edges between two strips."""
    for pair in _pairs(batches, count):
        vertices, endpoint_indices = np.unique(
            pair.neighbours[np.r_[pair.forth, pair.back]], return_inverse=True
        )
        support_sums = np.zeros(len(vertices), dtype=np.int64)
        np.add.at(support_sums, endpoint_indices, np.tile(pair.support(), 2))
        counts = {
            "number": vertices.astype(np.int32),
            "degree": np.bincount(endpoint_indices),
            "sides": support_sums,
        }
        yield from pa.table(counts).to_batches(BATCH_ROWS)


def pair_bounds(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(strip, arcs, lowered)`` for both strips: the arcs whose bounds decreased, and their new bounds.

    Edges that have no bound yet are initialised to their support.
    """
    for pair in _pairs(batches, count):
        if len(pair.bounds):
            new_bounds = pair.h_indices()
            is_updated = new_bounds < pair.bounds[pair.forth]
        else:
            new_bounds = pair.support()
            is_updated = np.ones(len(pair.forth), dtype=bool)
        if is_updated.any():
            for strip, arcs in zip(
                pair.strips, (pair.forth, pair.back - pair.second_start)
            ):
                yield _pack_row(
                    strip=strip, arcs=arcs[is_updated], lowered=new_bounds[is_updated]
                )


def lowered_strips(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the updates from :func:`pair_bounds` to each strip, and count the updated arcs as ``sunk``."""
    for rows in groups(batches, "strip"):
        adjacency = {
            name: _unpack_cells(*rows[name]) for name in ("degrees", "neighbours")
        }
        arcs = _unpack_cells(*rows["arcs"])
        old_bounds = _unpack_cells(*rows["bounds"])
        bounds = np.zeros(len(adjacency["neighbours"]), dtype=np.uint32)
        bounds[: len(old_bounds)] = old_bounds
        bounds[arcs] = _unpack_cells(*rows["lowered"])
        yield _pack_row(
            strip=rows["strip"][0].as_py(), **adjacency, bounds=bounds, sunk=len(arcs)
        )


def bounded_edges(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each numbered edge ``(src, dst)`` of the strips once, with its bound as ``level``."""
    for rows in groups(batches, "strip"):
        degrees, dst, bounds = (
            _unpack_cells(*rows[name]) for name in ("degrees", "neighbours", "bounds")
        )
        src = np.repeat(
            np.arange(len(degrees), dtype=np.int32) * count + rows["strip"][0].as_py(),
            degrees,
        )
        edges = pa.table(
            {"src": src, "dst": dst.astype(np.int32), "level": bounds.astype(np.int64)}
        )
        yield from edges.filter(src < dst).to_batches(BATCH_ROWS)


class _StripPair:
    """The concatenated adjacency lists of two strips.

    Each edge between them has a forward arc in ``forth`` and a reverse arc in ``back``.
    """

    def __init__(self, row: dict[str, pa.Scalar], count: int) -> None:
        self.strips = first, second = row["strip"].as_py(), row["other_strip"].as_py()
        prefixes = [""] if first == second else ["", "other_"]
        degrees, self.neighbours, self.bounds = (
            _unpack_cells(*(row[prefix + name] for prefix in prefixes))
            for name in ("degrees", "neighbours", "bounds")
        )
        self._degrees = degrees.astype(np.int64)
        vertex_offset = 0 if first == second else len(_unpack_cells(row["degrees"]))
        self.second_start = arc_offset = int(self._degrees[:vertex_offset].sum())

        def find_arcs_to(strip: int, neighbours: np.ndarray) -> np.ndarray:
            return np.flatnonzero(
                neighbours - neighbours // np.uint32(count) * np.uint32(count) == strip
            )

        forward = find_arcs_to(second, self.neighbours[: arc_offset or None])
        reverse = arc_offset + find_arcs_to(first, self.neighbours[arc_offset:])
        reverse = reverse[np.argsort(self.neighbours[reverse], kind="stable")]
        is_canonical = (first != second) | (
            self.neighbours[reverse] < self.neighbours[forward]
        )
        self.forth = forward[is_canonical]
        self.back = reverse[is_canonical]
        self._one = self.neighbours[self.back].astype(np.int64) // count
        self._other = (
            self.neighbours[self.forth].astype(np.int64) // count + vertex_offset
        )

        self._words = int(self.neighbours.max()) // _WORD_BITS + 1
        # Bitsets are faster than lookups as long as they use no more memory than the adjacency lists.
        self._suits_bits = 2 * self._words * len(degrees) <= len(self.neighbours)

    def support(self) -> np.ndarray:
        """Count the common neighbours of each edge's endpoints."""
        if self._suits_bits:
            bitsets, words, bits = self._empty_sets()
            np.add.at(bitsets.ravel(), words, np.uint64(1) << bits)
            return _count_shared_bits(bitsets, self._one, self._other)
        adjacency = self._lists(self.neighbours.astype(np.intp))
        support = np.empty(len(self.forth), dtype=np.int64)
        is_neighbour = np.zeros(self._words * _WORD_BITS, dtype=bool)
        for vertex, edges, neighbours in self._by_busier_end():
            is_neighbour[adjacency[vertex]] = True
            support[edges] = [
                np.count_nonzero(is_neighbour.take(adjacency[neighbour]))
                for neighbour in neighbours
            ]
            is_neighbour[adjacency[vertex]] = False
        return support

    def h_indices(self) -> np.ndarray:
        """Return, per edge, the largest h up to its bound such that h triangles have all side bounds >= h."""
        return self._h_by_bits() if self._suits_bits else self._h_by_lookups()

    def _h_by_bits(self) -> np.ndarray:
        """Add arcs to bitsets in descending bound order, resolving each edge once it has enough triangles."""
        bitsets, words, bits = self._empty_sets()
        arc_groups = _group_indices_by_value(self.bounds)
        edge_groups = _group_indices_by_value(self.bounds[self.forth])
        h_indices = np.zeros(len(self.forth), dtype=np.int64)
        pending = np.arange(0)
        for level, next_level in itertools.pairwise(
            [*sorted(arc_groups, reverse=True), 0]
        ):
            np.add.at(
                bitsets.ravel(),
                words[arc_groups[level]],
                np.uint64(1) << bits[arc_groups[level]],
            )
            pending = np.r_[pending, edge_groups.get(level, pending[:0])]
            support = _count_shared_bits(
                bitsets, self._one[pending], self._other[pending]
            )
            h_indices[pending] = np.minimum(support, level)
            pending = pending[support < next_level]
        return h_indices

    def _h_by_lookups(self) -> np.ndarray:
        adjacency = self._lists(self.neighbours.astype(np.intp))
        bounds = self._lists(self.bounds)
        h_indices = np.empty(len(self.forth), dtype=np.int64)
        bound_lookup = np.zeros(self._words * _WORD_BITS, dtype=self.bounds.dtype)
        for vertex, edges, neighbours in self._by_busier_end():
            bound_lookup[adjacency[vertex]] = bounds[vertex]
            for edge, neighbour in zip(edges, neighbours):
                min_bounds = np.minimum(
                    bound_lookup.take(adjacency[neighbour]), bounds[neighbour]
                )
                sorted_bounds = np.sort(min_bounds[min_bounds > 0])[::-1]
                h_indices[edge] = np.count_nonzero(
                    sorted_bounds > np.arange(len(sorted_bounds))
                )
            bound_lookup[adjacency[vertex]] = 0
        return np.minimum(h_indices, self.bounds[self.forth])

    def _empty_sets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an empty bitset per vertex, and the word index and bit offset of each arc."""
        bitsets = np.zeros((len(self._degrees), self._words), dtype=np.uint64)
        row_offsets = np.repeat(
            np.arange(0, bitsets.size, self._words, dtype=np.uint32), self._degrees
        )
        return (
            bitsets,
            row_offsets + self.neighbours // _WORD_BITS,
            self.neighbours.astype(np.uint8) & _WORD_BITS - 1,
        )

    def _lists(self, values: np.ndarray) -> list[np.ndarray]:
        return np.split(values, np.cumsum(self._degrees)[:-1])

    def _by_busier_end(self) -> Iterator[tuple[int, np.ndarray, list[int]]]:
        """Group edges by their higher-degree endpoint, as ``(vertex, edge indices, opposite endpoints)``."""
        src, dst = self._one, self._other
        higher, lower = np.where(
            self._degrees[src] >= self._degrees[dst], [src, dst], [dst, src]
        )
        return (
            (vertex, edges, lower[edges].tolist())
            for vertex, edges in _group_indices_by_value(higher).items()
        )


def _pairs(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[_StripPair]:
    for batch in batches:
        yield from (
            _StripPair(dict(zip(batch.schema.names, row)), count)
            for row in zip(*batch.columns)
        )


def _count_shared_bits(
    bitsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(left), dtype=np.int64)
    chunk_size = max(1, _WORDS_PER_CHUNK // bitsets.shape[1])
    for start in range(0, len(left), chunk_size):
        words = bitsets.take(left[start : start + chunk_size], axis=0)
        words &= bitsets.take(right[start : start + chunk_size], axis=0)
        counts[start : start + chunk_size] = np.einsum(
            "ij->i", np.bitwise_count(words).astype(np.uint32)
        )
    return counts


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to its indices. Most bounds equal the maximum, so it is left out of the sort."""
    is_max = values == values.max(initial=0)
    non_max_indices = np.flatnonzero(~is_max)
    order = non_max_indices[
        np.argsort(_downcast(values[non_max_indices]), kind="stable")
    ]
    runs = [
        *np.split(order, np.flatnonzero(np.diff(values[order])) + 1),
        np.flatnonzero(is_max),
    ]
    return {int(values[run[0]]): run for run in runs if len(run)}


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<"), copy=False
    )


def _pack_row(**values: int | np.ndarray) -> pa.RecordBatch:
    """Build a one-row batch, serialising each array at its narrowest width, with that width as the last byte."""

    def serialise(array: np.ndarray) -> bytes:
        return array.tobytes() + bytes([array.itemsize])

    cells = (
        value if isinstance(value, int) else serialise(_downcast(value))
        for value in values.values()
    )
    return pa.record_batch([[cell] for cell in cells], names=list(values))


def _unpack_cells(*cells: pa.Scalar) -> np.ndarray:
    """Deserialise the non-null packed cells and concatenate them into one array."""
    buffers = (
        np.frombuffer(cell.as_buffer(), dtype=np.uint8)
        for cell in cells
        if cell.is_valid
    )
    return np.concatenate(
        [
            np.empty(0, np.uint8),
            *(buffer[:-1].view(f"<u{buffer[-1]}") for buffer in buffers),
        ]
    )
