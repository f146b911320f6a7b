"""Bitset intersection of endpoint neighbourhoods for a tile's edges, 64 vertices per word.

Each tile row holds an edge ``src < dst``, the colours of its endpoints, and the ``third`` colour to
search for common neighbours. Columns before ``src`` are grouping keys that identify the graph.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from trusswork.functions.blocks import BATCH_ROWS, RankedKeys, groups, spans
from trusswork.functions.memory import apply_sequentially, releases_memory

_WORD_BITS = 64
# Number of words intersected per chunk. Each word can produce up to 64 triangles.
_WORDS_PER_CHUNK = 2**15


@releases_memory
def tile_triangles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(home, a, b, c)`` for each edge ``(a, b)`` and common neighbour ``c > b`` of the third colour."""
    yield from apply_sequentially(_enumerate_triangles, groups(batches, "tile"))


def _enumerate_triangles(tile: pa.Table) -> Iterator[pa.RecordBatch]:
    bitsets = _NeighbourBitsets(tile)
    base_edges = tile.select([*bitsets.by, "home", "src", "dst"]).rename_columns(
        [*bitsets.by, "home", "a", "b"]
    )
    for edge_idx, word_offsets, words in bitsets.intersections():
        for span in spans(len(words), BATCH_ROWS // _WORD_BITS):
            set_bits = np.flatnonzero(
                np.unpackbits(
                    words[span].astype("<u8").view(np.uint8), bitorder="little"
                )
            )
            word_idx, bit_idx = np.divmod(set_bits, _WORD_BITS)
            base_idx = edge_idx[span][word_idx]
            neighbours = bitsets.vertex_at[
                word_offsets[span][word_idx] * _WORD_BITS + bit_idx
            ]
            is_larger = neighbours > bitsets.dst[base_idx]
            triangles = base_edges.take(base_idx[is_larger]).append_column(
                "c", bitsets.ids.take(neighbours[is_larger])
            )
            yield from filter(len, triangles.to_batches())


class _NeighbourBitsets:
    """Sparse adjacency bitsets per vertex and colour, omitting zero words. Vertices are indexed in id order."""

    def __init__(self, tile: pa.Table) -> None:
        self.by = tile.column_names[: tile.column_names.index("src")]
        endpoints = RankedKeys(
            (tile.select([*self.by, endpoint]) for endpoint in ("src", "dst")),
            [*self.by, "id"],
        )
        self.ids, (self.src, self.dst) = endpoints.distinct()[
            "id"
        ].combine_chunks(), np.split(endpoints.ranks, 2)
        num_vertices = len(self.ids)

        colours, third_colours = (
            np.empty(num_vertices, dtype=np.int64),
            tile["third"].to_numpy(),
        )
        colours[self.src], colours[self.dst] = tile["src_colour"], tile["dst_colour"]
        unique_colours = np.union1d(colours, tile["third"].unique())
        colours, self._third = (
            unique_colours.searchsorted(values).astype(np.int8)
            for values in (colours, third_colours)
        )
        # Vertices with the same minimum neighbour tend to share others, so grouping them packs words densely.
        min_neighbours = np.arange(num_vertices, dtype=np.int32)
        np.minimum.at(min_neighbours, self.dst, self.src)
        self.vertex_at = np.lexsort((min_neighbours, colours))

        # Encode each directed edge as a bit offset into the concatenation of all bitsets.
        self._width = num_vertices // _WORD_BITS + 1
        bits_per_set = np.int64(self._width * _WORD_BITS)
        vertex_offsets = colours * bits_per_set + np.argsort(self.vertex_at)
        edge_offsets = endpoints.ranks * (3 * bits_per_set)
        edge_offsets[: len(tile)] += vertex_offsets[self.dst]
        edge_offsets[len(tile) :] += vertex_offsets[self.src]
        edge_offsets.sort()
        bit_idx = edge_offsets.astype(np.uint8) % _WORD_BITS
        edge_offsets //= _WORD_BITS
        word_starts = np.flatnonzero(np.r_[True, edge_offsets[1:] != edge_offsets[:-1]])
        self._keys = edge_offsets[word_starts]
        del edge_offsets
        self._words = np.bitwise_or.reduceat(
            np.left_shift(1, bit_idx, dtype=np.uint64), word_starts
        )
        self._starts = np.searchsorted(
            self._keys, np.arange(3 * num_vertices + 1) * self._width
        )

    def intersections(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(edge indices, word offsets, words)`` for the non-zero words of common neighbours."""
        word_counts = np.diff(self._starts)
        for span in spans(len(self.src)):
            yield from self._intersections(span, word_counts)

    def _intersections(
        self, span: slice, word_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        src_sets, dst_sets = (
            3 * endpoint[span].astype(np.int64) + self._third[span]
            for endpoint in (self.src, self.dst)
        )
        shorter, longer = np.where(
            word_counts[src_sets] <= word_counts[dst_sets],
            [src_sets, dst_sets],
            [dst_sets, src_sets],
        )
        offsets = np.cumsum(word_counts[shorter]) - word_counts[shorter]
        for chunk in np.split(
            np.arange(len(src_sets)),
            np.flatnonzero(np.diff(offsets // _WORDS_PER_CHUNK)) + 1,
        ):
            edge_idx = np.repeat(chunk, word_counts[shorter[chunk]])
            probe_idx = (
                self._starts[shorter[edge_idx]]
                + offsets[chunk[0]]
                + np.arange(len(edge_idx))
                - offsets[edge_idx]
            )
            lookup_keys = (
                self._keys[probe_idx]
                + (longer[edge_idx] - shorter[edge_idx]) * self._width
            )
            match_idx = np.searchsorted(self._keys, lookup_keys).clip(
                max=len(self._keys) - 1
            )
            words = self._words[probe_idx] & self._words[match_idx]
            has_overlap = (self._keys[match_idx] == lookup_keys) & (words > 0)
            yield span.start + edge_idx[has_overlap], lookup_keys[
                has_overlap
            ] % self._width, words[has_overlap]
