"""Task-local union-find over edges, for connected components and spanning forests."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from trusswork.functions.blocks import BATCH_ROWS, RankedKeys, blocks, spans
from trusswork.functions.memory import apply_sequentially, releases_memory


@releases_memory
def local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each block of edges ``(src, dst)`` to ``(id, root)``, the smallest id in the block-local component.

    Columns before ``src`` and ``dst`` identify the graph, and also come first in the output.
    """
    yield from apply_sequentially(_find_block_roots, blocks(batches))


@releases_memory
def first_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest: the edges ``(src, dst)`` whose endpoints are not connected by earlier rows."""
    for edges in blocks(batches, most_bytes=sys.maxsize):
        ranks = _ends(edges).ranks
        (left, right), num_vertices = np.split(ranks, 2), ranks.max() + 1
        edge_indices = np.arange(len(edges))
        in_forest = np.zeros(len(edges), dtype=bool)
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            edge_indices = edge_indices[roots_differ]
            first_edge = np.full(num_vertices, len(left))
            np.minimum.at(
                first_edge, np.r_[left, right], np.tile(np.arange(len(left)), 2)
            )
            selected = np.unique(first_edge[first_edge < len(left)])
            in_forest[edge_indices[selected]] = True
            roots = _union_find_roots(left[selected], right[selected], num_vertices)
            left, right = roots[left], roots[right]
        yield from edges.filter(in_forest).to_batches(BATCH_ROWS)


def _ends(edges: pa.Table, by: Sequence[str] = ()) -> RankedKeys:
    return RankedKeys(
        (edges.select([*by, endpoint]) for endpoint in ("src", "dst")), [*by, "id"]
    )


def _find_block_roots(block: pa.Table) -> Iterator[pa.RecordBatch]:
    endpoints = _ends(block, by=block.column_names[:-2])
    roots = _union_find_roots(*np.split(endpoints.ranks, 2), endpoints.ranks.max() + 1)
    vertices = endpoints.distinct()
    for span in spans(len(roots)):
        yield from vertices[span].append_column(
            "root", vertices["id"].take(roots[span])
        ).to_batches()


def _union_find_roots(
    left: np.ndarray, right: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Run vectorised union-find: link larger roots to smaller ones, compress paths, and repeat."""
    parent = np.arange(num_vertices, dtype=left.dtype)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent
