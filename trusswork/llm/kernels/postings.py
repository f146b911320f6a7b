"""Positional posting lists for one corpus segment, and phrase search by posting list intersection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trusswork.functions.memory import release_memory
from trusswork.llm.kernels.arrays import (
    to_binary_array,
    counts_to_offsets,
    batch_slices,
    ragged_indices,
)
from trusswork.llm.kernels.texts import ALPHANUMERIC, TokenizedTexts, text_batch_slices

_INVALID_POSITION = 2**32 - 1
_CANDIDATE_BATCH_SIZE = 500_000


def build_inverted_index(
    texts: pa.ChunkedArray,
) -> tuple[np.ndarray, pa.BinaryArray, pa.BinaryArray]:
    """Return the token count per text, the distinct terms, and each term's sorted positions as uint32."""
    batches = (
        TokenizedTexts.of(texts[batch], ALPHANUMERIC)
        for batch in text_batch_slices(texts)
    )
    counts, values = zip(*((tokens.counts, tokens.values()) for tokens in batches))
    encoded = pa.chunked_array(values).dictionary_encode().combine_chunks()
    del values
    release_memory()
    keys = encoded.indices.to_numpy().astype(np.int64)
    byte_lengths = 4 * np.bincount(keys)
    keys <<= 32
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    return (
        np.concatenate(counts),
        encoded.dictionary,
        to_binary_array(byte_lengths, keys.astype("<u4")),
    )


@dataclass(frozen=True)
class PhraseTable:
    """The distinct token windows of a set of items, as rows of indices into ``terms``, padded with -1.

    The items containing window ``w`` are ``owners[owner_offsets[w]:owner_offsets[w + 1]]``.
    """

    terms: pa.BinaryArray
    windows: np.ndarray
    owners: np.ndarray
    owner_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> PhraseTable:
        tokens = TokenizedTexts.of(texts, ALPHANUMERIC)
        encoded = tokens.values().dictionary_encode()
        item_ids, window_starts = ragged_indices(
            np.maximum(tokens.counts - width + 1, tokens.counts > 0)
        )
        positions = (counts_to_offsets(tokens.counts)[item_ids] + window_starts)[
            :, None
        ] + np.arange(width)
        positions[np.arange(width) >= tokens.counts[item_ids, None]] = -1
        rows = np.append(encoded.indices.to_numpy(), np.int32(-1))[positions]
        windows, window_ids, counts = np.unique(
            rows, axis=0, return_inverse=True, return_counts=True
        )
        return cls(
            encoded.dictionary,
            windows,
            item_ids[np.argsort(window_ids.ravel())],
            counts_to_offsets(counts),
        )


@dataclass(frozen=True)
class PostingLists:
    """A segment's posting lists for the terms in a phrase table, as sorted keys ``term << 32 | position``."""

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, postings: pa.Table, phrases: PhraseTable) -> PostingLists:
        term_ids = (
            pc.index_in(postings["term"], value_set=phrases.terms)
            .to_numpy()
            .astype(np.int64)
        )
        order = np.argsort(term_ids)
        counts = np.zeros(len(phrases.terms), dtype=np.int64)
        counts[term_ids] = pc.binary_length(postings["positions"]).to_numpy() // 4
        positions = np.frombuffer(
            b"".join(postings["positions"].take(order).to_pylist()), dtype="<u4"
        )
        keys = np.repeat(np.arange(len(counts)), counts) << 32 | positions
        return cls(np.append(keys, np.iinfo(np.int64).max), counts_to_offsets(counts))

    def find(
        self, windows: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as window indices, start positions and exclusive end positions.

        A window matches wherever its terms occur in order, with at most ``slop`` intervening tokens
        in total. The shortest match is returned for each start position.
        """
        frequencies = np.append(np.diff(self.offsets), _INVALID_POSITION)[windows]
        candidates = np.flatnonzero(frequencies.min(axis=1) > 0)
        rarest_first = np.argsort(frequencies[candidates], axis=1)
        for batch in batch_slices(
            frequencies[candidates].min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            window_ids = candidates[batch]
            rows, starts = self._intersect(
                windows[window_ids], rarest_first[batch], slop
            )
            rows, starts, ends = self._walk(windows[window_ids], rows, starts, slop)
            yield window_ids[rows], starts, ends

    def _intersect(
        self, windows: np.ndarray, order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Derive candidate starts from the rarest term's postings, then filter by each remaining term."""
        rarest = windows[np.arange(len(windows)), order[:, 0]]
        rows, candidate_idx = ragged_indices(np.diff(self.offsets)[rarest] * (slop + 1))
        posting_idx, shifts = np.divmod(candidate_idx, slop + 1)
        starts = (
            (self.keys[self.offsets[rarest[rows]] + posting_idx] & _INVALID_POSITION)
            - order[rows, 0]
            - shifts
        )
        rows = rows[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in order.T[1:]:
            term_ids = windows[rows, offsets[rows]]
            expected = starts + offsets[rows]
            within_slop = (term_ids < 0) | (
                self._next(term_ids, expected) <= expected + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]
        return rows, starts

    def _walk(
        self, windows: np.ndarray, rows: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan each candidate term by term to verify the term order and find its end position."""
        ends = starts
        for offset, column in enumerate(windows.T):
            term_ids = column[rows]
            ends = np.where(term_ids < 0, ends, self._next(term_ids, ends) + 1)
            within_slop = ends - starts <= offset + 1 + (slop if offset else 0)
            rows = rows[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop]
        return rows, starts, ends

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or ``_INVALID_POSITION``."""
        next_keys = self.keys[
            np.searchsorted(self.keys, term_ids.astype(np.int64) << 32 | positions)
        ]
        return np.where(
            next_keys >> 32 == term_ids,
            next_keys & _INVALID_POSITION,
            _INVALID_POSITION,
        )
