"""Vectorized byte and token operations on batches of texts, avoiding a Python object per token."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trusswork.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mix64,
    counts_to_offsets,
    batch_slices,
    ragged_indices,
)

# Token character classes: anything except ASCII whitespace, or anything except non-alphanumeric ASCII.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Small enough for each step's temporary arrays to fit in the CPU cache.
TEXT_BATCH_BYTES = 256 * 1024

_ROW_BYTES = 16
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


def byte_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def text_batch_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return slices that batch a column by byte size, without splitting any text."""
    return batch_slices(byte_sizes(texts) + _ROW_BYTES, max_bytes)


@dataclass(frozen=True)
class ConcatenatedTexts:
    """Texts concatenated into one UTF-8 buffer, each followed by a space. Nulls are treated as empty."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> ConcatenatedTexts:
        offsets = counts_to_offsets(byte_sizes(texts) + 1)
        values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(b" ".join([*values, b""]), offsets[:-1], offsets[1:] - 1)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray(len(data), dtype="<u8", buffer=data + bytes(8), strides=(1,))


def span_hashes(
    uint64_windows: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Hash fixed-size spans of at least eight bytes, given the :func:`sliding_uint64` view of the data."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for offset in [*range(0, size - 8, 8), size - 8]:
        hashes = mix64(hashes + uint64_windows[starts + offset])
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, in order, with ASCII letters lowercased."""

    data: bytes
    inside: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, char_class: str) -> TokenizedTexts:
        """Tokenize into maximal runs of ``char_class``, which must match every non-ASCII byte."""
        concatenated = ConcatenatedTexts.of(texts)
        lookup_table = bytearray(256)
        for byte in b"".join(re.findall(f"{char_class}+".encode(), bytes(range(256)))):
            lookup_table[byte] = 1
        token_mask = np.frombuffer(
            concatenated.data.translate(lookup_table), dtype=bool
        )
        starts, ends = (
            np.flatnonzero(np.diff(token_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        counts = np.diff(np.searchsorted(starts, concatenated.ends), prepend=0)
        return cls(concatenated.data.lower(), token_mask, starts, ends - starts, counts)

    def values(self) -> pa.BinaryArray:
        return to_binary_array(
            self.sizes, np.frombuffer(self.data, dtype=np.uint8)[self.inside]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, covering all of its bytes."""
        uint64_windows = sliding_uint64(self.data)
        hashes = mix64(
            uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.sizes, 8)]
        )
        long_tokens = np.flatnonzero(self.sizes > 8)
        rows, chunk_idx = ragged_indices((self.sizes[long_tokens] - 1) // 8)
        token_idx = long_tokens[rows]
        offsets = 8 * (chunk_idx + 1)
        chunks = (
            uint64_windows[self.starts[token_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.sizes[token_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            token_idx,
            mix64(chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix64(hashes + self.sizes.astype(np.uint64))
