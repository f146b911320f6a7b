"""Array utilities shared by the kernels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd number nearest to 2**64 divided by the golden ratio, and the SplitMix64 multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * multiplier
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, given consecutive run lengths."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), dtype=bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def batch_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight up to ``max_weight``. An oversized item gets its own slice."""
    cumulative_weights = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def lists(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_binary_array(sizes: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Split the bytes of ``data`` into Arrow binary values of the given sizes."""
    buffers = [
        None,
        pa.array(counts_to_offsets(sizes), pa.int32()).buffers()[1],
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def to_fixed_size_binary(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    """Convert the rows of a byte matrix to fixed-size binary values that Arrow can hash and sort."""
    data = pa.py_buffer(np.ascontiguousarray(matrix).ravel())
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), [None, data])


def factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in order of appearance. Return each element's code and each code's first index."""
    codes = values.dictionary_encode().indices.to_numpy()
    return codes, np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
