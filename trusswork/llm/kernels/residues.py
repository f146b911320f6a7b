"""Exact integer inner products from float32 matrix multiplication, using a residue number system.

Modulo a prime below 256, every centered residue is in [-125, 125], so a sum of 256 products stays well
below 2**24, where float32 starts to round. The signed product is reconstructed from its residues modulo
several such primes, using the Chinese remainder theorem in the mixed-radix form of Garner (1959).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The largest primes below 256. Their product exceeds 2**64.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
MAX_SCORE = 2**63 - 2

_SLAB_COMPONENTS = 256


class ResidueSlab(NamedTuple):
    """A block of dimensions: the ``rows`` long enough to include any, and one residue matrix per prime."""

    rows: np.ndarray
    residues: list[np.ndarray]


def select_primes(bound: int) -> tuple[int, ...]:
    """Return the fewest primes that uniquely represent every score from ``-bound`` to ``bound``."""
    if bound > MAX_SCORE:
        raise OverflowError(
            f"inner products may reach {bound:.3g}, beyond 64 bits; quantise more coarsely"
        )
    return next(
        PRIMES[:n]
        for n in range(1, len(PRIMES) + 1)
        if math.prod(PRIMES[:n]) > 2 * bound
    )


def to_residue_slabs(vectors: pa.ListArray, primes: Sequence[int]) -> list[ResidueSlab]:
    """Reduce integer vectors modulo each prime, in slabs so one very long vector does not inflate the rest."""
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    values = vectors.flatten().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    slabs = []
    for start_dim in range(0, lengths.max(initial=0), _SLAB_COMPONENTS):
        rows = np.flatnonzero(lengths > start_dim)
        dims = np.arange(start_dim, min(start_dim + _SLAB_COMPONENTS, lengths.max()))
        matrix = values.take(starts[rows, None] + dims, mode="clip") * (
            dims < lengths[rows, None]
        )
        slabs.append(
            ResidueSlab(
                rows,
                [
                    _center_residues((matrix % prime).astype(np.float32), prime)
                    for prime in primes
                ],
            )
        )
    return slabs


def filter_slabs(slabs: Sequence[ResidueSlab], mask: np.ndarray) -> list[ResidueSlab]:
    """Filter the slabs to the vectors selected by ``mask`` and reindex their rows."""
    new_indices = np.cumsum(mask) - 1
    slab_masks = [(slab, mask[slab.rows]) for slab in slabs]
    return [
        ResidueSlab(
            new_indices[slab.rows[row_mask]],
            [matrix[row_mask] for matrix in slab.residues],
        )
        for slab, row_mask in slab_masks
        if row_mask.any()
    ]


def inner_products(
    left: Sequence[ResidueSlab],
    right: Sequence[ResidueSlab],
    shape: tuple[int, int],
    primes: Sequence[int],
) -> np.ndarray:
    """Compute the exact 64-bit inner product of every pair of left and right vectors."""
    digits: list[np.ndarray] = []
    for i, prime in enumerate(primes):
        digit = np.zeros(shape, dtype=np.float32)
        for left_slab, right_slab in zip(left, right):
            width = min(left_slab.residues[i].shape[1], right_slab.residues[i].shape[1])
            product = (
                left_slab.residues[i][:, :width] @ right_slab.residues[i][:, :width].T
            )
            cells = (
                ...
                if product.shape == shape
                else np.ix_(left_slab.rows, right_slab.rows)
            )
            digit[cells] = _center_residues(digit[cells] + product, prime)
        for prev_digit, radix in zip(digits, primes):
            digit = _center_residues(
                (digit - prev_digit) * pow(radix, -1, prime), prime
            )
        digits.append(digit)

    # The digits are centered on zero, so negative scores need no special handling.
    scores = digits.pop().astype(np.int64)
    while digits:
        scores *= primes[len(digits) - 1]
        scores += digits.pop().astype(np.int8)
    return scores


def _center_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce integer values below 2**22 to their zero-centered residues, in place."""
    values -= np.rint(values / prime) * prime
    return values
