"""Compute the leading eigenpairs of a symmetric matrix by spectrum slicing.

By Sylvester's law of inertia, ``A - shift = L D L'`` has as many positive pivots as ``A`` has eigenvalues
above the shift. Bisection on that count isolates an eigenvalue, Rayleigh quotient iteration converges to
it cubically, and two final inertia counts verify that it has the requested index (Parlett, "The Symmetric
Eigenvalue Problem", chapters 3 and 4). The matrix is first reduced to tridiagonal form, which preserves
its inertia at every shift and lets each factorization run in linear time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_EPSILON = float(np.finfo(float).eps)
_MIN_PIVOT = 1e-150
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, their unit eigenvectors as columns, and their iteration counts.

    Inertia counts verify that each value is within ``margin`` of the true eigenvalue at that index.
    """

    values: np.ndarray
    vectors: np.ndarray
    iterations: tuple[int, ...]
    margin: float


def leading_eigenpairs(matrix: np.ndarray, count: int) -> Eigenpairs:
    """Return up to ``count`` leading eigenpairs whose eigenvalues are positive beyond rounding error.

    A repeated eigenvalue gets orthogonal eigenvectors. Each vector's largest-magnitude entry is positive.
    """
    size = len(matrix)
    scale = np.abs(matrix).sum(axis=1).max(initial=0.0)
    if not math.isfinite(scale):
        raise OverflowError("the matrix has entries beyond double precision")
    if not scale:
        return Eigenpairs(np.zeros(0), np.zeros((size, 0)), (), 0.0)

    tridiagonal, reflectors = TridiagonalMatrix.of(matrix / scale)
    margin = 32 * size * _EPSILON
    values = []
    vectors = np.zeros((size, 0))
    iterations = []
    for k in range(1, min(count, tridiagonal.count_above(2 * margin)) + 1):
        value, vector, n_iter = _refine_eigenpair(tridiagonal, k, vectors)
        if (
            not tridiagonal.count_above(value + margin)
            < k
            <= tridiagonal.count_above(value - margin)
        ):
            raise ArithmeticError(
                f"the inertia counts do not confirm eigenvalue number {k}"
            )
        values = [*values, value]
        vectors = np.c_[vectors, vector]
        iterations = [*iterations, n_iter]

    for reflector in reversed(reflectors):
        vectors[-len(reflector) :] -= 2 * np.outer(
            reflector, reflector @ vectors[-len(reflector) :]
        )
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return Eigenpairs(
        scale * np.minimum.accumulate(values),
        vectors,
        tuple(iterations),
        scale * margin,
    )


@dataclass(frozen=True)
class TridiagonalMatrix:
    """A symmetric tridiagonal matrix with norm at most 1. ``beside`` holds the off-diagonal entries."""

    diagonal: np.ndarray
    beside: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> tuple[TridiagonalMatrix, list[np.ndarray]]:
        """Tridiagonalize a matrix. Also returns the unit Householder vectors, without leading zeros."""
        work, reflectors = matrix.copy(), []
        for step in range(1, len(work) - 1):
            column = work[step:, step - 1]
            submatrix = work[step:, step:]
            if np.linalg.norm(column[1:]) > _EPSILON**2:
                reflector = column.copy()
                column[0] = -math.copysign(np.linalg.norm(reflector), reflector[0])
                reflector[0] -= column[0]
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix -= np.c_[2 * reflector, 2 * update] @ np.stack(
                    [update, reflector]
                )
                reflectors.append(reflector)
        return cls(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above ``shift`` from the positive pivots of the shifted matrix."""
        count, pivot = 0, 1.0
        for entry, off_diagonal_sq in zip(
            (self.diagonal - shift).tolist(), [0.0, *(self.beside**2).tolist()]
        ):
            pivot = entry - off_diagonal_sq / pivot
            if abs(pivot) < _MIN_PIVOT:
                pivot = -_MIN_PIVOT
            count += pivot > 0
        return count

    def times(self, vector: np.ndarray) -> np.ndarray:
        upper_terms = np.r_[self.beside * vector[1:], 0]
        lower_terms = np.r_[0, self.beside * vector[:-1]]
        return self.diagonal * vector + upper_terms + lower_terms

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system with partial pivoting, since it is nearly singular by design."""
        diagonal = (self.diagonal - shift).tolist()
        rhs_values = rhs.tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        upper, row = [], (diagonal[0], off_diagonal[0], 0.0, rhs_values[0])
        for next_row in zip(
            off_diagonal, diagonal[1:], off_diagonal[1:], rhs_values[1:]
        ):
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            upper.append(row)
            factor = next_row[0] / row[0] if row[0] else 0.0
            first, second, value = (
                next_entry - factor * entry
                for entry, next_entry in zip(row[1:], next_row[1:])
            )
            row = (first, second, 0.0, value)

        solution = [0.0, 0.0]
        for pivot, first, second, value in reversed([*upper, row]):
            pivot = math.copysign(max(abs(pivot), _EPSILON), pivot)
            solution.append(
                (value - first * solution[-1] - second * solution[-2]) / pivot
            )
        return np.array(solution[:1:-1])


def _bracket_eigenvalue(tridiagonal: TridiagonalMatrix, k: int) -> tuple[float, float]:
    """Return an interval isolating the k-th largest eigenvalue, or its numerically inseparable cluster."""
    low = -2.0
    high = 2.0
    n_above_low = len(tridiagonal.diagonal)
    n_above_high = 0
    while n_above_low - n_above_high > 1 and high - low > 4 * _EPSILON:
        mid = (low + high) / 2
        if (n_above := tridiagonal.count_above(mid)) >= k:
            low, n_above_low = mid, n_above
        else:
            high, n_above_high = mid, n_above
    return low, high


def _refine_eigenpair(
    tridiagonal: TridiagonalMatrix, k: int, prev_vectors: np.ndarray
) -> tuple[float, np.ndarray, int]:
    """Run bracketed Rayleigh quotient iteration, orthogonalizing against ``prev_vectors``.

    Each iteration also bisects the bracket, and falls back to its midpoint if the quotient is outside it.
    One extra iteration runs after the tolerance is first met, to reduce the error to rounding level.
    """
    low, high = _bracket_eigenvalue(tridiagonal, k)
    tolerance = 16 * len(tridiagonal.diagonal) * _EPSILON
    vector = np.random.default_rng(k).standard_normal(len(tridiagonal.diagonal))
    quotient, prev_converged = math.inf, False
    for iteration in range(1, _MAX_ITERATIONS + 1):
        mid = (low + high) / 2
        low, high = (mid, high) if tridiagonal.count_above(mid) >= k else (low, mid)
        # Perturb the shift: exactly at a repeated eigenvalue, rounding may favor an eigenvector already found.
        shift = (
            quotient if low <= quotient <= high else (low + high) / 2
        ) + tolerance / 4
        vector = tridiagonal.solve(shift, vector)
        for _ in range(2):
            vector -= prev_vectors @ (prev_vectors.T @ vector)
            vector /= np.linalg.norm(vector)
        product = tridiagonal.times(vector)
        quotient = float(vector @ product)
        converged = np.linalg.norm(product - quotient * vector) <= tolerance
        if converged and prev_converged:
            return quotient, vector, iteration
        prev_converged = converged
    raise ArithmeticError(f"eigenvalue number {k} did not converge")
