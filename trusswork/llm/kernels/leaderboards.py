"""Streaming top-k selection over multiple score windows."""

from __future__ import annotations

import numpy as np

NO_SCORE = np.iinfo(np.int64).min


class WindowedTopK:
    """Track the ``size`` highest scores in each inclusive window from ``low`` to ``high``.

    Candidates must arrive in ascending id order. Ties go to the earlier candidate, so a full buffer
    accepts only strictly higher scores, and duplicates cost just one comparison each.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int) -> None:
        self._low = low.copy()
        self._high = high
        self._size = size
        self.scores = np.full((len(low), size), NO_SCORE)
        self.ids = np.zeros((len(low), size), dtype=np.int64)

    def offer(
        self, window_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge one row of ``scores`` into each given window's top k. :data:`NO_SCORE` excludes a candidate."""
        in_window = (scores >= self._low[window_indices, None]) & (
            scores <= self._high[window_indices, None]
        )
        counts = np.count_nonzero(in_window, axis=1)
        if (over_capacity := counts > self._size).any():
            in_window[over_capacity] = self._highest(
                np.where(in_window[over_capacity], scores[over_capacity], NO_SCORE)
            )
        rows, columns = np.divmod(np.flatnonzero(in_window), scores.shape[1])
        slots = self._size + np.arange(len(rows)) - np.searchsorted(rows, rows)

        padding = np.full((len(window_indices), self._size), NO_SCORE)
        all_scores = np.hstack([self.scores[window_indices], padding])
        all_ids = np.hstack([self.ids[window_indices], padding])
        all_scores[rows, slots], all_ids[rows, slots] = (
            scores[rows, columns],
            ids[columns],
        )
        order = np.argsort(~all_scores, axis=1, kind="stable")[:, : self._size]
        self.scores[window_indices] = np.take_along_axis(all_scores, order, axis=1)
        self.ids[window_indices] = np.take_along_axis(all_ids, order, axis=1)
        self._low[window_indices] = np.maximum(
            self._low[window_indices], self.scores[window_indices, -1] + 1
        )

    def _highest(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the top ``size`` scores in each row, breaking ties by lowest column index."""
        kth_score = np.partition(scores, -self._size, axis=1)[:, [-self._size]]
        above = scores > kth_score
        tied = scores == kth_score
        return above | (
            tied
            & (tied.cumsum(axis=1) <= self._size - above.sum(axis=1, keepdims=True))
        )
