"""Prefix-free parsing, and suffix sorting based on the parse.

Follows Boucher et al., "Prefix-free parsing for building big BWTs" (2019). Triggers are the closed
syncmers of Edgar (2021), which are dense enough that every window contains a complete trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trusswork.functions.blocks import dense_ranks
from trusswork.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    to_fixed_size_binary,
    run_start_mask,
    factorize,
    counts_to_offsets,
    ragged_indices,
)
from trusswork.llm.kernels.texts import (
    TEXT_BATCH_BYTES,
    ConcatenatedTexts,
    sliding_uint64,
)

_HASHED_BYTES = 5
_ROLLING_FACTOR = np.uint64((int(GOLDEN_RATIO_64) << 8 * (8 - _HASHED_BYTES)) % 2**64)


@dataclass(frozen=True)
class PrefixFreeParse:
    """A parse for comparing suffixes by their first ``window`` bytes.

    A phrase spans from one trigger to the end of the next. Its *head* is the bytes between the two
    trigger starts, and its *tail* is the start of the following parse suffix. Head, closing trigger
    and tail form a *context*: a row of bytes with the trigger in the middle, head and tail zero-padded,
    and their lengths in the last two bytes. Each window is contained in its first trigger's context.
    """

    window: int

    def __post_init__(self) -> None:
        if not 10 <= self.window <= 500:
            raise ValueError("the length of a repeat must be from 10 to 500 bytes")

    @property
    def trigger(self) -> int:
        return (self.window + _HASHED_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """The number of bytes in a window outside its trigger."""
        return self.window - self.trigger

    def phrases(
        self, texts: ConcatenatedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the closing trigger position, head length and tail length of phrases with a full window."""
        positions = self._triggers(texts.data)
        rows = texts.rows_at(positions)
        head_lens = np.minimum(
            np.diff(positions, prepend=-1) - 1, positions - texts.starts[rows]
        ).clip(max=self.reach)
        tail_lens = (texts.ends[rows] - positions - self.trigger).clip(max=self.reach)
        has_window = head_lens + tail_lens >= self.reach
        return positions[has_window], head_lens[has_window], tail_lens[has_window]

    def contexts(
        self,
        data: bytes,
        positions: np.ndarray,
        head_lens: np.ndarray,
        tail_lens: np.ndarray,
    ) -> np.ndarray:
        padded = np.frombuffer(
            bytes(self.reach) + data + bytes(self.window + 2), dtype=np.uint8
        )
        contexts = sliding_window_view(padded, self.reach + self.window + 2)[positions]
        prefix_masks = np.tri(self.reach + 1, self.reach, -1, dtype=np.uint8)
        contexts[:, : self.reach] *= prefix_masks[:, ::-1][head_lens]
        contexts[:, self.window : -2] *= prefix_masks[tail_lens]
        contexts[:, -2], contexts[:, -1] = head_lens, tail_lens
        return contexts

    @staticmethod
    def sizes(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the head and tail lengths of each context."""
        return contexts[:, -2].astype(np.int64), contexts[:, -1].astype(np.int64)

    def suffix_array(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the windows of the given contexts lexicographically.

        Phrase suffixes are prefix-free, so windows sort by dictionary rank, with ties broken by parse
        suffix rank. Returns, in sorted order, each window's context index, how many bytes before the
        trigger it starts, and whether it differs from the previous window.
        """
        head_lens, tail_lens = self.sizes(contexts)
        phrase_ids, first_rows = factorize(
            to_fixed_size_binary(np.c_[contexts[:, : self.window], contexts[:, -2]])
        )
        dictionary_ranks = self._dictionary_ranks(
            contexts[first_rows, : self.window], head_lens[first_rows]
        )
        parse_ranks = dense_ranks(to_fixed_size_binary(contexts[:, self.reach : -2]))

        rows, offsets = ragged_indices(head_lens + tail_lens - self.reach + 1)
        prefix_lens = head_lens[rows] - offsets
        suffix_ranks = dictionary_ranks[
            counts_to_offsets(head_lens[first_rows] + 1)[phrase_ids[rows]] + prefix_lens
        ]
        order = np.argsort(suffix_ranks * len(contexts) + parse_ranks[rows])
        rows = rows[order]
        prefix_lens = prefix_lens[order]
        is_run_start = run_start_mask(suffix_ranks[order])

        ties = np.flatnonzero(~is_run_start)
        tail_bytes = contexts[:, self.window : -2]
        in_window = np.arange(self.reach) < (self.reach - prefix_lens[ties])[:, None]
        is_run_start[ties] = (
            (tail_bytes[rows[ties]] != tail_bytes[rows[ties - 1]]) & in_window
        ).any(axis=1)
        return rows, prefix_lens, is_run_start

    def _dictionary_ranks(
        self, phrases: np.ndarray, head_lens: np.ndarray
    ) -> np.ndarray:
        """Rank the phrase suffixes that contain the closing trigger, listed by phrase, shortest first."""
        phrase_ids, prefix_lens = ragged_indices(head_lens + 1)
        suffixes = sliding_window_view(
            np.pad(phrases, ((0, 0), (0, self.reach))), self.window, axis=1
        )
        return dense_ranks(
            to_fixed_size_binary(suffixes[phrase_ids, self.reach - prefix_lens])
        )

    def _triggers(self, data: bytes) -> np.ndarray:
        """Find closed syncmers: substrings whose minimum rolling hash is at the first or last position."""
        uint64_windows = sliding_uint64(data)
        span = self.trigger - _HASHED_BYTES + 1
        positions = [np.empty(0, dtype=np.int64)]
        for start in range(0, len(data) - span + 1, TEXT_BATCH_BYTES):
            products = (
                uint64_windows[start : start + TEXT_BATCH_BYTES + span - 1]
                * _ROLLING_FACTOR
            )
            minima = hashes = (products >> np.uint64(32)).astype(np.uint32)
            width = 1
            while width < span:
                step = min(width, span - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            is_syncmer = (minima == hashes[: len(minima)]) | (
                minima == hashes[span - 1 :]
            )
            positions.append(start + np.flatnonzero(is_syncmer))
        return np.concatenate(positions)
