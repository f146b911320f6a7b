"""Shingle sets and prefix-filter signatures. Any two similar sets share at least one signature.

The signatures follow Wang et al., "Local similarity search for unstructured text" (2016).
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from trusswork.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    counts_to_offsets,
    ragged_indices,
    run_boundaries,
)
from trusswork.llm.kernels.texts import NON_SPACE, TokenizedTexts, text_batch_slices

# Use one class of frequent tokens per 6 to 12 tokens of required overlap. A prefix then has only a
# few tokens per class, so the number of pairs grows linearly with the set size.
_OVERLAP_PER_CLASS = 6


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
    tokens, sizes = zip(
        *(
            _hash_shingles(TokenizedTexts.of(texts[batch], NON_SPACE), width)
            for batch in text_batch_slices(texts)
        )
    )
    return np.concatenate(tokens), np.concatenate(sizes)


def prefix_signatures(
    tokens: np.ndarray, doc_freqs: np.ndarray, threshold: Fraction, freq_cutoff: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the prefix signatures of one sorted set, given each token's document frequency.

    Tokens are taken rarest first, until a set that shares no signature cannot meet the threshold.
    A rare token is its own signature, unless it is unique to this set. Frequent tokens are paired.
    Also returns each signature's overlap bound: the maximum overlap with a set sharing no earlier one.
    """
    size = len(tokens)
    prefix_len = size - math.ceil(threshold * size) + 1
    n_unique = np.count_nonzero(doc_freqs == 1)
    n_rare = min(prefix_len, np.count_nonzero(doc_freqs < freq_cutoff))
    if not size or n_unique >= prefix_len:
        return tokens[:0], np.empty(0, dtype=np.int64)

    tokens = tokens[np.argsort(doc_freqs, kind="stable")]
    signatures = [tokens[n_unique:n_rare]]
    misses = [np.arange(n_unique, n_rare)]
    if n_rare < prefix_len:
        # Two sets match at the smaller set's size level, so also emit signatures for the lower levels.
        for level in range(
            _size_level(math.ceil(threshold * size), threshold),
            _size_level(size, threshold) + 1,
        ):
            pair_signatures, pair_misses = _token_pair_signatures(
                tokens[n_rare:], level, prefix_len - n_rare
            )
            signatures.append(pair_signatures)
            misses.append(n_rare + pair_misses)
    return np.concatenate(signatures), size - np.concatenate(misses)


def _hash_shingles(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    # Zero-pad each text so that one with fewer than ``width`` words still produces a shingle.
    padded = np.insert(words.hashes(), np.repeat(np.cumsum(words.counts), width - 1), 0)
    n_windows = len(padded) - width + 1
    rolling_hashes = np.zeros(n_windows, dtype=np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64 + padded[offset : offset + n_windows]
        )

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    rows, positions = ragged_indices(counts)
    tokens = mix64(
        rolling_hashes[counts_to_offsets(words.counts + width - 1)[rows] + positions]
    )
    for row_tokens in np.split(tokens, np.cumsum(counts)):
        row_tokens.sort()
    distinct_mask = run_start_mask(rows, tokens)
    return tokens[distinct_mask], np.bincount(
        rows[distinct_mask], minlength=len(counts)
    )


def _size_level(size: int, threshold: Fraction) -> int:
    return (math.ceil(threshold * size) // _OVERLAP_PER_CLASS).bit_length()


def _token_pair_signatures(
    tokens: np.ndarray, level: int, required_misses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash same-class prefix token pairs, each with the minimum tokens missed if no earlier pair matches.

    Another set can contain one token per class without sharing a pair, so the prefix is extended by
    that many tokens. Level 0 sets are too small for this and use single-token signatures.
    """
    if not level:
        return tokens[:required_misses], np.arange(required_misses)
    classes = tokens % np.uint64(2 ** (level - 1))
    class_order = np.argsort(classes, kind="stable")
    inverse_order = np.argsort(class_order)
    rank_in_class = ragged_indices(np.diff(run_boundaries(classes[class_order])))[1][
        inverse_order
    ]
    min_misses = np.cumsum(rank_in_class > 0)
    right_idx, offsets = ragged_indices(
        rank_in_class[: np.searchsorted(min_misses, required_misses) + 1]
    )
    left_idx = class_order[inverse_order[right_idx] - 1 - offsets]
    return (
        mix64(mix64(tokens[left_idx] + np.uint64(level)) + tokens[right_idx]),
        min_misses[right_idx] - 1,
    )
