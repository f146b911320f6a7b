"""Deduplicate substrings across documents using a suffix array built by prefix-free parsing.

Rolling-hash triggers split each text into phrases. Suffixes that share a full window also share its
first trigger, so the suffix array can be partitioned by trigger and each partition built independently:

1. Count the triggers. Suffixes with a unique trigger cannot match and do not need to be sorted.
2. Shuffle the remaining phrases by trigger, sending each distinct context once per batch. To avoid
   skew, phrases with a hot trigger are split into single windows and partitioned by window hash.
3. In each partition, combine the suffix arrays of the dictionary and the parse. Identical windows are
   then adjacent, and all except those in the earliest document are reported to their source blocks.
4. In each block, remove the reported spans from the texts.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trusswork.llm.kernels import arrays
from trusswork.llm.kernels.parcels import (
    PACKET_SCHEMA,
    BlockRouter,
    RecordType,
    concat_packets,
)
from trusswork.llm.kernels.prefix_free import PrefixFreeParse
from trusswork.llm.kernels.texts import ConcatenatedTexts, sliding_uint64, span_hashes
from trusswork.llm.text_blocks import BLOCK_BYTES, TextBlocks

_RESULT_SCHEMA = (
    "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
)
_SEND_BATCH_WINDOWS = 1_000_000
_SORT_BATCH_WINDOWS = 200_000

# The duplicate span of the context at block offset `place`. `start` and `end` are relative to that offset.
_REMOVAL_RECORDS = RecordType("cut", [("place", "i4"), ("start", "i2"), ("end", "i2")])
# A context that was not sent because it reuses the result of an identical one in the same document.
_DUPLICATE_RECORDS = RecordType("echo", [("place", "i4"), ("original", "i4")])


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    crowded: int = 2_000,
) -> DataFrame:
    """Remove all substrings of at least ``min_bytes`` that also occur in a document with a smaller ID.

    Returns one row per input row: the integer ID, ``n_bytes``, ``removed`` (maximal removed spans, as
    half-open UTF-8 byte ranges) and ``kept`` (binary, since a removal may split a character).
    Matches never cross document boundaries and are computed on the original text, before any removal.

    Null text is treated as empty, and long texts are never split or truncated. Rows with the same ID,
    including duplicate rows, are not deduplicated against each other. Rows with a null ID are left
    intact and do not affect other rows. Empty input produces empty output, and other columns are
    ignored. ``block_bytes`` (text size per task step) and ``crowded`` (the count above which a trigger
    is split to avoid skew) are tuning parameters and do not affect the result.
    """
    parser = PrefixFreeParse(min_bytes)
    blocks = TextBlocks(docs, id_col, text_col, block_bytes)
    stages = _DedupStages(parser, blocks.addressing, crowded)
    phrases_df = blocks.visit(
        blocks.repeats(stages.trigger_hashes), stages.send_phrases, PACKET_SCHEMA
    )
    removals_df = blocks.answers(
        phrases_df,
        stages.find_cuts,
        stages.phrases,
        _REMOVAL_RECORDS,
        _DUPLICATE_RECORDS,
    )
    return blocks.visit(removals_df, _apply_removals, _RESULT_SCHEMA).withColumnRenamed(
        "id", id_col
    )


@dataclass(frozen=True)
class _DedupStages:
    parsing: PrefixFreeParse
    addressing: BlockRouter
    crowded: int

    @property
    def phrases(self) -> RecordType:
        context_field = ("context", "u1", self.parsing.window + self.parsing.reach + 2)
        return RecordType(
            "phrase", [context_field, ("id", "i8"), ("sender", "i4"), ("place", "i4")]
        )

    def trigger_hashes(self, rows: pa.Table) -> np.ndarray:
        texts = ConcatenatedTexts.of(rows["text"])
        return span_hashes(
            sliding_uint64(texts.data),
            self.parsing.phrases(texts)[0],
            self.parsing.trigger,
        )

    def send_phrases(self, rows: pa.Table, trigger_counts: pa.Table) -> pa.Table:
        """Route each context's first occurrence to its target block and record its duplicates locally."""
        block = rows["block"][0].as_py()
        rows = rows.slice(0, len(rows) - rows["id"].null_count)
        texts = ConcatenatedTexts.of(rows["text"])
        ids = rows["id"].to_numpy()
        packets = []
        pack = self.addressing.pack
        for offsets, heads, tails, target_blocks in self._shared_phrases(
            texts, trigger_counts
        ):
            contexts = self.parsing.contexts(texts.data, offsets, heads, tails)
            doc_ids = ids[texts.rows_at(offsets)]
            starts = offsets - heads
            codes, first_idx = arrays.factorize(arrays.to_fixed_size_binary(contexts))
            original_idx = first_idx[codes]
            source_blocks = np.full(len(offsets), block)
            in_later_doc = doc_ids > doc_ids[original_idx]
            is_same_doc_dup = ~in_later_doc & (starts != starts[original_idx])
            sizes = heads + self.parsing.trigger + tails
            fields = {
                "context": contexts[first_idx],
                "id": doc_ids[first_idx],
                "place": starts[first_idx],
            }
            packets += [
                pack(self.phrases, target_blocks[first_idx], sender=block, **fields),
                pack(
                    _REMOVAL_RECORDS,
                    source_blocks[in_later_doc],
                    place=starts[in_later_doc],
                    start=0,
                    end=sizes[in_later_doc],
                ),
                pack(
                    _DUPLICATE_RECORDS,
                    source_blocks[is_same_doc_dup],
                    place=starts[is_same_doc_dup],
                    original=starts[original_idx[is_same_doc_dup]],
                ),
            ]
        return concat_packets(packets)

    def find_cuts(self, parcels: pa.Table) -> pa.Table:
        """Return removal spans to the source blocks: at most one per context, as its windows all overlap."""
        phrases = self.phrases.unpack(parcels)
        codes, first_idx = arrays.factorize(
            arrays.to_fixed_size_binary(phrases["context"])
        )
        min_ids = phrases["id"][first_idx]
        np.minimum.at(min_ids, codes, phrases["id"])
        before, after = self._repeated_extents(phrases["context"][first_idx], min_ids)

        heads, tails = self.parsing.sizes(phrases["context"])
        in_later_doc = phrases["id"] > min_ids[codes]
        before = np.where(in_later_doc, heads, before[codes])
        after = np.where(in_later_doc, tails, after[codes])
        has_match = before >= 0
        spans = {
            "start": (heads - before)[has_match],
            "end": (heads + self.parsing.trigger + after)[has_match],
        }
        removals = self.addressing.pack(
            _REMOVAL_RECORDS,
            phrases["sender"][has_match],
            place=phrases["place"][has_match],
            **spans,
        )
        return concat_packets(
            [
                removals,
                _REMOVAL_RECORDS.among(parcels),
                _DUPLICATE_RECORDS.among(parcels),
            ]
        )

    def _shared_phrases(
        self, texts: ConcatenatedTexts, trigger_counts: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(offsets, heads, tails, target_blocks)`` batches for phrases with a non-unique trigger."""
        uint64_view = sliding_uint64(texts.data)
        reach = self.parsing.reach
        offsets, heads, tails = self.parsing.phrases(texts)
        hashes = span_hashes(uint64_view, offsets, self.parsing.trigger)
        counts = self.addressing.corpus_counts(hashes, trigger_counts)
        offsets, heads, tails, hashes, counts = (
            a[counts > 1] for a in (offsets, heads, tails, hashes, counts)
        )
        window_counts = heads + tails - reach + 1
        is_hot = counts > self.crowded
        for batch in arrays.batch_slices(window_counts, _SEND_BATCH_WINDOWS):
            phrase_idx, window_idx = arrays.ragged_indices(
                np.where(is_hot[batch], window_counts[batch], 1)
            )
            phrase_idx += batch.start
            batch_heads = heads[phrase_idx] - window_idx
            is_split = is_hot[phrase_idx]
            routing_hashes = hashes[phrase_idx]
            routing_hashes[is_split] = span_hashes(
                uint64_view,
                (offsets[phrase_idx] - batch_heads)[is_split],
                self.parsing.window,
            )
            batch_tails = np.where(is_split, reach - batch_heads, tails[phrase_idx])
            yield offsets[phrase_idx], batch_heads, batch_tails, self.addressing.homes(
                routing_hashes
            )

    def _repeated_extents(
        self, contexts: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how far windows shared with a smaller ID extend before and after each trigger, or -1."""
        before, after = np.full((2, len(contexts)), -1)
        for batch in self._lots(contexts):
            context_idx, trigger_offsets, is_group_start = self.parsing.suffix_array(
                contexts[batch]
            )
            context_idx = batch[context_idx]
            min_ids = np.minimum.reduceat(
                ids[context_idx], np.flatnonzero(is_group_start)
            )
            is_duplicate = ids[context_idx] > min_ids[np.cumsum(is_group_start) - 1]
            np.maximum.at(
                before, context_idx[is_duplicate], trigger_offsets[is_duplicate]
            )
            np.maximum.at(
                after,
                context_idx[is_duplicate],
                self.parsing.reach - trigger_offsets[is_duplicate],
            )
        return before, after

    def _lots(self, contexts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield index batches of contexts that share a trigger, never splitting a trigger across batches."""
        trigger_bytes = contexts[:, self.parsing.reach : self.parsing.window]
        trigger_codes, _ = arrays.factorize(arrays.to_fixed_size_binary(trigger_bytes))
        shared_idx = np.flatnonzero(np.bincount(trigger_codes)[trigger_codes] > 1)
        shared_idx = shared_idx[np.argsort(trigger_codes[shared_idx])]
        bounds = arrays.run_boundaries(trigger_codes[shared_idx])
        for batch in arrays.batch_slices(
            np.diff(bounds) * (self.parsing.reach + 1), _SORT_BATCH_WINDOWS
        ):
            yield shared_idx[bounds[batch.start] : bounds[batch.stop]]


def _apply_removals(rows: pa.Table, parcels: pa.Table) -> pa.Table:
    texts = ConcatenatedTexts.of(rows["text"])
    starts, ends = _removed_spans(
        _REMOVAL_RECORDS.unpack(parcels), _DUPLICATE_RECORDS.unpack(parcels)
    )
    row_idx = texts.rows_at(starts)
    is_boundary = np.zeros(len(texts.data), dtype=bool)
    is_boundary[starts] = is_boundary[ends] = True
    drop_mask = np.logical_xor.accumulate(is_boundary)
    drop_mask[texts.ends] = True

    sizes = texts.ends - texts.starts
    row_starts = texts.starts[row_idx]
    kept_sizes = sizes - np.bincount(row_idx, ends - starts, len(rows)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    removed_spans = arrays.lists(np.bincount(row_idx, minlength=len(rows)), spans)
    kept_bytes = arrays.to_binary_array(
        kept_sizes, np.frombuffer(texts.data, dtype=np.uint8)[~drop_mask]
    )
    return pa.table(
        {
            "id": rows["id"],
            "n_bytes": sizes,
            "removed": removed_spans,
            "kept": kept_bytes,
        }
    )


def _removed_spans(
    removals: np.ndarray, duplicates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    removals = removals[np.argsort(removals["place"])]
    duplicates = duplicates[np.isin(duplicates["original"], removals["place"])]
    duplicate_removals = removals[
        np.searchsorted(removals["place"], duplicates["original"])
    ]
    duplicate_removals["place"] = duplicates["place"]
    removals = np.concatenate([removals, duplicate_removals])
    return arrays.merge_spans(
        removals["place"] + removals["start"], removals["place"] + removals["end"]
    )
