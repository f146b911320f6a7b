"""Detect benchmark contamination in training data with a distributed positional inverted index.

The corpus is indexed once, in segments of a few megabytes, and can then be searched for any number
of benchmarks. Posting lists are stored per segment, so indexing needs no shuffle and lists stay short
even for the most frequent terms. A search reads only the posting lists of the benchmark's terms and
intersects them within each segment, rarest first and shifted by their offsets in the passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trusswork.functions.blocks import blocks
from trusswork.functions.memory import release_memory
from trusswork.llm.frames import (
    select_id_and_text,
    row_key,
    limit_batch_bytes,
    string_column,
    unpack_row,
    pack_row,
)
from trusswork.llm.kernels.arrays import (
    merge_spans,
    counts_to_offsets,
    batch_slices,
    ragged_indices,
)
from trusswork.llm.kernels.postings import (
    PhraseTable,
    PostingLists,
    build_inverted_index,
)
from trusswork.llm.kernels.texts import text_batch_slices
from trusswork.plans.joins import lookup_join
from trusswork.plans.snapshots import (
    Snapshot,
    combine,
    run_in_snapshot_scope,
    new_scratch_path,
    settled,
    snapshot,
)

SEGMENT_BYTES = 8 * 1024 * 1024
# Approximate size of each block of benchmark text. Blocks are broadcast one at a time.
ITEM_BLOCK_BYTES = 4 * 1024 * 1024

_SPANS_PER_CHUNK = 500_000

# A segment has a row for each term, and a row with a null term for each document.
_SEGMENT_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "positions": pa.binary(),
        "document": pa.int64(),
        "id": pa.int64(),
        "text_hash": pa.int64(),
        "n_words": pa.int64(),
    }
)

# Counts the words covered by the union of the spans, which must be sorted by start.
_COVERED_WORDS_EXPR = """aggregate(
    matches,
    struct(0L AS words, 0L AS reached),
    (so_far, next) -> struct(
        so_far.words + greatest(0L, next.end - greatest(next.start, so_far.reached)) AS words,
        greatest(so_far.reached, next.end) AS reached),
    so_far -> so_far.words)"""


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index from each word in a corpus to its positions.

    Words are runs of digits, ASCII letters and non-ASCII characters. Only A to Z are lowercased.
    """

    segments: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index the full text of every row and write the index to ``path``, which must not exist."""
        index_fn = partial(_index_partition, segment_bytes)
        segments = select_id_and_text(docs, id_col, text_col).mapInArrow(
            index_fn, from_arrow_schema(_SEGMENT_SCHEMA)
        )
        with limit_batch_bytes(docs.sparkSession):
            segments.write.option("parquet.enable.dictionary", "false").parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(path))

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        id_col: str = "item_id",
        text_col: str = "text",
        block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Find all matches of each item's ``window``-word n-grams, or of the whole item if it is shorter.

        ``slop`` allows up to that many intervening words. Returns one row per indexed row, with its
        ``row_key``, ``n_words``, ``n_hit`` (the number of words covered by a match), ``items`` (the sorted
        IDs of the matched items, as strings) and ``matches`` (each item's maximal half-open word spans).

        Null text has no words, and an item with no words never matches. Each indexed row is a separate
        document, even if its ID is duplicated or null. Items that share an ID are treated as one item.
        Items with a null ID count towards ``n_hit`` but are not listed in ``items``. If there are no
        items, no document has matches. Other columns are ignored.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop not negative")
        items = snapshot(
            items.select(
                string_column(id_col).alias("item"),
                string_column(text_col).alias("text"),
            ).distinct()
        )
        num_blocks = math.ceil(items.metrics["byte_count"] / block_bytes) or 1
        block_id = F.pmod(F.xxhash64(F.coalesce("item", "text")), F.lit(num_blocks))
        spans = combine(
            [
                self._spans(items.where(block_id == i).toArrow(), window, slop)
                for i in range(num_blocks)
            ]
        )

        doc_matches = spans.groupBy("segment", "document").agg(
            F.expr("sort_array(collect_list(struct(start, end, item))) AS matches")
        )
        return (
            self._documents.join(doc_matches, ["segment", "document"], "left")
            .withColumn("matches", F.coalesce("matches", F.array()))
            .selectExpr(
                "struct(id, text_hash) AS row_key",
                "n_words",
                f"{_COVERED_WORDS_EXPR} AS n_hit",
                "array_sort(array_distinct(array_compact(matches.item))) AS items",
                "matches",
            )
        )

    @property
    def _documents(self) -> DataFrame:
        return self.segments.where("document IS NOT NULL").drop("term", "positions")

    def _spans(self, items: pa.Table, window: int, slop: int) -> Snapshot:
        """Return the matched spans ``(segment, document, item, start, end)`` for one block of items."""
        spark = self.segments.sparkSession
        phrases = PhraseTable.of(items["text"], window)
        phrases_broadcast = spark.sparkContext.broadcast(
            (vars(phrases), items["item"].combine_chunks())
        )
        terms = spark.createDataFrame(pa.table({"term": phrases.terms})).hint(
            "broadcast"
        )
        postings = self.segments.join(terms, "term", "left_semi").select(
            "segment", "term", "positions"
        )
        documents = self._documents.selectExpr(
            "segment AS segment", "document", "n_words"
        )

        def search(documents, postings):
            phrase_fields, item_ids = phrases_broadcast.value
            return _search_segment(
                documents, postings, PhraseTable(**phrase_fields), item_ids, slop
            )

        spans = settled(
            documents.groupBy("segment")
            .cogroup(postings.groupBy("segment"))
            .applyInArrow(
                search, "segment long, document long, item string, start long, end long"
            )
        )
        phrases_broadcast.destroy()
        return spans


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run :meth:`PositionalIndex.search` on a temporary index and prepend the integer document ID column.

    ``items`` must have the columns ``item_id`` and ``text``. The result is empty if ``docs`` is empty.
    """

    def build_and_search() -> DataFrame:
        index = PositionalIndex.build(
            docs, new_scratch_path(docs.sparkSession), id_col, text_col
        )
        return index.search(items, window, slop)

    return run_in_snapshot_scope(docs.sparkSession, build_and_search).select(
        F.col("row_key.id").alias(id_col), "*"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, preserving all columns."""
    contaminated = find_contamination(
        docs, items, window, slop, id_col, text_col
    ).where("n_hit > 0")
    packed_docs = pack_row(docs, row_key=row_key(id_col, text_col))
    return unpack_row(
        lookup_join(
            packed_docs,
            contaminated.select("row_key").distinct(),
            ["row_key"],
            "left_anti",
        )
    )


def _index_partition(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[part]
        for batch in batches
        for part in text_batch_slices(batch["text"], segment_bytes // 8)
    )
    first_segment = TaskContext.get().partitionId() << 32
    for segment, docs in enumerate(blocks(chunks, segment_bytes), first_segment):
        release_memory()
        word_counts, terms, positions = build_inverted_index(docs["text"])
        keys = {name: docs[name].combine_chunks() for name in ("id", "text_hash")}
        yield _make_segment_batch(
            segment,
            len(docs),
            document=np.arange(len(docs)),
            n_words=word_counts,
            **keys,
        )
        yield _make_segment_batch(segment, len(terms), term=terms, positions=positions)


def _make_segment_batch(
    segment: int, count: int, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    columns["segment"] = np.full(count, segment)
    arrays = [
        columns.get(field.name, pa.nulls(count, field.type))
        for field in _SEGMENT_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_SEGMENT_SCHEMA)


def _search_segment(
    documents: pa.Table,
    postings: pa.Table,
    phrases: PhraseTable,
    item_ids: pa.Array,
    slop: int,
) -> pa.Table:
    doc_offsets = counts_to_offsets(documents.sort_by("document")["n_words"].to_numpy())
    encoded_ids = item_ids.dictionary_encode(null_encoding="encode")
    owner_codes = encoded_ids.indices.to_numpy().astype(np.int64)[phrases.owners]

    # Give each item its own position range and pad between documents so spans never merge across either.
    starts = ends = np.empty(0, dtype=np.int64)
    for windows, hit_starts, hit_ends in PostingLists.of(postings, phrases).find(
        phrases.windows, slop
    ):
        doc_indices = np.searchsorted(doc_offsets, hit_starts, "right") - 1
        span_counts = np.diff(phrases.owner_offsets)[windows] * (
            hit_ends <= doc_offsets[doc_indices + 1]
        )
        for batch in batch_slices(span_counts, _SPANS_PER_CHUNK):
            hits, owner_indices = ragged_indices(span_counts[batch])
            hits += batch.start
            offsets = (
                owner_codes[phrases.owner_offsets[windows[hits]] + owner_indices] << 32
            ) + doc_indices[hits]
            starts = np.r_[starts, offsets + hit_starts[hits]]
            ends = np.r_[ends, offsets + hit_ends[hits]]
            starts, ends = merge_spans(starts, ends)

    padded_offsets = doc_offsets + np.arange(len(doc_offsets))
    item_codes, positions = np.divmod(starts, 2**32)
    doc_indices = np.searchsorted(padded_offsets, positions, "right") - 1
    return pa.table(
        {
            "segment": np.full(len(doc_indices), documents["segment"][0].as_py()),
            "document": doc_indices,
            "item": encoded_ids.dictionary.take(item_codes),
            "start": positions - padded_offsets[doc_indices],
            "end": positions - padded_offsets[doc_indices] + ends - starts,
        }
    )
