"""Partition a corpus into evenly sized blocks for operators that make multiple passes over the text."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trusswork.functions.memory import release_memory
from trusswork.llm.frames import select_id_and_text
from trusswork.llm.kernels.parcels import (
    PACKET_SCHEMA,
    COUNT_RECORDS,
    BlockRouter,
    RecordType,
    split_packets_by_block,
)
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.snapshots import Snapshot, get_shuffle_partitions, snapshot

BLOCK_BYTES = 8 * 1024 * 1024

_SMALLEST_BLOCK_BYTES = 128 * 1024
_MOST_DIRECT_BLOCKS = 4096
_ROW_BYTES = 64
# Duplicates of a row are salted only if they take up more than this fraction of a block.
_CROWDED_SHARE = 0.25
_LOT_ROWS = 10_000
_ROW_ORDER = [("id", "ascending"), ("text_hash", "ascending")]


class TextBlocks:
    """Blocks of ``(block, id, text, text_hash)`` rows with the same contents and order on every pass.

    Offsets within a block are therefore stable addresses, even across task retries. Rows are hash
    partitioned on both ID and text, so duplicate texts are distributed evenly, and rows with too many
    duplicates for one block are salted to avoid skew. All passes in a query reuse the same shuffle.
    """

    def __init__(
        self, docs: DataFrame, id_col: str, text_col: str, block_bytes: int
    ) -> None:
        self._docs = docs
        self._columns = (id_col, text_col)
        key_stats_df = (
            self._rows()
            .groupBy(
                _key().alias("key"),
                (F.zeroifnull(F.octet_length("text")) + _ROW_BYTES).alias("size"),
            )
            .agg(F.count("*").alias("times"))
            .withColumn(
                "crowded", F.expr("(times - 1) * size") > block_bytes * _CROWDED_SHARE
            )
        )
        total_bytes, has_skew = key_stats_df.selectExpr(
            "coalesce(sum(times * size), 1)", "bool_or(crowded)"
        ).first()
        self._crowded = (
            snapshot(key_stats_df.where("crowded").select("key")) if has_skew else None
        )
        self._repeats = self._numbered_repeats() if has_skew else None
        min_blocks = min(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(total_bytes / _SMALLEST_BLOCK_BYTES),
        )
        num_blocks = max(min_blocks, math.ceil(total_bytes / block_bytes))
        self.addressing = BlockRouter(
            num_blocks,
            span=1 if num_blocks <= _MOST_DIRECT_BLOCKS else math.isqrt(num_blocks),
        )

    def repeats(self, hash_func: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count hashes across the corpus and return per-block packets to be read with ``corpus_counts``."""
        router = self.addressing

        def count_block_hashes(rows: pa.Table) -> pa.Table:
            release_memory()
            return router.tally(hash_func(rows), rows["block"][0].as_py())

        partial_counts_df = self._grouped().applyInArrow(
            count_block_hashes, PACKET_SCHEMA
        )
        return self.answers(partial_counts_df, router.total_repeats, COUNT_RECORDS)

    def answers(
        self,
        packets_df: DataFrame,
        kernel: Callable[[pa.Table], pa.Table],
        *record_types: RecordType,
    ) -> DataFrame:
        """Map each block's packets to responses with ``kernel``. ``record_types`` must cover both."""

        def process_packets(packets: pa.Table) -> pa.Table:
            release_memory()
            return kernel(packets)

        by_block = self._sorted_out(packets_df, record_types).groupBy("block")
        return self._sorted_out(
            by_block.applyInArrow(process_packets, PACKET_SCHEMA), record_types
        )

    def visit(
        self,
        responses_df: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to each block's rows, sorted by ID, and the responses routed to that block."""

        def process_block(rows: pa.Table, packets: pa.Table) -> pa.Table:
            release_memory()
            return kernel(rows.sort_by(_ROW_ORDER), packets)

        return (
            self._grouped()
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def _rows(self) -> DataFrame:
        return select_id_and_text(self._docs, *self._columns)

    def _among_crowded(self, how: str) -> DataFrame:
        return lookup_join(
            self._rows().withColumn("key", _key()), self._crowded, ["key"], how
        ).drop("key")

    def _numbered_repeats(self) -> Snapshot:
        """Salt skewed rows with a ``repeat`` index: aggregate before the shuffle, then explode in batches."""
        counts_df = (
            self._among_crowded("left_semi").groupBy("id", "text", "text_hash").count()
        )
        batches_df = counts_df.selectExpr(
            "*", f"explode(sequence(0, count - 1, {_LOT_ROWS})) AS first"
        )
        repartitioned_df = batches_df.repartition(
            get_shuffle_partitions(batches_df.sparkSession), "id", "text_hash", "first"
        )
        salt_expr = (
            f"explode(sequence(first, least(first + {_LOT_ROWS}, count) - 1)) AS repeat"
        )
        return snapshot(
            repartitioned_df.selectExpr("id", "text", "text_hash", salt_expr)
        )

    def _grouped(self) -> GroupedData:
        df = self._rows()
        partition_cols = ["id", "text_hash"]
        if self._repeats is not None:
            df = union_all([self._among_crowded("left_anti"), self._repeats])
            partition_cols.append("repeat")
        block = F.pmod(F.xxhash64(*partition_cols), F.lit(self.addressing.blocks)).cast(
            "int"
        )
        return df.select(block.alias("block"), "id", "text", "text_hash").groupBy(
            "block"
        )

    def _sorted_out(
        self, packets_df: DataFrame, record_types: tuple[RecordType, ...]
    ) -> DataFrame:
        """Split multi-block packets by target block.

        With very many blocks, a packet per block pair would hold only a single record. A two-stage shuffle
        reduces the packets per task to roughly the square root of the block count, keeping them large.
        """
        if self.addressing.span == 1:
            return packets_df
        relay = F.pmod(F.xxhash64("payload"), F.lit(self.addressing.span))
        by_relay = packets_df.withColumn("relay", relay).groupBy("block", "relay")
        return by_relay.applyInArrow(
            lambda packets: split_packets_by_block(packets, record_types), PACKET_SCHEMA
        )


def _key() -> Column:
    """Return the join key as a struct, so equality is null-safe for null IDs."""
    return F.struct("id", "text_hash")
