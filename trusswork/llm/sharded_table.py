"""Read, update and audit a sharded table, and look up keys with partition pruning.

All operations use built-in Spark SQL functions.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trusswork.llm.frames import string_column, unpack_row, pack_row
from trusswork.llm.sharding import (
    LAYOUT_FILE,
    LEVELS,
    ShardSegment,
    Shard,
    ShardTree,
    rows_per_shard,
    write_shards,
)
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.snapshots import scratch_scope, snapshot
from trusswork.sources.folders import Folder


class ShardedTable:
    """A table written by :func:`.sharding.write_shards`, exposing its ``rows``, ``key_col`` and ``tree``.

    Raises :class:`FileNotFoundError` if the write did not complete. An empty table retains its schema.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not Folder(spark, f"{path}/{LAYOUT_FILE}").exists():
            raise FileNotFoundError(f"{path} holds no complete set of shards")
        layout = Folder(spark, path).read_json(LAYOUT_FILE)
        self.tree = ShardTree(
            (Shard(**shard) for shard in layout["shards"]), layout["seed"]
        )
        # Spark puts partition columns last, but only if at least one partition directory exists.
        fields = sorted(
            StructType.fromJson(layout["schema"]),
            key=lambda field: field.name in LEVELS,
        )
        self.key_col = layout["key_col"]
        self._schema = StructType(fields)
        inherited = sorted(
            ShardSegment(*segment) for segment in layout.get("inherited", [])
        )
        self.segments = [
            *inherited,
            *(ShardSegment(path, *entry) for entry in layout["rows"]),
        ]

        dfs = [spark.read.schema(self._schema).parquet(path)]
        for folder, segments in groupby(inherited, key=lambda segment: segment.folder):
            is_inherited = F.col("shard").isin([segment.shard for segment in segments])
            dfs.append(
                spark.read.schema(self._schema).parquet(folder).where(is_inherited)
            )
        self.rows = union_all(dfs)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return rows whose key appears in the ``key_col`` column of ``keys``, reading only those keys' shards.

        Matching is null-safe. Duplicate and unknown lookup keys have no effect on the result.
        """
        shard = self.tree.place(string_column(self.key_col))["shard"]
        key_shards_df = keys.select(
            self._match.alias("match"), shard.alias("shard")
        ).distinct()
        keys_snapshot = snapshot(key_shards_df, shards=F.collect_set("shard"))
        pruned_df = self.rows.where(
            F.col("shard").isin(list(keys_snapshot.metrics["shards"]))
        )
        return self._matching(pruned_df, keys_snapshot.project("match"), "left_semi")

    def revise(
        self,
        path: str,
        tree: ShardTree | None = None,
        added: DataFrame | None = None,
        removed: DataFrame | None = None,
    ) -> ShardedTable:
        """Write the next generation to a new directory, deleting ``removed`` keys and appending ``added`` rows.

        Only shards that lose rows, through deletion or reassignment by a new ``tree``, are rewritten. The
        rest keep their files and slots, with new rows appended. An append therefore writes only the new
        rows, and draining a shard writes only that shard's rows. The current generation remains readable,
        and its directory must be retained while a later generation's ``segments`` reference it.

        Keys are matched as in :meth:`lookup`. Added rows are always inserted, even if the key exists;
        remove and add the same key to upsert. They must have the table's data columns; extras are ignored.
        """
        spark = self.rows.sparkSession
        tree = tree or self.tree
        if Folder(spark, path).exists():
            raise FileExistsError(f"{path} exists; each generation takes a new folder")
        data_schema = StructType(
            [field for field in self._schema if field.name not in (*LEVELS, "slot")]
        )
        with scratch_scope(spark):
            shards_to_rewrite = self._losing_shards(tree, removed)
            output_df = self.rows.where(
                F.col("shard").isin(sorted(shards_to_rewrite))
            ).drop(*LEVELS, "slot")
            if removed is not None:
                removed_keys_df = removed.select(self._match.alias("match")).distinct()
                output_df = self._matching(output_df, removed_keys_df, "left_anti")
            if added is not None:
                output_df = output_df.union(added.to(data_schema.toNullable()))
            reused_segments = [
                segment
                for segment in self.segments
                if segment.shard not in shards_to_rewrite
            ]
            write_shards(output_df, tree, path, self.key_col, reused_segments)
        return ShardedTable(spark, path)

    def audit(self) -> DataFrame:
        """Return one row per shard: ``(shard, fair_rows, written_rows, rows, misplaced_rows, intact)``.

        ``fair_rows`` is the expected row count by weight. A shard is ``intact`` if every written slot appears
        exactly once and the tree assigns none of its rows to another shard. Only keys and slots are read.
        """
        expected_shard = self.tree.place(string_column(self.key_col))["shard"]
        actual_df = self.rows.groupBy("shard").agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("shard") != expected_shard).alias("misplaced_rows"),
            F.count_distinct("slot").alias("slots"),
            (F.max("slot") + 1).alias("next_slot"),
        )
        counts_match = " AND ".join(
            f"{count_col} = written_rows"
            for count_col in ("rows", "slots", "next_slot")
        )
        joined_df = self._planned().join(actual_df, "shard", "full").fillna(0)
        return joined_df.selectExpr(
            "* EXCEPT (slots, next_slot)",
            f"{counts_match} AND misplaced_rows = 0 AS intact",
        )

    @property
    def _match(self) -> Column:
        """The join key, wrapped in a struct for null-safe equality."""
        return F.struct(string_column(self.key_col).alias("text"))

    def _matching(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return unpack_row(
            lookup_join(pack_row(df, match=self._match), keys_df, ["match"], how)
        )

    def _losing_shards(self, tree: ShardTree, removed: DataFrame | None) -> set[int]:
        """Return the shards with rows that are deleted, or reassigned by ``tree``. Only keys are read."""
        affected_dfs = [] if removed is None else [self.lookup(removed)]
        if (tree.shards, tree.seed) != (self.tree.shards, self.tree.seed):
            affected_dfs.append(
                self.rows.where(
                    tree.place(string_column(self.key_col)) != F.struct(*LEVELS)
                )
            )
        return {
            shard
            for df in affected_dfs
            for (shard,) in df.select("shard").distinct().collect()
        }

    def _planned(self) -> DataFrame:
        row_counts = rows_per_shard(self.segments)
        weights = {
            shard.number: 0.0 if shard.vacant else shard.weight
            for shard in self.tree.shards
        }
        rows_per_weight = row_counts.total() / math.fsum(weights.values())
        shard_stats = F.arrays_zip(
            F.lit(list(weights)).alias("shard"),
            F.lit([weight * rows_per_weight for weight in weights.values()]).alias(
                "fair_rows"
            ),
            F.lit([row_counts[shard_id] for shard_id in weights])
            .cast("array<long>")
            .alias("written_rows"),
        )
        return self.rows.sparkSession.range(1).select(F.inline(shard_stats))
