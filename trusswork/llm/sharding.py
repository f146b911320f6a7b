"""Assign rows to shards by descending a weighted hierarchy of regions, racks and shards.

Each level uses weighted rendezvous hashing (Weil et al., "CRUSH", 2006): every child derives an exponential
arrival time from a hash of the row key and its own name, with its weight as the rate, and the earliest is
selected. Rows are distributed in proportion to weight, at a cost of one hash per sibling along the path.
Siblings are sampled independently, so a row moves only into, out of or within a reweighted subtree.

A shard may be *vacant* (planned or drained), meaning it keeps its weight in the tree but receives no rows.
If a subtree's earliest shard is vacant, the subtree uses the arrival time of its earliest open shard.
The exponential distribution is memoryless, so this is equivalent to selecting among open shards only, and
opening a shard moves rows only into that shard.

Implemented entirely with built-in Spark SQL functions.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trusswork.llm.frames import string_column, unpack_row, pack_row
from trusswork.plans.snapshots import scratch_scope, settled, snapshot
from trusswork.sources.folders import Folder

LEVELS = ("region", "rack", "shard")
# Spark's file readers ignore this file because of the leading underscore.
LAYOUT_FILE = "_layout.json"

_NODE_FIELDS = (
    "name: string, salt: bigint, weight: double, all_open: boolean, any_open: boolean"
)
_TREE_TYPE = f"array<struct<{_NODE_FIELDS}, children: array<struct<{_NODE_FIELDS}, children: array<struct<{_NODE_FIELDS}>>>>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Rack names are scoped to their region."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    vacant: bool = False

    @property
    def path(self) -> tuple[str, str, str]:
        return self.region, self.rack, str(self.number)


class ShardSegment(NamedTuple):
    """A contiguous slot range of one shard, stored under ``folder``. ``rows`` is its row count."""

    folder: str
    shard: int
    rows: int


class ShardTree:
    """A shard layout, independent of input order. A rack's or region's weight is the sum over its shards."""

    def __init__(self, shards: Iterable[Shard], seed: int = 0) -> None:
        self.shards = tuple(sorted(shards, key=lambda shard: shard.path))
        self.seed = seed
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shards must have different numbers")
        if not all(0 < shard.weight < math.inf for shard in self.shards):
            raise ValueError(
                "weights must be positive and finite; to empty a shard, make it vacant"
            )
        if all(shard.vacant for shard in self.shards):
            raise ValueError("at least one shard must be open")

    @classmethod
    def regular(
        cls,
        count: int,
        shards_per_rack: int = 4,
        racks_per_region: int = 2,
        seed: int = 0,
    ) -> ShardTree:
        """Build equal-weight shards 0 to ``count - 1``. Adding a shard moves rows only into that shard."""
        shards_per_region = shards_per_rack * racks_per_region
        shards = (
            Shard(
                f"region-{n // shards_per_region}",
                f"rack-{n // shards_per_rack}",
                n,
                vacant=n >= count,
            )
            for n in range(math.ceil(count / shards_per_region) * shards_per_region)
        )
        return cls(shards, seed)

    def reweighted(self, weights: Mapping[int, float]) -> ShardTree:
        """Return a copy of the tree with updated ``weights``, keyed by shard number."""
        return self._changed(
            {number: {"weight": weight} for number, weight in weights.items()}
        )

    def drained(self, *numbers: int) -> ShardTree:
        """Return a copy with the given shards vacant. Only their rows move, spread across all open shards."""
        return self._changed({number: {"vacant": True} for number in numbers})

    def place(self, key: Column) -> Column:
        """Return a key's ``(region, rack, shard)`` struct. Keys are hashed as strings, so 7 and "7" match."""
        nodes = F.from_json(F.lit(json.dumps(self._nodes(self.shards, 0))), _TREE_TYPE)

        def descend(
            key_hash: Column, children: Column, path: Sequence[Column]
        ) -> Column:
            depth = len(path)

            def visit_child(child: Column) -> Column:
                if depth < len(LEVELS) - 1:
                    return descend(key_hash, child["children"], [*path, child["name"]])
                names = [*path, child["name"].cast("int")]
                return F.struct(
                    *(name.alias(level) for name, level in zip(names, LEVELS))
                )

            def score_child(child: Column, index: Column) -> Column:
                return F.struct(
                    _first_arrival_time(key_hash, child, depth).alias("time"),
                    index.alias("index"),
                )

            return _evaluate_once(
                F.get(
                    children, F.array_min(F.transform(children, score_child))["index"]
                ),
                visit_child,
            )

        return _evaluate_once(
            F.xxhash64(key.cast("string")),
            lambda key_hash: descend(key_hash, nodes, []),
        )

    def _changed(self, changes: Mapping[int, Mapping[str, object]]) -> ShardTree:
        if unknown := set(changes) - {shard.number for shard in self.shards}:
            raise ValueError(f"the tree has no shards {sorted(unknown)}")
        shards = (
            replace(shard, **changes.get(shard.number, {})) for shard in self.shards
        )
        return ShardTree(shards, self.seed)

    def _nodes(self, shards: Sequence[Shard], depth: int) -> list[dict]:
        nodes = []
        for path, group in groupby(shards, key=lambda shard: shard.path[: depth + 1]):
            leaves, digest = (
                list(group),
                hashlib.sha256(json.dumps([self.seed, *path]).encode()).digest(),
            )
            node = {
                "name": path[-1],
                "salt": int.from_bytes(digest[:8], "big", signed=True),
                "weight": math.fsum(shard.weight for shard in leaves),
                "all_open": not any(shard.vacant for shard in leaves),
                "any_open": not all(shard.vacant for shard in leaves),
            }
            if len(path) < len(LEVELS):
                node["children"] = self._nodes(leaves, depth + 1)
            nodes.append(node)
        return nodes


def assign_shards(df: DataFrame, tree: ShardTree, key_col: str = "doc_id") -> DataFrame:
    """Add or replace ``region``, ``rack``, ``shard`` and ``slot``, the zero-based row index within a shard.

    Slots are ordered by a seeded hash of the key, giving each shard a deterministic pseudorandom order.
    They are computed over balanced range partitions, regardless of shard size. This sorts the full rows;
    if slots are not needed, use :meth:`ShardTree.place` to avoid the shuffle.

    All rows are preserved regardless of their text, and empty input produces empty output. Rows with the
    same key, including a null key, go to the same shard and get consecutive slots in arbitrary order.
    """
    key = string_column(key_col)
    placed_df = pack_row(
        df, place=tree.place(key), lot=F.xxhash64(F.lit(tree.seed), key), key=key
    )
    # Unique IDs let duplicate keys span partitions. Materialize them so they are stable across retries.
    materialized_df = snapshot(
        placed_df.withColumn("copy", F.monotonically_increasing_id())
    )
    sort_cols = ("shard", "lot", "key", "copy")
    sorted_df = settled(
        materialized_df.selectExpr("* EXCEPT (place)", "place.*")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "row",
            *LEVELS,
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS line",
        )
    )
    materialized_df.release()

    # After sorting, there are fewer (shard, partition) pairs than shards plus partitions.
    ranges_df = sorted_df.groupBy("shard", "slice").agg(
        F.count("*").alias("rows"), F.min("line").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - F.col("rows")
    offsets_df = ranges_df.select(
        "shard", "slice", (preceding_rows - F.col("first")).alias("shift")
    )
    indexed_df = sorted_df.join(F.broadcast(offsets_df), ["shard", "slice"]).withColumn(
        "slot", F.expr("line + shift")
    )
    return unpack_row(indexed_df, *LEVELS, "slot")


def write_shards(
    df: DataFrame,
    tree: ShardTree,
    path: str,
    key_col: str = "doc_id",
    inherited: Sequence[ShardSegment] = (),
) -> None:
    """Write :func:`assign_shards` output to a new folder as Parquet, partitioned by ``region=/rack=/shard=``.

    Large shards span multiple files, each sorted by ``slot``. The tree and per-shard row counts are
    written last and serve as the commit marker for :class:`.sharded_table.ShardedTable`.
    ``inherited`` segments from earlier folders are referenced without copying and precede the new slots.
    """
    slot_offsets = F.from_json(
        F.lit(json.dumps(rows_per_shard(inherited))), "map<string, bigint>"
    )
    slot = F.col("slot") + F.zeroifnull(slot_offsets[F.col("shard").cast("string")])
    with scratch_scope(df.sparkSession):
        sharded_df = assign_shards(df, tree, key_col).withColumn("slot", slot)
        sorted_df = sharded_df.sortWithinPartitions(*LEVELS, "slot")
        sorted_df.write.partitionBy(*LEVELS).parquet(path)
        layout = {
            "shards": [asdict(shard) for shard in tree.shards],
            "seed": tree.seed,
            "key_col": key_col,
            "schema": sorted_df.schema.jsonValue(),
            "rows": sorted_df.groupBy("shard").count().collect(),
            "inherited": inherited,
        }
    Folder(df.sparkSession, path).write_json(LAYOUT_FILE, layout)


def rows_per_shard(segments: Iterable[ShardSegment]) -> Counter[int]:
    counts = Counter()
    for segment in segments:
        counts[segment.shard] += segment.rows
    return counts


def plan_moves(
    df: DataFrame, old_tree: ShardTree, new_tree: ShardTree, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows relocated by a layout change, with ``moved_from`` and ``moved_to`` placements."""
    key = string_column(key_col)
    placements = F.struct(
        old_tree.place(key).alias("moved_from"), new_tree.place(key).alias("moved_to")
    )
    # The generator blocks predicate pushdown, so the filter does not evaluate both trees a second time.
    placements_df = pack_row(df, both=placements).select(
        "row", F.inline(F.array("both"))
    )
    return unpack_row(
        placements_df.where("moved_from <> moved_to"), "moved_from", "moved_to"
    )


def _exponential_delay(key_hash: Column, node: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(key_hash, node["salt"]), 12) + 0.5
    ) / 2.0**52
    return -F.log(uniform) / node["weight"]


def _first_arrival_time(key_hash: Column, node: Column, depth: int) -> Column:
    """Return the arrival time of a subtree's earliest open shard, used to rank it against its siblings."""
    arrival = F.when(node["all_open"], _exponential_delay(key_hash, node))
    if depth < len(LEVELS) - 1:
        children = node["children"]
        min_delay = F.array_min(
            F.transform(children, lambda child: _exponential_delay(key_hash, child))
        )
        min_open_delay = F.array_min(
            F.transform(
                children, lambda child: _first_arrival_time(key_hash, child, depth + 1)
            )
        )
        arrival = arrival.when(
            node["any_open"],
            _exponential_delay(key_hash, node) + (min_open_delay - min_delay),
        )
    return arrival.otherwise(math.inf)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]
