"""Skew-resistant lookup joins for tables dominated by a hot key, such as a hub vertex."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DatetimeType,
    NumericType,
    StringType,
    StructType,
)

from trusswork.plans.snapshots import Snapshot, quoted, snapshot

HOT_KEY_ROWS_SETTING = "spark.trusswork.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Hot keys are detected in a sample sized so that a key at the threshold appears about this many times.
# Sampling only affects partitioning; every row is still joined.
_HOT_KEY_SAMPLE_HITS = 50
# A key outside the most frequent ones holds under a ten-thousandth of the rows and needs no salting.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000
# With fewer bits per key, a Bloom filter has too many false positives to be worthwhile.
_MIN_BLOOM_FILTER_BITS = 4
_SCALAR_TYPES = (NumericType, StringType, BinaryType, BooleanType, DatetimeType)


class LookupTable:
    """A table with few rows per key, prepared for joins whose probe side may be skewed.

    The table is broadcast if its measured size is small enough. Otherwise a shuffle join is used, and
    the rows of each hot key are distributed across salted replicas of that key's lookup rows.
    """

    def __init__(self, table: DataFrame, probe_keys: DataFrame) -> None:
        """``probe_keys`` holds the table's join key columns, with one row per probe-side row."""
        self._table = snapshot(table)
        self._key = probe_keys.columns
        self._hot = None if self._table.is_small else _find_hot_keys(probe_keys)

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        renames: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Join ``df`` to the table, after applying ``renames`` to the table's columns."""
        renames = dict(renames or {})
        on = [renames.get(column, column) for column in self._key]
        table = self._table.sized_for_join().withColumnsRenamed(renames)
        if self._hot is None or not self._hot.row_count:
            return df.join(table, on, how)

        hot_keys = self._hot.sized_for_join().withColumnsRenamed(renames)
        num_salts = F.col("_salts")
        row_hash = F.hash(*on, *_scalar_columns(df.schema))
        row_salt = F.when(num_salts.isNull(), 0).otherwise(F.pmod(row_hash, num_salts))
        all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(num_salts - 1, F.lit(0))))
        salted_df = (
            df.join(hot_keys, on, "left").withColumn("_salt", row_salt).drop("_salts")
        )
        salted_table = (
            table.join(hot_keys, on, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        return salted_df.join(salted_table, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-resistant inner, left, semi or anti join against a table with few rows per key.

    ``df`` is evaluated twice if the table is too large to broadcast, so it should be cheap to compute.
    """
    return LookupTable(table, df.select(*on)).join(df, how)


def materialize_for_lookup(df: DataFrame, table: Snapshot) -> DataFrame:
    """Materialize an expensive ``df`` only if a lookup join against ``table`` would evaluate it twice."""
    return df if table.is_small else snapshot(df)


def join_by_size(df: DataFrame, table: Snapshot, on: Sequence[str]) -> DataFrame:
    """Run an inner :func:`lookup_join` that evaluates ``df`` once and broadcasts whichever side is small."""
    if not table.is_small and (df := snapshot(df)).is_small:
        return df.sized_for_join().join(table, list(on))
    return lookup_join(df, table, on)


def bloom_filter_join(
    df: DataFrame, keys: Snapshot, on: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` join that shuffles little more than the matching rows.

    If ``keys`` is too large to broadcast, a Bloom filter that sets two bits per key is broadcast instead. Rows
    it rejects cannot match, so only the others are joined. Both sides must have the same join key types.
    """
    on = list(on)
    num_words = min(keys.broadcast_rows(fields=2), keys.row_count)
    if keys.is_small or 64 * num_words <= _MIN_BLOOM_FILTER_BITS * keys.row_count:
        return df.join(keys.sized_for_join(), on, how)

    word_index = F.pmod(F.xxhash64(*on), F.lit(num_words))
    key_hash = f"hash({', '.join(map(quoted, on))})"
    bitmask = F.expr(
        f"shiftleft(1L, {key_hash} & 63) | shiftleft(1L, shiftright({key_hash}, 6) & 63)"
    )
    bloom_filter = (
        keys.groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
        .hint("broadcast")
    )
    probed_df = df.withColumn("_word", word_index).join(bloom_filter, "_word", "left")
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    joined_df = (
        probed_df.where(may_match)
        .drop("_word", "_bits")
        .join(keys.sized_for_join(), on, how)
    )
    if how == "left_semi":
        return joined_df
    return joined_df.unionByName(probed_df.where(~may_match).drop("_word", "_bits"))


def is_aqe_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.adaptive.enabled").lower() == "true"


def rebalance_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, splitting hot keys across partitions. Without AQE, ``df`` is evaluated twice."""
    if is_aqe_enabled(df.sparkSession):
        return df.hint("rebalance", key)
    return df.repartitionByRange(key, F.hash(*_scalar_columns(df.schema)))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the result combines tables on a key in one shuffle, with partial aggregation and no join.
    """
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def _scalar_columns(schema: StructType, prefix: str = "") -> Iterator[Column]:
    """Recursively yield scalar columns for cheap row hashing. Maps cannot be hashed, and arrays may be long."""
    for field in schema:
        name = prefix + quoted(field.name)
        if isinstance(field.dataType, StructType):
            yield from _scalar_columns(field.dataType, f"{name}.")
        elif isinstance(field.dataType, _SCALAR_TYPES):
            yield F.col(name)


def _find_hot_keys(probe_keys: DataFrame) -> Snapshot:
    """Find the join keys with too many rows for one task, and the number of salts each needs."""
    hot_key_threshold = int(
        probe_keys.sparkSession.conf.get(
            HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)
        )
    )
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / hot_key_threshold)
    num_salts = F.least(
        F.ceil(F.count("*") / (fraction * hot_key_threshold)), F.lit(_MAX_SALTS)
    )
    return snapshot(
        probe_keys.sample(fraction=fraction, seed=0)
        .groupBy(*probe_keys.columns)
        .agg(num_salts.cast("int").alias("_salts"))
        .where("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )
