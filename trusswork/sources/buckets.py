"""Bucketed Parquet folders that support key lookups without a full scan.

Rows are hash-partitioned on the first key column into enough subfolders to keep each one small, and
sorted by the full key. A lookup opens only the buckets for its keys, so the amount read does not grow
with the table. For small key sets, Parquet's page index also skips most of each bucket, which matters
when a skewed key, such as a hub vertex, produces an oversized bucket.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trusswork.plans.snapshots import WRITE_OPTIONS, Snapshot, observe_metrics

BUCKET_ROWS_SETTING = "spark.trusswork.bucketRows"
DEFAULT_BUCKET_ROWS = 4_000_000

_OPTIONS = {**WRITE_OPTIONS, "parquet.page.row.count.limit": "2000"}
# Maximum keys to collect for predicate pushdown. Parquet evaluates IN lists of up to ten values exactly.
_MOST_PUSHED_KEYS = 500
_EXACT_LIST = 10


@dataclass(frozen=True)
class BucketedFolder:
    """A bucketed Parquet folder. ``metrics`` holds its size, number of ``buckets`` and ``empty`` bucket IDs."""

    path: str
    metrics: Mapping[str, Any]

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        path: str,
        key: Sequence[str],
        buckets: int,
        **metrics: Column,
    ) -> BucketedFolder:
        """Write bucketed rows, rounding ``buckets`` up to a power of two.

        Range partitioning balances rows across tasks, so a skewed bucket is split between several tasks.
        """
        buckets = 1 << (buckets - 1).bit_length()
        if buckets == 1:
            rows, observation = observe_metrics(
                rows.sortWithinPartitions(*key) if key else rows, **metrics
            )
            rows.write.options(**_OPTIONS).parquet(path)
            return cls(path, observation.get | {"buckets": 1, "empty": []})

        bucketed = rows.withColumn(
            "_bucket", _bucket(key[0], buckets)
        ).repartitionByRange("_bucket", *key)
        rows, observation = observe_metrics(
            bucketed, filled=F.collect_set("_bucket"), **metrics
        )
        writer = rows.sortWithinPartitions("_bucket", *key).write.options(**_OPTIONS)
        writer.partitionBy("_bucket").parquet(path)
        observed_metrics = observation.get
        empty_buckets = sorted(
            set(range(buckets)) - set(observed_metrics.pop("filled"))
        )
        return cls(
            path, observed_metrics | {"buckets": buckets, "empty": empty_buckets}
        )

    def paths(self, bucket_ids: Collection[int] | None) -> list[str]:
        """Return the paths for ``bucket_ids`` from this layout or a finer one, or the root path if None."""
        buckets = self.metrics["buckets"]
        if bucket_ids is None or buckets == 1:
            return [self.path]
        non_empty_ids = {bucket_id % buckets for bucket_id in bucket_ids} - set(
            self.metrics["empty"]
        )
        return [
            f"{self.path}/_bucket={bucket_id}" for bucket_id in sorted(non_empty_ids)
        ]


@dataclass(frozen=True)
class BucketSelection:
    """The ``buckets`` to scan and the filter ``condition`` to push down for a key lookup."""

    buckets: Collection[int] | None = None
    condition: Column | None = None

    @classmethod
    def of(cls, keys: Snapshot, folders: Sequence[BucketedFolder]) -> BucketSelection:
        """Build a selection for ``keys``, which holds the leading key columns.

        For large key sets, only the bucket IDs are collected to the driver.
        """
        max_buckets = max((folder.metrics["buckets"] for folder in folders), default=1)
        if max_buckets == 1:
            return cls()
        bucket_col = _bucket(keys.columns[0], max_buckets)
        if keys.row_count > _MOST_PUSHED_KEYS:
            return cls(
                {
                    bucket_id
                    for (bucket_id,) in keys.select(bucket_col).distinct().collect()
                }
            )
        rows = keys.select("*", bucket_col).collect()
        key_values = {
            name: sorted({row[name] for row in rows} - {None}) for name in keys.columns
        }
        predicates = (
            _build_in_predicate(F.col(name), values)
            for name, values in key_values.items()
        )
        return cls(
            {row[-1] for row in rows}, functools.reduce(operator.and_, predicates)
        )

    def read(
        self, spark: SparkSession, folders: Sequence[BucketedFolder], schema: StructType
    ) -> DataFrame:
        """Read all rows for the selected keys. The result may also include non-matching rows."""
        paths = [path for folder in folders for path in folder.paths(self.buckets)]
        rows = (
            spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )
        return rows if self.condition is None else rows.where(self.condition)


def compute_bucket_count(spark: SparkSession, row_count: int) -> int:
    rows_per_bucket = int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))
    return max(1, math.ceil(row_count / rows_per_bucket))


def _bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets))


def _build_in_predicate(column: Column, values: Sequence[Any]) -> Column:
    if len(values) <= _EXACT_LIST:
        return column.isin(values)
    mid = len(values) // 2
    return _build_in_predicate(column, values[:mid]) | _build_in_predicate(
        column, values[mid:]
    )
