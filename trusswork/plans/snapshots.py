"""Materialize intermediate results on shared storage to truncate lineage and measure their size.

Graph algorithms read the same intermediate table many times and iterate on their own output. A
snapshot is such a table written as Parquet under ``spark.checkpoint.dir``. It survives executor
loss, keeps query plans short across any number of iterations, and records its size so that callers
can decide whether to broadcast it.

Snapshots are stored in a per-application directory that this module creates. Nothing outside that
directory is deleted.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from trusswork.plans.settings import session_setting
from trusswork.sources.folders import Folder

BROADCAST_BYTES_SETTING = "spark.trusswork.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Vertex ids rarely repeat within a file, so dictionary encoding only slows down the write.
WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

_FREE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_FIELD_BYTES = 8
_ROW_BYTES = 16
_SIZES = ("row_count", "byte_count")

_application_folders: dict[tuple[str, str | None], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


class Snapshot(ClassicDataFrame):
    """A DataFrame backed by a scratch table, with the metrics collected during the write."""

    def __new__(cls, *_: Any) -> Snapshot:
        return object.__new__(cls)

    def __init__(
        self, frame: DataFrame, paths: Sequence[str], metrics: Mapping[str, Any]
    ) -> None:
        super().__init__(frame._jdf, frame.sparkSession)
        self.paths = tuple(paths)
        self.metrics = dict(metrics)

    @property
    def row_count(self) -> int:
        return self.metrics["row_count"]

    @property
    def is_small(self) -> bool:
        """Whether the uncompressed size is within the session's broadcast threshold."""
        return self.metrics["byte_count"] <= self._memory_limit

    def broadcast_rows(self, fields: int) -> int:
        """Return how many rows with ``fields`` numeric columns fit within the broadcast threshold."""
        return self._memory_limit // (_ROW_BYTES + fields * _FIELD_BYTES)

    def sized_for_join(self) -> DataFrame:
        """Hint a broadcast join if the table is small, or a shuffle hash join if its average partition is."""
        if self.is_small:
            return self.hint("broadcast")
        can_hash_join = self.metrics[
            "byte_count"
        ] <= self._memory_limit * get_shuffle_partitions(self.sparkSession)
        return self.hint("shuffle_hash") if can_hash_join else self

    def project(self, *exprs: str) -> Snapshot:
        """Select, rename or restructure columns with SQL. The measured size remains an upper bound."""
        return Snapshot(self.selectExpr(*exprs), self.paths, self.metrics)

    def narrow(self, condition: str, count_metric: str = "row_count") -> Snapshot:
        """Filter rows without materializing them. The measured size and row count become upper bounds.

        The row count stays exact if ``count_metric`` names a metric that counted only the matching rows.
        """
        metrics = self.metrics | {"row_count": self.metrics[count_metric]}
        return Snapshot(self.where(condition), self.paths, metrics)

    def derive(self, frame: DataFrame, growth: int = 1) -> Snapshot:
        """Snapshot ``frame``, which must have at most ``growth`` times this table's rows and bytes.

        If that bound is within the broadcast threshold, skip the write and evaluate ``frame`` lazily.
        """
        lazy_snapshot = Snapshot(
            frame, [], {name: growth * self.metrics[name] for name in _SIZES}
        )
        return lazy_snapshot if lazy_snapshot.is_small else snapshot(frame)

    def in_session(self, spark: SparkSession) -> Snapshot:
        """Read the table, as originally written, in another session of the same application."""
        return Snapshot(
            spark.read.schema(self.schema).parquet(*self.paths),
            self.paths,
            self.metrics,
        )

    def release(self) -> None:
        """Delete the snapshot's files. No plan that reads this snapshot may run afterwards."""
        for path in self.paths:
            _delete_path(self.sparkSession, path)

    @functools.cached_property
    def _memory_limit(self) -> int:
        return int(
            self.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )


def snapshot(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Write ``frame`` to scratch storage and return a snapshot that reads it back.

    ``metrics`` are additional aggregates computed during the write, without an extra pass. An existing
    snapshot is returned unchanged if no metrics are requested.
    """
    if isinstance(frame, Snapshot) and not metrics:
        return frame
    path = new_scratch_path(frame.sparkSession)
    observed_df, observation = observe_metrics(frame, **metrics)
    observed_df.write.options(**WRITE_OPTIONS).parquet(path)
    return _read_back(frame, [path], observation.get)


def observe_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the size of ``frame`` and ``metrics`` when it is computed."""
    observation = Observation()
    return frame.observe(observation, *_metric_columns(frame, metrics)), observation


def settled(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Take a snapshot and clean up its shuffle files immediately. Intended for shuffle-heavy steps."""
    with session_setting(frame.sparkSession, _FREE_SHUFFLES_SETTING, "true"):
        return snapshot(frame, **metrics)


def as_snapshot(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Wrap an already stored table as a snapshot. Its files are never copied or deleted."""
    return Snapshot(
        frame, [], frame.agg(*_metric_columns(frame, metrics)).first().asDict()
    )


def combine(snapshots: Sequence[Snapshot]) -> Snapshot:
    """Read snapshots that were written with the same schema as a single table."""
    if len(snapshots) == 1:
        return snapshots[0]
    paths = [path for snap in snapshots for path in snap.paths]
    return _read_back(
        snapshots[0], paths, sum_size_metrics([snap.metrics for snap in snapshots])
    )


def sum_size_metrics(metrics: Sequence[Mapping[str, Any]]) -> dict[str, int]:
    """Sum the row and byte counts of several tables."""
    return {
        name: sum(table_metrics[name] for table_metrics in metrics) for name in _SIZES
    }


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, valid until the current scope or the application ends."""
    return f"{_scope_folder.get() or _get_application_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all snapshots taken in the block on exit. Intended for jobs that write their own output."""
    scope_dir = new_scratch_path(spark)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_path(spark, scope_dir)


def run_in_snapshot_scope(
    spark: SparkSession, work: Callable[[], DataFrame]
) -> Snapshot:
    """Run ``work``, snapshot its result and delete its intermediate snapshots."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(settled, work().select("*"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def resolve_checkpoint_dir(configured_dir: str | None, master: str) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp directory."""
    if configured_dir:
        return configured_dir.rstrip("/")
    if master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _read_back(
    written: DataFrame, paths: Sequence[str], metrics: Mapping[str, Any]
) -> Snapshot:
    return Snapshot(
        written.sparkSession.read.schema(written.schema).parquet(*paths), paths, metrics
    )


def _get_application_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    cache_key = (sc.applicationId, configured_dir)
    if cache_key not in _application_folders:
        app_dir = f"{resolve_checkpoint_dir(configured_dir, sc.master)}/trusswork-{uuid.uuid4().hex}"
        Folder(spark, app_dir).create_until_exit()
        # If threads race here, they all use the first directory registered.
        _application_folders.setdefault(cache_key, app_dir)
    return _application_folders[cache_key]


def _delete_path(spark: SparkSession, path: str) -> None:
    if not any(
        path.startswith(f"{app_dir}/") for app_dir in _application_folders.values()
    ):
        raise ValueError(f"{path} is not scratch space of this application")
    Folder(spark, path).remove()


def _metric_columns(frame: DataFrame, metrics: Mapping[str, Column]) -> list[Column]:
    row_bytes = " + ".join(
        _size_in_bytes_sql(quoted(field.name), field.dataType) for field in frame.schema
    )
    return [
        F.expr("count(1) AS row_count"),
        F.expr(f"coalesce(sum({_ROW_BYTES}L + {row_bytes}), 0) AS byte_count"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]


def _size_in_bytes_sql(expr: str, kind: DataType) -> str:
    """Build SQL to estimate a value's in-memory size, which compressed Parquet file sizes understate."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"{_FIELD_BYTES} + coalesce(octet_length({expr}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _size_in_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in kind
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"{_FIELD_BYTES}L * (2 + coalesce(array_size({expr}), 0))"
    if isinstance(kind, ArrayType):
        item_bytes = _size_in_bytes_sql("item", kind.elementType)
        return (
            f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_bytes}), 0)"
        )
    return str(_FIELD_BYTES)
