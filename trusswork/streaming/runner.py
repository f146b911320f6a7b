"""Read directories as streams and process their micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trusswork.plans.settings import session_setting
from trusswork.plans.snapshots import Snapshot, scratch_scope, snapshot
from trusswork.session import STREAMING_DEFAULTS
from trusswork.sources.edge_lists import TEXT_OPTIONS


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files with the given schema from a directory."""
    options = {"recursiveFileLookup": "true", **_batch_size_options(files_per_batch)}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text edge lists from a directory, with each line in the ``value`` column."""
    return spark.readStream.options(
        **TEXT_OPTIONS, **_batch_size_options(files_per_batch)
    ).text(path)


def track_seen_keys(
    stream: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Track keys in streaming state. Each batch emits its keys, with ``is_new`` set for first-seen ones.

    Unlike ``dropDuplicates``, this pre-aggregates duplicates before the shuffle, so a hot key doesn't
    cause skew. A key may reappear at any time, so the state has no watermark.
    """
    # In a stream, current_timestamp() is the batch timestamp, which stays the same on replay.
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    return timestamped.groupBy(*key_cols).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS is_new"), *aggregates
    )


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[int, Snapshot], object],
    state_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler(batch_id, batch_df)`` for each micro-batch, checkpointing under ``state_path``.

    After a failure, Spark replays the last batch with the same ID, so ``handler`` must be idempotent.
    The query triggers every ``interval``, such as ``"5 minutes"``; without one, it processes all
    available data and stops. State is kept in RocksDB unless the session configures another state store.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Graph joins rely on adaptive query execution, which is disabled in the stream's own session.
            handler(batch_id, snapshot(batch_df).in_session(spark))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query keeps the settings that it was started with.
    with ExitStack() as stack:
        for key, value in STREAMING_DEFAULTS.items():
            stack.enter_context(session_setting(spark, key, value))
        return writer.option("checkpointLocation", f"{state_path}/checkpoint").start()


def _batch_size_options(files_per_batch: int | None) -> dict[str, int]:
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
