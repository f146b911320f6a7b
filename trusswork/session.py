"""Spark session setup for the command-line interface."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Graph jobs chain joins and aggregations that are skewed by hub vertices. These settings let adaptive
# query execution (AQE) split skewed joins even if that adds a shuffle, and use a shuffled hash join
# when runtime statistics show that the partitions are small.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}

# Use RocksDB because streaming state holds every edge seen so far, which is too much for the JVM heap.
STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Iterative jobs run many short, structurally identical plans. These settings, which are read at startup,
# let Spark reuse generated code and skip capturing a call site for each column.
STARTUP_DEFAULTS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "trusswork", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying library defaults for config keys the deployment has not set."""
    settings = dict(settings or {})
    defaults = SQL_DEFAULTS | STREAMING_DEFAULTS
    if SparkSession.getActiveSession() is None:
        defaults |= STARTUP_DEFAULTS
    conf = SparkContext.getOrCreate(
        SparkConf().setAppName(app_name).setAll(list(settings.items()))
    ).getConf()
    missing_defaults = {
        key: value for key, value in defaults.items() if not conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults | settings).getOrCreate()
