"""Helpers for measuring Spark I/O and shuffle costs in a local session."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tests.conftest import settings


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes that ``action`` reads from files, including scratch tables."""

    def get_total_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    # Parquet's default vectored reads bypass the Hadoop counters. Regular reads are counted, but would add
    # 64 KiB of read-ahead to every page, so use an uncached file system with a small buffer.
    io_conf = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "fs.file.impl.disable.cache": "true",
        "io.file.buffer.size": "512",
    }
    with settings(spark, io_conf):
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    job_ids = []
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=-1)
    yield job_ids
    job_ids += [job_id for job_id in get_job_ids() if job_id > last_job_id]


def collect_plan_metric(df: DataFrame, metric_name: str) -> list[int]:
    """Execute ``df`` and return the metric's value from each physical plan node that reports it."""

    def iter_metric_values(node) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        if node.metrics().contains(metric_name):
            yield node.metrics().apply(metric_name).value()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_metric_values(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_metric_values(node.plan())
        for i in range(node.children().size()):
            yield from iter_metric_values(node.children().apply(i))

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(iter_metric_values(execution.executedPlan()))
