"""Run independent pipelines of Spark jobs concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *pipelines: Callable[[], Any]) -> list[Any]:
    """Run each pipeline in its own thread and return the results in order.

    The final passes of an iterative algorithm leave most of the cluster idle, which another pipeline can use.
    The threads inherit the caller's job group and scratch scope.
    """
    # Each thread needs its own copy of the local properties, as Spark tracks the running query in them.
    targets = [inheritable_thread_target(spark)(pipeline) for pipeline in pipelines]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
        return [future.result() for future in futures]
