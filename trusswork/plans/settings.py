"""Temporary configuration changes to the caller's Spark session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of the block, unless the session already sets it explicitly.

    The setting is reference-counted: when blocks overlap across threads, the last to exit unsets it.
    """
    with _lock:
        is_managed = _ref_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        if is_managed:
            _ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            if is_managed:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)
