from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from trusswork.plans import snapshots
from trusswork.session import STARTUP_DEFAULTS

pytest.register_assert_rewrite("tests.sql_check")

# Force large-scale code paths on small tables: no broadcast joins, salted keys, many partitions and buckets.
LARGE_SCALE_CONF = {
    "spark.trusswork.broadcastBytes": "0",
    "spark.trusswork.hotKeyRows": "8",
    "spark.trusswork.bucketRows": "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=STARTUP_DEFAULTS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to catch code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def written_rows(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the row count of each intermediate table written after this fixture is set up."""
    counts = []
    original_read_back = snapshots._read_back

    def read_back_spy(df, paths, metrics):
        counts.append(metrics["row_count"])
        return original_read_back(df, paths, metrics)

    monkeypatch.setattr(snapshots, "_read_back", read_back_spy)
    return counts


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both the small-scale and the large-scale query plans."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "huge" else {}):
        yield
