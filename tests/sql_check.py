"""Helpers for comparing a Spark result with a reference DuckDB query over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that schema and rows match the query result, ignoring row order and floating-point rounding."""
    actual = _normalise_table(result_df.toArrow())
    expected = _normalise_table(run_sql(query, data_dir))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        assert actual[name].is_null() == expected[name].is_null(), name
        expected_values = expected[name].drop_null().to_pylist()
        if pa.types.is_floating(actual[name].type):
            expected_values = pytest.approx(expected_values, rel=1e-9, abs=1e-12)
        assert actual[name].drop_null().to_pylist() == expected_values, name


def _normalise_table(table: pa.Table) -> pa.Table:
    columns = {
        name: (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = [
        name
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    ]
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
