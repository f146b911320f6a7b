"""Schemas and helpers for graph datasets, stored as directories of named Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Observed contacts between vertices. Rows with the same record_id are duplicates.
RECORD_SCHEMA = (
    "record_id bigint, src bigint, dst bigint, weight int, confidence double, channel string, "
    "seen_at timestamp, loaded_at timestamp"
)

# Edge inserts and deletes. Rows with the same change_id are duplicates.
CHANGE_SCHEMA = "change_id bigint, op string, src bigint, dst bigint, changed_at timestamp, loaded_at timestamp"

ID_TYPES = ("long", "string")


def id_fields_ddl(id_type: str, *names: str) -> str:
    """Return the DDL schema fragment for the given vertex ID columns."""
    if id_type not in ID_TYPES:
        raise ValueError(f"id_type must be one of {ID_TYPES}, not {id_type!r}")
    return ", ".join(f"{name} {id_type}" for name in names)


def with_id_type(schema: str, id_type: str) -> str:
    """Return the record or change schema with ``src`` and ``dst`` typed as ``id_type``."""
    return schema.replace(
        "src bigint, dst bigint", id_fields_ddl(id_type, "src", "dst")
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
