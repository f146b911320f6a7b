"""Loaders for the input graphs shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trusswork.operators.edges import simplify
from trusswork.sources.tables import read_table


def contact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw contact records, including self-loops, null endpoints and duplicates."""
    return read_table(spark, data_dir, "raw_edges")


def contact_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the simple undirected graph of all contacts."""
    return simplify(contact_records(spark, data_dir))


def named_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the simple undirected graph that uses names as vertex ids."""
    return simplify(read_table(spark, data_dir, "named_edges"))


def group_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read group memberships as distinct, non-null ``(group_id, id)`` rows."""
    memberships_df = read_table(spark, data_dir, "memberships")
    return memberships_df.selectExpr("group_id", "vertex_id AS id").dropna().distinct()
