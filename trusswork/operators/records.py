"""Build graph edges from contact records, which have attributes and may contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.functions.measures import total
from trusswork.operators.edges import canonicalize_edges


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Drop self-loops and return distinct ``(record_id, src, dst, *columns)`` rows."""
    return (
        records.where("src <> dst")
        .select("record_id", "src", "dst", *columns)
        .distinct()
    )


def aggregate_edge_attributes(records: DataFrame) -> DataFrame:
    """Aggregate records into one edge per vertex pair, with count, total weight, time range and mutual flag."""
    directed = deduplicate_records(records, "weight", "seen_at").withColumn(
        "forward", F.expr("src < dst")
    )
    return (
        canonicalize_edges(directed)
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("records"),
            F.sum("weight").alias("total_weight"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.expr("min(forward) <> max(forward) AS mutual"),
        )
    )


def weighted_edges(records: DataFrame) -> DataFrame:
    """Return simple edges with the ``total_weight`` of their records, treating null weights as zero."""
    pairs = canonicalize_edges(deduplicate_records(records, "weight")).groupBy(
        "src", "dst"
    )
    return pairs.agg(total("weight").alias("total_weight"))


def directed_edges(records: DataFrame) -> DataFrame:
    """Return simple edges with their ``flow``: 1 if seen only from src, -1 if only from dst, 0 if both."""
    signed = records.selectExpr("src", "dst", "if(src < dst, 1, -1) AS flow")
    pairs = canonicalize_edges(signed).groupBy("src", "dst")
    return pairs.agg(F.expr("(min(flow) + max(flow)) div 2 AS flow"))


def mutual_edges(records: DataFrame) -> DataFrame:
    """Return the simple edges that were seen in both directions."""
    return directed_edges(records).where("flow = 0").drop("flow")


def probabilistic_edges(records: DataFrame) -> DataFrame:
    """Return simple edges whose ``probability`` is their highest confidence in the range (0, 1]."""
    valid_edges = canonicalize_edges(
        records.where("confidence > 0 AND confidence <= 1")
    )
    return valid_edges.groupBy("src", "dst").agg(
        F.max("confidence").alias("probability")
    )
