"""Dictionary-encode vertex names as integer IDs, and decode results back to names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trusswork.operators.incidence import ENDPOINTS, Incidence
from trusswork.plans.ordering import with_row_number
from trusswork.plans.snapshots import as_snapshot, snapshot
from trusswork.sources.results import validate_output_path, publish


def encode_names(
    edges: DataFrame, output_path: str, overwrite: bool = False
) -> DataFrame:
    """Assign vertex IDs from 0 in name order, and write the ``dictionary`` and ``edges`` tables.

    The encoding is order-preserving, so the same vertex identifies a truss in either form. Returns
    ``(src, dst, src_name, dst_name)``.
    """
    validate_output_path(edges.sparkSession, output_path, overwrite)
    edges = snapshot(edges)
    names = ENDPOINTS.explode(edges).selectExpr("id AS name").distinct()
    entries = with_row_number(names, ["name"], "number", start=0)
    dictionary = as_snapshot(
        publish(entries, f"{output_path}/dictionary", overwrite=overwrite)
    )
    encoded = snapshot(
        ENDPOINTS.attach(edges, dictionary.project("name AS id", "number")).selectExpr(
            "src_number AS src",
            "dst_number AS dst",
            "src AS src_name",
            "dst AS dst_name",
        )
    )
    publish(encoded.select("src", "dst"), f"{output_path}/edges", overwrite=overwrite)
    return encoded


def read_encoded_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read the integer edge list that :func:`encode_names` wrote to ``path``."""
    return spark.read.parquet(f"{path}/edges")


def decode_names(result: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Replace the vertex IDs in ``columns`` with their names, using the dictionary stored under ``path``."""
    dictionary = as_snapshot(result.sparkSession.read.parquet(f"{path}/dictionary"))
    vertices = Incidence(("number",), {column: (column,) for column in columns})
    joined = vertices.attach(snapshot(result), dictionary, how="left")
    return joined.withColumns(
        {column: joined[f"{column}_name"] for column in columns}
    ).select(*result.columns)
