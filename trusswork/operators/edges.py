"""Simple graphs and their degrees.

A *simple* edge table has the columns ``src < dst``, no nulls and no duplicate rows. Operators that
take ``by`` treat each combination of values in those columns as a separate graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from trusswork.operators.incidence import ENDPOINTS
from trusswork.plans.snapshots import quoted, snapshot


def select_endpoints(
    df: DataFrame, src: str = "src", dst: str = "dst", keep: Sequence[str] = ()
) -> DataFrame:
    """Validate two vertex id columns and select them as ``src`` and ``dst``.

    Both must be integers, which are widened to 64 bits, or both strings, which use binary collation.
    """
    missing_cols = [name for name in (src, dst) if name not in df.columns]
    if missing_cols:
        raise ValueError(f"end columns {missing_cols} are not among {df.columns}")
    dtypes = [df.schema[name].dataType for name in (src, dst)]
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        id_type = "bigint"
    elif all(isinstance(dtype, StringType) for dtype in dtypes):
        id_type = "string collate UTF8_BINARY"
    else:
        actual_types = " and ".join(dtype.simpleString() for dtype in dtypes)
        raise TypeError(
            f"ends must be both integers or both strings, not {actual_types}"
        )
    endpoint_cols = {"src": src, "dst": dst}
    return df.select(
        *keep,
        *(
            F.col(f"`{name}`").cast(id_type).alias(alias)
            for alias, name in endpoint_cols.items()
        ),
    )


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and rows with a null endpoint, and order ``src < dst``. Other columns are preserved."""
    return edges.where("src <> dst").withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )


def simplify(
    df: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()
) -> DataFrame:
    """Clean and deduplicate raw edges into a simple graph. Rows with a null in ``by`` are dropped."""
    return (
        canonicalize_edges(select_endpoints(df, src, dst, keep=by)).dropna().distinct()
    )


def both_directions(edges: DataFrame, *keep: str) -> DataFrame:
    """Return each edge in both directions, as ``(id, neighbour)``."""
    return edges.selectExpr(*keep, "stack(2, src, dst, dst, src) AS (id, neighbour)")


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the neighbours of every vertex: ``(id, degree)``."""
    return (
        ENDPOINTS.explode(edges, *by)
        .groupBy(*by, "id")
        .agg(F.count("*").alias("degree"))
    )


def edge_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``src_degree`` and ``dst_degree`` to every edge."""
    edges = snapshot(edges)
    vertex_degrees = edges.derive(degrees(edges, by), growth=2)
    return ENDPOINTS.attach(edges, vertex_degrees, by).select(
        *map(quoted, edges.columns), "src_degree", "dst_degree"
    )
