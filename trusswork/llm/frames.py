"""Helpers for selecting and adding columns on a caller's DataFrame without name collisions."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trusswork.functions.memory import release_memory
from trusswork.plans.settings import session_setting
from trusswork.plans.snapshots import quoted

# Limit Arrow batches to a few megabytes, since each is copied several times in transfer to Python.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = str(4 * 1024 * 1024)


def quoted_col(name: str) -> Column:
    return F.col(quoted(name))


def string_column(name: str) -> Column:
    return quoted_col(name).cast("string")


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``id``, ``text`` and ``text_hash``. The hash distinguishes rows with duplicate or null IDs."""
    key = row_key(id_col, text_col)
    return docs.select(
        key["id"].alias("id"),
        string_column(text_col).alias("text"),
        key["text_hash"].alias("text_hash"),
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a null-safe join key for a document. The key is a struct, so it matches even if the ID is null."""
    text_hash = F.xxhash64(string_column(text_col))
    return F.struct(
        quoted_col(id_col).cast("long").alias("id"), text_hash.alias("text_hash")
    )


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns into the struct ``row`` and add ``extra_cols`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(expr.alias(name) for name, expr in extra_cols.items()),
    )


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse :func:`pack_row` and append ``extra_cols``, replacing any columns of the same name."""
    replaced_names = {name.lower() for name in extra_cols}
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in original_cols), *extra_cols
    )


def limit_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    return session_setting(spark, BATCH_BYTES_SETTING, BATCH_BYTES)


def annotate_with_kernel(
    docs: DataFrame,
    text_col: str,
    kernel: Callable[[pa.Array], pa.StructArray],
    output_type: pa.StructType,
) -> DataFrame:
    """Apply ``kernel`` to batches of text and append its output columns, replacing any of the same name."""

    def annotate(texts: pa.Array) -> pa.Array:
        release_memory()
        return kernel(texts)

    result_col = F.arrow_udf(annotate, from_arrow_type(output_type))(
        F.make_valid_utf8(string_column(text_col))
    )
    # Wrap the UDF in a generator so it is evaluated once, however many downstream filters use its output.
    return docs.drop(*output_type.names).select("*", F.inline(F.array(result_col)))
