"""Write and read results as delimited text, CSV or Parquet."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trusswork.functions.parsing import escape_regex
from trusswork.plans.snapshots import scratch_scope, snapshot
from trusswork.sources.edge_lists import FORMATS
from trusswork.sources.folders import Folder
from trusswork.sources.versions import Version, VersionLog

# Null marker for delimited text, matching Hive and PostgreSQL.
TEXT_NULL = "\\N"

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# By default, Spark's reader treats NUL as an escape character and a quoted empty string as null.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "charToEscapeQuoteEscaping": '"',
    "nullValue": f"null-{uuid.uuid4().hex}",
}


def write_result(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    sep: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a result to a directory. The default ``mode`` fails if the directory already exists.

    Text has no header or quoting, and ``sep`` defaults to a tab; a value containing the
    separator or a line break fails the write. CSV has a header, and ``sep`` defaults to a comma.

    Mode ``version`` atomically publishes the result as the next version, and earlier versions stay
    readable even if the write fails. ``overwrite`` does the same in a versioned directory. In an
    unversioned one it materializes the result first, but must delete the old files before copying it in.
    """
    spark, mode = df.sparkSession, mode.lower()
    is_versioned = mode in ("overwrite", "append") and VersionLog(spark, path).exists
    if is_versioned and mode == "append":
        raise ValueError(
            f"{path} holds versions, which never change; write a new one instead"
        )
    if is_versioned or mode == "version":
        write_version(df, path, format, sep)
    elif mode == "overwrite" and Folder(spark, path).exists():
        with scratch_scope(spark):
            output_df, options = _prepare_for_write(df, format, sep)
            snapshot(output_df.select("*")).write.save(path, format, mode, **options)
    else:
        output_df, options = _prepare_for_write(df, format, sep)
        output_df.write.save(path, format, mode, **options)


def write_version(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    sep: str | None = None,
    number: int | None = None,
    **notes: Any,
) -> Version:
    """Write a result as the next version, storing its format, schema and ``notes`` as metadata.

    If ``number`` is given and that version is already committed, it is left unchanged.
    """
    output_df, options = _prepare_for_write(df, format, sep)
    notes |= {"format": format, "sep": sep, "schema": df.schema.jsonValue()}
    log = VersionLog(df.sparkSession, path)
    return log.publish(
        lambda data_dir: output_df.write.save(data_dir, format, **options),
        number,
        **notes,
    )


def read_result(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    format: str = "parquet",
    sep: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Read a result that :func:`write_result` wrote from a DataFrame with the given ``schema``.

    For a versioned directory, read ``version`` (the latest by default) using its stored schema and
    format. The returned DataFrame stays pinned to that version when newer ones are published.
    """
    log = VersionLog(spark, path)
    if version is not None or log.exists:
        entry = log.get(version)
        path = entry.path
        format = entry.notes["format"]
        sep = entry.notes["sep"]
        schema = schema or StructType.fromJson(entry.notes["schema"])
    if validate_format(format) == "parquet":
        return spark.read.load(path, format, schema)
    if schema is None:
        raise ValueError(f"reading {path} as {format} takes a schema")
    if format == "csv":
        return (
            spark.read.schema(schema)
            .options(**_CSV_READ_OPTIONS)
            .csv(path, sep=sep or ",")
        )
    lines = spark.read.text(path).select(
        F.split("value", escape_regex(sep or "\t")).alias("fields")
    )
    columns = (
        F.nullif(F.get("fields", position), F.lit(TEXT_NULL))
        .cast(field.dataType)
        .alias(field.name)
        for position, field in enumerate(schema)
    )
    return lines.select(*columns)


def publish(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    sep: str | None = None,
    overwrite: bool = False,
    versioned: bool = False,
) -> DataFrame:
    """Write a result and return a DataFrame that reads it back from ``path``."""
    write_result(
        df,
        path,
        format,
        sep,
        "version" if versioned else "overwrite" if overwrite else "error",
    )
    return read_result(df.sparkSession, path, df.schema, format, sep)


def validate_format(format: str) -> str:
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {format!r}")
    return format


def validate_output_path(
    spark: SparkSession,
    path: str,
    overwrite: bool,
    input_path: str | None = None,
    versioned: bool = False,
) -> None:
    """Fail fast if the output exists and may not be replaced, or if it overlaps the input."""
    output_dir = Folder(spark, path)
    if versioned:
        VersionLog(spark, path).check_folder()
    elif not overwrite and output_dir.exists():
        raise FileExistsError(
            f"{path} exists; ask to overwrite it or choose another folder"
        )
    if input_path is not None:
        input_dir = Folder(spark, input_path)
        if output_dir.holds(input_dir) or input_dir.holds(output_dir):
            raise ValueError(
                f"the output {path} must lie apart from the input {input_path}"
            )


def _prepare_for_write(
    df: DataFrame, format: str, sep: str | None
) -> tuple[DataFrame, dict[str, str]]:
    """Return the output DataFrame and Spark writer options for the given format."""
    if validate_format(format) == "text":
        sep = sep or "\t"
        fields = (_format_text_field(field, sep) for field in df.schema)
        return df.select(F.concat_ws(sep, *fields).alias("line")), {}
    return df, {**_CSV_OPTIONS, "sep": sep or ","} if format == "csv" else {}


def _format_text_field(field: StructField, sep: str) -> Column:
    value = F.col(f"`{field.name}`").cast("string")
    is_ambiguous = value.contains(sep)
    if isinstance(field.dataType, StringType):
        is_ambiguous |= (
            value.contains("\n") | value.contains("\r") | (value == TEXT_NULL)
        )
    error_message = f"a value of column {field.name} cannot be written as delimited text; use CSV or Parquet"
    return F.when(is_ambiguous, F.raise_error(error_message)).otherwise(
        F.coalesce(value, F.lit(TEXT_NULL))
    )
