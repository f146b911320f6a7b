"""Read text, CSV and Parquet edge lists as raw ``(src, dst)`` edges.

Malformed lines never fail a job. They are returned with null endpoints so they can be counted or
quarantined before :func:`trusswork.simplify` drops them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.functions import parsing
from trusswork.operators.edges import select_endpoints
from trusswork.plans.joins import lookup_join
from trusswork.plans.snapshots import snapshot
from trusswork.sources.tables import ID_TYPES

FORMATS = ("text", "csv", "parquet")

# Text edge lists use only LF as the line separator, and subdirectories are read recursively.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_edges(
    spark: SparkSession,
    path: str,
    format: str = "text",
    sep: str | None = None,
    src: str = "src",
    dst: str = "dst",
    id_type: str | None = None,
    header: Sequence[str] | None = None,
    enforce_header: bool = False,
) -> DataFrame:
    """Read edges from a file or directory, preserving self-loops, duplicates and direction.

    ``text``
        One edge per line, split on spaces and tabs unless ``sep`` is given. Blank lines and ``#``
        comments are skipped, and extra fields are ignored. IDs are ``long`` by default.
    ``csv``
        One record per line with RFC 4180 quoting. ``src`` and ``dst`` name columns in the header,
        which is the first line of each file, so files may have different columns. A file whose first
        line lacks either column is rejected, unless ``header`` provides fallback column names. With
        ``enforce_header``, ``header`` applies to all files, which avoids an extra scan. Lines that
        match their file's header are skipped. IDs are ``string`` by default.
    ``parquet``
        ``src`` and ``dst`` name two integer or two string columns.
    """
    if format == "text":
        lines = spark.read.options(**TEXT_OPTIONS).text(path)
        return parse_text_lines(lines, sep=sep, id_type=id_type or "long").select(
            "src", "dst"
        )
    if format == "csv":
        return _read_csv(
            spark,
            path,
            sep or ",",
            (src, dst),
            id_type or "string",
            header,
            enforce_header,
        )
    if format == "parquet":
        return select_endpoints(spark.read.parquet(path), src, dst)
    raise ValueError(f"format must be one of {FORMATS}, not {format!r}")


def parse_endpoints(
    line: Column, sep: str | None = None, id_type: str = "long"
) -> dict[str, Column]:
    """Return expressions that parse ``src`` and ``dst`` from a line of a text edge list."""
    fields = parsing.split_text_fields(line, sep)
    return {
        "src": _parse_vertex_id(F.get(fields, 0), id_type),
        "dst": _parse_vertex_id(F.get(fields, 1), id_type),
    }


def parse_text_lines(
    lines: DataFrame,
    column: str = "value",
    sep: str | None = None,
    id_type: str = "long",
) -> DataFrame:
    """Drop blank and comment lines from a batch or streaming DataFrame, and add ``src`` and ``dst``."""
    line = F.col(column)
    return lines.where(~parsing.is_blank_or_comment(line)).withColumns(
        parse_endpoints(line, sep, id_type)
    )


def _read_csv(
    spark: SparkSession,
    path: str,
    sep: str,
    endpoint_cols: Sequence[str],
    id_type: str,
    header: Sequence[str] | None,
    enforce_header: bool,
) -> DataFrame:
    # Validate lines here: Spark's CSV reader repairs malformed quoting, which would create spurious vertices.
    if len(sep) != 1 or sep == '"':
        raise ValueError(
            f"a CSV separator must be one character other than a quote, not {sep!r}"
        )
    if (header or enforce_header) and (
        missing := [name for name in endpoint_cols if name not in (header or ())]
    ):
        raise ValueError(f"end columns {missing} are not in the header {header}")
    line = F.col("value")
    lines = (
        spark.read.option("recursiveFileLookup", "true").text(path).where(line != "")
    )
    explicit_layout = (
        _build_header_layout(
            F.lit(sep.join(header)),
            [F.lit(header.index(name)) for name in endpoint_cols],
        )
        if header
        else None
    )
    lines = (
        lines.withColumn("layout", explicit_layout)
        if enforce_header
        else _with_header_layouts(lines, sep, endpoint_cols, explicit_layout)
    )

    records = lines.where(line != F.col("layout.line")).withColumn(
        "fields", parsing.split_csv_fields(line, sep)
    )
    fields = {
        name: parsing.unquoted(F.get("fields", F.col("layout")[name]))
        for name in ("src", "dst")
    }
    return records.select(
        *(
            _parse_vertex_id(field, id_type).alias(name)
            for name, field in fields.items()
        )
    )


def _with_header_layouts(
    lines: DataFrame, sep: str, endpoint_cols: Sequence[str], fallback: Column | None
) -> DataFrame:
    """Add a ``layout`` column parsed from each file's header. Skip the join if all layouts are equal."""
    lines = lines.selectExpr(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    first_blocks = lines.where("file_block_start = 0").withColumn(
        "place", F.monotonically_increasing_id()
    )
    first_lines = first_blocks.groupBy("file_path").agg(
        F.min_by("value", "place").alias("line")
    )
    column_names = F.transform(
        parsing.split_csv_fields(F.col("line"), sep), parsing.unquoted
    )
    indices = [F.array_position(column_names, name) - 1 for name in endpoint_cols]
    layout = F.when(
        F.least(*indices) >= 0, _build_header_layout(F.col("line"), indices)
    ).otherwise(fallback)
    file_layouts = snapshot(
        first_lines.select("file_path", layout.alias("layout")),
        unusable=F.expr("min(if(layout IS NULL, file_path, NULL))"),
        lowest=F.min("layout"),
        highest=F.max("layout"),
    )
    if file_layouts.metrics["unusable"]:
        raise ValueError(
            f"end columns {list(endpoint_cols)} are not in the header of {file_layouts.metrics['unusable']}"
        )
    if (
        shared_layout := file_layouts.metrics["lowest"]
    ) and shared_layout == file_layouts.metrics["highest"]:
        header_line, *indices = map(F.lit, shared_layout)
        return lines.withColumn("layout", _build_header_layout(header_line, indices))
    return lookup_join(lines, file_layouts, ["file_path"])


def _build_header_layout(header_line: Column, indices: Sequence[Column]) -> Column:
    """Build a struct of the header line and the field indices of ``src`` and ``dst``."""
    src, dst = (index.cast("int") for index in indices)
    return F.struct(header_line.alias("line"), src.alias("src"), dst.alias("dst"))


def _parse_vertex_id(field: Column, id_type: str) -> Column:
    if id_type == "long":
        return parsing.parse_integer(F.trim(field))
    if id_type == "string":
        return F.nullif(field, F.lit(""))
    raise ValueError(f"id_type must be one of {ID_TYPES}, not {id_type!r}")
