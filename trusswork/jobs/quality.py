"""Data quality checks that classify every input line or record and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.functions.parsing import is_blank_or_comment
from trusswork.plans.tallies import tally
from trusswork.sources.edge_lists import parse_endpoints
from trusswork.sources.results import publish

_LINE_KINDS = ("skipped", "bad", "loop", "good")


def check_text_files(
    lines: DataFrame, quarantine_path: str, overwrite: bool = False
) -> DataFrame:
    """Count each file's skipped, bad, self-loop and good lines, and quarantine the bad ones.

    ``lines`` has ``(file_name, line_id, line_text)``. A line is bad if an endpoint is not a 64-bit integer.
    """
    line = F.col("line_text")
    kind = (
        F.when(is_blank_or_comment(line), "skipped")
        .when(F.col("src") == F.col("dst"), "loop")
        .when(F.col("src") != F.col("dst"), "good")
        .otherwise("bad")
    )
    classified = lines.withColumns(parse_endpoints(line)).withColumn("kind", kind)
    bad_lines = classified.where("kind = 'bad'").select(
        "file_name", "line_id", "line_text"
    )
    publish(bad_lines, quarantine_path, overwrite=overwrite)
    counts = (
        F.count_if(F.col("kind") == name).alias(f"{name}_lines") for name in _LINE_KINDS
    )
    return classified.groupBy("file_name").agg(
        F.count("*").alias("line_count"), *counts
    )


def check_records(
    records: DataFrame, quarantine_path: str, overwrite: bool = False
) -> DataFrame:
    """Count rows by cleaning outcome and return ``(outcome, row_count)``.

    The outcome is the first match among ``redelivered`` (duplicate record), ``null_end``, ``loop``,
    ``repeat`` (duplicate edge, same direction), ``reverse`` (duplicate edge, opposite direction) and
    ``kept``. The ``null_end`` and ``loop`` rows are quarantined.
    """
    reject_reason = F.expr(
        "CASE WHEN src IS NULL OR dst IS NULL THEN 'null_end' WHEN src = dst THEN 'loop' END"
    )
    classified = records.withColumn("outcome", reject_reason)
    publish(
        classified.dropna(subset="outcome").distinct(),
        quarantine_path,
        overwrite=overwrite,
    )

    # The counts don't depend on which record of a pair came first, so no sort is needed.
    pairs = (
        classified.groupBy("outcome", "record_id", "src", "dst")
        .count()
        .groupBy("outcome", F.least("src", "dst"), F.greatest("src", "dst"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("records"),
            F.expr("if(min(src) = max(src), 1, 2) AS directions"),
        )
    )
    count_exprs = {
        "redelivered": "row_count - records",
        "null_end": "if(outcome = 'null_end', records, 0)",
        "loop": "if(outcome = 'loop', records, 0)",
        "repeat": "if(outcome IS NULL, records - directions, 0)",
        "reverse": "if(outcome IS NULL, directions - 1, 0)",
        "kept": "if(outcome IS NULL, 1, 0)",
    }
    return tally(
        pairs,
        {name: F.expr(sql) for name, sql in count_exprs.items()},
        "outcome",
        "row_count",
    )
