"""Counts over a fixed list of categories, including categories with no rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from trusswork.functions.measures import total


def tally(
    df: DataFrame, exprs: Mapping[str, Column], category_col: str, count: str
) -> DataFrame:
    """Return one row per expression, with its name in ``category_col`` and its sum (or 0) in ``count``."""
    totals_df = df.agg(
        *(total(expr.cast("long")).alias(name) for name, expr in exprs.items())
    )
    return totals_df.unpivot([], list(exprs), category_col, count)
