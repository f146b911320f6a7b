"""Ranking and running totals that avoid moving a whole table or skewed group into one partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trusswork.plans.snapshots import snapshot

SortOrder = Sequence[Column | str]


def top_rows(df: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the top ``count`` rows, with a 1-based row number in a leading ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order)).alias("place")
    return df.orderBy(*order).limit(count).select(row_number, "*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= count)


def with_row_number(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in ``order``, beginning at ``start``."""
    numbered_df = (
        RangePartitionedRows.of(df, (), order)
        .with_running_sums(**{output_col: F.lit(1)})
        .rows
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + (start - 1))


def with_line_numbers(
    df: DataFrame, order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` and a 0-based ``line`` number in ``order``, shuffling the sort keys only once."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_exprs = (
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS line",
    )
    indexed_df = snapshot(sorted_df.selectExpr(*columns, *id_exprs))
    stats_df = indexed_df.groupBy("_slice").agg(
        F.count("*").alias("rows"), F.min("line").alias("first")
    )
    preceding_count = F.sum("rows").over(Window.orderBy("_slice")) - F.col("rows")
    offsets_df = stats_df.select(
        "_slice", (preceding_count - F.col("first")).alias("_shift")
    )
    return indexed_df.join(offsets_df.hint("broadcast"), "_slice").selectExpr(
        *columns, "line + _shift AS line"
    )


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows evenly range-partitioned by group and sort order, so a group can span partitions.

    Window functions run within each partition and are merged with the group's carry-over from
    preceding partitions. Only one group can cross a partition boundary, so there is at most one
    carry-over row per partition.
    """

    sliced: DataFrame
    group: Sequence[str]
    order: SortOrder

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order: SortOrder
    ) -> RangePartitionedRows:
        partitioned_df = df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        return cls(snapshot(partitioned_df), group_cols, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: Column | str) -> RangePartitionedRows:
        return replace(self, sliced=self.sliced.where(condition))

    def with_running_sums(self, **exprs: Column) -> RangePartitionedRows:
        """Add a running sum per group, including the current row, for each non-null expression."""
        return self._scan(
            exprs,
            fold=F.sum,
            summarise=F.sum,
            merge=lambda carry, preceding, current: F.zeroifnull(carry)
            + F.zeroifnull(preceding)
            + current,
        )

    def with_previous(self, **exprs: Column) -> RangePartitionedRows:
        """Lag each non-null expression by one row within its group. The sort order must be ascending."""
        return self._scan(
            exprs,
            fold=F.last,
            summarise=lambda expr: F.max_by(expr, F.struct(*self.order)),
            merge=lambda carry, preceding, _: F.coalesce(preceding, carry),
        )

    def _scan(
        self,
        exprs: Mapping[str, Column],
        fold: Callable[[Column], Column],
        summarise: Callable[[Column], Column],
        merge: Callable[[Column, Column, Column], Column],
    ) -> RangePartitionedRows:
        df = snapshot(self.sliced)
        keys = [*self.group, "_slice"]
        bounds = (Window.unboundedPreceding, -1)
        preceding_partitions = (
            Window.partitionBy(*self.group).orderBy("_slice").rowsBetween(*bounds)
        )
        preceding_rows = (
            Window.partitionBy(*keys).orderBy(*self.order).rowsBetween(*bounds)
        )

        partition_aggs = (summarise(expr).alias(name) for name, expr in exprs.items())
        summary_df = df.groupBy(*keys).agg(*partition_aggs)
        carry = F.struct(
            *(
                fold(F.col(name)).over(preceding_partitions).alias(name)
                for name in exprs
            )
        )
        has_carry = F.count("*").over(preceding_partitions) > 0
        carry_df = summary_df.select(
            *keys, F.when(has_carry, carry).alias("_carried")
        ).dropna(subset="_carried")

        result_cols = (
            merge(F.col("_carried")[name], fold(expr).over(preceding_rows), expr).alias(
                name
            )
            for name, expr in exprs.items()
        )
        result_df = df.join(carry_df.hint("broadcast"), keys, "left").select(
            *df.columns, *result_cols
        )
        return replace(self, sliced=result_df)
