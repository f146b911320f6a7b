"""Incrementally load a stored graph, one batch per ingestion month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.functions.dates import utc_month
from trusswork.functions.measures import total
from trusswork.operators.edges import simplify
from trusswork.operators.incidence import ENDPOINTS
from trusswork.operators.triangles import triangles_through
from trusswork.plans.joins import union_all
from trusswork.plans.snapshots import new_scratch_path, scratch_scope
from trusswork.sources.batch_table import BatchTable
from trusswork.sources.ledger import AtomicTableStore
from trusswork.sources.tables import id_fields_ddl

_EPOCH = date(1970, 1, 1)
_COUNTS = (
    "records",
    "rejected",
    "new_edges",
    "new_vertices",
    "new_triangles",
    "total_edges",
)


class MonthlyGraph:
    """Tables of ``edges`` and ``vertices``, and a ``log`` of what each load added to them.

    A load is committed once its log entry is written. Interrupted loads resume where they stopped, and
    committed loads are never rerun. ``id_type`` is ``long``, or ``string`` for named vertices.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "long") -> None:
        self._spark, self._path = spark, path
        self.edges = BatchTable(
            spark, f"{path}/edges", id_fields_ddl(id_type, "src", "dst")
        )
        self.vertices = BatchTable(
            spark, f"{path}/vertices", id_fields_ddl(id_type, "id")
        )
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNTS)
        self.log = BatchTable(spark, f"{path}/log", f"month_start date, {counts_ddl}")

    def load(
        self,
        records: DataFrame,
        most_loads: int | None = None,
        complete_until: date | None = None,
    ) -> int:
        """Run the pending loads by UTC month of ``loaded_at``, oldest first, and return how many ran.

        If ``complete_until`` is set, only months that have ended by the start of that day are loaded.
        Each month is loaded in full, exactly once: :class:`ProgressMismatch` is raised if its rows in
        ``records`` differ from those of the original load. Months absent from ``records`` are unchanged.
        """
        month = utc_month("loaded_at")
        if complete_until is not None:
            records = records.where(F.add_months(month, 1) <= F.lit(complete_until))
        deduplicated = records.select(
            "record_id", "src", "dst", F.unix_date(month).alias("first_day")
        ).distinct()
        with scratch_scope(self._spark):
            staging_path = new_scratch_path(self._spark)
            deduplicated.write.partitionBy("first_day").parquet(staging_path)
            staged = self._spark.read.schema(deduplicated.schema).parquet(staging_path)
            fingerprint_aggs = (
                F.count("*"),
                F.expr("bit_xor(xxhash64(record_id, src, dst))"),
            )
            load_count = 0
            for first_day, count, digest in sorted(
                staged.groupBy("first_day").agg(*fingerprint_aggs).collect()
            ):
                is_pending = first_day not in self.log
                if is_pending and load_count == most_loads:
                    break
                year_month = f"{_EPOCH + timedelta(first_day):%Y-%m}"
                AtomicTableStore(
                    self._spark, f"{self._path}/months/{year_month}"
                ).claim(records=count, digest=digest)
                if is_pending:
                    with scratch_scope(self._spark):
                        self._load_month(
                            first_day, staged.where(F.col("first_day") == first_day)
                        )
                    load_count += 1
        return load_count

    def _load_month(self, first_day: int, records: DataFrame) -> None:
        """Load one month, using ``first_day`` (days since the Unix epoch) as the batch ID."""
        new_edges = self.edges.write_unseen(first_day, simplify(records))
        new_vertices = self.vertices.write_unseen(
            first_day, ENDPOINTS.explode(new_edges).select("id").distinct()
        )
        graph = self.edges.read()
        metric_dfs = [
            records.selectExpr("1 AS records", "if(src <> dst, 0, 1) AS rejected"),
            new_edges.selectExpr("1 AS new_edges"),
            new_vertices.selectExpr("1 AS new_vertices"),
            triangles_through(new_edges, graph).selectExpr("1 AS new_triangles"),
            graph.selectExpr("1 AS total_edges"),
        ]
        month_start = F.date_from_unix_date(F.lit(first_day)).alias("month_start")
        log_entry = union_all(metric_dfs).agg(
            month_start, *(total(name).alias(name) for name in _COUNTS)
        )
        self.log.write(first_day, log_entry)
