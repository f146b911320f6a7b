"""Running aggregates over a stream of contact records. Late records are never dropped.

Spark's streaming state identifies new records and edges, and each batch merges them into a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trusswork.functions.dates import MICROS_PER_HOUR, utc_day
from trusswork.operators.edges import canonicalize_edges
from trusswork.operators.incidence import ENDPOINTS
from trusswork.plans.joins import union_all
from trusswork.sources.batch_table import BatchTable
from trusswork.sources.tables import id_fields_ddl
from trusswork.streaming.runner import track_seen_keys, start_foreach_batch


class DegreeMonitor:
    """Maintains ``(id, degree, last_seen)`` for every vertex."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "long") -> None:
        self._path = path
        schema = f"{id_fields_ddl(id_type, 'id')}, degree bigint, last_seen timestamp"
        self._table = BatchTable(spark, f"{path}/degrees", schema, key=["id"])

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        edges = track_seen_keys(
            canonicalize_edges(records),
            ["src", "dst"],
            F.max("seen_at").alias("last_seen"),
        )
        return start_foreach_batch(edges, self._count, self._path, interval)

    def read(self) -> DataFrame:
        return self._table.read()

    def _count(self, batch_id: int, edges: DataFrame) -> None:
        vertex_updates = (
            ENDPOINTS.explode(edges, "is_new", "last_seen")
            .groupBy("id")
            .agg(
                F.count_if("is_new").alias("degree"),
                F.max("last_seen").alias("last_seen"),
            )
        )
        self._table.accumulate(batch_id, vertex_updates, degree=F.sum, last_seen=F.max)


class ActivityMonitor:
    """Counts records, bad records, late records and distinct edges per UTC day of ``seen_at``."""

    def __init__(
        self, spark: SparkSession, path: str, late_after_hours: int = 24
    ) -> None:
        self._path = path
        self._late_micros = late_after_hours * MICROS_PER_HOUR
        schema = "seen_day date, records bigint, bad_records bigint, late_records bigint, edges bigint"
        self._table = BatchTable(spark, f"{path}/days", schema, key=["seen_day"])

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        dated_records = records.where("seen_at IS NOT NULL").withColumn(
            "seen_day", utc_day("seen_at")
        )
        delay_micros = F.unix_micros("loaded_at") - F.unix_micros("seen_at")
        flagged_records = dated_records.select(
            "seen_day",
            "record_id",
            F.expr("(src <> dst) IS NOT true AS is_bad"),
            (delay_micros > self._late_micros).alias("is_late"),
        )
        records_and_edges = union_all(
            [
                flagged_records,
                canonicalize_edges(dated_records.select("seen_day", "src", "dst")),
            ]
        )
        new_rows = track_seen_keys(records_and_edges, records_and_edges.columns).where(
            "is_new"
        )
        return start_foreach_batch(new_rows, self._count, self._path, interval)

    def read(self) -> DataFrame:
        return self._table.read()

    def _count(self, batch_id: int, new_rows: DataFrame) -> None:
        counts = {
            "records": F.count("record_id"),
            "bad_records": F.count_if("is_bad"),
            "late_records": F.count_if("is_late"),
            "edges": F.count("src"),
        }
        daily_counts = new_rows.groupBy("seen_day").agg(
            *(count.alias(name) for name, count in counts.items())
        )
        self._table.accumulate(batch_id, daily_counts, **dict.fromkeys(counts, F.sum))
