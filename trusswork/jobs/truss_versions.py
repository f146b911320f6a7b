"""Publish versioned truss membership with stable truss IDs.

A truss's minimum vertex is not a stable ID, as it changes whenever a smaller vertex joins. Instead, a
truss is identified by the version in which it first appeared (``born_version``) and its minimum vertex
in that version (``founder``). It keeps this ID as it grows, and merged trusses take the oldest ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.functions.dates import utc_month
from trusswork.operators.edges import canonicalize_edges
from trusswork.operators.truss import validate_k, k_truss, truss_members
from trusswork.plans.joins import lookup_join
from trusswork.plans.snapshots import scratch_scope, snapshot
from trusswork.sources.ledger import AtomicTableStore
from trusswork.sources.results import read_result, write_version
from trusswork.sources.versions import VersionLog

# Number of monthly graphs pruned together before their versions are published.
_MONTHS_PER_BATCH = 12


class TrussVersions:
    """Versioned k-truss membership ``(version, id, born_version, founder)``, numbered from 1.

    Versions are immutable and published atomically. ``id_type`` is ``long``, or ``string`` for named vertices.
    """

    def __init__(
        self, spark: SparkSession, path: str, k: int, id_type: str = "long"
    ) -> None:
        self._spark, self._k = spark, validate_k(k)
        AtomicTableStore(spark, path).claim(k=self._k, id_type=id_type)
        self._log = VersionLog(spark, path)
        self._schema = f"version int, id {id_type}, born_version int, founder {id_type}"

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version``, defaulting to the latest complete version."""
        return read_result(
            self._spark, self._log.path, version=self._log.get(version).number
        )

    def read_all(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *{entry.path for entry in self._log.history()}
        )

    def publish(self, version: int, members: DataFrame, **notes: Any) -> None:
        """Assign stable truss IDs to ``members`` ``(id, truss_id)`` and publish them unless ``version`` exists.

        When a truss splits, every resulting truss inherits its ID.
        """
        if version in self._log.numbers():
            return
        with scratch_scope(self._spark):
            members = snapshot(members).project("id", "truss_id")
            candidates = members.selectExpr(
                "truss_id", f"{version} AS born_version", "id AS founder"
            )
            if version > 1:
                previous_members = self.read(version - 1).join(
                    members.sized_for_join(), "id"
                )
                candidates = candidates.unionByName(
                    previous_members.select(*candidates.columns)
                )
            stable_ids = candidates.groupBy("truss_id").agg(
                F.min(F.struct("born_version", "founder")).alias("name")
            )
            labelled_members = lookup_join(members, snapshot(stable_ids), ["truss_id"])
            version_df = labelled_members.select(
                F.lit(version).alias("version"), "id", "name.*"
            )
            write_version(version_df, self._log.path, number=version, **notes)

    def catch_up(
        self,
        records: DataFrame,
        most_versions: int | None = None,
        complete_until: date | None = None,
    ) -> int:
        """Publish a version per UTC month of ``loaded_at`` after the last published month, and return the count.

        Each monthly graph includes all records loaded in or before that month. If ``complete_until`` is
        set, only months that have ended by the start of that date are published.
        """
        month = utc_month("loaded_at")
        if complete_until is not None:
            records = records.where(F.add_months(month, 1) <= F.lit(complete_until))
        last_published = max(
            (entry.notes.get("month", "") for entry in self._log.history()), default=""
        )
        months = sorted(
            first_day
            for (first_day,) in records.select(month).dropna().distinct().collect()
        )
        pending_months = [
            first_day for first_day in months if first_day.isoformat() > last_published
        ][:most_versions]
        for start in range(0, len(pending_months), _MONTHS_PER_BATCH):
            with scratch_scope(self._spark):
                self._publish_months(
                    records, pending_months[start : start + _MONTHS_PER_BATCH]
                )
        return len(pending_months)

    def _publish_months(self, records: DataFrame, months: Sequence[date]) -> None:
        """Publish ``months``. The graph is append-only, so the last month's k-truss contains all earlier ones."""
        edges = (
            canonicalize_edges(records)
            .groupBy("src", "dst")
            .agg(F.min(utc_month("loaded_at")).alias("since"))
        )
        latest_truss = k_truss(edges.where(F.col("since") <= months[-1]), self._k)
        exploded_edges = latest_truss.withColumn(
            "month", F.explode(F.lit(list(months)))
        )
        monthly_edges = exploded_edges.where("since <= month").drop("since")
        if len(months) > 1:
            monthly_edges = k_truss(monthly_edges, self._k, by=["month"])
        members = truss_members(snapshot(monthly_edges), by=["month"])
        for version, month in enumerate(months, self._log.next_number):
            self.publish(
                version,
                members.narrow(f"month = DATE '{month}'"),
                month=month.isoformat(),
            )
