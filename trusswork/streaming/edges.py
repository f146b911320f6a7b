"""Ingest and deduplicate undirected edges from a stream of text edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trusswork.operators.edges import canonicalize_edges
from trusswork.plans.joins import union_all
from trusswork.sources.batch_table import BatchTable
from trusswork.sources.edge_lists import parse_text_lines
from trusswork.sources.tables import id_fields_ddl
from trusswork.streaming.runner import track_seen_keys, start_foreach_batch


class EdgeCollector:
    """Appends new edges to ``edges``, and lines with a null endpoint to ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "long") -> None:
        self._path, self._id_type = path, id_type
        self.edges = BatchTable(
            spark, f"{path}/edges", id_fields_ddl(id_type, "src", "dst")
        )
        self.quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            "file_path string, line_text string, copies bigint",
        )

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream from :func:`read_text_stream`. Only edges are kept in state."""
        parsed = parse_text_lines(
            lines.selectExpr("_metadata.file_path", "value"), id_type=self._id_type
        )
        new_edges = track_seen_keys(
            canonicalize_edges(parsed.select("src", "dst")), ["src", "dst"]
        ).where("is_new")
        bad_lines = parsed.where("src IS NULL OR dst IS NULL").selectExpr(
            "file_path", "value AS line_text"
        )
        return start_foreach_batch(
            union_all([new_edges, bad_lines]), self._store, self._path, interval
        )

    def read(self) -> DataFrame:
        return self.edges.read()

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        bad_lines = batch_df.where("is_new IS NULL").groupBy("file_path", "line_text")
        self.quarantine.write(batch_id, bad_lines.agg(F.count("*").alias("copies")))
        self.edges.write(batch_id, batch_df.where("is_new"))
