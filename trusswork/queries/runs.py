"""Queries that run file-writing jobs on a dataset's tables.

Output is written under ``work_dir`` if given, or otherwise to shared scratch storage that is kept
until the application exits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.jobs import quality
from trusswork.jobs.encoding import decode_names, encode_names, read_encoded_edges
from trusswork.jobs.file_jobs import export_all_formats, find_trusses
from trusswork.jobs.request_queue import run_requests
from trusswork.jobs.resumable import run_resumable
from trusswork.jobs.staged import run_stages
from trusswork.operators.triangles import edge_support
from trusswork.operators.truss import trusses
from trusswork.plans.joins import union_all
from trusswork.plans.snapshots import new_scratch_path
from trusswork.queries import sql_parts as sql
from trusswork.queries.inputs import contact_graph, contact_records, named_graph
from trusswork.sources.tables import read_table, table_path


def edge_table_to_trusses(
    spark: SparkSession, data_dir: str, k: int = 7, work_dir: str | None = None
) -> DataFrame:
    """Read the raw edge table, find its k-trusses and publish them as a table."""
    output_dir = work_dir or new_scratch_path(spark)
    return find_trusses(
        spark, table_path(data_dir, "raw_edges"), output_dir, k, format="parquet"
    ).rows


EDGE_TABLE_TO_TRUSSES_SQL = sql.build_statement(
    sql.graph(), sql.trusses(7), "SELECT truss_id, src, dst FROM labelled"
)


def truss_run_resumed(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    pause_after: int = 1,
    work_dir: str | None = None,
) -> DataFrame:
    """Rerun a truss job with the same arguments until it completes, resuming from its last checkpoint."""
    output_dir = work_dir or new_scratch_path(spark)
    paths = (
        table_path(data_dir, "raw_edges"),
        f"{output_dir}/trusses",
        f"{output_dir}/progress",
    )
    result = None
    while result is None:
        result = run_resumable(
            spark, *paths, k, format="parquet", pause_after=pause_after
        )
    return result


TRUSS_RUN_RESUMED_SQL = sql.build_statement(
    sql.graph(), sql.trusses(5), "SELECT truss_id, src, dst FROM labelled"
)


def truss_run_with_stages(
    spark: SparkSession, data_dir: str, k: int = 4, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from raw edges to trusses, saving each stage and reporting its row count."""
    output_dir = work_dir or new_scratch_path(spark)
    return run_stages(
        spark, table_path(data_dir, "raw_edges"), output_dir, k, format="parquet"
    )


TRUSS_RUN_WITH_STAGES_SQL = sql.build_statement(
    sql.graph(),
    sql.arcs(),
    sql.triangles(),
    sql.support(),
    sql.trusses(4),
    """SELECT 'simple_edges' AS stage, count(*) AS row_count FROM edges
       UNION ALL SELECT 'degrees', count(*) FROM degrees
       UNION ALL SELECT 'triangles', count(*) FROM triangles
       UNION ALL SELECT 'supported_edges', count(*) FROM supports WHERE support >= 2
       UNION ALL SELECT 'truss_edges', count(*) FROM truss
       UNION ALL SELECT 'truss_members', count(*) FROM members
       UNION ALL SELECT 'trusses', count(*) FROM sizes""",
)


def truss_run_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process queued runs, rejecting those with an invalid k and failing those over their round limit."""
    requests_df = read_table(spark, data_dir, "run_requests")
    return run_requests(
        contact_graph(spark, data_dir), requests_df, work_dir or new_scratch_path(spark)
    )


TRUSS_RUN_REQUESTS_SQL = sql.build_statement(
    sql.graph(),
    """runs AS (
       SELECT run_id, max_rounds, try_cast(k_text AS INT) AS number,
              if(regexp_full_match(k_text, ' *[0-9]+ *') AND number >= 2, number, NULL) AS g
       FROM run_requests)""",
    """copies AS MATERIALIZED (
       SELECT unnest((SELECT list(DISTINCT g) FROM runs WHERE g IS NOT NULL)) AS g, src, dst
       FROM edges)""",
    sql.trusses("g", "copies"),
    "effort AS (SELECT g, max(n) AS needed FROM truss_fates WHERE support < g - 2 GROUP BY g)",
    "totals AS (SELECT g, sum(s.edges) AS e, sum(vertices) AS v, count(*) AS t FROM sizes s GROUP BY g)",
    """SELECT run_id, g AS k,
              CASE WHEN g IS NULL THEN 'bad_k'
                   WHEN coalesce(needed, 0) > max_rounds THEN 'round_limit' ELSE 'ok' END AS status,
              if(status = 'ok', coalesce(e, 0), NULL)::BIGINT AS edges,
              if(status = 'ok', coalesce(v, 0), NULL)::BIGINT AS vertices,
              if(status = 'ok', coalesce(t, 0), NULL) AS trusses
       FROM runs LEFT JOIN effort USING (g) LEFT JOIN totals USING (g)""",
)


def text_file_quality(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate each text edge list file and quarantine malformed lines."""
    lines_df = read_table(spark, data_dir, "edge_lines")
    return quality.check_text_files(lines_df, work_dir or new_scratch_path(spark))


TEXT_FILE_QUALITY_SQL = sql.build_statement(
    sql.TEXT_LINES,
    """SELECT file_name, count(*) AS line_count, count(*) FILTER (skipped) AS skipped_lines,
              count(*) FILTER (NOT skipped AND (src IS NULL OR dst IS NULL)) AS bad_lines,
              count(*) FILTER (src = dst) AS loop_lines, count(*) FILTER (src <> dst) AS good_lines
       FROM text_lines GROUP BY file_name""",
)


def raw_edge_quality(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the raw edge rows that cleaning keeps and those it drops, by reason."""
    return quality.check_records(
        contact_records(spark, data_dir), work_dir or new_scratch_path(spark)
    )


RAW_EDGE_QUALITY_SQL = sql.build_statement(
    """fates AS (
       SELECT CASE
         WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'redelivered'
         WHEN src IS NULL OR dst IS NULL THEN 'null_end'
         WHEN src = dst THEN 'loop'
         WHEN min(record_id) OVER (PARTITION BY src, dst) < record_id THEN 'repeat'
         WHEN min(record_id) OVER (PARTITION BY least(src, dst), greatest(src, dst)) < record_id
           THEN 'reverse'
         ELSE 'kept' END AS fate
       FROM raw_edges)""",
    """SELECT outcome, count(fate) AS row_count
       FROM unnest(['redelivered', 'null_end', 'loop', 'repeat', 'reverse', 'kept']) o(outcome)
       LEFT JOIN fates ON fate = outcome GROUP BY outcome""",
)


def export_formats(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export edge support as text, CSV and Parquet, then read back and union all three exports."""
    support_df = edge_support(contact_graph(spark, data_dir))
    exports = export_all_formats(
        support_df, work_dir or new_scratch_path(spark), overwrite
    )
    return union_all(
        [df.select(F.lit(fmt).alias("file_format"), "*") for fmt, df in exports.items()]
    )


EXPORT_FORMATS_SQL = sql.build_statement(
    sql.graph(),
    sql.support(),
    "SELECT unnest(['text', 'csv', 'parquet']) AS file_format, src, dst, support FROM supports",
)


def encode_vertex_names(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Encode the named graph as an integer edge list and a dictionary of vertex names."""
    return encode_names(
        named_graph(spark, data_dir), work_dir or new_scratch_path(spark)
    )


ENCODE_VERTEX_NAMES_SQL = sql.build_statement(
    sql.graph("named_edges"),
    sql.arcs(),
    "numbers AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS n FROM degrees)",
    """SELECT s.n AS src, d.n AS dst, s.id AS src_name, d.id AS dst_name
       FROM edges e JOIN numbers s ON s.id = e.src JOIN numbers d ON d.id = e.dst""",
)


def named_trusses(
    spark: SparkSession, data_dir: str, k: int = 4, work_dir: str | None = None
) -> DataFrame:
    """Find the named graph's trusses using integer ids, to avoid shuffling strings during pruning."""
    encoded_dir = work_dir or new_scratch_path(spark)
    encode_names(named_graph(spark, data_dir), encoded_dir)
    trusses_df = trusses(read_encoded_edges(spark, encoded_dir), k)
    return decode_names(trusses_df, encoded_dir, trusses_df.columns)


NAMED_TRUSSES_SQL = sql.build_statement(
    sql.graph("named_edges"), sql.trusses(4), "SELECT truss_id, src, dst FROM labelled"
)
