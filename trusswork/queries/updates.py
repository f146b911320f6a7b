"""Queries that incrementally update stored graphs and results from batch loads and a change feed.

State is stored under ``work_dir``, which defaults to shared scratch space.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.functions.dates import MICROS_PER_HOUR
from trusswork.jobs.audit import audit_trusses
from trusswork.jobs.edge_store import EdgeStore, split_by_load_time
from trusswork.jobs.maintained import (
    ComponentTable,
    MembershipTable,
    SupportTable,
    TrussnessTable,
    TrussTracker,
    join_old_and_new_labels,
)
from trusswork.jobs.monthly_load import MonthlyGraph
from trusswork.jobs.truss_versions import TrussVersions
from trusswork.operators.changes import apply_changes, changed_triangles, edge_periods
from trusswork.operators.truss import trusses
from trusswork.plans.snapshots import new_scratch_path
from trusswork.queries import sql_parts as sql
from trusswork.queries.inputs import contact_graph, contact_records
from trusswork.sources.results import publish
from trusswork.sources.tables import read_table

MID_JULY = datetime(2025, 7, 16, tzinfo=timezone.utc)

_BOTH_GRAPHS = f"{sql.graph()}, {sql.CHANGES}, {sql.CHANGED_GRAPH}"


def merge_edge_changes(
    spark: SparkSession, data_dir: str, batches: int = 2, work_dir: str | None = None
) -> DataFrame:
    """Store the graph, merge the change feed in arrival order, and return the stored edges."""
    store = _create_edge_store(spark, data_dir, work_dir or new_scratch_path(spark))
    for batch_id, changes in enumerate(
        split_by_load_time(_read_change_feed(spark, data_dir), batches), start=1
    ):
        store.merge(batch_id, changes)
    return store.edges()


MERGE_EDGE_CHANGES_SQL = sql.build_statement(
    _BOTH_GRAPHS, "SELECT src, dst, change_id FROM changed"
)


def edge_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store each edge's validity intervals (SCD Type 2) for point-in-time reconstruction of the graph."""
    periods = edge_periods(
        contact_graph(spark, data_dir), _read_change_feed(spark, data_dir)
    )
    return publish(periods, work_dir or new_scratch_path(spark))


EDGE_HISTORY_SQL = sql.build_statement(
    sql.graph(),
    sql.CHANGES,
    "events AS (FROM changes UNION ALL SELECT src, dst, NULL, NULL, true FROM edges)",
    """flips AS (
       FROM events
       WINDOW w AS (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id)
       QUALIFY present <> lag(present, 1, false) OVER w)""",
    """SELECT src, dst, ((row_number() OVER w + 1) // 2)::INT AS period_no,
              changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
       FROM flips
       WINDOW w AS (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id)
       QUALIFY present""",
)


def trusses_as_of(
    spark: SparkSession, data_dir: str, k: int = 4, moment: datetime = MID_JULY
) -> DataFrame:
    """Replay the change feed up to and including ``moment`` and return the resulting graph's trusses."""
    changes = _read_change_feed(spark, data_dir).where(
        F.col("changed_at") <= F.lit(moment)
    )
    return trusses(apply_changes(contact_graph(spark, data_dir), changes), k)


TRUSSES_AS_OF_SQL = sql.build_statement(
    sql.graph(),
    f"edge_changes AS (FROM main.edge_changes WHERE changed_at <= '{MID_JULY.isoformat()}')",
    sql.CHANGES,
    sql.CHANGED_GRAPH,
    sql.trusses(4, "changed"),
    "SELECT truss_id, src, dst FROM labelled",
)


def monthly_graph_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the graph in monthly increments, restarting after the first, and return the load log."""
    base_dir = work_dir or new_scratch_path(spark)
    records = contact_records(spark, data_dir)
    MonthlyGraph(spark, base_dir).load(records, most_loads=1)
    restarted_job = MonthlyGraph(spark, base_dir)
    restarted_job.load(records)
    return restarted_job.log.read()


MONTHLY_GRAPH_LOAD_SQL = sql.build_statement(
    sql.graph(g=sql.month_sql("loaded_at"), name="loads"),
    "born AS (SELECT min(g) AS g, src, dst FROM loads GROUP BY ALL)",
    "joined AS (SELECT min(g) AS g FROM (SELECT g, unnest([src, dst]) AS id FROM born) GROUP BY id)",
    """closed AS (
       SELECT greatest(x.g, y.g, z.g) AS g
       FROM born x JOIN born y ON y.src = x.dst JOIN born z ON z.src = x.src AND z.dst = y.dst)""",
    f"""months AS (
       SELECT {sql.month_sql("loaded_at")} AS month_start, count(DISTINCT record_id) AS records,
              count(DISTINCT record_id) FILTER ((src <> dst) IS NOT TRUE) AS rejected
       FROM raw_edges GROUP BY ALL)""",
    """SELECT *, (SELECT count(*) FROM born WHERE g = month_start) AS new_edges,
              (SELECT count(*) FROM joined WHERE g = month_start) AS new_vertices,
              (SELECT count(*) FROM closed WHERE g = month_start) AS new_triangles,
              (SELECT count(*) FROM born WHERE g <= month_start) AS total_edges
       FROM months""",
)


def support_after_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store edge support, refresh it from the change feed, and return edges whose support changed."""
    base_dir = work_dir or new_scratch_path(spark)
    store = _create_edge_store(spark, data_dir, base_dir)
    support = SupportTable(store, f"{base_dir}/support")
    support.refresh(0)
    store.merge(1, _read_change_feed(spark, data_dir))
    return support.refresh(1)


SUPPORT_AFTER_CHANGES_SQL = sql.build_statement(
    _BOTH_GRAPHS,
    sql.support("edges", "earlier"),
    sql.support("changed", "later"),
    """SELECT src, dst, earlier.support AS old_support, later.support AS new_support
       FROM earlier FULL JOIN later USING (src, dst) WHERE old_support IS DISTINCT FROM new_support""",
)


def trusses_after_changes(
    spark: SparkSession, data_dir: str, k: int = 4, work_dir: str | None = None
) -> DataFrame:
    """Store truss membership, refresh it from the change feed, and return old and new truss IDs."""
    base_dir = work_dir or new_scratch_path(spark)
    store = _create_edge_store(spark, data_dir, base_dir)
    membership = MembershipTable(store, f"{base_dir}/membership", k)
    membership.refresh(0)
    store.merge(1, _read_change_feed(spark, data_dir))
    return membership.refresh(1)


TRUSSES_AFTER_CHANGES_SQL = sql.build_statement(
    _BOTH_GRAPHS,
    sql.truss_sql(4, "edges", "old_truss"),
    sql.truss_sql(4, "changed", "new_truss"),
    sql.components("old_truss", "earlier", "old_truss_id"),
    sql.components("new_truss", "later", "new_truss_id"),
    "SELECT id, old_truss_id, new_truss_id FROM earlier FULL JOIN later USING (id)",
)


def triangles_after_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find added and removed triangles by looking up the changed edges in the stored graph."""
    store = _create_edge_store(spark, data_dir, work_dir or new_scratch_path(spark))
    store.merge(1, _read_change_feed(spark, data_dir))
    triangle_deltas = changed_triangles(store.graph(0), store.graph(1), store.delta(1))
    return triangle_deltas.selectExpr("a", "b", "c", "shift > 0 AS made")


TRIANGLES_AFTER_CHANGES_SQL = sql.build_statement(
    _BOTH_GRAPHS,
    "both_graphs AS (FROM edges UNION ALL SELECT 1, src, dst FROM changed)",
    sql.triangles("both_graphs"),
    "SELECT a, b, c, max(g) = 1 AS made FROM triangles GROUP BY a, b, c HAVING count(*) = 1",
)


def components_after_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store components, update them using their spanning forest, and return relabelled vertices."""
    base_dir = work_dir or new_scratch_path(spark)
    store = _create_edge_store(spark, data_dir, base_dir)
    components = ComponentTable(store, f"{base_dir}/components")
    old_labels = components.read(0)
    store.merge(1, _read_change_feed(spark, data_dir))
    return join_old_and_new_labels(old_labels, components.read(1)).where(
        "old_component IS DISTINCT FROM new_component"
    )


COMPONENTS_AFTER_CHANGES_SQL = sql.build_statement(
    _BOTH_GRAPHS,
    sql.components("edges", "earlier", "old_component"),
    sql.components("changed", "later", "new_component"),
    """SELECT id, old_component, new_component FROM earlier FULL JOIN later USING (id)
       WHERE old_component IS DISTINCT FROM new_component""",
)


def trusses_after_late_changes(
    spark: SparkSession,
    data_dir: str,
    k: int = 4,
    hours: int = 1,
    work_dir: str | None = None,
) -> DataFrame:
    """Store trusses excluding the feed's last ``hours`` of arrivals, then apply those incrementally."""
    base_dir = work_dir or new_scratch_path(spark)
    store = _create_edge_store(spark, data_dir, base_dir)
    tracker = TrussTracker(store, f"{base_dir}/trusses", k)
    for batch_id, changes in enumerate(
        _split_change_feed(spark, data_dir, hours), start=1
    ):
        store.merge(batch_id, changes)
        tracker.refresh(batch_id)
    return tracker.trusses(2)


TRUSSES_AFTER_LATE_CHANGES_SQL = sql.build_statement(
    _BOTH_GRAPHS, sql.trusses(4, "changed"), "SELECT truss_id, src, dst FROM labelled"
)


def trussness_after_late_changes(
    spark: SparkSession, data_dir: str, hours: int = 1, work_dir: str | None = None
) -> DataFrame:
    """Store edge trussness excluding the feed's last ``hours`` of arrivals, then apply those incrementally."""
    base_dir, (early, late) = work_dir or new_scratch_path(spark), _split_change_feed(
        spark, data_dir, hours
    )
    store = _create_edge_store(spark, data_dir, base_dir)
    trussness = TrussnessTable(store, f"{base_dir}/trussness")
    store.merge(1, early)
    trussness.refresh(1)
    store.merge(2, late)
    return trussness.read(2)


TRUSSNESS_AFTER_LATE_CHANGES_SQL = sql.build_statement(
    _BOTH_GRAPHS,
    sql.all_levels_sql("changed"),
    "SELECT src, dst, max(g) AS trussness FROM truss GROUP BY ALL",
)


def publish_truss_versions(
    spark: SparkSession, data_dir: str, k: int = 5, work_dir: str | None = None
) -> DataFrame:
    """Publish monthly truss membership with stable IDs, restarting once, and return all versions."""
    base_dir = work_dir or new_scratch_path(spark)
    records = contact_records(spark, data_dir)
    TrussVersions(spark, base_dir, k).catch_up(records, most_versions=1)
    restarted_job = TrussVersions(spark, base_dir, k)
    restarted_job.catch_up(records)
    return restarted_job.read_all()


PUBLISH_TRUSS_VERSIONS_SQL = sql.build_statement(
    f"loads AS (SELECT dense_rank() OVER (ORDER BY {sql.month_sql('loaded_at')}) AS n, * FROM raw_edges)",
    "so_far AS (SELECT unnest(range(n, (SELECT max(n) + 1 FROM loads)))::INT AS v, src, dst FROM loads)",
    sql.graph("so_far", "v"),
    sql.trusses(5),
    # Trusses only grow, so each inherits the oldest stable ID ever assigned to any of its vertices.
    "oldest AS (SELECT id, min({'born_version': g, 'founder': truss_id}) AS name FROM members GROUP BY id)",
    """SELECT version, id, name.born_version, name.founder
       FROM (SELECT g AS version, id, min(name) OVER (PARTITION BY g, truss_id) AS name
             FROM members JOIN oldest USING (id))""",
)


def stale_truss_audit(
    spark: SparkSession, data_dir: str, k: int = 4, work_dir: str | None = None
) -> DataFrame:
    """Audit trusses published before the change feed against the updated graph and return discrepancies."""
    base_dir = work_dir or new_scratch_path(spark)
    store = _create_edge_store(spark, data_dir, base_dir)
    published = publish(
        trusses(store.edges().drop("change_id"), k), f"{base_dir}/trusses"
    )
    store.merge(1, _read_change_feed(spark, data_dir))
    return audit_trusses(published, store.edges().drop("change_id"), k)


STALE_TRUSS_AUDIT_SQL = sql.build_statement(
    _BOTH_GRAPHS,
    sql.truss_sql(4, "edges", "old_truss"),
    sql.components("old_truss", "old_members", "published_id"),
    "published AS (SELECT published_id, src, dst FROM old_truss JOIN old_members ON id = src)",
    sql.trusses(4, "changed"),
    """SELECT src, dst,
              CASE WHEN published_id IS NULL THEN 'missing' WHEN changed.g IS NULL THEN 'not_an_edge'
                   WHEN truss_id IS NULL THEN 'unsupported' ELSE 'wrong_truss' END AS problem,
              published_id, truss_id AS true_id
       FROM published FULL JOIN labelled USING (src, dst) LEFT JOIN changed USING (src, dst)
       WHERE published_id IS DISTINCT FROM truss_id""",
)


def _read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_changes")


def _split_change_feed(
    spark: SparkSession, data_dir: str, hours: int
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into early and late changes, with the cutoff ``hours`` before the latest ``loaded_at``."""
    feed = _read_change_feed(spark, data_dir)
    loaded_micros = F.unix_micros("loaded_at")
    is_late = (
        loaded_micros
        > feed.agg(F.zeroifnull(F.max(loaded_micros))).first()[0]
        - hours * MICROS_PER_HOUR
    )
    return feed.where(~is_late), feed.where(is_late)


def _create_edge_store(spark: SparkSession, data_dir: str, folder: str) -> EdgeStore:
    store = EdgeStore(spark, f"{folder}/graph")
    store.create(contact_graph(spark, data_dir))
    return store
