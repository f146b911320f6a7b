"""Common table expressions (CTEs) used to build the reference SQL for each query.

The statements target DuckDB and implement the definitions directly, without optimising for scale.
Tests compare each query with its reference SQL. Edge tables have the columns ``(g, src, dst)``,
where ``g`` is a graph ID that lets one table hold several graphs.
"""

from __future__ import annotations

RECORDS = "records AS (SELECT DISTINCT * FROM raw_edges WHERE src <> dst)"

TEXT_LINES = r"""text_lines AS (
  SELECT file_name, len(fields) = 0 OR fields[1] LIKE '#%' AS skipped,
         try_cast(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT) AS src,
         try_cast(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS BIGINT) AS dst
  FROM (SELECT file_name, regexp_extract_all(line_text, '[^ \t\r]+') AS fields FROM edge_lines))"""

CHANGES = """changes AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst, changed_at, change_id,
         lower(trim(op, ' ')) = 'add' AS present
  FROM edge_changes
  WHERE lower(trim(op, ' ')) IN ('add', 'remove') AND changed_at IS NOT NULL AND src <> dst)"""

CHANGED_GRAPH = """changed AS (
  SELECT 0 AS g, src, dst, change_id
  FROM edges FULL JOIN (
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
  ) USING (src, dst)
  WHERE coalesce(present, true))"""


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    return "WITH RECURSIVE\n" + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def month_sql(column: str) -> str:
    return f"date_trunc('month', make_timestamp(epoch_us({column})))::DATE"


def graph(source: str = "raw_edges", g: str = "0", name: str = "edges") -> str:
    """Build a CTE that normalises a table's ``src`` and ``dst`` columns into simple undirected graphs."""
    return f"""{name} AS MATERIALIZED (
  SELECT DISTINCT {g} AS g, least(src, dst) AS src, greatest(src, dst) AS dst
  FROM {source} WHERE src <> dst AND {g} IS NOT NULL)"""


def arcs(edges: str = "edges") -> str:
    """Build the ``arcs (g, id, neighbour)`` and ``degrees (g, id, degree)`` CTEs."""
    return f"""arcs(g, id, neighbour) AS MATERIALIZED ({_symmetric_edges_sql(edges)}),
degrees AS (SELECT g, id, count(*) AS degree FROM arcs GROUP BY ALL)"""


def triangles(edges: str = "edges") -> str:
    """Build the ``triangles (g, a, b, c)`` CTE."""
    return f"triangles AS MATERIALIZED ({_triangles_sql(edges)})"


def support(edges: str = "edges", name: str = "supports") -> str:
    """Build a ``(g, src, dst, support)`` CTE with each edge's triangle count."""
    return f"{name} AS MATERIALIZED ({_support(edges)})"


def vertex_counts_sql() -> str:
    """Build the ``vertex_counts (id, degree, triangles)`` CTE and its dependencies."""
    return f"""{arcs()}, {triangles()},
vertex_counts AS (
  SELECT id, degree, count(corner) AS triangles
  FROM degrees LEFT JOIN (SELECT unnest([a, b, c]) AS corner FROM triangles) ON corner = id
  GROUP BY ALL)"""


def truss_sql(k: int | str, edges: str = "edges", name: str = "truss") -> str:
    """Build the k-truss CTE ``(g, src, dst)`` and ``<name>_fates``, each edge's last round and support."""
    return f"""{name}_rounds(n, g, src, dst, support) AS (
  SELECT 1, * FROM ({_support(edges)})
  UNION ALL (
    WITH live AS (
      FROM {name}_rounds
      WHERE support >= {k} - 2 AND g IN (SELECT g FROM {name}_rounds WHERE support < {k} - 2))
    SELECT (SELECT max(n) + 1 FROM live), * FROM ({_support("live")}))),
{name}_fates AS MATERIALIZED (
  SELECT g, src, dst, max(n) AS n, arg_max(support, n) AS support FROM {name}_rounds GROUP BY ALL),
{name} AS MATERIALIZED (SELECT g, src, dst FROM {name}_fates WHERE support >= {k} - 2)"""


def components(
    edges: str = "edges", name: str = "components", label: str = "component"
) -> str:
    """Build a ``(g, id, <label>)`` CTE of connected components, labelled by their minimum vertex ID."""
    return f"""{name}_arcs(g, id, neighbour) AS MATERIALIZED ({_symmetric_edges_sql(edges)}),
{name}(g, id, {label}) USING KEY (g, id) AS (
  SELECT DISTINCT g, id, id FROM {name}_arcs
  UNION ALL
  SELECT arc.g, arc.neighbour, min(fresh.{label})
  FROM {name} fresh
  JOIN {name}_arcs arc ON arc.g = fresh.g AND arc.id = fresh.id
  JOIN recurring.{name} known ON known.g = arc.g AND known.id = arc.neighbour
  WHERE fresh.{label} < known.{label} GROUP BY arc.g, arc.neighbour)"""


def trusses(k: int | str, edges: str = "edges") -> str:
    """Build the ``truss`` CTE, plus the ``members``, ``labelled`` edges and ``sizes`` of its components."""
    return f"""{truss_sql(k, edges)},
{components("truss", "members", "truss_id")},
labelled AS (SELECT g, truss_id, src, dst FROM truss JOIN members USING (g) WHERE id = src),
sizes AS (
  FROM (SELECT g, truss_id, count(*) AS vertices FROM members GROUP BY ALL)
  JOIN (SELECT g, truss_id, count(*) AS edges FROM labelled GROUP BY ALL) USING (g, truss_id))"""


def all_levels_sql(edges: str = "edges") -> str:
    """Build the :func:`trusses` CTEs for every k, using k as the graph ID ``g``."""
    return f"""{support(edges)},
contenders AS (SELECT unnest(range(2, support + 3))::INTEGER AS g, src, dst FROM supports),
{trusses("g", "contenders")}"""


def _symmetric_edges_sql(edges: str) -> str:
    return f"SELECT g, src, dst FROM {edges} UNION ALL SELECT g, dst, src FROM {edges}"


def _triangles_sql(edges: str) -> str:
    return f"""
    SELECT x.g, x.src AS a, x.dst AS b, y.dst AS c
    FROM {edges} x
    JOIN {edges} y ON y.g = x.g AND y.src = x.dst
    JOIN {edges} z ON z.g = x.g AND z.src = x.src AND z.dst = y.dst"""


def _support(edges: str) -> str:
    return f"""
  SELECT g, src, dst, count(*) - 1 AS support FROM (
    SELECT g, src, dst FROM {edges}
    UNION ALL SELECT g, unnest([a, a, b]), unnest([b, c, c]) FROM ({_triangles_sql(edges)})
  ) GROUP BY ALL"""
