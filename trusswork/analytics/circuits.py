"""Count temporal cycles (circuits): consecutive contacts a -> b -> c -> a within a time window.

Time is split into buckets (``slot``) of the window length. A circuit ends in the bucket where it starts
or in the next, so each bucket plus the contacts of the next is processed as a separate graph. Its directed
3-cycles are the *candidate cycles*, each with three legs: start, middle and closing.

High-volume pairs have too many contact combinations to enumerate, and one such pair can belong to many
candidate cycles. To avoid this skew, the contacts of a cycle's *busiest* leg are never joined to the cycle.
Instead, each contact on the other two legs gets a ``rank``, the cumulative count of busiest-leg contacts
up to a cutoff time, such that the difference of two ranks counts the contacts that complete a circuit with
those two. Running sums then aggregate these differences over all pairs without materializing the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.functions.dates import MICROS_PER_HOUR
from trusswork.operators.edges import canonicalize_edges
from trusswork.operators.incidence import SIDES
from trusswork.operators.records import deduplicate_records
from trusswork.operators.triangles import triangles
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.ordering import RangePartitionedRows
from trusswork.plans.snapshots import snapshot

_TRIANGLE_KEYS = ["a", "b", "c"]
_CYCLE_KEYS = [*_TRIANGLE_KEYS, "slot"]
_ARC_KEYS = ["src", "dst", "slot"]


def timed_cycles(records: DataFrame, hours: int) -> DataFrame:
    """Count the circuits that last at most ``hours`` and have strictly increasing timestamps.

    Returns ``(a, b, c, circuits, first_start)``, where ``a`` makes the first contact.
    """
    window_micros = round(hours * MICROS_PER_HOUR)
    contacts = _bucket_contacts_by_time(records, window_micros)
    ranked_contacts = snapshot(
        _rank_contacts(contacts, _find_candidate_cycles(contacts), window_micros)
    )
    circuit_counts = _count_circuits(
        ranked_contacts.where("a IS NOT NULL"), window_micros
    )
    # If the start leg is the busiest, the first start is its first contact after the minimum rank.
    busy_contacts = ranked_contacts.where("a IS NULL").selectExpr(
        *_ARC_KEYS, "rank - copies AS rank", "at AS next_busy"
    )
    return (
        lookup_join(
            snapshot(circuit_counts), busy_contacts, [*_ARC_KEYS, "rank"], "left"
        )
        .groupBy(*_TRIANGLE_KEYS)
        .agg(
            F.sum("circuits").alias("circuits"),
            F.expr(
                "timestamp_micros(min(if(busiest = 'start', next_busy, at))) AS first_start"
            ),
        )
    )


def _bucket_contacts_by_time(records: DataFrame, window_micros: int) -> DataFrame:
    """Count contacts (``copies``) per arc and microsecond (``at``), assigned to their own and the previous bucket."""
    contacts = snapshot(
        deduplicate_records(records.where("seen_at IS NOT NULL"), "seen_at")
        .groupBy("src", "dst", F.unix_micros("seen_at").alias("at"))
        .agg(F.count("*").alias("copies"))
    )
    bucket_expr = f"(at - pmod(at, {window_micros})) div {window_micros}"
    return contacts.selectExpr(
        "*", f"stack(2, {bucket_expr}, {bucket_expr} - 1) AS slot"
    )


def _find_candidate_cycles(contacts: DataFrame) -> DataFrame:
    """Return ``(a, b, c, slot, busiest)`` for directed 3-cycles whose first and last timestamps allow a circuit."""
    by_direction = contacts.selectExpr(
        "*", "if(src < dst, at, NULL) AS up", "if(src > dst, at, NULL) AS down"
    )
    direction_stats = (
        F.expr(
            f"struct(min({direction}) AS first, max({direction}) AS last, count({direction}) AS size) AS {direction}"
        )
        for direction in ("up", "down")
    )
    edges = snapshot(
        canonicalize_edges(by_direction).groupBy(*_ARC_KEYS).agg(*direction_stats)
    )
    permutations_expr = """stack(6, a, b, c, ab_up, bc_up, ac_down,    a, c, b, ac_up, bc_down, ab_down,
                            b, c, a, bc_up, ac_down, ab_up,    c, b, a, bc_down, ab_down, ac_up,
                            c, a, b, ac_down, ab_up, bc_up,    b, a, c, ab_down, ac_up, bc_down)
                   AS (a, b, c, start, middle, closing)"""
    busiest_leg_expr = """CASE greatest(start.size, middle.size, closing.size)
                 WHEN middle.size THEN 'middle' WHEN closing.size THEN 'closing' ELSE 'start' END"""
    return (
        SIDES.attach(snapshot(triangles(edges, by=["slot"])), edges, by=["slot"])
        .selectExpr("slot", permutations_expr)
        .where(
            "start.first < middle.last AND greatest(start.first, middle.first) < closing.last"
        )
        .selectExpr(*_CYCLE_KEYS, f"{busiest_leg_expr} AS busiest")
    )


def _rank_contacts(
    contacts: DataFrame, cycles: DataFrame, window_micros: int
) -> DataFrame:
    """Assign a ``rank`` to the contacts on each cycle's two lighter legs and on each distinct busiest arc.

    In the result, ``(src, dst)`` is the busiest arc. Its contacts are shared across cycles, so their ``a`` is null.
    """
    cycles = snapshot(cycles)
    legs_expr = (
        "stack(3, a, b, 'start', b, c, 'middle', c, a, 'closing') AS (src, dst, leg)"
    )
    busy_arcs = (
        cycles.selectExpr("*", legs_expr)
        .where("leg = busiest")
        .select(*_ARC_KEYS)
        .distinct()
    )
    busy_contacts = lookup_join(contacts, busy_arcs, _ARC_KEYS, "left_semi").withColumn(
        "moment", F.col("at")
    )

    # The start contact must fall in the cycle's own bucket, or the next bucket would double-count it.
    bucket_end_expr = f"(slot + 1) * {window_micros}"
    cutoff_expr = f"""CASE busiest
        WHEN 'start' THEN least(if(leg = 'middle', at, at - {window_micros}), {bucket_end_expr}) - 1
        WHEN 'middle' THEN if(leg = 'start', at, at - 1)
        WHEN 'closing' THEN if(leg = 'start', at + {window_micros}, at) END"""
    light_contacts = (
        lookup_join(
            contacts,
            cycles.selectExpr("*", legs_expr).where("leg <> busiest"),
            _ARC_KEYS,
        )
        .where(f"leg <> 'start' OR at < {bucket_end_expr}")
        .selectExpr(
            "* EXCEPT (src, dst)",
            "CASE busiest WHEN 'start' THEN a WHEN 'middle' THEN b ELSE c END AS src",
            "CASE busiest WHEN 'start' THEN b WHEN 'middle' THEN c ELSE a END AS dst",
            f"{cutoff_expr} AS moment",
        )
    )
    # Nulls sort first, so a busiest-leg contact is included in the ranks of rows with the same ``moment``.
    timeline = RangePartitionedRows.of(
        union_all([light_contacts, busy_contacts]), _ARC_KEYS, ["moment", "a"]
    )
    return timeline.with_running_sums(
        rank=F.expr("if(a IS NULL, copies, 0)")
    ).rows.drop("moment")


def _count_circuits(light_contacts: DataFrame, window_micros: int) -> DataFrame:
    """Count ``circuits`` per cycle, with the minimum ``at`` and ``rank`` of the anchors that have any.

    An *anchor* is a start contact, or a closing contact if the start leg is the busiest. Its *partners* are
    the contacts on the other light leg in the window after it (before it, for a closing contact). Running
    sums over the partners are read at the window's lower and upper bounds, marked with ``sign`` -1 and 1.
    """
    is_anchor = F.expr("leg = if(busiest = 'start', 'closing', 'start')")
    window_start_expr = f"if(leg = 'start', at, at - {window_micros} - 1)"
    window_bounds_expr = f"stack(2, {window_start_expr}, -1, {window_start_expr} + {window_micros}, 1) AS (moment, sign)"
    partners = light_contacts.where(~is_anchor).selectExpr("*", "at AS moment")
    events = union_all(
        [light_contacts.where(is_anchor).selectExpr("*", window_bounds_expr), partners]
    )
    running_sums = RangePartitionedRows.of(
        events, _CYCLE_KEYS, ["moment", "sign"]
    ).with_running_sums(
        partners=F.expr("if(sign IS NULL, copies, 0)"),
        ranks=F.expr("if(sign IS NULL, copies * rank, 0)"),
    )
    group_keys = [*_TRIANGLE_KEYS, *_ARC_KEYS, "busiest"]
    return (
        running_sums.rows.where("sign IS NOT NULL")
        .groupBy(*group_keys, "at", "copies", "rank")
        .agg(
            F.expr(
                "copies * abs(sum(sign * ranks) - rank * sum(sign * partners)) AS circuits"
            )
        )
        .where("circuits > 0")
        .groupBy(*group_keys)
        .agg(
            F.sum("circuits").alias("circuits"),
            F.min("at").alias("at"),
            F.min("rank").alias("rank"),
        )
    )
