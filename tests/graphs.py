"""Small test graphs as sets of ordered pairs, with helpers to convert them to and from DataFrames."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from trusswork.sources.tables import CHANGE_SCHEMA, RECORD_SCHEMA

Edges = set[tuple]

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)


def canonical_edge(u, v) -> tuple:
    return (min(u, v), max(u, v))


def parse_edges(text: str) -> Edges:
    """Parse edges from a string such as ``"1-2 2-3"``."""
    return {canonical_edge(*map(int, pair.split("-"))) for pair in text.split()}


def clique(*vertices) -> Edges:
    return set(itertools.combinations(sorted(vertices), 2))


def path(vertices: Iterable) -> Edges:
    return {canonical_edge(*pair) for pair in itertools.pairwise(vertices)}


def star(centre, leaves: Iterable) -> Edges:
    return {canonical_edge(centre, leaf) for leaf in leaves}


def cylinder_mesh(num_rings: int, first: int, closed: bool) -> set[tuple]:
    """Build a mesh with every edge in two triangles, except on the two boundary rings if not ``closed``."""

    def vertex_id(ring: int, pos: int) -> int:
        return first + 5 * (ring % num_rings) + pos % 5

    offsets = [(0, 1), (1, 0), (1, 1)]
    return {
        canonical_edge(
            vertex_id(ring, pos), vertex_id(ring + ring_offset, pos + pos_offset)
        )
        for ring, pos, (ring_offset, pos_offset) in itertools.product(
            range(num_rings), range(5), offsets
        )
        if closed or ring + ring_offset < num_rings
    }


def random_graph(seed: int, communities: int = 12) -> Edges:
    """Generate overlapping communities of mixed density, two hubs, noise, a tail, a cycle and an isolated edge."""
    rng = random.Random(seed)
    ids = rng.sample(range(-(2**40), 2**40), 8 * communities + 60)
    community_vertices = ids[:-56]
    hubs = ids[-56:-54]
    tail = ids[-54:-24]
    cycle = ids[-24:-2]
    isolated_pair = ids[-2:]
    edges = (
        path([community_vertices[0], *tail])
        | path([*cycle, cycle[0]])
        | path(isolated_pair)
    )
    for i in range(communities):
        density = rng.uniform(0.45, 1)
        members = community_vertices[8 * i : 8 * i + rng.randint(4, 11)]
        edges |= {edge for edge in sorted(clique(*members)) if rng.random() < density}
    for hub, divisor in zip(hubs, (3, 5)):
        edges |= star(
            hub, rng.sample(community_vertices, len(community_vertices) // divisor)
        )
    return (
        edges
        | {canonical_edge(*hubs)}
        | {
            canonical_edge(*rng.sample(community_vertices, 2))
            for _ in range(2 * communities)
        }
    )


def timestamp_at_hour(count: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(hours=count)


def make_df(
    spark: SparkSession, data: Iterable[tuple], schema: str = "src bigint, dst bigint"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
    )
    return spark.createDataFrame(table)


def make_records_df(spark: SparkSession, contacts: Iterable[tuple]) -> DataFrame:
    """Build contact records from ``(src, dst, event_hour)`` tuples, using the event time as the load time."""
    data = (
        (
            record_id,
            src,
            dst,
            1,
            1.0,
            "call",
            None if hour is None else timestamp_at_hour(hour),
            timestamp_at_hour(hour or 0),
        )
        for record_id, (src, dst, hour) in enumerate(contacts)
    )
    return make_df(spark, data, RECORD_SCHEMA)


def make_change_feed_df(spark: SparkSession, changes: Iterable[tuple]) -> DataFrame:
    """Build a change feed from ``(change_id, op, src, dst, change_hour)`` tuples."""
    data = (
        (*change, None if hour is None else timestamp_at_hour(hour), BASE_TIMESTAMP)
        for *change, hour in changes
    )
    return make_df(spark, data, CHANGE_SCHEMA)


def row_counts(df: DataFrame) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def rows(df: DataFrame) -> set[tuple]:
    """Collect the rows of ``df`` as a set, asserting that there are no duplicates."""
    counts = row_counts(df)
    assert set(counts.values()) <= {1}, f"repeated rows: {counts.most_common(3)}"
    return set(counts)
