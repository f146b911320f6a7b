import pytest

import trusswork
from tests import brute_force
from tests.graphs import make_df, timestamp_at_hour, random_graph, rows
from trusswork.operators import records
from trusswork.sources.tables import RECORD_SCHEMA


def test_simplify_drops_self_loops_nulls_duplicates_and_direction(spark):
    raw_edges = [
        (1, 2),
        (2, 1),
        (1, 2),
        (2, 3),
        (3, 1),
        (4, 4),
        (5, None),
        (None, None),
    ]
    simple_df = trusswork.simplify(make_df(spark, raw_edges))
    assert rows(simple_df) == {(1, 2), (1, 3), (2, 3)}
    assert rows(trusswork.simplify(simple_df)) == rows(simple_df)


def test_simplify_accepts_custom_column_names_and_widens_integers(spark):
    raw_df = make_df(spark, [(7, 3, "x")], "`from.id` smallint, `to` int, note string")
    simple_df = trusswork.simplify(raw_df, src="from.id", dst="to")
    assert simple_df.dtypes == [("src", "bigint"), ("dst", "bigint")]
    assert rows(simple_df) == {(3, 7)}


def test_string_ids_compare_bytewise_regardless_of_collation(spark):
    raw_df = make_df(
        spark,
        [("9", "10"), ("a", "A"), ("😀", "ｚ"), (" ", "")],
        "src string, dst string",
    )
    collated_df = raw_df.selectExpr(
        "src COLLATE UTF8_LCASE AS src", "dst COLLATE UTF8_LCASE AS dst"
    )
    assert rows(trusswork.simplify(collated_df)) == {
        ("10", "9"),
        ("A", "a"),
        ("ｚ", "😀"),
        ("", " "),
    }


@pytest.mark.parametrize(
    ("schema", "error"),
    [
        ("src int, dst string", TypeError),
        ("src double, dst double", TypeError),
        ("src int", ValueError),
    ],
)
def test_invalid_endpoint_columns_are_rejected(spark, schema, error):
    with pytest.raises(error):
        trusswork.simplify(make_df(spark, [], schema))


def test_vertex_and_edge_degrees_match_brute_force(spark, either_size):
    graph = random_graph(1)
    degree = {
        vertex: len(neighbours)
        for vertex, neighbours in brute_force.neighbours(graph).items()
    }
    assert rows(trusswork.degrees(make_df(spark, graph))) == set(degree.items())
    expected = {(src, dst, degree[src], degree[dst]) for src, dst in graph}
    assert rows(trusswork.edge_degrees(make_df(spark, graph))) == expected


def test_records_are_deduplicated_and_weights_do_not_overflow(spark):
    max_weight_record = (
        1,
        2,
        1,
        2**31 - 1,
        0.5,
        "call",
        timestamp_at_hour(5),
        timestamp_at_hour(9),
    )
    contacts_df = make_df(
        spark,
        [
            max_weight_record,
            max_weight_record,
            (
                2,
                1,
                2,
                2**31 - 1,
                float("nan"),
                None,
                timestamp_at_hour(2),
                timestamp_at_hour(9),
            ),
            (3, 2, 3, None, 85.0, None, None, timestamp_at_hour(9)),
            (4, 3, 3, 1, 1.0, None, timestamp_at_hour(1), timestamp_at_hour(9)),
        ],
        RECORD_SCHEMA,
    )
    assert rows(records.aggregate_edge_attributes(contacts_df)) == {
        (1, 2, 2, 2**32 - 2, timestamp_at_hour(2), timestamp_at_hour(5), True),
        (2, 3, 1, None, None, None, False),
    }
    assert rows(records.weighted_edges(contacts_df)) == {(1, 2, 2**32 - 2), (2, 3, 0)}
    assert rows(records.mutual_edges(contacts_df)) == {(1, 2)}
    assert rows(records.probabilistic_edges(contacts_df)) == {(1, 2, 0.5)}
