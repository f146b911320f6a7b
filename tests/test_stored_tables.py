import pytest
from pyspark.sql import functions as F

from tests.conftest import settings
from tests.graphs import make_df, rows
from trusswork import ProgressMismatch
from trusswork.plans.snapshots import snapshot
from trusswork.sources import batch_table, buckets
from trusswork.sources.batch_table import BatchTable
from trusswork.sources.ledger import AtomicTableStore

LABELS_SCHEMA = "id bigint, label string"


def test_writes_are_atomic_and_committed_tables_are_immutable(spark, tmp_path):
    store = AtomicTableStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        store.write(
            "numbers",
            spark.range(8).where(F.assert_true(F.col("id") < 7, "disk full").isNull()),
        )
    assert "numbers" not in store
    store.write("numbers", spark.range(2))
    assert rows(store.write("numbers", spark.range(5))) == {(0,), (1,)}


def test_store_rejects_mismatched_settings(spark, tmp_path):
    assert AtomicTableStore(spark, str(tmp_path)).claim(k=4) == AtomicTableStore(
        spark, str(tmp_path)
    ).claim(k=4)
    with pytest.raises(ProgressMismatch):
        AtomicTableStore(spark, str(tmp_path)).claim(k=5)


def test_later_batches_upsert_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "_MOST_FOLDERS", 2)
    table = BatchTable(spark, str(tmp_path), LABELS_SCHEMA, key=["id"])
    assert rows(table.read()) == set()
    batches = [
        [(1, "a"), (2, "a")],
        [(2, "b"), (3, "b")],
        [(3, None)],
        [(1, "d")],
        [(1, "e")],
    ]
    for batch_id, batch in enumerate(batches):
        table.write(batch_id, make_df(spark, batch, LABELS_SCHEMA))
    table.write(1, make_df(spark, [(9, "replayed")], LABELS_SCHEMA))

    assert list(tmp_path.glob("*_whole"))
    assert rows(table.read()) == {(1, "e"), (2, "b"), (3, None)}
    assert rows(table.read(before=2)) == {(1, "a"), (2, "b"), (3, "b")}
    assert rows(table.read(matching=snapshot(spark.range(2, 9)))) == {
        (2, "b"),
        (3, None),
    }


def test_appends_only_new_rows_and_rejects_out_of_order_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), LABELS_SCHEMA)
    table.write_unseen(3, make_df(spark, [(1, "a")], LABELS_SCHEMA))
    assert rows(
        table.write_unseen(5, make_df(spark, [(1, "a"), (2, "b")], LABELS_SCHEMA))
    ) == {(2, "b")}
    with pytest.raises(ValueError, match="cannot follow"):
        table.write(4, make_df(spark, [], LABELS_SCHEMA))


def test_key_lookups_work_across_folders_with_different_bucket_counts(
    spark, tmp_path, monkeypatch
):
    schema = "name string, n bigint, batch bigint"
    table, expected = BatchTable(spark, str(tmp_path), schema, key=["name", "n"]), {}
    names = ["", "hub", "é", "😀", "it's", *map(str, range(60))]
    batches = [
        [(name, n) for name in names for n in range(300 if name == "hub" else 2)]
    ]
    batches += [
        [(name, 1) for name in names[::2]] + [("hub", n) for n in range(290, 350)],
        [("é", 0)],
    ]
    with settings(spark, {"spark.trusswork.bucketRows": "32"}):
        for batch_id, keys in enumerate(batches):
            table.write(
                batch_id, make_df(spark, [(*key, batch_id) for key in keys], schema)
            )
            expected |= dict.fromkeys(keys, batch_id)
    expected = {(*key, batch_id) for key, batch_id in expected.items()}
    assert rows(table.read()) == expected

    lookup_names = [*names[:25], "absent", None]
    lookup_keys = {("hub", 295), ("hub", 0), ("é", 0), ("é", 295)}
    for max_pushdown_keys in (500, 0):
        monkeypatch.setattr(buckets, "_MOST_PUSHED_KEYS", max_pushdown_keys)
        by_name_df = table.read(
            matching=snapshot(make_df(spark, zip(lookup_names * 2), "name string"))
        )
        assert rows(by_name_df) == {row for row in expected if row[0] in lookup_names}
        by_key_df = table.read(
            matching=snapshot(make_df(spark, lookup_keys, "name string, n int"))
        )
        assert rows(by_key_df) == {row for row in expected if row[:2] in lookup_keys}
    assert (
        rows(table.read(matching=snapshot(make_df(spark, [], "name string")))) == set()
    )
    with pytest.raises(ValueError, match="leading columns"):
        table.read(matching=snapshot(make_df(spark, [], "n bigint")))


def test_compacts_small_batches_without_rewriting_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "_MOST_FOLDERS", 3)
    table = BatchTable(spark, str(tmp_path), LABELS_SCHEMA, key=["id"])
    table.write(0, spark.range(100).withColumn("label", F.lit("first")))
    for batch_id in range(1, 7):
        table.write(
            batch_id,
            make_df(spark, [(batch_id % 4, str(batch_id))], LABELS_SCHEMA),
            most_rows=1,
        )
    assert len(list(tmp_path.glob("*_recent"))) == 2 and not list(
        tmp_path.glob("*_whole")
    )
    assert rows(table.read().where("id < 5")) == {
        (0, "4"),
        (1, "5"),
        (2, "6"),
        (3, "3"),
        (4, "first"),
    }
    assert rows(table.read(before=3).where("id < 3")) == {
        (0, "first"),
        (1, "1"),
        (2, "2"),
    }

    table.write(7, make_df(spark, [(9, "only")], LABELS_SCHEMA), replace=True)
    assert 7 in table and rows(table.read()) == {(9, "only")}
