from tests.conftest import settings
from tests.costs import collect_plan_metric
from tests.graphs import rows
from trusswork.plans.snapshots import snapshot
from trusswork.sources.batch_table import BatchTable


def test_stored_table_is_not_shuffled_when_batch_is_too_large_to_broadcast(
    spark, tmp_path
):
    broadcast_conf = {
        "spark.trusswork.broadcastBytes": "4000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    initial = {key or None: 0 for key in range(20_000)}
    upserts = dict.fromkeys(range(19_800, 20_100), 1)
    with settings(spark, broadcast_conf):
        table = BatchTable(spark, str(tmp_path), "id bigint, value int", key=["id"])
        table.write(
            0,
            spark.range(20_000).selectExpr("nullif(id, 0) AS id", "0 AS value"),
            len(initial),
        )
        changes = snapshot(
            spark.range(19_800, 20_100).selectExpr("int(id) AS id", "1 AS value")
        )
        table.write(1, changes)
        assert not changes.is_small
        for actual, expected in (
            (table.read(), initial | upserts),
            (table.read(matching=changes), upserts),
        ):
            assert (
                sum(collect_plan_metric(actual, "shuffleRecordsWritten"))
                < len(initial) / 5
            )
            assert rows(actual) == set(expected.items())
