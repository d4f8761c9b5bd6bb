"""Streams: results equal the batch answers, restarts neither lose nor repeat rows."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from basketry import schema as S
from basketry.operators import reports
from basketry.streaming import jobs as stream
from basketry.streaming.deltas import write_epoch


@pytest.fixture()
def dirs():
    root = tempfile.mkdtemp(prefix="basketry-stream-")
    return f"{root}/landing", f"{root}/checkpoint", f"{root}/target"


def _lines(spark, start, n):
    rows = [(i, i % 37, i % 5, 1 + i % 3, D(f"{i % 11}.25")) for i in range(start, start + n)]
    return spark.createDataFrame(rows, S.ORDER_ITEMS)


def test_order_totals_survive_a_restart(spark, dirs):
    landing, checkpoint, target = dirs
    first, second = _lines(spark, 0, 200), _lines(spark, 200, 150)
    first.repartition(3).write.parquet(landing)
    stream.run_order_totals(spark, landing, checkpoint, target, files_per_batch=1)
    second.repartition(2).write.mode("append").parquet(landing)
    got = stream.run_order_totals(spark, landing, checkpoint, target, files_per_batch=1)
    # A third run with nothing new changes nothing.
    got_again = stream.run_order_totals(spark, landing, checkpoint, target, files_per_batch=1)
    want = reports.order_totals(first.unionByName(second))
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == sorted((r[0], r[1]) for r in want.collect())
    assert sorted(tuple(r) for r in got_again.collect()) == rows


def test_a_replayed_batch_changes_no_total(spark, dirs):
    landing, checkpoint, target = dirs
    _lines(spark, 0, 60).repartition(2).write.parquet(landing)
    before = stream.run_order_totals(spark, landing, checkpoint, target, files_per_batch=1)
    want = sorted(tuple(r) for r in before.collect())
    # As after a stop between a batch's output and its commit: the same totals once more.
    spark.read.parquet(f"{target}/batch=0").write.mode("append").parquet(f"{target}/batch=0")
    assert sorted(tuple(r) for r in stream.current_totals(spark, target, stream.ORDER_TOTALS).collect()) == want


def test_totals_are_kept_on_rocksdb_without_changing_the_session(spark, dirs):
    landing, checkpoint, target = dirs
    _lines(spark, 0, 20).coalesce(1).write.parquet(landing)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = stream.start_order_totals(spark, landing, checkpoint, target, available_now=True)
    query.awaitTermination()
    assert "rocksdb" in str(query.lastProgress).lower()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_small_batches_do_not_save_hundreds_of_state_partitions(spark, dirs):
    landing, checkpoint, target = dirs
    _lines(spark, 0, 20).coalesce(1).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        query = stream.start_order_totals(spark, landing, checkpoint, target, available_now=True)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    most = max(16, 2 * spark.sparkContext.defaultParallelism)
    assert query.lastProgress.stateOperators[0].numShufflePartitions <= most


def test_customer_spend_writes_few_files_a_batch(spark, dirs):
    landing, checkpoint, target = dirs
    lines = spark.range(600).selectExpr("id", "id order_id", "1L product_id", "1 quantity", "cast(2 as decimal(10,2)) total_price")
    lines.coalesce(1).write.parquet(landing)
    orders = spark.range(600).selectExpr("id", "id customer_id")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        spend = stream.run_customer_spend(spark, landing, checkpoint, target, orders).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(tuple(r) for r in spend) == [(i, D("2.00")) for i in range(600)]
    files = spark.read.parquet(f"{target}/batch=0").inputFiles()
    assert len(files) <= max(16, 2 * spark.sparkContext.defaultParallelism)


def test_customer_spend_does_not_sort_all_orders_for_each_batch(spark, dirs, capsys):
    landing, checkpoint, target = dirs
    _lines(spark, 0, 200).coalesce(1).write.parquet(landing)
    # Orders read from files and too large to broadcast, as they are in a shop of any size.
    spark.range(37).selectExpr("id", "id % 4 customer_id").write.parquet(f"{target}-orders")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orders = spark.read.parquet(f"{target}-orders")
        query = stream.start_customer_spend(spark, landing, checkpoint, target, orders, available_now=True)
        query.awaitTermination()
        query.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    found = {r.customer_id: r.total_spend for r in stream.current_totals(spark, target, stream.CUSTOMER_SPEND).collect()}
    expected = dict.fromkeys(range(4), D(0))
    for i in range(200):
        expected[i % 37 % 4] += D(f"{i % 11}.25")
    assert found == expected


def test_daily_revenue_joins_two_streams_and_drops_late_rows(spark, dirs):
    """Made-up orders and lines; a line comes before its order, and an order comes after its day is final."""
    landing, checkpoint, target = dirs
    day = lambda n, hour=9: dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=n)

    def land(orders, lines):
        spark.createDataFrame(orders, S.SHOP_ORDERS).coalesce(1).write.mode("append").parquet(f"{landing}/orders")
        spark.createDataFrame(lines, stream.TIMED_LINES).coalesce(1).write.mode("append").parquet(f"{landing}/lines")
        return stream.run_daily_revenue(
            spark, f"{landing}/orders", f"{landing}/lines", checkpoint, target, "2 days", files_per_batch=1
        )

    land([(1, 1, day(0)), (2, 1, None)], [(10, 1, D("5.00"), day(0, 10)), (11, 3, D("2.50"), day(0, 11)), (12, 2, D("9.00"), day(0))])
    land([(3, 1, day(0, 8)), (4, 1, day(1))], [(13, 4, D("1.00"), day(1, 10)), (14, 1, D("-1.00"), day(0, 12))])
    land([(5, 1, day(9))], [(15, 5, D("7.00"), day(9, 10))])
    found = land([(6, 1, day(0)), (7, 1, day(20))], [(16, 6, D("100.00"), day(0, 10)), (17, 7, D("3.00"), day(20, 10))])
    assert [tuple(r) for r in found.collect()] == [
        (day(0, 0), 3, D("6.50")),
        (day(1, 0), 1, D("1.00")),
        (day(9, 0), 1, D("7.00")),
    ]


def test_replayed_epoch_is_not_written_twice(spark, dirs):
    _, _, target = dirs
    delta = reports.order_totals(_lines(spark, 0, 20))
    assert write_epoch(delta, target, 7)
    assert not write_epoch(delta, target, 7)
    assert spark.read.parquet(target).count() == delta.count()


def test_orders_per_month_counts_late_orders(spark, dirs):
    landing, checkpoint, target = dirs
    rows = [(i, 1, dt.datetime(2024, 1 + i % 12, 5)) for i in range(60)] + [(99, 2, None)]
    orders = spark.createDataFrame(rows, S.SHOP_ORDERS)
    orders.repartition(4).write.parquet(landing)
    got = stream.run_orders_per_month(spark, landing, checkpoint, target, files_per_batch=1)
    assert [tuple(r) for r in got.collect()] == [
        tuple(r) for r in reports.orders_per_month(orders).collect()
    ]


def test_validated_append_first_reason_and_one_winner(spark, dirs):
    landing, checkpoint, target = dirs
    stored = {
        "shop_orders": spark.createDataFrame([(1, 1, None)], S.SHOP_ORDERS),
        "products": spark.createDataFrame([(1, "Acme  Mouse", D("1.00"), None)], S.PRODUCTS),
        "order_items": spark.createDataFrame([(5, 1, 1, 1, D("1.00"))], S.ORDER_ITEMS),
    }
    new_orders = spark.createDataFrame([(2, 1, None)], S.INCOMING_ORDERS)
    new_products = spark.createDataFrame([(None, "x", 1.0, None)], S.INCOMING_PRODUCTS)
    nan = float("nan")
    batch = spark.createDataFrame(
        [
            (10, 1, 1, 1, 2.005),        # valid, rounds to 2.01
            (11, None, 1, 1, 1.0),       # missing_value
            (12, 1, 1, 1, nan),          # bad_total
            (13, 9, 1, 1, 1.0),          # orphan_order
            (14, 2, 9, 1, 1.0),          # orphan_product
            (5, 1, 1, 1, 1.0),           # duplicate_id (stored)
            (15, 1, 1, 1, 1.0),          # two different rows with a new id:
            (15, 2, 1, 1, 1.0),          # one is accepted, the other duplicate_id
            (16, 1, 1, 2, 3.0),          # an exact repeat: one accepted
            (16, 1, 1, 2, 3.0),
        ],
        S.INCOMING_ORDER_ITEMS,
    )
    batch.coalesce(1).write.parquet(landing)
    q = stream.run_validated_line_append(
        spark, landing, checkpoint, target, stored, new_products, new_orders
    )
    reasons = sorted((r["id"], r["reason"]) for r in q.collect())
    assert reasons == [
        (5, "duplicate_id"), (11, "missing_value"), (12, "bad_total"), (13, "orphan_order"),
        (14, "orphan_product"), (15, "duplicate_id"), (16, "duplicate_id"),
    ]
    lines = spark.read.parquet(f"{target}/lines")
    accepted = {r["id"]: r["total_price"] for r in lines.collect()}
    assert accepted.keys() == {10, 15, 16}
    assert accepted[10] == D("2.01")
    assert lines.where(F.col("id") == 15).count() == 1
