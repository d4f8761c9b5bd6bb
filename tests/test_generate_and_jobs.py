"""Generators are repeatable and well formed; report jobs record failures and go on."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from basketry import schema as S
from basketry.operators import integrity as I
from basketry.plans import jobs


def test_report_folder_records_failures(spark):
    folder = tempfile.mkdtemp(prefix="basketry-sql-")
    out = tempfile.mkdtemp(prefix="basketry-out-")
    with open(os.path.join(folder, "a_ok.sql"), "w") as f:
        f.write("SELECT id, name FROM customers;\n")
    with open(os.path.join(folder, "b_bad.sql"), "w") as f:
        f.write("SELECT no_such_column FROM customers")
    with open(os.path.join(folder, "c_lazy.sql"), "w") as f:
        f.write("SELECT id / (id - id) AS boom FROM orders")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a report")
    os.mkdir(os.path.join(folder, "sub.sql"))
    tables = {
        "customers": spark.createDataFrame([(1, "a@x", "A", None)], S.CUSTOMERS),
        "products": spark.createDataFrame([], S.PRODUCTS),
        "shop_orders": spark.createDataFrame([(1, 1, None)], S.SHOP_ORDERS),
        "order_items": spark.createDataFrame([], S.ORDER_ITEMS),
    }
    rows = {r["report"]: r for r in jobs.run_report_folder(spark, tables, folder, out).collect()}
    assert set(rows) == {"a_ok", "b_bad", "c_lazy"}
    assert rows["a_ok"]["status"] == "ok" and rows["a_ok"]["row_count"] == 1
    assert rows["b_bad"]["status"] == "error" and rows["b_bad"]["row_count"] is None
    assert rows["c_lazy"]["status"] == "error" and rows["c_lazy"]["error"]
    (run,) = os.listdir(out)
    assert os.listdir(os.path.join(out, run)) == ["a_ok"]

    # A second run into the same folder reports the same and leaves the first one's results.
    again = {r["report"]: r for r in jobs.run_report_folder(spark, tables, folder, out).collect()}
    assert {k: (r["status"], r["row_count"]) for k, r in again.items()} == {
        k: (r["status"], r["row_count"]) for k, r in rows.items()
    }
    first, latest = sorted(os.listdir(out))
    assert first == run
    assert [r["name"] for r in spark.read.parquet(os.path.join(out, latest, "a_ok")).collect()] == ["A"]


def test_load_cases(spark):
    """One appended row each, with the outcome the shop's rules give."""
    # Customers and emails here are made up for the test.
    customers = spark.createDataFrame(
        [(1, "ada@example.com", "Ada", None), (2, "bo@example.com", "Bo", None)], S.CUSTOMERS
    )
    batch = spark.createDataFrame(
        [
            (None, "new@example.com", "New", None),
            (1, "x@example.com", "X", None),
            (None, "ada@example.com", "Copy", None),
            (None, "ADA@example.com", "Case", None),
            (None, "n@example.com", None, None),
            (None, "e@example.com", "", None),
        ],
        S.INCOMING_CUSTOMERS,
    )
    dup_ids = {r["id"]: r["occurrences"] for r in I.duplicate_customer_ids(customers, batch).collect()}
    assert dup_ids == {1: 2}
    dup_emails = {r[0]: r[1] for r in I.duplicate_customer_emails(customers, batch).collect()}
    assert dup_emails == {"ada@example.com": 2}
    nulls = [(r["email"], r["column_name"]) for r in I.customer_null_violations(batch).collect()]
    assert nulls == [("n@example.com", "name")]
    ids = sorted(r["id"] for r in I.assign_customer_ids(customers, batch).collect())
    assert ids == [1, 3, 4, 5, 6, 7]
    products = spark.createDataFrame(
        [(None, "p", 1.005, None), (None, "q", 100000000.0, None), (None, "r", -10.0, None)],
        S.INCOMING_PRODUCTS,
    )
    conformed = [(r["price"], r["price_ok"]) for r in I.conform_incoming_products(products).collect()]
    assert conformed == [(D("1.01"), True), (None, False), (D("-10.00"), True)]
    orders = spark.createDataFrame([(10, 99, None), (11, 1, None)], S.INCOMING_ORDERS)
    assert [r["id"] for r in I.orphan_incoming_orders(customers, orders).collect()] == [10]
    stamped = I.stamp_missing_created_at(orders.drop("created_at"), dt.datetime(2026, 1, 1))
    assert {r["created_at"] for r in stamped.collect()} == {dt.datetime(2026, 1, 1)}
    kept = I.stamp_missing_created_at(orders, dt.datetime(2026, 1, 1))
    assert {r["created_at"] for r in kept.collect()} == {None}


def test_conform_table_rounds_and_refuses_overflow(spark):
    import pytest

    raw = spark.createDataFrame(
        [(1, 2, 3, 2.7, 1.005), (2, 2, 3, -1.0, -10.0)],
        "id long, order_id long, product_id long, quantity double, total_price double",
    )
    got = [tuple(r) for r in I.conform_table(raw, "order_items").collect()]
    assert got == [(1, 2, 3, 3, D("1.01")), (2, 2, 3, -1, D("-10.00"))]
    bad = spark.createDataFrame([(1, "p", 100000000.0, None)], S.INCOMING_PRODUCTS)
    with pytest.raises(Exception, match="cannot hold"):
        I.conform_table(bad, "products").collect()
