"""Row-by-row loads, merged accounts and the stored tables for reports."""

import os
import tempfile
import uuid
from decimal import Decimal as D

import pytest

from basketry import schema as S
from basketry.operators import accounts
from basketry.plans import loads, marts, valid_rows
from basketry.sources.tables import incoming_tables, read_table, shop_tables, table_path
from conftest import assert_same, duck, duck_rows, rows_of, store


@pytest.fixture()
def shop(spark):
    # Customers, emails and products here are made up for the test.
    root = tempfile.mkdtemp(prefix="basketry-store-")
    tables = {
        "customers": [(1, "ada@example.com", "Ada", None), (2, "bo@example.com", "Bo", None)],
        "products": [(1, "Acme  Mouse", D("10.00"), None)],
        "shop_orders": [(1, 1, None)],
        "order_items": [(1, 1, 1, 2, D("20.00"))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, S.schema_of(name)).write.parquet(table_path(root, name))
    return root


def delivery(spark, customers=(), products=(), orders=(), items=()):
    given = dict(zip(S.INCOMING, (customers, products, orders, items)))
    return {name: spark.createDataFrame(list(rows), S.INCOMING[name]) for name, rows in given.items()}


def test_validity_passes_from_parents_to_children(spark, shop):
    nan = float("nan")
    batches = delivery(
        spark,
        customers=[(10, "cy@example.com", "Cy", None), (11, None, "Di", None), (None, "ed@example.com", "Ed", None), (None, "ed@example.com", "Ed", None)],
        products=[(20, "p", 1.005, None), (21, "q", nan, None), (21, "q", nan, None), (None, "r", 1.0, None)],
        orders=[(30, 10, None), (31, 11, None), (32, 99, None), (33, None, None), (1, 1, None)],
        items=[(40, 30, 20, 1, 2.675), (41, 31, 20, 1, 1.0), (42, 30, 21, 1, 1.0), (43, 1, 1, None, nan), (44, 30, 1, 1, 1.0), (44, 30, 1, 2, 1.0)],
    )
    found = valid_rows.load_valid_shop_rows(spark, shop, batches)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("customers", 11, "null_email"),
        ("order_items", 41, "orphan_order"),
        ("order_items", 42, "orphan_product"),
        ("order_items", 43, "bad_total"),
        ("order_items", 43, "null_quantity"),
        ("order_items", 44, "duplicate_id"),
        ("order_items", 44, "duplicate_id"),
        ("products", 21, "bad_price"),
        ("shop_orders", 1, "duplicate_id"),
        ("shop_orders", 31, "orphan_customer"),
        ("shop_orders", 32, "orphan_customer"),
        ("shop_orders", 33, "null_customer"),
    ]
    ids = lambda name: sorted(r["id"] for r in read_table(spark, shop, name).collect())
    # New ids follow the delivered ones, also those of rejected rows.
    assert ids("customers") == [1, 2, 10, 12] and ids("products") == [1, 20, 22]
    assert ids("shop_orders") == [1, 30] and ids("order_items") == [1, 40]
    assert read_table(spark, shop, "order_items").where("id = 40").first()["total_price"] == D("2.68")


def test_a_delivery_is_loaded_once_also_after_a_stop(spark, shop, monkeypatch):
    batches = delivery(spark, orders=[(30, 1, None), (31, 9, None)], items=[(40, 30, 1, 1, 1.0)])
    whole = loads.append_missing

    def stops(session, target, name, rows):
        if name == "order_items":
            raise RuntimeError("stopped")
        whole(session, target, name, rows)

    monkeypatch.setattr(loads, "append_missing", stops)
    with pytest.raises(RuntimeError):
        valid_rows.load_valid_shop_rows(spark, shop, batches)
    assert read_table(spark, shop, "order_items").count() == 1
    monkeypatch.setattr(loads, "append_missing", whole)
    for _ in range(2):
        found = valid_rows.load_valid_shop_rows(spark, shop, batches).collect()
        assert [tuple(r) for r in found] == [("shop_orders", 31, "orphan_customer")]
        assert read_table(spark, shop, "shop_orders").count() == 2
        assert read_table(spark, shop, "order_items").count() == 2


def test_rejected_rows_match_sql(spark):
    root = tempfile.mkdtemp(prefix="basketry-store-")
    for name in S.STORED:
        read_table(spark, store("odd"), name).write.parquet(table_path(root, name))
    found = valid_rows.load_valid_shop_rows(spark, root, incoming_tables(spark, store("odd")))
    assert_same(rows_of(found), duck_rows(duck(store("odd")), valid_rows.LOAD_VALID_SHOP_ROWS_SQL))


def test_merged_shop_has_nothing_left_to_merge(spark):
    t = shop_tables(spark, store("odd"))
    out = tempfile.mkdtemp(prefix="basketry-out-")
    merged = accounts.merge_customer_accounts(f"{out}/first", t["customers"], t["shop_orders"])
    assert_same(rows_of(merged), duck_rows(duck(store("odd")), accounts.MERGE_CUSTOMER_ACCOUNTS_SQL))
    orders = spark.read.parquet(f"{out}/first/shop_orders.parquet")
    assert orders.count() == t["shop_orders"].count()
    customers = spark.read.parquet(f"{out}/first/customers.parquet")
    again = accounts.merge_customer_accounts(f"{out}/second", customers, orders)
    assert again.where("accounts > 1").isEmpty() and again.count() == merged.count()


def test_lifetime_value_matches_sql(spark):
    for scale in ("sf0.01", "odd"):
        found = accounts.customer_lifetime_value_from_store(spark, store(scale))
        assert_same(rows_of(found), duck_rows(duck(store(scale)), accounts.CUSTOMER_LIFETIME_VALUE_SQL))


def test_pseudonyms_depend_on_the_id_alone_and_never_meet(spark):
    t = shop_tables(spark, store("sf0.01"))["customers"]
    whole = accounts.pseudonymise_customers(t).collect()
    assert len({r["email"].lower() for r in whole}) == t.count()
    assert all(r["name"].strip() and r["email"].endswith(tuple("@" + d for d in accounts.DOMAINS)) for r in whole)
    part = t.where("id % 7 = 0").selectExpr("id", "'x' AS email", "null AS name", "created_at").repartition(3)
    known = {r["id"]: r for r in whole}
    assert all(known[r["id"]] == r for r in accounts.pseudonymise_customers(part).collect())
    assert accounts.pseudonymise_customers(t, seed=1).first()["email"] not in {r["email"] for r in whole}


def test_one_month_of_sales_is_read_without_the_others(spark):
    t = shop_tables(spark, store("odd"))
    target = tempfile.mkdtemp(prefix="basketry-out-") + "/sales"
    sales = marts.build_sales_table(target, t["customers"], t["products"], t["shop_orders"], t["order_items"])
    assert_same(rows_of(sales), duck_rows(duck(store("odd")), marts.SALES_LINES_SQL))
    month = sales.where("month = timestamp_ntz'2023-05-01'")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "= 2023-05-01" in plan
    assert {r["ordered_at"].strftime("%Y-%m") for r in month.collect()} == {"2023-05"}


def test_order_store_joins_without_a_shuffle_and_can_be_replaced(spark):
    t = shop_tables(spark, store("odd"))
    name = f"store_{uuid.uuid4().hex}"
    marts.build_order_store(name, t["shop_orders"].limit(5), t["order_items"], buckets=4)
    found = marts.build_order_store(name, t["shop_orders"], t["order_items"], buckets=4)
    assert_same(rows_of(found), duck_rows(duck(store("odd")), marts.ORDER_STORE_TOTALS_SQL))
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = marts.order_store_totals(spark, name)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
