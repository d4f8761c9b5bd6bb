"""All-or-nothing loads: a clean batch lands once, a dirty one changes nothing."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from basketry import schema as S
from basketry.plans import loads
from basketry.sources.tables import read_table, table_path


@pytest.fixture()
def store(spark):
    # Customers, emails and products here are made up for the test.
    root = tempfile.mkdtemp(prefix="basketry-store-")
    spark.createDataFrame(
        [(1, "ada@example.com", "Ada", None), (2, "bo@example.com", "Bo", None)], S.CUSTOMERS
    ).write.parquet(table_path(root, "customers"))
    spark.createDataFrame([(1, "Acme  Mouse", D("10.00"), None)], S.PRODUCTS).write.parquet(
        table_path(root, "products")
    )
    spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1))], S.SHOP_ORDERS).write.parquet(
        table_path(root, "shop_orders")
    )
    spark.createDataFrame([(1, 1, 1, 2, D("20.00"))], S.ORDER_ITEMS).write.parquet(
        table_path(root, "order_items")
    )
    return root


def _clean_batches(spark):
    return {
        "incoming_customers": spark.createDataFrame(
            [(None, "cy@example.com", "Cy", None), (None, "ADA@example.com", "", None)],
            S.INCOMING_CUSTOMERS,
        ),
        "incoming_products": spark.createDataFrame(
            [(None, "Zen  SSD", 1.005, None)], S.INCOMING_PRODUCTS
        ),
        "incoming_orders": spark.createDataFrame(
            [(10, 2, None), (11, 1, dt.datetime(2025, 12, 1))], S.INCOMING_ORDERS
        ),
        "incoming_order_items": spark.createDataFrame(
            [(20, 10, 1, 1, 10.0), (21, 11, 1, -1, -10.0)], S.INCOMING_ORDER_ITEMS
        ),
    }


def counts(spark, root):
    return {t: read_table(spark, root, t).count() for t in S.LOAD_ORDER}


def test_clean_shop_batch_is_appended_once(spark, store):
    batches = _clean_batches(spark)
    report = loads.load_shop_batch(spark, store, batches).collect()
    assert len(report) == 18 and all(r["violations"] == 0 for r in report)
    assert counts(spark, store) == {
        "customers": 4, "products": 2, "shop_orders": 3, "order_items": 3
    }
    new_ids = sorted(r["id"] for r in read_table(spark, store, "customers").collect())
    assert new_ids == [1, 2, 3, 4]
    price = read_table(spark, store, "products").where("id = 2").collect()[0]["price"]
    assert price == D("1.01")
    loads.load_shop_batch(spark, store, batches)
    assert counts(spark, store)["order_items"] == 3


def test_dirty_batch_changes_nothing(spark, store):
    batches = _clean_batches(spark)
    batches["incoming_orders"] = spark.createDataFrame(
        [(10, 99, None), (11, 1, None)], S.INCOMING_ORDERS
    )
    before = counts(spark, store)
    report = {(r["table_name"], r["rule"]): r["violations"]
              for r in loads.load_shop_batch(spark, store, batches).collect()}
    assert report[("shop_orders", "orphan_customer")] == 1
    assert counts(spark, store) == before
    assert not os.path.exists(os.path.join(store, "_loads"))


class Stop(Exception):
    """Stands for a process that ends at this point."""


def _stop_at(monkeypatch, function, table=None):
    """Make a step of the load stop; appends stop at ``table``."""
    real = getattr(loads, function)

    def step(*args):
        if table is None or table in args:
            raise Stop
        return real(*args)

    monkeypatch.setattr(loads, function, step)


def test_another_load_first_finishes_a_partial_one(spark, store, monkeypatch):
    batches = _clean_batches(spark)
    with monkeypatch.context() as patched, pytest.raises(Stop):
        _stop_at(patched, "append_missing", "products")
        loads.load_shop_batch(spark, store, batches)
    assert counts(spark, store) == {"customers": 4, "products": 1, "shop_orders": 1, "order_items": 1}
    # A made-up product that would take the next free id.
    other = spark.createDataFrame([(None, "Own  Lamp", 5.0, None)], S.INCOMING_PRODUCTS)
    assert all(r["violations"] == 0 for r in loads.load_product_batch(spark, store, other).collect())
    out = {r["table_name"]: r["row_count"]
           for r in loads.resume_interrupted_load(spark, store, batches).collect()}
    assert out == {"customers": 4, "products": 3, "shop_orders": 3, "order_items": 3}
    names = sorted((r["id"], r["name"]) for r in read_table(spark, store, "products").collect())
    assert names == [(1, "Acme  Mouse"), (2, "Zen  SSD"), (3, "Own  Lamp")]


def test_rerun_after_a_stop_reports_the_finished_load(spark, store, monkeypatch):
    batches = _clean_batches(spark)
    with monkeypatch.context() as patched, pytest.raises(Stop):
        _stop_at(patched, "append_missing", "order_items")
        loads.load_shop_batch(spark, store, batches)
    report = loads.load_shop_batch(spark, store, batches).collect()
    assert len(report) == 18 and all(r["violations"] == 0 for r in report)
    assert counts(spark, store) == {"customers": 4, "products": 2, "shop_orders": 3, "order_items": 3}


def test_a_stop_before_the_plan_is_written_does_not_block_the_batch(spark, store, monkeypatch):
    batches = _clean_batches(spark)
    with monkeypatch.context() as patched, pytest.raises(Stop):
        _stop_at(patched, "_note")
        loads.load_shop_batch(spark, store, batches)
    assert counts(spark, store)["customers"] == 2
    assert all(r["violations"] == 0 for r in loads.load_shop_batch(spark, store, batches).collect())
    assert counts(spark, store) == {"customers": 4, "products": 2, "shop_orders": 3, "order_items": 3}


def test_a_finished_batch_is_checked_afresh(spark, store):
    batches = _clean_batches(spark)
    loads.load_shop_batch(spark, store, batches)
    again = {(r["table_name"], r["rule"]): r["violations"]
             for r in loads.load_shop_batch(spark, store, batches).collect()}
    assert again["customers", "duplicate_email"] == 2
    assert again["shop_orders", "duplicate_id"] == 2
    assert again["order_items", "duplicate_id"] == 2
    assert counts(spark, store) == {"customers": 4, "products": 2, "shop_orders": 3, "order_items": 3}
