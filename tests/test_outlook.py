"""Forecasts, unusual orders, rolling customer counts and the nightly run."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from basketry import schema as S
from basketry.operators import behaviour, forecasts
from basketry.plans import active_customers, nightly
from basketry.sources.tables import shop_tables, table_path
from conftest import DATA_DIR, assert_same, duck, duck_rows, rows_of, store


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_unusual_orders_match_sql(spark, scale):
    t = shop_tables(spark, store(scale))
    found = behaviour.unusual_orders(t["shop_orders"], t["order_items"])
    assert_same(rows_of(found), duck_rows(duck(store(scale)), behaviour.UNUSUAL_ORDERS_SQL))


def test_an_order_of_exactly_the_limit_is_usual(spark):
    orders = spark.createDataFrame([(i, i // 10, None) for i in (10, 11, 12, 13, 20, 21, 22, 30)], S.SHOP_ORDERS)
    # Customer 1: median 2.005; customer 2: median 0; customer 3's order has no lines; order 99 doesn't exist.
    totals = {10: "1.00", 11: "2.00", 12: "2.01", 13: "20.06", 20: "0.00", 21: "0.00", 22: "50.00", 99: "1000.00"}
    items = spark.createDataFrame([(o, o, 1, 1, D(t)) for o, t in totals.items()], S.ORDER_ITEMS)
    assert rows_of(behaviour.unusual_orders(orders, items)) == [(13, 1, None, D("20.06"), D("2.005"))]
    items = items.withColumn("total_price", F.when(F.col("id") == 13, D("20.05")).otherwise(F.col("total_price")).cast("decimal(10,2)"))
    assert behaviour.unusual_orders(orders, items).count() == 0


def test_demand_forecast_beats_repeating_the_last_month(spark, sf001):
    t = shop_tables(spark, sf001)
    tables = t["products"], t["shop_orders"], t["order_items"]
    score = forecasts.demand_forecast_backtest(*tables).first()
    assert score.products == t["products"].count() and score.model_mae < score.naive_mae
    found = forecasts.product_demand_forecast(*tables)
    assert found.select("product_id").distinct().count() == found.count() == score.products
    assert found.where("not (expected_units >= 0 and own_weight between 0 and 1) or month != '2026-01-01'").count() == 0
    assert forecasts.product_demand_forecast(t["products"], t["shop_orders"], t["order_items"].limit(0)).count() == 0


def test_products_that_rarely_sell_lean_on_their_brand(spark):
    products = spark.createDataFrame([(i, f"Acme  Thing {i}", D("1.00"), None) for i in range(10)], S.PRODUCTS)
    orders = spark.createDataFrame([(m, 1, dt.datetime(2024, m, 5)) for m in range(1, 13)], S.SHOP_ORDERS)
    # Product 0 sells 30 a month, products 1 to 8 one in every third month, product 9 never.
    lines = [(m, 0, 30) for m in range(1, 13)] + [(m, p, 1) for p in range(1, 9) for m in range(1 + p % 3, 13, 3)]
    items = spark.createDataFrame([(i, m, p, q, D("1.00")) for i, (m, p, q) in enumerate(lines)], S.ORDER_ITEMS)
    found = {r.product_id: r.expected_units for r in forecasts.product_demand_forecast(products, orders, items).collect()}
    assert 29 < found[0] <= 30 and 0 < found[9] < found[1] < 1


def test_reorder_probability_is_better_than_the_true_share(spark):
    orders = shop_tables(spark, os.path.join(DATA_DIR, "sf0.1"))["shop_orders"]
    until = dt.timedelta(days=forecasts.PERIOD_DAYS) + forecasts.AS_OF
    again = orders.where(F.col("created_at").between(F.lit(f"{forecasts.AS_OF}").cast("timestamp_ntz"), F.lit(f"{until}").cast("timestamp_ntz")))
    compared = (
        forecasts.customer_reorder_probability(orders)
        .join(again.select("customer_id", F.lit(1).alias("y")).distinct(), "customer_id", "left")
        .na.fill(0, ["y"])
    )
    n, error, share, low, high = compared.agg(
        F.count("probability"), F.avg((F.col("probability") - F.col("y")) ** 2), F.avg("y"), F.min("probability"), F.max("probability")
    ).first()
    assert n >= 1000 and error < share * (1 - share) and 0 <= low <= high <= 1


def test_reorder_probability_reads_no_later_order_and_needs_no_history(spark):
    early = [(1, 1, dt.datetime(2025, 9, 1)), (2, 1, dt.datetime(2025, 9, 30, 23)), (3, 2, dt.datetime(2025, 1, 1)), (4, 3, None)]
    late = [(5, 2, dt.datetime(2025, 10, 1)), (6, 9, dt.datetime(2025, 11, 1))]
    found = [
        sorted(tuple(r) for r in forecasts.customer_reorder_probability(spark.createDataFrame(rows, S.SHOP_ORDERS)).collect())
        for rows in (early, early + late)
    ]
    assert found[0] == found[1] and [r[:2] for r in found[0]] == [(1, early[1][2]), (2, early[2][2])]
    assert all(0 <= r[2] <= 1 for r in found[0])
    assert forecasts.customer_reorder_probability(spark.createDataFrame([], S.SHOP_ORDERS)).count() == 0


def test_reorder_probability_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    # Customers 0 to 9 order every 30 days, customers 10 to 19 once, long ago.
    day = lambda n: forecasts.AS_OF - dt.timedelta(days=n)
    regular = [(c, day(30 * i + c + 1)) for c in range(10) for i in range(30)]
    once = [(c, day(890 + c)) for c in range(10, 20)]
    orders = spark.createDataFrame([(i, *row) for i, row in enumerate(regular + once)], S.SHOP_ORDERS)
    found = {r.customer_id: r.probability for r in forecasts.customer_reorder_probability(orders).collect()}
    assert len(found) == 20
    assert min(found[c] for c in range(10)) > 0.9 and max(found[c] for c in range(10, 20)) < 0.1


def test_rolling_customers_count_twelve_calendar_months(spark):
    target = tempfile.mkdtemp(prefix="basketry-active-") + "/months"
    customers = spark.createDataFrame([(i, f"{i}@example.com", "x", None) for i in range(9)], S.CUSTOMERS)
    month = lambda y, m: dt.datetime(y, m, 1)
    first = [(1, 1, month(2022, 1)), (2, 2, month(2022, 12)), (3, 1, month(2023, 1)), (4, 99, month(2023, 1)), (5, 3, None)]
    later = [(1, 4, dt.datetime(2022, 1, 31, 23)), (6, 5, month(2024, 6)), (6, 5, month(2024, 6))]
    active_customers.add_active_customers(target, customers, spark.createDataFrame(first, S.SHOP_ORDERS))
    for _ in range(2):  # taken in again, the same orders add nothing
        active_customers.add_active_customers(target, customers, spark.createDataFrame(later, S.SHOP_ORDERS))
    found = dict(rows_of(active_customers.rolling_active_customers(spark, target)))
    assert found == {month(2022, 1): 2, month(2022, 12): 3, month(2023, 1): 2, month(2024, 6): 1}


def test_rolling_estimates_are_within_five_percent(spark):
    t = shop_tables(spark, os.path.join(DATA_DIR, "sf0.1"))
    target = tempfile.mkdtemp(prefix="basketry-active-") + "/months"
    active_customers.add_active_customers(target, t["customers"], t["shop_orders"])
    found = dict(rows_of(active_customers.rolling_active_customers(spark, target)))
    exact = duck(store("sf0.1")).execute(
        """WITH m AS (SELECT DISTINCT date_trunc('month', created_at) AS month, customer_id FROM shop_orders WHERE created_at IS NOT NULL)
        SELECT a.month, COUNT(DISTINCT b.customer_id) FROM (SELECT DISTINCT month FROM m) a
        JOIN m b ON b.month <= a.month AND b.month > a.month - INTERVAL 12 MONTH GROUP BY a.month"""
    ).fetchall()
    assert len(exact) == len(found)
    assert all(abs(found[dt.datetime(month.year, month.month, 1)] - n) <= 0.05 * n for month, n in exact)


@pytest.fixture()
def shop(spark):
    # Customers and products here are made up for the test.
    root = tempfile.mkdtemp(prefix="basketry-store-")
    tables = {
        "customers": [(1, "ada@example.com", "Ada", None), (2, "bo@example.com", "Bo", None)],
        "products": [(1, "Acme  Mouse", D("10.00"), None), (2, "Acme  Dock", D("5.00"), None)],
        "shop_orders": [(1, 1, None), (2, 2, None)],
        "order_items": [(1, 1, 1, 2, D("20.00")), (2, 2, 1, 1, D("10.00"))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, S.schema_of(name)).write.parquet(table_path(root, name))
    return root


def test_nightly_run_counts_new_report_rows_and_survives_a_failed_report(spark, shop, monkeypatch):
    new_line = [(3, 2, 2, 1, 5.0), (4, 9, 2, 1, 5.0)]
    batches = {name: spark.createDataFrame(new_line if name == "incoming_order_items" else [], schema) for name, schema in S.INCOMING.items()}
    run = lambda given: {r.report: (r.row_count, r.new_rows) for r in nightly.nightly_shop_run(spark, shop, given, f"{shop}/out", "night").collect()}
    assert run(batches) == {
        "top_customers": (2, 1),
        "top_products": (2, 1),
        "avg_order_value": (2, 1),
        "most_expensive_order_per_customer": (2, 1),
        "customers_with_many_orders": (0, 0),
        "never_ordered_products": (0, 0),
        "orders_per_month": (1, 0),
        "order_totals": (2, 1),
    }
    assert spark.table("night_order_totals").count() == 2
    builders = nightly.report_builders
    monkeypatch.setattr(nightly, "report_builders", lambda tables: builders(tables) | {"top_products": lambda: 1 / 0})
    again = run({name: rows.limit(0) for name, rows in batches.items()})
    assert again.pop("top_products") == (None, None) and {new for _, new in again.values()} == {0}
    assert spark.table("night_top_products").count() == 2
