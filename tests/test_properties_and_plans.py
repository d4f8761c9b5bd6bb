"""Laws that tie the reports together, and the plans they should compile to."""

from pyspark.sql import functions as F

from basketry.operators import reports as R
from basketry.operators import summaries as SM
from basketry.sources.tables import shop_tables


def _tables(spark, sf001):
    t = shop_tables(spark, sf001)
    return t["customers"], t["products"], t["shop_orders"], t["order_items"]


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_adds_up_every_way(spark, sf001):
    c, p, o, i = _tables(spark, sf001)
    lines = _sum(i, "total_price")
    assert _sum(R.order_totals(i), "order_total") == lines
    assert _sum(R.top_customers(c, o, i, k=None), "total_amount_spend") == lines
    assert _sum(R.top_products(p, i, k=None), "total_revenue") == lines
    assert _sum(SM.monthly_revenue(o, i), "revenue") == lines
    assert _sum(SM.product_sales_summary(p, i), "revenue") == lines


def test_counts_add_up(spark, sf001):
    c, p, o, i = _tables(spark, sf001)
    assert _sum(R.orders_per_month(o), "total_orders") == o.count()
    assert _sum(SM.order_size_distribution(o, i), "orders") == o.count()
    sold = {r[0] for r in R.top_products(p, i, k=None).select("id").collect()}
    never = {r[0] for r in R.never_ordered_products(p, i).select("id").collect()}
    assert not sold & never
    assert sold | never == {r[0] for r in p.select("id").collect()}


def test_average_never_exceeds_largest(spark, sf001):
    c, p, o, i = _tables(spark, sf001)
    joined = R.avg_order_value(c, o, i).join(R.most_expensive_order_per_customer(c, o, i), "id")
    assert joined.where(F.col("average_order_value") > F.col("most_expensive_order")).count() == 0
    stats = SM.customer_order_stats(c, o, i)
    assert stats.count() == c.count()
    many = {r[0]: r[2] for r in R.customers_with_many_orders(c, o).collect()}
    for r in stats.where(F.col("orders") > 5).collect():
        assert many[r["id"]] == r["orders"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans(spark, sf001):
    c, p, o, i = _tables(spark, sf001)
    assert "TakeOrderedAndProject" in _plan(R.top_customers(c, o, i))
    assert "TakeOrderedAndProject" in _plan(R.top_products(p, i))
    assert "LeftAnti" in _plan(R.never_ordered_products(p, i))
    for df in (R.top_customers(c, o, i), SM.customer_order_stats(c, o, i),
               SM.monthly_revenue(o, i)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Only the columns a report needs are read from the line table.
    plan = _plan(R.order_totals(i))
    assert "ReadSchema: struct<order_id:bigint,total_price:decimal(10,2)>" in plan


def test_shared_inputs_are_planned_once(spark, sf001):
    """Inputs read by many branches are written once, not re-planned per branch.

    A plan that re-derives a shared input in every branch (or in every
    reference to a scalar bound) scans the line table dozens of times.
    """
    from basketry.operators import baskets as B
    from basketry.operators import charts as C

    c, p, o, i = _tables(spark, sf001)
    for df in (C.order_value_histogram(c, o, i), B.basket_pairs(i)):
        plan = _plan(df)
        assert plan.count("Scan parquet") <= 3, plan


def test_tables_are_read_on_first_use(spark, sf001):
    t = shop_tables(spark, sf001)
    assert list(t) == ["customers", "products", "shop_orders", "order_items"]
    first = t["order_items"]
    assert t["order_items"] is first
    assert set(t._read) == {"order_items"}


def test_orphan_lines_are_found(spark):
    import datetime as dt
    from decimal import Decimal as D

    from basketry import schema as S
    from basketry.operators import integrity as I

    products = spark.createDataFrame([(1, "a", D("1.00"), None)], S.PRODUCTS)
    orders = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1))], S.SHOP_ORDERS)
    batch = spark.createDataFrame(
        [(10, 99, 1, 1, 1.0), (11, 1, 99, 1, 1.0), (12, 99, 99, 1, 1.0), (13, 1, 1, -1, -1.0)],
        S.INCOMING_ORDER_ITEMS,
    )
    empty_p = spark.createDataFrame([], S.INCOMING_PRODUCTS)
    empty_o = spark.createDataFrame([], S.INCOMING_ORDERS)
    got = sorted((r["id"], r["missing"]) for r in
                 I.orphan_incoming_order_items(products, orders, empty_p, empty_o, batch).collect())
    assert got == [(10, "order"), (11, "product"), (12, "order"), (12, "product")]


def test_batch_key_checks_prune_the_stored_scan(spark, sf001):
    """Stored keys outside the batch's key range never leave the Parquet scan."""
    from basketry import schema as S
    from basketry.operators import integrity as I

    orders = shop_tables(spark, sf001)["shop_orders"]
    batch = spark.createDataFrame([(7, 1, None), (9, 2, None), (None, 3, None)], S.SHOP_ORDERS)
    found = I.present_keys(orders.select("id"), batch, "id")
    assert sorted(r[0] for r in found.collect()) == [
        r[0] for r in orders.where(F.col("id").isin(7, 9)).select("id").orderBy("id").collect()
    ]
    stored_scan = [line for line in _plan(found).split("\n") if "shop_orders" in line]
    assert any("(id#" in line and ">= 7" in line and "<= 9" in line for line in stored_scan)
    none = spark.createDataFrame([(None, 3, None)], S.SHOP_ORDERS)
    assert I.present_keys(orders.select("id"), none, "id").count() == 0


def test_reconcile_measures_drop_exactly_the_broken_references(spark):
    import datetime as dt
    from decimal import Decimal as Dec

    from basketry import schema as S

    # A made-up shop: customer 2 and product 3 are missing, order 9 is missing.
    customers = spark.createDataFrame([(1, "a@example.com", "A", None)], S.CUSTOMERS)
    products = spark.createDataFrame(
        [(1, "Acme  Mouse", Dec("1.00"), None), (2, "Zen  SSD", Dec("2.00"), None)], S.PRODUCTS
    )
    day = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame(
        [(1, 1, day), (2, 2, day), (3, None, day)], S.SHOP_ORDERS
    )
    items = spark.createDataFrame(
        [
            (1, 1, 1, 1, Dec("1.00")),    # intact
            (2, 2, 2, 1, Dec("2.00")),    # order of a missing customer
            (3, 9, 1, 1, Dec("4.00")),    # missing order
            (4, 1, 3, 1, Dec("8.00")),    # missing product
            (5, 3, 1, 1, Dec("16.00")),   # order without a customer
        ],
        S.ORDER_ITEMS,
    )
    got = {r["measure"]: r["amount"] for r in
           SM.reconcile_revenue_totals(customers, products, orders, items).collect()}
    assert got == {
        "lines": Dec("31.00"),
        "orders": Dec("27.00"),
        "customers": Dec("9.00"),
        "products": Dec("23.00"),
    }


def test_monthly_ranking_limits_rows_before_its_shuffle(spark, sf001):
    """A busy month reaches its task as k rows per map task, not all its products."""
    c, p, o, i = _tables(spark, sf001)
    plan = _plan(SM.top_products_per_month(o, i))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # Lines meet their month directly: no shuffle per (order, product).
    hashed = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert not any("order_id" in line and "product_id" in line for line in hashed)


def test_table_sets_name_their_tables_and_refuse_others(spark, sf001):
    import pytest

    from basketry.sources.tables import incoming_tables

    inc = incoming_tables(spark, sf001)
    assert len(inc) == 4 and "incoming_orders" in inc
    assert "customers" not in inc
    with pytest.raises(KeyError):
        inc["customers"]
    assert inc["incoming_orders"].columns == ["id", "customer_id", "created_at"]
