"""The core reports on a small hand-built shop with known answers."""

import datetime as dt
from decimal import Decimal as D

import pytest

from basketry import schema as S
from basketry.operators import charts, reports


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


@pytest.fixture(scope="module")
def shop(spark):
    # Customers, emails and products here are made up for the test.
    customers = spark.createDataFrame(
        [
            (1, "ada@example.com", "Ada", None),
            (2, "bo@example.com", "Bo", None),
            (3, "bo2@example.com", "Bo", None),
            (4, "cy@example.com", "Cy", None),
            (5, "di@example.com", "Di", None),
        ],
        S.CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            (1, "Acme  Mouse", D("10.00"), None),
            (2, "Acme  Mouse", D("25.50"), None),
            (3, "Zen  Laptop", D("100.00"), None),
            (4, "Zen  SSD", D("49.99"), None),
        ],
        S.PRODUCTS,
    )
    orders = spark.createDataFrame(
        [
            (1, 1, ts("2024-01-01 00:00:00")),
            (2, 1, ts("2024-01-31 23:59:59.999999")),
            (3, 1, ts("2024-02-01 00:00:00")),
            (4, 1, ts("2024-02-29 12:00:00")),
            (5, 1, ts("2024-04-10 08:00:00")),
            (6, 1, ts("2025-01-05 08:00:00")),
            (7, 2, ts("2024-04-01 09:00:00")),
            (8, 2, ts("2024-04-02 09:00:00")),
            (9, 2, ts("2024-04-03 09:00:00")),
            (10, 2, ts("2024-04-04 09:00:00")),
            (11, 2, ts("2024-04-05 09:00:00")),
            (12, 3, ts("2024-01-15 10:00:00")),
            (13, 4, None),
        ],
        S.SHOP_ORDERS,
    )
    items = spark.createDataFrame(
        [
            (1, 1, 1, 3, D("30.00")),
            (2, 1, 1, 3, D("30.00")),
            (3, 2, 2, 2, D("51.00")),
            (4, 3, 1, 1, D("9.01")),
            (5, 7, 3, 1, D("100.00")),
            (6, 12, 3, 1, D("100.00")),
        ],
        S.ORDER_ITEMS,
    )
    return customers, products, orders, items


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_customers_keeps_namesakes_apart(shop):
    c, p, o, i = shop
    assert rows(reports.top_customers(c, o, i)) == [
        (1, "Ada", D("120.01")), (2, "Bo", D("100.00")), (3, "Bo", D("100.00"))
    ]
    assert rows(reports.top_customers(c, o, i, k=2)) == [
        (1, "Ada", D("120.01")), (2, "Bo", D("100.00"))
    ]


def test_top_products_use_stored_totals(shop):
    c, p, o, i = shop
    assert rows(reports.top_products(p, i)) == [
        (3, "Zen  Laptop", D("100.00"), D("200.00")),
        (1, "Acme  Mouse", D("10.00"), D("69.01")),
        (2, "Acme  Mouse", D("25.50"), D("51.00")),
    ]


def test_average_divides_by_orders_with_lines(shop):
    c, p, o, i = shop
    assert rows(reports.avg_order_value(c, o, i)) == [
        (2, "Bo", D("100.000000")), (3, "Bo", D("100.000000")), (1, "Ada", D("40.003333"))
    ]


def test_largest_order_is_an_order_total(shop):
    c, p, o, i = shop
    assert rows(reports.most_expensive_order_per_customer(c, o, i)) == [
        (2, "Bo", D("100.00")), (3, "Bo", D("100.00")), (1, "Ada", D("60.00"))
    ]


def test_many_orders_bound_is_strict(shop):
    c, p, o, i = shop
    assert rows(reports.customers_with_many_orders(c, o)) == [(1, "Ada", 6)]


def test_never_ordered(shop):
    c, p, o, i = shop
    assert rows(reports.never_ordered_products(p, i)) == [(4, "Zen  SSD")]
    assert rows(reports.never_ordered_count(p, i)) == [(1,)]
    assert rows(reports.never_ordered_count(p.where("id < 4"), i)) == [(0,)]


def test_orders_per_month_null_last(shop):
    c, p, o, i = shop
    assert rows(reports.orders_per_month(o)) == [
        (dt.datetime(2024, 1, 1), 3),
        (dt.datetime(2024, 2, 1), 2),
        (dt.datetime(2024, 4, 1), 6),
        (dt.datetime(2025, 1, 1), 1),
        (None, 1),
    ]


def test_order_totals(shop):
    c, p, o, i = shop
    got = sorted(rows(reports.order_totals(i)))
    assert got == [(1, D("60.00")), (2, D("51.00")), (3, D("9.01")), (7, D("100.00")),
                   (12, D("100.00"))]


def test_labels_keep_names_exactly(shop):
    c, p, o, i = shop
    assert rows(charts.product_revenue_labels(p, i))[1] == ("1 - Acme  Mouse", D("69.01"))


def test_histogram_keeps_empty_bins(shop):
    c, p, o, i = shop
    h = rows(charts.order_value_histogram(c, o, i))
    assert [r[0] for r in h] == list(range(10))
    assert sum(r[3] for r in h) == 3
    assert h[0][3] == 1 and h[9][3] == 2


def test_histogram_of_equal_values_uses_bin_zero(spark):
    values = spark.createDataFrame(
        [(D("7.500000"),), (D("7.500000"),), (D("7.500000"),)], "v decimal(24,6)"
    )
    h = rows(charts.value_histogram(values, "v"))
    assert [r[0] for r in h] == list(range(10))
    assert h[0][3] == 3 and sum(r[3] for r in h) == 3
    assert h[0][1] == h[9][2] == 7.5


def test_histogram_of_no_values_has_empty_bins(spark):
    values = spark.createDataFrame([], "v decimal(24,6)")
    h = rows(charts.value_histogram(values, "v"))
    assert [(r[0], r[1], r[2], r[3]) for r in h] == [(b, None, None, 0) for b in range(10)]


def test_histogram_bins_exactly_at_edges(spark):
    # 0, 1, ..., 10 over ten bins: each edge value opens its bin, 10 joins bin 9.
    values = spark.createDataFrame([(D(n),) for n in range(11)], "v decimal(24,6)")
    h = rows(charts.value_histogram(values, "v"))
    assert [r[3] for r in h] == [1] * 9 + [2]


def test_empty_input_keeps_schema(shop, spark):
    c, p, o, i = shop
    empty = i.limit(0)
    df = reports.top_customers(c, o, empty)
    assert df.count() == 0
    assert df.columns == ["id", "name", "total_amount_spend"]
