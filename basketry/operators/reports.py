"""The shop's core reports.

Every report aggregates by key before it joins names, so the large tables
shrink to one row per order, customer or product before any join, and the
per-key aggregates keep their hash partitioning into the next join. A hot
key (a reseller with a large share of orders, a best-selling product) is
absorbed by the partial aggregation that runs before each shuffle. No report
hints a broadcast: small sides (the product catalogue) are broadcast by the
planner only when their measured size is under the broadcast threshold, and
sort-merge joins remain the plan beyond it.

Each report has a ``*_SQL`` constant: the same result in DuckDB's dialect
over tables named customers, products, shop_orders and order_items. The test
suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import exact_mean, month_start
from basketry.sources.tables import shop_tables


def order_totals(items: DataFrame) -> DataFrame:
    """order_id, order_total (exact sum of line totals) for orders with lines."""
    return items.groupBy("order_id").agg(F.sum("total_price").alias("order_total"))


ORDER_TOTALS_SQL = """
SELECT order_id, CAST(SUM(total_price) AS DECIMAL(20,2)) AS order_total
FROM order_items GROUP BY order_id
"""


def customer_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """customer_id, order_id, order_total for every order that has lines."""
    totals = order_totals(items)
    return totals.join(
        orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id"
    )


def customer_spend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """customer_id, orders_with_lines, spend, order_sum_max for customers with lines."""
    return customer_order_totals(orders, items).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_with_lines"),
        F.sum("order_total").alias("spend"),
        F.max("order_total").alias("largest_order"),
    )


def _named(agg: DataFrame, customers: DataFrame) -> DataFrame:
    return agg.join(
        customers.select(F.col("id").alias("customer_id"), "name"), "customer_id"
    )


def _top(df: DataFrame, k: int | None) -> DataFrame:
    """The first k rows of a sorted DataFrame; all of them when k is None.

    A limit stays next to its sort so that Spark plans a per-partition
    top-k (TakeOrderedAndProject) instead of a full sort; an unbounded
    ranking is a plain distributed sort, not a huge limit.
    """
    return df if k is None else df.limit(k)


def top_customers(
    customers: DataFrame, orders: DataFrame, items: DataFrame, k: int | None = 10
) -> DataFrame:
    """The k customers with the largest spend over all their order lines.

    Ties go to the smaller id. Customers without lines are absent.
    """
    spend = customer_spend(orders, items)
    return _top(
        _named(spend, customers)
        .select(
            F.col("customer_id").alias("id"),
            "name",
            F.col("spend").cast("decimal(20,2)").alias("total_amount_spend"),
        )
        .orderBy(F.desc("total_amount_spend"), F.asc("id")),
        k,
    )


TOP_CUSTOMERS_SQL = """
WITH order_sums AS (
  SELECT order_id, SUM(total_price) AS amount FROM order_items GROUP BY order_id
), spending AS (
  SELECT customer_id, SUM(amount) AS spend
  FROM order_sums INNER JOIN shop_orders ON shop_orders.id = order_id GROUP BY customer_id
)
SELECT customer_id AS id, name, CAST(spend AS DECIMAL(20,2)) AS total_amount_spend
FROM spending INNER JOIN customers ON customers.id = customer_id
ORDER BY spend DESC, customer_id
LIMIT 10
"""


def product_revenue(items: DataFrame) -> DataFrame:
    """product_id, revenue, lines for every product on at least one line."""
    return items.groupBy("product_id").agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def top_products(products: DataFrame, items: DataFrame, k: int | None = 10) -> DataFrame:
    """The k products with the most stored line revenue, with current price."""
    rev = product_revenue(items)
    return _top(
        rev.join(products.select(F.col("id").alias("product_id"), "name", "price"), "product_id")
        .select(
            F.col("product_id").alias("id"),
            "name",
            "price",
            F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), F.asc("id")),
        k,
    )


TOP_PRODUCTS_SQL = """
WITH sales AS (
  SELECT product_id, SUM(total_price) AS revenue FROM order_items GROUP BY product_id
)
SELECT product_id AS id, name, price, CAST(revenue AS DECIMAL(20,2)) AS total_revenue
FROM sales INNER JOIN products ON products.id = product_id
ORDER BY revenue DESC, product_id
LIMIT 10
"""


def avg_order_value(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each customer's mean order total over orders with lines, highest first."""
    spend = customer_spend(orders, items)
    return (
        _named(spend, customers)
        .select(
            F.col("customer_id").alias("id"),
            "name",
            exact_mean(F.col("spend"), F.col("orders_with_lines")).alias(
                "average_order_value"
            ),
        )
        .orderBy(F.desc("average_order_value"), F.asc("id"))
    )


# Exact mean rounded half away from zero to 6 places, in DuckDB integer
# arithmetic: s is the sum in cents, n the number of orders.
MEAN6_SQL = (
    "CAST(sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n)) AS DECIMAL(38,0))"
    " / CAST(1000000 AS DECIMAL(38,0))"
)

AVG_ORDER_VALUE_SQL = f"""
WITH t AS (
  SELECT order_id, SUM(total_price) AS order_total FROM order_items GROUP BY order_id
), per AS (
  SELECT o.customer_id, CAST(SUM(t.order_total) * 100 AS HUGEINT) AS s, COUNT(*) AS n
  FROM shop_orders o JOIN t ON t.order_id = o.id GROUP BY o.customer_id
)
SELECT c.id, c.name, CAST({MEAN6_SQL} AS DECIMAL(24,6)) AS average_order_value
FROM per JOIN customers c ON c.id = per.customer_id
ORDER BY average_order_value DESC, c.id
"""


def most_expensive_order_per_customer(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Each customer's largest order total (not line), highest first."""
    spend = customer_spend(orders, items)
    return (
        _named(spend, customers)
        .select(
            F.col("customer_id").alias("id"),
            "name",
            F.col("largest_order").cast("decimal(20,2)").alias("most_expensive_order"),
        )
        .orderBy(F.desc("most_expensive_order"), F.asc("id"))
    )


MOST_EXPENSIVE_ORDER_PER_CUSTOMER_SQL = """
WITH largest AS (
  SELECT DISTINCT ON (customer_id) customer_id, amount
  FROM shop_orders
  SEMI JOIN order_items ON order_items.order_id = shop_orders.id,
  LATERAL (SELECT SUM(total_price) AS amount FROM order_items WHERE order_id = shop_orders.id)
  ORDER BY customer_id, amount DESC
)
SELECT customer_id AS id, (SELECT name FROM customers WHERE id = customer_id) AS name,
       CAST(amount AS DECIMAL(20,2)) AS most_expensive_order
FROM largest WHERE customer_id IN (SELECT id FROM customers)
ORDER BY most_expensive_order DESC, id
"""


def order_counts(orders: DataFrame) -> DataFrame:
    """customer_id, orders: every order counts, with or without lines."""
    return orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))


def customers_with_many_orders(
    customers: DataFrame, orders: DataFrame, more_than: int = 5
) -> DataFrame:
    """Customers with strictly more than ``more_than`` orders."""
    counts = order_counts(orders).where(F.col("orders") > more_than)
    return _named(counts, customers).select(
        F.col("customer_id").alias("id"), "name", F.col("orders").alias("total_orders")
    )


CUSTOMERS_WITH_MANY_ORDERS_SQL = """
WITH placed AS (
  SELECT customer_id, COUNT(*) AS total_orders FROM shop_orders GROUP BY customer_id
)
SELECT customer_id AS id, name, total_orders
FROM placed INNER JOIN customers ON customers.id = customer_id
WHERE total_orders > 5
"""


def never_ordered_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Products that no order line names (an anti join, not an outer join).

    The sold ids are made distinct first: map-side partial aggregation folds a
    best-selling product to one row per task, so the anti join's right side
    is at most the catalogue, with no skewed key.
    """
    sold = items.select(F.col("product_id").alias("id")).distinct()
    return products.select("id", "name").join(sold, "id", "left_anti")


NEVER_ORDERED_PRODUCTS_SQL = """
SELECT p.id, p.name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items oi WHERE oi.product_id = p.id)
"""


def never_ordered_count(products: DataFrame, items: DataFrame) -> DataFrame:
    """One row: how many products were never ordered (0 when none)."""
    return never_ordered_products(products, items).agg(
        F.count(F.lit(1)).alias("never_ordered_count")
    )


NEVER_ORDERED_COUNT_SQL = f"""
SELECT COUNT(*) AS never_ordered_count FROM ({NEVER_ORDERED_PRODUCTS_SQL}) x
"""


def orders_per_month(orders: DataFrame) -> DataFrame:
    """Orders per calendar month, oldest first, the null month last."""
    return (
        orders.groupBy(month_start("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy(F.asc_nulls_last("month"))
    )


ORDERS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month, COUNT(*) AS total_orders
FROM shop_orders GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers who are the customer of no order (buyer ids folded first)."""
    buyers = orders.select(F.col("customer_id").alias("id")).distinct()
    return customers.select("id", "email", "name", "created_at").join(
        buyers, "id", "left_anti"
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.id, c.email, c.name, c.created_at FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.id)
"""


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that no order line belongs to."""
    with_lines = items.select(F.col("order_id").alias("id")).distinct()
    return orders.select("id", "customer_id", "created_at").join(
        with_lines, "id", "left_anti"
    )


ORDERS_WITHOUT_LINES_SQL = """
SELECT o.id, o.customer_id, o.created_at FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items oi WHERE oi.order_id = o.id)
"""


# Store-level entry points: read the stored tables, then run the report.


def top_customers_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return top_customers(t["customers"], t["shop_orders"], t["order_items"])


def top_products_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return top_products(t["products"], t["order_items"])


def avg_order_value_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return avg_order_value(t["customers"], t["shop_orders"], t["order_items"])


def most_expensive_order_per_customer_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return most_expensive_order_per_customer(t["customers"], t["shop_orders"], t["order_items"])


def customers_with_many_orders_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return customers_with_many_orders(t["customers"], t["shop_orders"])


def never_ordered_products_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return never_ordered_products(t["products"], t["order_items"])


def never_ordered_count_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return never_ordered_count(t["products"], t["order_items"])


def orders_per_month_from_store(spark: SparkSession, store: str) -> DataFrame:
    return orders_per_month(shop_tables(spark, store)["shop_orders"])


def order_totals_from_store(spark: SparkSession, store: str) -> DataFrame:
    items = shop_tables(spark, store)["order_items"]
    return order_totals(items).select(
        "order_id", F.col("order_total").cast("decimal(20,2)").alias("order_total")
    )


def customers_without_orders_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return customers_without_orders(t["customers"], t["shop_orders"])


def orders_without_lines_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return orders_without_lines(t["shop_orders"], t["order_items"])
