"""Summary tables over customers, products, months and brands.

Lines are first reduced to one row per order (or per order and product), and
only those reduced rows meet the order headers, the customer table or the
catalogue. A best-selling product or a reseller account is thereby folded by
partial aggregation before any shuffle instead of landing in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.columns import brand_of, exact_mean, month_start
from basketry.functions.sequence import running_sum
from basketry.operators.reports import MEAN6_SQL, order_totals
from basketry.session import materialize
from basketry.sources.tables import shop_tables


def _zero_money():
    return F.lit(0).cast("decimal(20,2)")


def orders_with_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with its total and line count (null total, 0 lines if none)."""
    per_order = items.groupBy("order_id").agg(
        F.sum("total_price").alias("order_total"), F.count(F.lit(1)).alias("lines")
    )
    return orders.join(
        per_order.withColumnRenamed("order_id", "id"), "id", "left"
    ).withColumn("lines", F.coalesce(F.col("lines"), F.lit(0).cast("bigint")))


def customer_order_stats(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """One row per customer: orders, spend, mean and largest order, zeros kept."""
    per_customer = (
        orders_with_totals(orders.select("id", "customer_id"), items)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("order_total").alias("orders_with_lines"),
            F.sum("order_total").alias("spend"),
            F.max("order_total").alias("largest"),
        )
        .withColumnRenamed("customer_id", "id")
    )
    zero = F.lit(0).cast("bigint")
    return customers.select("id", "name").join(per_customer, "id", "left").select(
        "id",
        "name",
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("orders_with_lines", zero).alias("orders_with_lines"),
        F.coalesce(F.col("spend").cast("decimal(20,2)"), _zero_money()).alias("total_spend"),
        F.when(
            F.col("orders_with_lines") > 0,
            exact_mean(F.col("spend"), F.col("orders_with_lines")),
        ).alias("average_order_value"),
        F.col("largest").cast("decimal(20,2)").alias("largest_order"),
    )


CUSTOMER_ORDER_STATS_SQL = f"""
WITH t AS (
  SELECT order_id, SUM(total_price) AS order_total FROM order_items GROUP BY order_id
), per AS (
  SELECT o.customer_id, COUNT(*) AS orders, COUNT(t.order_total) AS n,
         SUM(t.order_total) AS spend, CAST(SUM(t.order_total) * 100 AS HUGEINT) AS s,
         MAX(t.order_total) AS largest
  FROM shop_orders o LEFT JOIN t ON t.order_id = o.id GROUP BY o.customer_id
)
SELECT c.id, c.name, COALESCE(per.orders, 0) AS orders, COALESCE(per.n, 0) AS orders_with_lines,
       CAST(COALESCE(per.spend, 0) AS DECIMAL(20,2)) AS total_spend,
       CASE WHEN per.n > 0 THEN CAST({MEAN6_SQL} AS DECIMAL(24,6)) END AS average_order_value,
       CAST(per.largest AS DECIMAL(20,2)) AS largest_order
FROM customers c LEFT JOIN per ON per.customer_id = c.id
"""


def product_sales_summary(products: DataFrame, items: DataFrame) -> DataFrame:
    """One row per catalogue product: lines, orders, units, revenue (zeros kept)."""
    per_product_order = items.groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
    )
    per_product = per_product_order.groupBy("product_id").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        products.select("id", "name", "price")
        .join(per_product.withColumnRenamed("product_id", "id"), "id", "left")
        .select(
            "id",
            "name",
            "price",
            F.coalesce("lines", zero).alias("lines"),
            F.coalesce("orders", zero).alias("orders"),
            F.coalesce(F.col("units").cast("bigint"), zero).alias("units"),
            F.coalesce(F.col("revenue").cast("decimal(20,2)"), _zero_money()).alias("revenue"),
        )
    )


PRODUCT_SALES_SUMMARY_SQL = """
WITH per AS (
  SELECT product_id, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
         SUM(quantity) AS units, SUM(total_price) AS revenue
  FROM order_items GROUP BY product_id
)
SELECT p.id, p.name, p.price, COALESCE(per.lines, 0) AS lines, COALESCE(per.orders, 0) AS orders,
       CAST(COALESCE(per.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(per.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM products p LEFT JOIN per ON per.product_id = p.id
"""


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per calendar month: orders, orders with lines, customers, revenue."""
    per_order = orders_with_totals(orders, items).withColumn(
        "month", month_start("created_at")
    )
    # Distinct customers per month: fold (month, customer) first, so a
    # reseller's many orders in a month become one row before the count.
    cust = (
        per_order.groupBy("month", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("o"),
            F.count("order_total").alias("owl"),
            F.sum("order_total").alias("rev"),
        )
        .groupBy("month")
        .agg(
            F.sum("o").alias("orders"),
            F.sum("owl").alias("orders_with_lines"),
            F.count(F.lit(1)).alias("customers"),
            F.sum("rev").alias("revenue"),
        )
    )
    return cust.select(
        "month",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("orders_with_lines").cast("bigint").alias("orders_with_lines"),
        "customers",
        F.coalesce(F.col("revenue").cast("decimal(20,2)"), _zero_money()).alias("revenue"),
    ).orderBy(F.asc_nulls_last("month"))


MONTHLY_REVENUE_SQL = """
WITH t AS (
  SELECT order_id, SUM(total_price) AS order_total FROM order_items GROUP BY order_id
)
SELECT CAST(date_trunc('month', o.created_at) AS TIMESTAMP) AS month,
       COUNT(*) AS orders, COUNT(t.order_total) AS orders_with_lines,
       COUNT(DISTINCT o.customer_id) AS customers,
       CAST(COALESCE(SUM(t.order_total), 0) AS DECIMAL(20,2)) AS revenue
FROM shop_orders o LEFT JOIN t ON t.order_id = o.id
GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""


def top_products_per_month(orders: DataFrame, items: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue products of each calendar month (dated orders)."""
    months = orders.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), month_start("created_at").alias("month")
    )
    # Lines meet their order's month directly: an order rarely repeats a
    # product, so summing per (order, product) first would shuffle the lines
    # twice for almost no reduction. The (month, product) sum is combined
    # map-side, and the rank limit below runs partially before its shuffle,
    # so a busy month reaches its task as k rows per map task.
    per_month = (
        items.select("order_id", "product_id", "total_price")
        .join(months, "order_id")
        .groupBy("month", "product_id")
        .agg(F.sum("total_price").alias("revenue"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (
        per_month.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "month",
            F.col("rank").cast("int"),
            "product_id",
            F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )


TOP_PRODUCTS_PER_MONTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', o.created_at) AS TIMESTAMP) AS month, oi.product_id,
         SUM(oi.total_price) AS revenue
  FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
  WHERE o.created_at IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT month, product_id, revenue,
         ROW_NUMBER() OVER (PARTITION BY month ORDER BY revenue DESC, product_id) AS rank
  FROM m
)
SELECT month, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(20,2)) AS revenue
FROM r WHERE rank <= 3
"""


def revenue_by_brand(products: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per brand (the product name before its first double space)."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("revenue")
    )
    branded = per_product.join(
        products.select(F.col("id").alias("product_id"), brand_of("name").alias("brand")),
        "product_id",
    )
    return branded.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )


REVENUE_BY_BRAND_SQL = """
SELECT CASE WHEN strpos(p.name, '  ') > 0 THEN substr(p.name, 1, strpos(p.name, '  ') - 1)
            ELSE p.name END AS brand,
       COUNT(DISTINCT p.id) AS products, COUNT(*) AS lines,
       CAST(SUM(oi.total_price) AS DECIMAL(20,2)) AS revenue
FROM order_items oi JOIN products p ON p.id = oi.product_id
GROUP BY 1
"""


def order_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many orders have 0, 1, 2, ... lines."""
    per_order = orders_with_totals(orders.select("id"), items)
    return (
        per_order.groupBy("lines")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("lines")
    )


ORDER_SIZE_DISTRIBUTION_SQL = """
WITH per AS (
  SELECT o.id, COUNT(oi.id) AS lines
  FROM shop_orders o LEFT JOIN order_items oi ON oi.order_id = o.id GROUP BY o.id
)
SELECT lines, COUNT(*) AS orders FROM per GROUP BY lines ORDER BY lines
"""


def line_price_mismatches(products: DataFrame, items: DataFrame) -> DataFrame:
    """Lines whose stored total differs from current price times quantity."""
    priced = items.join(
        products.select(F.col("id").alias("product_id"), "price"), "product_id"
    )
    expected = F.col("price") * F.col("quantity")
    return (
        priced.withColumn("expected", expected)
        .where(F.col("total_price") != F.col("expected"))
        .select(
            "id",
            "order_id",
            "product_id",
            "quantity",
            "total_price",
            F.col("expected").cast("decimal(21,2)").alias("expected"),
            (F.col("total_price") - F.col("expected")).cast("decimal(22,2)").alias("difference"),
        )
    )


LINE_PRICE_MISMATCHES_SQL = """
SELECT oi.id, oi.order_id, oi.product_id, oi.quantity, oi.total_price,
       CAST(p.price * oi.quantity AS DECIMAL(21,2)) AS expected,
       CAST(oi.total_price - p.price * oi.quantity AS DECIMAL(22,2)) AS difference
FROM order_items oi JOIN products p ON p.id = oi.product_id
WHERE oi.total_price <> p.price * oi.quantity
"""


def reconcile_revenue_totals(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Revenue summed by line, order, customer and product: four rows.

    Lines, orders and customers come from one chain: line totals per order,
    joined to their order (a left join, so lines of a missing order still
    count as lines), summed per customer, then marked by whether that
    customer exists; one final aggregation gives all three. Products are
    summed per product and checked against the catalogue. The line table is
    read twice, and every join meets one row per order, customer or product.
    """
    totals = order_totals(items)
    owners = orders.select(
        F.col("id").alias("order_id"), "customer_id", F.lit(True).alias("_known_order")
    )
    per_customer = (
        totals.join(owners, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("order_total").alias("_lines"),
            F.sum(F.when(F.col("_known_order"), F.col("order_total"))).alias("_orders"),
        )
    )
    known = customers.select(
        F.col("id").alias("customer_id"), F.lit(True).alias("_known_customer")
    )
    by_product = (
        items.groupBy("product_id")
        .agg(F.sum("total_price").alias("revenue"))
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    )

    def money(c: F.Column) -> F.Column:
        return F.coalesce(c, F.lit(0)).cast("decimal(30,2)")

    chain = per_customer.join(known, "customer_id", "left").agg(
        money(F.sum("_lines")).alias("lines"),
        money(F.sum("_orders")).alias("orders"),
        money(F.sum(F.when(F.col("_known_customer"), F.col("_orders")))).alias("customers"),
    )
    three = chain.select(
        F.expr(
            "stack(3, 'lines', lines, 'orders', orders, 'customers', customers)"
            " AS (measure, amount)"
        )
    )
    product_row = by_product.agg(money(F.sum("revenue")).alias("amount")).select(
        F.lit("products").alias("measure"), "amount"
    )
    return three.unionByName(product_row)


RECONCILE_REVENUE_TOTALS_SQL = """
SELECT 'lines' AS measure, CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(30,2)) AS amount
FROM order_items
UNION ALL
SELECT 'orders', CAST(COALESCE(SUM(oi.total_price), 0) AS DECIMAL(30,2))
FROM order_items oi WHERE oi.order_id IN (SELECT id FROM shop_orders)
UNION ALL
SELECT 'customers', CAST(COALESCE(SUM(oi.total_price), 0) AS DECIMAL(30,2))
FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
WHERE o.customer_id IN (SELECT id FROM customers)
UNION ALL
SELECT 'products', CAST(COALESCE(SUM(oi.total_price), 0) AS DECIMAL(30,2))
FROM order_items oi WHERE oi.product_id IN (SELECT id FROM products)
"""


def repeated_order_lines(items: DataFrame) -> DataFrame:
    """Groups of two or more lines of one order alike in all but their id."""
    keys = ["order_id", "product_id", "quantity", "total_price"]
    return (
        items.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("lines"), F.collect_list("id").alias("ids"))
        .where(F.col("lines") > 1)
        .select(*keys, "lines", F.sort_array("ids").alias("ids"))
    )


REPEATED_ORDER_LINES_SQL = """
SELECT order_id, product_id, quantity, total_price, COUNT(*) AS lines, list_sort(list(id)) AS ids
FROM order_items GROUP BY order_id, product_id, quantity, total_price
HAVING COUNT(*) > 1
"""


def email_case_collisions(customers: DataFrame) -> DataFrame:
    """Email addresses shared by several customers once letter case is ignored."""
    return (
        customers.groupBy(F.lower(F.translate("email", "Σ", "σ")).alias("email_key"))
        .agg(F.count(F.lit(1)).alias("customers"), F.collect_list("id").alias("ids"))
        .where(F.col("customers") > 1)
        .select("email_key", "customers", F.sort_array("ids").alias("ids"))
    )


EMAIL_CASE_COLLISIONS_SQL = """
SELECT lower(email) AS email_key, COUNT(*) AS customers, list_sort(list(id)) AS ids
FROM customers GROUP BY 1 HAVING COUNT(*) > 1
"""


def customer_order_stats_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return customer_order_stats(t["customers"], t["shop_orders"], t["order_items"])


def product_sales_summary_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return product_sales_summary(t["products"], t["order_items"])


def monthly_revenue_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return monthly_revenue(t["shop_orders"], t["order_items"])


def top_products_per_month_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return top_products_per_month(t["shop_orders"], t["order_items"])


def revenue_by_brand_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return revenue_by_brand(t["products"], t["order_items"])


def order_size_distribution_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return order_size_distribution(t["shop_orders"], t["order_items"])


def line_price_mismatches_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return line_price_mismatches(t["products"], t["order_items"])


def reconcile_revenue_totals_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return reconcile_revenue_totals(
        t["customers"], t["products"], t["shop_orders"], t["order_items"]
    )


def repeated_order_lines_from_store(spark: SparkSession, store: str) -> DataFrame:
    return repeated_order_lines(shop_tables(spark, store)["order_items"])


def email_case_collisions_from_store(spark: SparkSession, store: str) -> DataFrame:
    return email_case_collisions(shop_tables(spark, store)["customers"])


def product_return_rates(products: DataFrame, items: DataFrame) -> DataFrame:
    """Per sold product: units sold, units returned, their ratio and the refunds.

    A return is a line with a negative quantity (and, as stored, a negative
    total). return_rate is units returned over units sold, null when nothing
    was sold; refunded is the magnitude of the negative line totals.
    """
    q = F.col("quantity")
    per_product = items.groupBy("product_id").agg(
        F.sum(F.when(q > 0, q).otherwise(0)).cast("bigint").alias("units_sold"),
        F.sum(F.when(q < 0, -q).otherwise(0)).cast("bigint").alias("units_returned"),
        F.sum(F.when(F.col("total_price") < 0, -F.col("total_price")).otherwise(0))
        .cast("decimal(20,2)")
        .alias("refunded"),
    )
    rate = F.when(
        F.col("units_sold") > 0,
        F.round(F.col("units_returned") / F.col("units_sold"), 6),
    )
    return (
        per_product.join(products.select(F.col("id").alias("product_id"), "name"), "product_id")
        .select(
            "product_id", "name", "units_sold", "units_returned", rate.alias("return_rate"),
            "refunded",
        )
    )


PRODUCT_RETURN_RATES_SQL = """
SELECT oi.product_id, p.name,
       CAST(SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS BIGINT) AS units_sold,
       CAST(SUM(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS BIGINT) AS units_returned,
       CASE WHEN SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) > 0
            THEN round(SUM(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END)
                       / SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END), 6) END AS return_rate,
       CAST(SUM(CASE WHEN total_price < 0 THEN -total_price ELSE 0 END) AS DECIMAL(20,2)) AS refunded
FROM order_items oi JOIN products p ON p.id = oi.product_id
GROUP BY oi.product_id, p.name
"""


def product_return_rates_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return product_return_rates(t["products"], t["order_items"])


def product_revenue_classes(
    products: DataFrame, items: DataFrame, a: Decimal = Decimal("0.80"), b: Decimal = Decimal("0.95")
) -> DataFrame:
    """Class A, B or C of each product by the share of revenue that larger products bring in.

    Products that earn anything are ranked by revenue, and ``revenue_ahead`` is that of all products
    before one. It is in class A while that is less than the share ``a`` of the total, in B while less
    than ``b``, and else in C, like all that earn nothing.
    """
    revenue = items.groupBy(F.col("product_id").alias("id")).agg(F.sum("total_price").alias("revenue"))
    ranked = materialize(
        products.select("id").join(revenue, "id", "left").select(
            "id", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"), (-F.col("revenue")).alias("falling")
        )
    )
    earning = ranked.where("revenue > 0")
    total = earning.select(F.sum("revenue").cast("decimal(30,2)")).scalar()
    ahead = (F.col("upto") - F.col("revenue")).cast("decimal(30,2)")
    within = lambda share: F.col("revenue_ahead") < F.lit(share).cast("decimal(6,4)") * total
    classed = running_sum(earning, None, ["falling", "id"], "revenue", "upto").withColumn("revenue_ahead", ahead).select(
        "id", "revenue", "revenue_ahead", F.when(within(a), "A").when(within(b), "B").otherwise("C").alias("class")
    )
    rest = ranked.where("revenue <= 0").select("id", "revenue", F.lit(None).cast("decimal(30,2)"), F.lit("C"))
    return classed.union(rest)


PRODUCT_REVENUE_CLASSES_SQL = """
WITH r AS (
  SELECT p.id, CAST(COALESCE(SUM(i.total_price), 0) AS DECIMAL(20,2)) AS revenue
  FROM products p LEFT JOIN order_items i ON i.product_id = p.id GROUP BY p.id
), s AS (
  SELECT id, SUM(revenue) OVER (ORDER BY revenue DESC, id ROWS UNBOUNDED PRECEDING) - revenue AS ahead,
         SUM(revenue) OVER () AS total
  FROM r WHERE revenue > 0
)
SELECT r.id, r.revenue, CAST(s.ahead AS DECIMAL(30,2)) AS revenue_ahead,
       CASE WHEN s.ahead < 0.80 * s.total THEN 'A' WHEN s.ahead < 0.95 * s.total THEN 'B' ELSE 'C' END AS class
FROM r LEFT JOIN s USING (id)
"""


def product_revenue_classes_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return product_revenue_classes(t["products"], t["order_items"])
