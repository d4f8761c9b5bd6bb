"""Stored tables arranged for the reports that read them.

Both builders write new tables and leave what an earlier run wrote to its owner:
readers that still use it aren't cut off.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import month_start

SALES = (
    "line_id bigint, order_id bigint, customer_id bigint, customer_name string, product_id bigint, "
    "product_name string, ordered_at timestamp_ntz, month timestamp_ntz, quantity int, total_price decimal(10,2)"
)
#: Files of an order store. Enough that one of them, sorted by order, fits a task at the largest size expected.
BUCKETS = 64


def sales_lines(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per line with its order, customer and product; null where one of these doesn't exist."""
    named = orders.join(
        customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name")), "customer_id", "left"
    )
    header = named.select(F.col("id").alias("order_id"), "customer_id", "customer_name", F.col("created_at").alias("ordered_at"))
    catalogue = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (
        items.withColumnRenamed("id", "line_id")
        .join(header, "order_id", "left")
        .join(catalogue, "product_id", "left")
        .withColumn("month", month_start("ordered_at"))
        .select(*(column.split()[0] for column in SALES.split(", ")))
    )


SALES_LINES_SQL = """
SELECT i.id AS line_id, i.order_id, o.customer_id, c.name AS customer_name, i.product_id, p.name AS product_name,
       o.created_at AS ordered_at, CAST(date_trunc('month', o.created_at) AS TIMESTAMP) AS month, i.quantity, i.total_price
FROM order_items i
LEFT JOIN shop_orders o ON i.order_id = o.id
LEFT JOIN customers c ON o.customer_id = c.id
LEFT JOIN products p ON i.product_id = p.id
"""


def build_sales_table(
    target: str, customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Write all sales lines as a new table at ``target``, a folder for each month; return the stored table.

    A filter on ``month`` reads the folders of these months only. Large months are written in
    several files and small ones together, whatever their share of the lines.
    """
    lines = sales_lines(customers, products, orders, items)
    lines.hint("rebalance", "month").write.partitionBy("month").parquet(target)
    return read_sales_table(items.sparkSession, target)


def read_sales_table(spark: SparkSession, target: str) -> DataFrame:
    """The table that ``build_sales_table`` wrote."""
    return spark.read.schema(SALES).parquet(target).select(*(column.split()[0] for column in SALES.split(", ")))


def build_order_store(name: str, orders: DataFrame, items: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Store orders and lines by order id, as views ``<name>_orders`` and ``<name>_lines``; report on the stored orders.

    Both are cut into the same buckets and sorted by order id, so Spark joins and groups them by it
    without a shuffle. The views are pointed to the new tables once both are written, so a
    second run replaces the store and a failed one leaves it as it was. Tables of earlier runs stay
    in the catalog until they are dropped.
    """
    spark, run = orders.sparkSession, uuid.uuid4().hex
    for part, rows, key in (("orders", orders, "id"), ("lines", items, "order_id")):
        # In the same cut as the buckets, so that each is one file.
        by_order = rows.repartition(buckets, key)
        by_order.write.bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(f"{name}_{part}_{run}")
    for part in ("orders", "lines"):
        spark.sql(f"CREATE OR REPLACE VIEW {name}_{part} AS SELECT * FROM {name}_{part}_{run}")
    return order_store_totals(spark, name)


def order_store_totals(spark: SparkSession, name: str) -> DataFrame:
    """Each stored order with the number and exact sum of its lines."""
    totals = spark.table(f"{name}_lines").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("order_total")
    )
    orders = spark.table(f"{name}_orders").withColumnRenamed("id", "order_id")
    return orders.join(totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "created_at",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("order_total", F.lit(0)).cast("decimal(20,2)").alias("order_total"),
    )


ORDER_STORE_TOTALS_SQL = """
SELECT o.id AS order_id, o.customer_id, o.created_at, COUNT(i.id) AS lines,
       CAST(COALESCE(SUM(i.total_price), 0) AS DECIMAL(20,2)) AS order_total
FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.id
GROUP BY o.id, o.customer_id, o.created_at
"""
