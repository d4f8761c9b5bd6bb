"""Approximate answers from fixed-size summaries.

Distinct customers per month use HyperLogLog++ (``approx_count_distinct``):
each task keeps a small register array per month and only those arrays are
shuffled, however many (month, customer) pairs there are. Quantiles of order
totals use Spark's Greenwald-Khanna summary (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import month_start
from basketry.operators.reports import order_totals
from basketry.session import materialize
from basketry.sources.tables import shop_tables

# Relative standard deviation asked of HyperLogLog++; 5% is five of them.
DISTINCT_RSD = 0.01
# An estimate below this is replaced by the exact count of its month.
EXACT_BELOW = 200


def approx_distinct_customers_per_month(orders: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers per month (null month included).

    Months whose estimate is small are recounted exactly, so small counts are
    exact; only the orders of those months take part in the recount, and
    each of them has at most a few hundred distinct customers.
    """
    dated = orders.select(month_start("created_at").alias("month"), "customer_id")
    # One row per month, read by the recount filter and the final join:
    # written once so the sketch pass over the orders runs once.
    estimate = materialize(
        dated.groupBy("month").agg(
            F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("estimate")
        )
    )
    small = estimate.where(F.col("estimate") < EXACT_BELOW).select("month")
    exact = (
        dated.join(F.broadcast(small), dated["month"].eqNullSafe(small["month"]), "left_semi")
        .groupBy("month")
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    return (
        estimate.join(exact, estimate["month"].eqNullSafe(exact["month"]), "left")
        .select(
            estimate["month"],
            F.coalesce(exact["exact"], estimate["estimate"]).cast("bigint").alias("customers"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_order_total_quantiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals.

    ``accuracy`` bounds the rank error by n / accuracy. Without lines the three
    totals are null.
    """
    totals = order_totals(items)
    qs = totals.agg(
        F.percentile_approx("order_total", list(QUANTILES), accuracy).alias("values")
    )
    none = F.array_repeat(F.lit(None).cast(qs.schema["values"].dataType.elementType), len(QUANTILES))
    return qs.select(
        F.posexplode(F.coalesce("values", none)).alias("i", "order_total")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("quantile"),
        F.col("order_total").cast("decimal(20,2)").alias("order_total"),
    )


def heavy_hitter_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    The product catalogue is bounded, so per-product counts after map-side
    partial aggregation are as small as any sketch and exact; the total is
    scalar subquery.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    n = items.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("lines") * F.lit(1.0) >= F.lit(share) * n).select(
        "product_id", "lines"
    )


HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, COUNT(*) AS lines FROM order_items GROUP BY product_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM order_items)
"""


def approx_distinct_customers_per_month_from_store(spark: SparkSession, store: str) -> DataFrame:
    return approx_distinct_customers_per_month(shop_tables(spark, store)["shop_orders"])


def approx_order_total_quantiles_from_store(spark: SparkSession, store: str) -> DataFrame:
    return approx_order_total_quantiles(shop_tables(spark, store)["order_items"])


def heavy_hitter_products_from_store(spark: SparkSession, store: str) -> DataFrame:
    return heavy_hitter_products(shop_tables(spark, store)["order_items"])
