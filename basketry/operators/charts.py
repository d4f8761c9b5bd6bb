"""Datasets behind the shop's charts.

The charts themselves are drawn elsewhere; these are the tables a plotting
tool reads: labelled rankings, (x, y) series sorted by x, and the histogram
of average order value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import chart_label, exact_floor_div
from basketry.operators import reports as R
from basketry.session import materialize
from basketry.sources.tables import shop_tables


def labelled_ranking(report: DataFrame, value: str) -> DataFrame:
    """``"<id> - <name>"`` beside a measure, keeping the report's row order."""
    return report.select(chart_label("id", "name").alias("label"), F.col(value).alias("value"))


def report_series(report: DataFrame, x: str, y: str) -> DataFrame:
    """(x, y) of a report, sorted by x ascending with nulls last."""
    return report.select(F.col(x).alias("x"), F.col(y).alias("y")).orderBy(
        F.asc_nulls_last("x")
    )


def customer_spend_labels(customers, orders, items) -> DataFrame:
    return labelled_ranking(R.top_customers(customers, orders, items), "total_amount_spend")


CUSTOMER_SPEND_LABELS_SQL = f"""
SELECT CAST(id AS VARCHAR) || ' - ' || name AS label, total_amount_spend AS value
FROM ({R.TOP_CUSTOMERS_SQL}) t
"""


def product_revenue_labels(products, items) -> DataFrame:
    return labelled_ranking(R.top_products(products, items), "total_revenue")


PRODUCT_REVENUE_LABELS_SQL = f"""
SELECT CAST(id AS VARCHAR) || ' - ' || name AS label, total_revenue AS value
FROM ({R.TOP_PRODUCTS_SQL}) t
"""


def monthly_order_series(orders) -> DataFrame:
    return report_series(R.orders_per_month(orders), "month", "total_orders")


MONTHLY_ORDER_SERIES_SQL = f"""
SELECT month AS x, total_orders AS y FROM ({R.ORDERS_PER_MONTH_SQL}) t
ORDER BY x ASC NULLS LAST
"""


def customer_order_count_series(customers, orders) -> DataFrame:
    return report_series(R.customers_with_many_orders(customers, orders), "id", "total_orders")


CUSTOMER_ORDER_COUNT_SERIES_SQL = f"""
SELECT id AS x, total_orders AS y FROM ({R.CUSTOMERS_WITH_MANY_ORDERS_SQL}) t ORDER BY x
"""


def largest_order_series(customers, orders, items) -> DataFrame:
    report = R.most_expensive_order_per_customer(customers, orders, items)
    return report_series(report, "id", "most_expensive_order")


LARGEST_ORDER_SERIES_SQL = f"""
SELECT id AS x, most_expensive_order AS y
FROM ({R.MOST_EXPENSIVE_ORDER_PER_CUSTOMER_SQL}) t ORDER BY x
"""


def avg_order_value_series(customers, orders, items) -> DataFrame:
    report = R.avg_order_value(customers, orders, items)
    return report_series(report, "id", "average_order_value")


AVG_ORDER_VALUE_SERIES_SQL = f"""
SELECT id AS x, average_order_value AS y FROM ({R.AVG_ORDER_VALUE_SQL}) t ORDER BY x
"""


def value_histogram(values: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of ``value``: bin, lower, upper, count (as customers).

    Bins span min..max; the maximum falls in the last bin; all values fall in
    bin 0 when min = max. Every bin appears, empty ones with 0. The bin of a
    value is computed exactly on decimals.

    The values are written once to the checkpoint folder; one aggregate over
    that copy returns the minimum and maximum (two numbers reach the driver),
    and the binning pass reads the copy again with both as constants. The
    plan that produced the values therefore runs once, however often the
    bin expression refers to the bounds.
    """
    spark = values.sparkSession
    v = F.col(value)
    kept = materialize(values.select(v))
    bounds = kept.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if bounds["lo"] is None:
        # No values: every bin is empty and has no bounds.
        none = F.lit(None).cast("double")
        return frame.select(
            "bin", none.alias("lower"), none.alias("upper"), F.lit(0).cast("bigint").alias("customers")
        ).orderBy("bin")
    dtype = kept.schema[value].dataType
    lo_v = F.lit(bounds["lo"]).cast(dtype)
    hi_v = F.lit(bounds["hi"]).cast(dtype)
    width = hi_v - lo_v
    raw = exact_floor_div((v - lo_v) * F.lit(bins), width)
    b = F.lit(0) if bounds["lo"] == bounds["hi"] else F.least(raw, F.lit(bins - 1))
    counts = kept.groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    lo = lo_v.cast("double")
    step = (hi_v.cast("double") - lo) / F.lit(float(bins))
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * step).alias("lower"),
            (lo + (F.col("bin") + 1) * step).alias("upper"),
            F.coalesce(F.col("customers"), F.lit(0).cast("bigint")).alias("customers"),
        )
        .orderBy("bin")
    )


def order_value_histogram(customers, orders, items, bins: int = 10) -> DataFrame:
    """How customers spread over equal-width bins of average order value."""
    report = R.avg_order_value(customers, orders, items)
    return value_histogram(report, "average_order_value", bins)


ORDER_VALUE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT average_order_value AS v FROM ({R.AVG_ORDER_VALUE_SQL}) a),
s AS (SELECT MIN(v) AS lo, MAX(v) AS hi FROM v),
b AS (
  SELECT CASE WHEN s.hi = s.lo THEN 0
              ELSE LEAST(CAST(floor(CAST((v.v - s.lo) * 10 AS DECIMAL(38,6)) / (s.hi - s.lo)) AS INTEGER), 9)
         END AS bin
  FROM v, s
),
c AS (SELECT bin, COUNT(*) AS customers FROM b GROUP BY bin)
SELECT CAST(r.bin AS INTEGER) AS bin,
       CAST(s.lo AS DOUBLE) + r.bin * (CAST(s.hi AS DOUBLE) - CAST(s.lo AS DOUBLE)) / 10.0 AS lower,
       CAST(s.lo AS DOUBLE) + (r.bin + 1) * (CAST(s.hi AS DOUBLE) - CAST(s.lo AS DOUBLE)) / 10.0 AS upper,
       COALESCE(c.customers, 0) AS customers
FROM range(10) r(bin) CROSS JOIN s LEFT JOIN c ON c.bin = r.bin
ORDER BY bin
"""


def customer_spend_labels_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return customer_spend_labels(t["customers"], t["shop_orders"], t["order_items"])


def product_revenue_labels_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return product_revenue_labels(t["products"], t["order_items"])


def monthly_order_series_from_store(spark: SparkSession, store: str) -> DataFrame:
    return monthly_order_series(shop_tables(spark, store)["shop_orders"])


def customer_order_count_series_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return customer_order_count_series(t["customers"], t["shop_orders"])


def largest_order_series_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return largest_order_series(t["customers"], t["shop_orders"], t["order_items"])


def avg_order_value_series_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return avg_order_value_series(t["customers"], t["shop_orders"], t["order_items"])


def order_value_histogram_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return order_value_histogram(t["customers"], t["shop_orders"], t["order_items"])
