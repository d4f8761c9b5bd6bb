"""Customers active in the last twelve months, from stored monthly summaries.

Each month has a small sketch of its customers (HyperLogLog). Sketches merge,
so new orders only add theirs: orders taken in before aren't read again, and taking
the same orders in twice changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import month_start

SUMMARIES = "month timestamp_ntz, customers binary"
#: Sketches of 2^14 registers are off by about 0.8%.
REGISTERS_LOG2 = 14


def add_active_customers(target: str, customers: DataFrame, orders: DataFrame) -> None:
    """Add a summary of ``orders`` to those at ``target``.

    Orders without a time, or of nobody among ``customers``, don't count.
    """
    known = customers.select(F.col("id").alias("customer_id"))
    months = (
        orders.where("created_at is not null")
        .join(known, "customer_id", "left_semi")
        .groupBy(month_start("created_at").alias("month"))
        .agg(F.hll_sketch_agg("customer_id", REGISTERS_LOG2).alias("customers"))
    )
    months.write.parquet(f"{target.rstrip('/')}/added={uuid.uuid4().hex}")


def rolling_active_customers(spark: SparkSession, target: str, months: int = 12) -> DataFrame:
    """For each month with orders, the estimated customers active in it or in the ``months`` - 1 before it."""
    stored = spark.read.schema(SUMMARIES).parquet(target)
    monthly = stored.groupBy("month").agg(F.hll_union_agg("customers").alias("customers"))
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later")
    counted = monthly.select("month", "customers", later).select(
        F.add_months(F.col("month").cast("date"), F.col("later")).cast("timestamp_ntz").alias("month"), "customers"
    )
    return (
        counted.join(monthly.select("month"), "month", "left_semi")
        .groupBy("month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("active_customers"))
    )
