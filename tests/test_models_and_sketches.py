"""Queries without an exact answer: checked by bounds, held-out accuracy or audits."""

import datetime as dt
import tempfile
import tracemalloc
from decimal import Decimal as D

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from basketry import schema as S
from basketry.functions.columns import month_start
from basketry.operators import sketches as K
from basketry.sources.tables import shop_tables
from basketry.streaming import jobs as stream


def test_distinct_estimates_within_bounds(spark, sf001):
    orders = shop_tables(spark, sf001)["shop_orders"]
    got = {r[0]: r[1] for r in K.approx_distinct_customers_per_month(orders).collect()}
    exact = {
        r[0]: r[1]
        for r in orders.groupBy(month_start("created_at").alias("m"))
        .agg(F.countDistinct("customer_id")).collect()
    }
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_watermark_finalises_days_and_drops_late_orders(spark):
    root = tempfile.mkdtemp(prefix="basketry-wm-")
    orders, lines, ck, target = (f"{root}/{name}" for name in ("orders", "lines", "ck", "target"))

    def run(placed):
        """Land orders, each with one line of 10.00 written with it."""
        written = [(i, i, D("10.00"), at) for i, _, at in placed]
        spark.createDataFrame(placed, S.SHOP_ORDERS).coalesce(1).write.mode("append").parquet(orders)
        spark.createDataFrame(written, stream.TIMED_LINES).coalesce(1).write.mode("append").parquet(lines)
        return stream.run_daily_revenue(spark, orders, lines, ck, target, "1 day")

    run([(i, 1, dt.datetime(2024, 1, 1 + i // 3, 12)) for i in range(1, 30)])
    late = [(30, 1, dt.datetime(2024, 1, 2, 12)), (31, 1, dt.datetime(2024, 1, 20, 12))]
    got = {r["day"]: (r["lines"], r["revenue"]) for r in run(late).collect()}
    # Jan 2 was final before order 30 arrived: it keeps its first count.
    assert got[dt.datetime(2024, 1, 2)] == (3, D("30.00"))
    assert got[dt.datetime(2024, 1, 1)] == (2, D("20.00"))
    # Order 31 moves the watermark to Jan 19: every earlier day is final, Jan 20 not yet.
    assert max(got) == dt.datetime(2024, 1, 10)
    assert dt.datetime(2024, 1, 20) not in got
