"""Customer behaviour over time: cohorts, RFM scores, running spend, gaps.

Per-customer orderings (running totals, gaps between orders) use the
slice-balanced helpers in :mod:`basketry.functions.sequence`, so a reseller
holding a large share of the orders is cut across many tasks. Global ranks
for the RFM scores are running counts over the distinct values of each
measure, computed the same way, so no step sorts all customers in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import month_start, months_between_starts, ntz
from basketry.functions.sequence import previous_value, running_sum
from basketry.operators.reports import order_totals
from basketry.session import materialize
from basketry.sources.tables import shop_tables

MICROS_PER_DAY = 86_400_000_000


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (TIMESTAMP_NTZ, no zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month cohort ordering again, per later month."""
    # Each customer's active months feed the cohorts, their sizes and the
    # retention counts: written once, so the orders are read once.
    active = materialize(
        orders.where(F.col("created_at").isNotNull())
        .select("customer_id", month_start("created_at").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "customer_id")
        .groupBy(
            "cohort_month",
            months_between_starts(F.col("month"), F.col("cohort_month")).alias("months_since"),
        )
        .agg(F.count(F.lit(1)).alias("customers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "customers", "cohort_size")
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month
  FROM shop_orders WHERE created_at IS NOT NULL
), c AS (
  SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id
), s AS (
  SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month
)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month)
            AS INTEGER) AS months_since,
       COUNT(*) AS customers, s.cohort_size
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
"""


def rows_strictly_before(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Add, per measure, the number of rows of ``df`` with a smaller value.

    The distinct values of all measures are stacked into one (measure,
    value, count) table and given one balanced running count keyed by
    measure, then joined back by value: ranks without a global sort in a
    single task.
    """
    value_type = "decimal(38,2)"
    stacked = None
    for name, col in measures.items():
        part = df.select(F.lit(name).alias("_m"), col.cast(value_type).alias("_v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = materialize(stacked.groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_cnt")))
    cum = materialize(
        running_sum(counts, "_m", ["_v"], "_cnt", "_upto").withColumn(
            "_before", F.col("_upto") - F.col("_cnt")
        )
    )
    out = df
    for name, col in measures.items():
        ranks = cum.where(F.col("_m") == name).select(
            F.col("_v").alias(f"_v_{name}"), F.col("_before").alias(name)
        )
        out = out.join(ranks, col.cast(value_type) == F.col(f"_v_{name}")).drop(f"_v_{name}")
    return out


def _score(better: str, n: Column) -> Column:
    return (F.lit(5) - F.floor(F.col(better) * 5 / n)).cast("int")


def rfm_scores(
    orders: DataFrame, items: DataFrame, as_of: dt.datetime = dt.datetime(2026, 1, 1)
) -> DataFrame:
    """Recency, frequency and spend per customer, each scored 1 (worst) to 5."""
    spend = (
        order_totals(items)
        .join(orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("order_total").alias("spend"))
    )
    base = (
        orders.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("frequency"), F.max("created_at").alias("latest"))
        .where(F.col("latest").isNotNull())
        .join(spend, "customer_id", "left")
        .select(
            "customer_id",
            F.floor(
                micros_between(F.col("latest"), ntz(as_of))
                / F.lit(MICROS_PER_DAY)
            )
            .cast("bigint")
            .alias("recency_days"),
            "frequency",
            F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(20,2)").alias("monetary"),
        )
    )
    # One row per customer, read by every rank branch: written once.
    base = materialize(base)
    # "Better" is smaller recency, larger frequency, larger spend.
    ranked = rows_strictly_before(
        base,
        {
            "_br": F.col("recency_days"),
            "_bf": -F.col("frequency"),
            "_bm": -F.col("monetary"),
        },
    )
    # N, the number of customers scored, is a scalar subquery.
    n = base.select(F.count(F.lit(1))).scalar()
    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _score("_br", n).alias("r_score"),
        _score("_bf", n).alias("f_score"),
        _score("_bm", n).alias("m_score"),
    )


RFM_SCORES_SQL = """
WITH t AS (
  SELECT o.customer_id, SUM(oi.total_price) AS spend
  FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id GROUP BY o.customer_id
), b AS (
  SELECT customer_id, COUNT(*) AS frequency, MAX(created_at) AS latest
  FROM shop_orders GROUP BY customer_id HAVING MAX(created_at) IS NOT NULL
), r AS (
  SELECT b.customer_id,
         CAST(floor(date_diff('microsecond', b.latest, TIMESTAMP '2026-01-01 00:00:00')
                    / 86400000000) AS BIGINT) AS recency_days,
         b.frequency, CAST(COALESCE(t.spend, 0) AS DECIMAL(20,2)) AS monetary
  FROM b LEFT JOIN t USING (customer_id)
), n AS (SELECT COUNT(*) AS n FROM r)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(5 - floor(5 * (RANK() OVER (ORDER BY recency_days) - 1) / n) AS INTEGER) AS r_score,
  CAST(5 - floor(5 * (RANK() OVER (ORDER BY frequency DESC) - 1) / n) AS INTEGER) AS f_score,
  CAST(5 - floor(5 * (RANK() OVER (ORDER BY monetary DESC) - 1) / n) AS INTEGER) AS m_score
FROM r, n
"""


def customer_running_spend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each customer's cumulative spend after every dated order with lines."""
    per_order = order_totals(items).join(
        orders.where(F.col("created_at").isNotNull()).select(
            F.col("id").alias("order_id"), "customer_id", "created_at"
        ),
        "order_id",
    )
    run = running_sum(
        per_order, "customer_id", ["created_at", "order_id"], "order_total", "running_total"
    )
    return run.select(
        "order_id",
        "customer_id",
        "created_at",
        F.col("order_total").cast("decimal(20,2)").alias("order_total"),
        F.col("running_total").cast("decimal(30,2)").alias("running_total"),
    )


CUSTOMER_RUNNING_SPEND_SQL = """
WITH t AS (
  SELECT order_id, SUM(total_price) AS order_total FROM order_items GROUP BY order_id
)
SELECT o.id AS order_id, o.customer_id, o.created_at,
       CAST(t.order_total AS DECIMAL(20,2)) AS order_total,
       CAST(SUM(t.order_total) OVER (PARTITION BY o.customer_id ORDER BY o.created_at, o.id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2)) AS running_total
FROM shop_orders o JOIN t ON t.order_id = o.id
WHERE o.created_at IS NOT NULL
"""


def days_between_orders(orders: DataFrame) -> DataFrame:
    """Count, mean and largest gap in days between a customer's dated orders."""
    dated = orders.where(F.col("created_at").isNotNull()).select(
        "id", "customer_id", "created_at"
    )
    # The gaps telescope: their mean is the first-to-last span over the count.
    span = (
        dated.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
        .where(F.col("n") > 1)
    )
    prev = previous_value(dated, "customer_id", ["created_at", "id"], "created_at", "prev")
    largest = (
        prev.where(F.col("prev").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(micros_between(F.col("prev"), F.col("created_at"))).alias("max_gap"))
    )
    day = F.lit(float(MICROS_PER_DAY))
    return span.join(largest, "customer_id").select(
        "customer_id",
        (F.col("n") - 1).alias("gaps"),
        (micros_between(F.col("first"), F.col("last")) / day / (F.col("n") - 1)).alias(
            "mean_gap_days"
        ),
        (F.col("max_gap") / day).alias("max_gap_days"),
    )


DAYS_BETWEEN_ORDERS_SQL = """
WITH d AS (
  SELECT customer_id,
         date_diff('microsecond',
                   LAG(created_at) OVER (PARTITION BY customer_id ORDER BY created_at, id),
                   created_at) AS gap
  FROM shop_orders WHERE created_at IS NOT NULL
)
SELECT customer_id, COUNT(gap) AS gaps, AVG(gap) / 86400000000.0 AS mean_gap_days,
       MAX(gap) / 86400000000.0 AS max_gap_days
FROM d GROUP BY customer_id HAVING COUNT(gap) > 0
"""


#: An order is unusual if its total is more than this many times its customer's usual one.
UNUSUAL_FACTOR = 10


def unusual_orders(orders: DataFrame, items: DataFrame, factor: int = UNUSUAL_FACTOR) -> DataFrame:
    """Orders whose total is more than ``factor`` times their customer's median order total.

    Typing errors and misuse show up here before delivery. Orders without lines
    have no total and don't count; a customer whose median isn't above zero has no
    unusual orders. The median is exact. It is taken from positions in a
    balanced order of all totals, as one customer may hold a large share of them.
    """
    header = orders.select(F.col("id").alias("order_id"), "customer_id", "created_at")
    totals = order_totals(items).select("order_id", F.col("order_total").cast("decimal(20,2)").alias("order_total"))
    placed = header.join(totals, "order_id").withColumn("_one", F.lit(1))
    placed = materialize(running_sum(placed, "customer_id", ["order_total", "order_id"], "_one", "_position"))
    sizes = placed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    middle = F.col("_position").isin(F.expr("(_n + 1) div 2"), F.expr("_n div 2 + 1"))
    # With an odd number the middle row is both of the two.
    two = F.min("order_total").cast("decimal(21,2)") + F.max("order_total")
    usual = (
        placed.join(sizes, "customer_id").where(middle)
        .groupBy("customer_id")
        .agg((two * F.lit(0.5).cast("decimal(2,1)")).cast("decimal(21,3)").alias("usual_total"))
        .where("usual_total > 0")
    )
    return placed.join(usual, "customer_id").where(F.col("order_total") > F.col("usual_total") * factor).select(
        "order_id", "customer_id", "created_at", "order_total", "usual_total"
    )


UNUSUAL_ORDERS_SQL = """
WITH t AS (
  SELECT o.id, o.customer_id, o.created_at, s.total
  FROM shop_orders o JOIN (SELECT order_id, SUM(total_price) AS total FROM order_items GROUP BY order_id) s ON s.order_id = o.id
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY total, id) AS i, COUNT(*) OVER (PARTITION BY customer_id) AS n FROM t
), m AS (
  SELECT customer_id, CAST((MIN(total) + MAX(total)) * 0.5 AS DECIMAL(21,3)) AS usual
  FROM r WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY customer_id
)
SELECT t.id AS order_id, t.customer_id, t.created_at, CAST(t.total AS DECIMAL(20,2)) AS order_total, m.usual AS usual_total
FROM t JOIN m ON m.customer_id = t.customer_id WHERE m.usual > 0 AND t.total > 10 * m.usual
"""


def customer_cohort_retention_from_store(spark: SparkSession, store: str) -> DataFrame:
    return customer_cohort_retention(shop_tables(spark, store)["shop_orders"])


def rfm_scores_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return rfm_scores(t["shop_orders"], t["order_items"])


def customer_running_spend_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return customer_running_spend(t["shop_orders"], t["order_items"])


def days_between_orders_from_store(spark: SparkSession, store: str) -> DataFrame:
    return days_between_orders(shop_tables(spark, store)["shop_orders"])


def unusual_orders_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return unusual_orders(t["shop_orders"], t["order_items"])
