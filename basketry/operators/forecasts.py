"""What customers and products will do next, learned from past orders.

Demand for a product is mostly zero in a month, so its own past says little.
``product_demand_forecast`` therefore mixes each product's mean with that of
its brand, by how much products of the brand differ compared with how much one
product varies from month to month (credibility weights). The chance that a customer
orders again is a logistic regression on how often and how recently they ordered,
trained on earlier periods of the same length. All sums and fits run on the executors.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import brand_of, month_start, ntz
from basketry.operators.behaviour import MICROS_PER_DAY, micros_between
from basketry.session import materialize
from basketry.sources.tables import shop_tables

#: Months of sales that a forecast looks back on.
HISTORY_MONTHS = 12
#: Products of brands with fewer products are compared with each other instead.
LEAST_BRAND_PRODUCTS = 8


def monthly_units(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units ordered of each product in each month with any; returns and undated orders don't count."""
    dated = orders.where("created_at is not null").select(F.col("id").alias("order_id"), month_start("created_at").alias("month"))
    return (
        items.where("quantity > 0")
        .join(dated, "order_id")
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").cast("double").alias("units"))
    )


def _forecast_units(products: DataFrame, units: DataFrame, months: int) -> DataFrame:
    """Expected units of each product in a month, from ``units`` of the last ``months`` months."""
    sums = units.groupBy("product_id").agg(F.sum("units").alias("total"), F.sum(F.col("units") * F.col("units")).alias("squares"))
    own = (
        products.select(F.col("id").alias("product_id"), "name", brand_of("name").alias("brand"))
        .join(sums, "product_id", "left")
        .na.fill(0.0, ["total", "squares"])
        .withColumn("mean", F.col("total") / months)
        .withColumn("noise", (F.col("squares") - F.col("total") * F.col("mean")) / max(1, months - 1))
    )
    large = own.groupBy("brand").count().where(F.col("count") >= LEAST_BRAND_PRODUCTS).select("brand", F.col("brand").alias("group"))
    own = own.join(large, "brand", "left").withColumn("group", F.coalesce("group", F.lit("")))
    groups = own.groupBy("group").agg(
        F.avg("mean").alias("group_mean"), F.avg("noise").alias("group_noise"), F.var_samp("mean").alias("spread")
    )
    noise = F.col("group_noise") / months
    true_spread = F.greatest(F.lit(0.0), F.coalesce("spread", F.lit(0.0)) - noise)
    weight = F.when(true_spread > 0, true_spread / (true_spread + noise)).otherwise(0.0)
    return own.join(groups, "group").withColumn("own_weight", weight).select(
        "product_id", "name",
        (F.col("own_weight") * F.col("mean") + (1 - F.col("own_weight")) * F.col("group_mean")).alias("expected_units"),
        "own_weight",
    )


def _span(units: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    first, last = units.agg(F.min("month"), F.max("month")).first()
    return None if last is None else (first, last)


def _recent(units: DataFrame, first: dt.datetime, last: dt.datetime) -> tuple[DataFrame, int]:
    """``units`` of the months up to ``last`` that count for a forecast, and how many months these are."""
    months = min(HISTORY_MONTHS, (last.year - first.year) * 12 + last.month - first.month + 1)
    start = F.add_months(ntz(last).cast("date"), 1 - months).cast("timestamp_ntz")
    return units.where((F.col("month") >= start) & (F.col("month") <= ntz(last))), months


def product_demand_forecast(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units of each product that will be ordered in the month after the data ends, for restocking.

    Returns every product: product_id, name, month, expected_units, and ``own_weight``, the
    share that its own sales have in the forecast; the rest comes from its brand. Without dated
    sales there is no month to forecast, and the result is empty.
    """
    units = materialize(monthly_units(orders, items))
    span = _span(units)
    if span is None:
        return _forecast_units(products.limit(0), units, 1).withColumn("month", F.lit(None).cast("timestamp_ntz"))
    month = F.add_months(ntz(span[1]).cast("date"), 1).cast("timestamp_ntz")
    found = _forecast_units(products, *_recent(units, *span))
    return found.select("product_id", "name", month.alias("month"), "expected_units", "own_weight")


def demand_forecast_backtest(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """How well the last month would have been forecast from those before it.

    One row: the mean absolute error of the forecast, that of repeating the month before, and
    the number of products.
    """
    units = materialize(monthly_units(orders, items))
    first, last = _span(units)
    before = last.replace(year=last.year - (last.month == 1), month=(last.month - 2) % 12 + 1)
    forecast = _forecast_units(products, *_recent(units, first, before))
    in_month = lambda month, name: units.where(F.col("month") == ntz(month)).select("product_id", F.col("units").alias(name))
    compared = (
        forecast.join(in_month(last, "actual"), "product_id", "left")
        .join(in_month(before, "previous"), "product_id", "left")
        .na.fill(0.0, ["actual", "previous"])
    )
    return compared.agg(
        F.avg(F.abs(F.col("expected_units") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("previous") - F.col("actual"))).alias("naive_mae"),
        F.count(F.lit(1)).alias("products"),
    )


#: First instant of the period to forecast, its length, and the number of earlier periods to learn from.
AS_OF = dt.datetime(2025, 10, 1)
PERIOD_DAYS = 90
PERIODS = 6


def _log_days(since: Column, until: Column) -> Column:
    return F.log1p(micros_between(since, until) / F.lit(float(MICROS_PER_DAY)))


def _snapshot(as_of: dt.datetime, days: int) -> Column:
    """What a customer's orders before ``as_of`` say, and whether they ordered in the ``days`` after it."""
    at, length = F.col("created_at"), dt.timedelta(days=days)
    count = lambda test: F.count(F.when(test, 1)).cast("double")
    earlier = at < ntz(as_of)
    return F.struct(
        F.max(F.when(earlier, at)).alias("last_order_at"),
        _log_days(F.max(F.when(earlier, at)), ntz(as_of)).alias("since_last"),
        _log_days(F.min(F.when(earlier, at)), ntz(as_of)).alias("since_first"),
        F.log1p(count(earlier)).alias("n_orders"),
        F.log1p(count(earlier & (at >= ntz(as_of - length)))).alias("n_last_period"),
        F.log1p(count(earlier & (at >= ntz(as_of - 4 * length)))).alias("n_last_four"),
        (count((at >= ntz(as_of)) & (at < ntz(as_of + length))) > 0).cast("double").alias("again"),
    )


def customer_reorder_probability(orders: DataFrame, as_of: dt.datetime = AS_OF, days: int = PERIOD_DAYS) -> DataFrame:
    """Each customer's probability of ordering within ``days`` from ``as_of``, so that those about to leave can be approached.

    Returns every customer with a dated order before ``as_of``: customer_id, last_order_at, probability.
    Later orders are never read. Where earlier periods don't show both outcomes, all customers get
    the share of those that ordered again, counting one more of each.
    """
    ends = [as_of - dt.timedelta(days=days * i) for i in range(PERIODS + 1)]
    known = orders.where(F.col("created_at") < ntz(as_of)).groupBy("customer_id")
    shots = materialize(known.agg(*(_snapshot(end, days).alias(f"at{i}") for i, end in enumerate(ends))))
    now = shots.select("customer_id", "at0.*")
    past = shots.select(F.inline(F.array(*(f"at{i}" for i in range(1, PERIODS + 1))))).where("last_order_at is not null")
    n, again = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("again"), F.lit(0.0))).first()
    if not 0 < again < n:
        return now.select("customer_id", "last_order_at", F.lit((again + 1) / (n + 2)).alias("probability"))
    features = [c for c in now.columns if c not in ("customer_id", "last_order_at", "again")]
    vector = VectorAssembler(inputCols=features, outputCol="features")
    model = LogisticRegression(labelCol="again", regParam=1e-4, maxIter=50).fit(vector.transform(past))
    # model.transform would send the fit's summary to the executors, and with it the session, which
    # can't be serialised once any query in it was observed.
    terms = (F.lit(float(c)) * F.col(f) for c, f in zip(model.coefficients, features))
    margin = reduce(add, terms, F.lit(model.intercept))
    return now.select("customer_id", "last_order_at", (1 / (1 + F.exp(-margin))).alias("probability"))


def product_demand_forecast_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return product_demand_forecast(t["products"], t["shop_orders"], t["order_items"])


def demand_forecast_backtest_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return demand_forecast_backtest(t["products"], t["shop_orders"], t["order_items"])


def customer_reorder_probability_from_store(spark: SparkSession, store: str) -> DataFrame:
    return customer_reorder_probability(shop_tables(spark, store)["shop_orders"])
