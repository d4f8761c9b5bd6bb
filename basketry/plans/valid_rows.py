"""Load the valid rows of a delivery and set the others aside.

Where :mod:`basketry.plans.loads` refuses a whole delivery for one bad row, this
load judges each row. Tables are judged parents first, because a row that
refers to a rejected parent is rejected too. Every rejected row goes to a quarantine with
all its columns as given and all rules it breaks, so that it can be mended and
delivered again.

Accepted rows pass through the journal of ``loads``: they are all there before the
first table changes, and a load that stops part-way is finished by the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schema as S
from basketry.functions.columns import conform_money
from basketry.operators.integrity import assign_ids, present_keys
from basketry.plans.loads import (
    BATCH_OF,
    batch_fingerprint,
    finish_open_loads,
    journal_path,
    planned_load,
    write_plan,
)
from basketry.session import materialize
from basketry.sources.tables import read_table

REJECTED = "table_name string, id bigint, rule string"

#: The rule that a reference to nothing breaks, by column.
ORPHANS = {"customer_id": "orphan_customer", "order_id": "orphan_order", "product_id": "orphan_product"}


def _value_rules(table: str) -> dict[str, Column]:
    """What is wrong with a row by itself, by rule."""
    missing = {
        "customers": {"null_email": "email", "null_name": "name"},
        "products": {"null_name": "name", "null_price": "price"},
        "shop_orders": {"null_customer": "customer_id"},
        "order_items": {"null_order": "order_id", "null_product": "product_id", "null_quantity": "quantity"},
    }
    rules = {rule: F.col(column).isNull() for rule, column in missing[table].items()}
    if table == "products":
        rules["bad_price"] = ~conform_money("price")[1]
    if table == "order_items":
        rules["bad_total"] = F.col("total_price").isNull() | ~conform_money("total_price")[1]
    return rules


def _flag(rows: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``, true where ``column`` is one of the different ``values``."""
    marked = values.select(column, F.lit(True).alias(flag))
    return rows.join(marked, column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def judge_rows(table: str, stored: DataFrame, batch: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """The different rows of ``batch`` with ``rules``, the names of all rules that each breaks.

    ``parents`` has the ids (id) that each reference column may name.
    """
    rows = materialize(batch.distinct())
    rules = _value_rules(table)
    judged = rows
    for column in ("id", *S.STORED[table].unique):
        repeated = rows.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").select(column)
        taken = repeated.union(present_keys(stored, rows, column)).distinct()
        judged = _flag(judged, column, taken, f"_taken_{column}")
        rules[f"duplicate_{column}"] = F.col(f"_taken_{column}")
    for column, ids in parents.items():
        known = present_keys(ids.select(F.col("id").alias(column)), rows, column)
        judged = _flag(judged, column, known, f"_known_{column}")
        rules[ORPHANS[column]] = F.col(column).isNotNull() & ~F.col(f"_known_{column}")
    broken = F.array_compact(F.array(*(F.when(wrong, F.lit(rule)) for rule, wrong in rules.items())))
    return materialize(judged.select(*batch.columns, broken.alias("rules")))


def judge_delivery(stored: Mapping[str, DataFrame], batches: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The judged rows of each table's batch; only valid incoming rows count as parents."""
    judged: dict[str, DataFrame] = {}
    for table in S.LOAD_ORDER:
        parents = {}
        for key in S.STORED[table].foreign_keys:
            valid = judged[key.parent].where((F.size("rules") == 0) & F.col("id").isNotNull())
            parents[key.column] = stored[key.parent].select("id").union(valid.select("id"))
        judged[table] = judge_rows(table, stored[table], batches[BATCH_OF[table]], parents)
    return judged


def _accepted(table: str, stored: DataFrame, judged: DataFrame) -> DataFrame:
    """Valid rows as they will be stored. New ids follow all stored and all delivered ones."""
    rows = judged.where(F.size("rules") == 0).drop("rules")
    for field in S.STORED[table].schema.fields:
        if field.dataType == S.MONEY:
            rows = rows.withColumn(field.name, conform_money(field.name)[0])
    if rows.where("id is null").isEmpty():
        return rows
    return assign_ids(rows, stored.select("id").union(judged.select("id")), [c for c in rows.columns if c != "id"])


def load_valid_shop_rows(spark: SparkSession, store: str, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Append the valid rows of all four ``batches`` to ``store``; return what was rejected.

    One row for each rejected row and rule it breaks: table_name, id as given, rule. Rows alike in
    all columns count as one. Rows that share an id or an email are all rejected, as none of them is
    the right one for certain. The rows themselves are kept below ``<store>/_loads/rejected``, one
    folder for each load. A delivery that was loaded before isn't loaded again; its
    first result is returned.
    """
    delivery = "valid-" + batch_fingerprint({name: batches[name] for name in BATCH_OF.values()})
    finish_open_loads(spark, store)
    load_id = planned_load(spark, store, delivery)
    if load_id is None:
        load_id = uuid.uuid4().hex
        stored = {t: read_table(spark, store, t) for t in S.LOAD_ORDER}
        judged = judge_delivery(stored, batches)
        for table, rows in judged.items():
            rows.where(F.size("rules") > 0).write.parquet(journal_path(store, f"rejected/{load_id}/{table}"))
        report = [(table, "accepted", 0) for table in judged]
        write_plan(spark, store, delivery, report, {t: _accepted(t, stored[t], j) for t, j in judged.items()}, load_id)
        finish_open_loads(spark, store)
    return rejected_rows(spark, store, load_id)


def rejected_rows(spark: SparkSession, store: str, load_id: str) -> DataFrame:
    """Table, id and broken rule of each row that a load has set aside."""
    parts = [
        spark.read.parquet(journal_path(store, f"rejected/{load_id}/{table}"))
        .select(F.lit(table).alias("table_name"), "id", F.explode("rules").alias("rule"))
        for table in S.LOAD_ORDER
    ]
    return reduce(DataFrame.union, parts)


LOAD_VALID_SHOP_ROWS_SQL = """
WITH c AS (SELECT DISTINCT * FROM incoming_customers),
p AS (SELECT DISTINCT * FROM incoming_products),
o AS (SELECT DISTINCT * FROM incoming_orders),
i AS (SELECT DISTINCT * FROM incoming_order_items),
amount AS (
  SELECT DISTINCT x, isnan(x) OR TRY_CAST(CAST(x AS VARCHAR) AS DECIMAL(38,10)) IS NULL
    OR abs(round(TRY_CAST(CAST(x AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 100000000 AS bad
  FROM (SELECT price AS x FROM p UNION SELECT total_price FROM i) WHERE x IS NOT NULL
), broken_customers AS (
  SELECT c.id, r.rule, c.email, c.name, c.created_at FROM c, LATERAL (
    SELECT 'null_email' AS rule WHERE c.email IS NULL
    UNION ALL SELECT 'null_name' WHERE c.name IS NULL
    UNION ALL SELECT 'duplicate_id' WHERE c.id IN (SELECT id FROM customers)
      OR c.id IN (SELECT id FROM c WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
    UNION ALL SELECT 'duplicate_email' WHERE c.email IN (SELECT email FROM customers)
      OR c.email IN (SELECT email FROM c WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)) r
), broken_products AS (
  SELECT p.id, r.rule FROM p, LATERAL (
    SELECT 'null_name' AS rule WHERE p.name IS NULL
    UNION ALL SELECT 'null_price' WHERE p.price IS NULL
    UNION ALL SELECT 'bad_price' WHERE p.price IN (SELECT x FROM amount WHERE bad)
    UNION ALL SELECT 'duplicate_id' WHERE p.id IN (SELECT id FROM products)
      OR p.id IN (SELECT id FROM p WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) r
), known_customers AS (
  SELECT id FROM customers
  UNION SELECT id FROM c WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM broken_customers WHERE id IS NOT NULL)
), known_products AS (
  SELECT id FROM products
  UNION SELECT id FROM p WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM broken_products WHERE id IS NOT NULL)
), broken_orders AS (
  SELECT o.id, r.rule FROM o, LATERAL (
    SELECT 'null_customer' AS rule WHERE o.customer_id IS NULL
    UNION ALL SELECT 'orphan_customer' WHERE o.customer_id NOT IN (SELECT id FROM known_customers)
    UNION ALL SELECT 'duplicate_id' WHERE o.id IN (SELECT id FROM shop_orders)
      OR o.id IN (SELECT id FROM o GROUP BY id HAVING COUNT(*) > 1)) r
), known_orders AS (
  SELECT id FROM shop_orders UNION SELECT id FROM o WHERE id NOT IN (SELECT id FROM broken_orders)
), broken_items AS (
  SELECT i.id, r.rule FROM i, LATERAL (
    SELECT 'null_order' AS rule WHERE i.order_id IS NULL
    UNION ALL SELECT 'null_product' WHERE i.product_id IS NULL
    UNION ALL SELECT 'null_quantity' WHERE i.quantity IS NULL
    UNION ALL SELECT 'bad_total' WHERE i.total_price IS NULL OR i.total_price IN (SELECT x FROM amount WHERE bad)
    UNION ALL SELECT 'orphan_order' WHERE i.order_id NOT IN (SELECT id FROM known_orders)
    UNION ALL SELECT 'orphan_product' WHERE i.product_id NOT IN (SELECT id FROM known_products)
    UNION ALL SELECT 'duplicate_id' WHERE i.id IN (SELECT id FROM order_items)
      OR i.id IN (SELECT id FROM i GROUP BY id HAVING COUNT(*) > 1)) r
)
SELECT 'customers' AS table_name, id, rule FROM broken_customers
UNION ALL SELECT 'products', id, rule FROM broken_products
UNION ALL SELECT 'shop_orders', id, rule FROM broken_orders
UNION ALL SELECT 'order_items', id, rule FROM broken_items
"""
