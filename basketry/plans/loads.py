"""All-or-nothing loads of raw batches into the stored shop tables.

A load checks every rule on the batch, as counts per rule, and appends only
when every count is 0. The stored tables are Parquet folders, and appends to
several folders are not one transaction, so a load keeps a journal in
``<store>/_loads``:

* once every check has passed, the accepted rows are written to the journal
  with their final ids, and then the load's plan: its check report and a hash
  of the batch contents. The plan is one file, so it is there or it isn't;
* each table is then appended, parents first, keeping only rows whose id is
  not stored yet;
* after the last append, the load is marked as done.

A load that finds a plan without that mark finishes it before anything else,
from the journal and without its batch. No other load can take its ids in
between, and every accepted row lands exactly once. A stop before the plan is
there leaves files that nothing reads. A batch whose checks fail writes
nothing. A store takes one load at a time.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from basketry import schema as S
from basketry.functions.columns import conform_money
from basketry.operators.integrity import assign_ids, batch_orphans, known_ids, present_keys
from basketry.sources.tables import append_table, read_table, table_row_counts

# The incoming batch that feeds each stored table.
BATCH_OF = {
    "customers": "incoming_customers",
    "products": "incoming_products",
    "shop_orders": "incoming_orders",
    "order_items": "incoming_order_items",
}

RULES = T.StructType(
    [T.StructField("rule", T.StringType()), T.StructField("violations", T.LongType())]
)

# --------------------------------------------------------------- rule counts


def _rule_rows(df: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    """One (rule, violations) row per rule: a count of the rows matching it."""
    agg = df.agg(
        *[F.count(F.when(pred, F.lit(1))).alias(name) for name, pred in rules.items()]
    )
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return agg.select(F.expr(f"stack({len(rules)}, {stack}) AS (rule, violations)"))


def _duplicate_rows(batch: DataFrame, stored: DataFrame, col: str) -> DataFrame:
    """Batch keys with their row count n and whether the key is already stored."""
    keys = batch.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    in_store = present_keys(stored, batch, col).select(col, F.lit(True).alias("stored"))
    return keys.join(in_store, col, "left").select(
        col, "n", F.coalesce("stored", F.lit(False)).alias("stored")
    )


def _duplicate_count(name: str, batch: DataFrame, stored: DataFrame, col: str) -> DataFrame:
    """Rows whose key is stored or repeated in the batch (each copy counts)."""
    d = _duplicate_rows(batch, stored, col)
    return d.agg(
        F.coalesce(
            F.sum(F.when((F.col("n") > 1) | F.col("stored"), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("violations")
    ).select(F.lit(name).alias("rule"), "violations")


def _orphan_count(name: str, batch: DataFrame, fk: str, parents: DataFrame) -> DataFrame:
    return (
        batch_orphans(batch, fk, parents)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(name).alias("rule"), "violations")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_batch_rules(customers: DataFrame, batch: DataFrame) -> DataFrame:
    """null_email, null_name, duplicate_id, duplicate_email."""
    return _union(
        [
            _rule_rows(
                batch,
                {"null_email": F.col("email").isNull(), "null_name": F.col("name").isNull()},
            ),
            _duplicate_count("duplicate_id", batch, customers, "id"),
            _duplicate_count("duplicate_email", batch, customers, "email"),
        ]
    )


def product_batch_rules(products: DataFrame, batch: DataFrame) -> DataFrame:
    """null_name, null_price, bad_price, duplicate_id (on the raw batch)."""
    _, ok = conform_money("price")
    return _union(
        [
            _rule_rows(
                batch,
                {
                    "null_name": F.col("name").isNull(),
                    "null_price": F.col("price").isNull(),
                    "bad_price": ~ok,
                },
            ),
            _duplicate_count("duplicate_id", batch, products, "id"),
        ]
    )


def order_batch_rules(customers: DataFrame, orders: DataFrame, batch: DataFrame) -> DataFrame:
    """null_customer, orphan_customer, duplicate_id."""
    return _union(
        [
            _rule_rows(batch, {"null_customer": F.col("customer_id").isNull()}),
            _orphan_count("orphan_customer", batch, "customer_id", customers),
            _duplicate_count("duplicate_id", batch, orders, "id"),
        ]
    )


def order_item_batch_rules(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    new_products: DataFrame,
    new_orders: DataFrame,
    batch: DataFrame,
) -> DataFrame:
    """null_order, null_product, null_quantity, bad_total, orphans, duplicate_id."""
    total, ok = conform_money("total_price")
    return _union(
        [
            _rule_rows(
                batch,
                {
                    "null_order": F.col("order_id").isNull(),
                    "null_product": F.col("product_id").isNull(),
                    "null_quantity": F.col("quantity").isNull(),
                    "bad_total": F.col("total_price").isNull() | ~ok,
                },
            ),
            _orphan_count("orphan_order", batch, "order_id", known_ids(orders, new_orders)),
            _orphan_count(
                "orphan_product", batch, "product_id", known_ids(products, new_products)
            ),
            _duplicate_count("duplicate_id", batch, items, "id"),
        ]
    )


# ------------------------------------------------------- preparing batches


def prepare_customers(batch: DataFrame, max_id: int) -> DataFrame:
    return _with_new_ids(batch, max_id, ["email", "name", "created_at"])


def prepare_products(batch: DataFrame, max_id: int) -> DataFrame:
    price, _ = conform_money("price")
    ided = _with_new_ids(batch, max_id, ["name", "price", "created_at"])
    return ided.select("id", "name", price.alias("price"), "created_at")


def prepare_order_items(batch: DataFrame) -> DataFrame:
    total, _ = conform_money("total_price")
    return batch.select("id", "order_id", "product_id", "quantity", total.alias("total_price"))


def _with_new_ids(batch: DataFrame, max_id: int, order: list[str]) -> DataFrame:
    spark = batch.sparkSession
    floor = spark.range(1).select(F.lit(max_id).cast("bigint").alias("id"))
    return assign_ids(batch, floor, order)


# ------------------------------------------------------------- the journal


def batch_fingerprint(batches: dict[str, DataFrame]) -> str:
    """A content hash of the batches, the same for equal inputs."""
    parts = []
    for name in sorted(batches):
        df = batches[name]
        row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
        agg = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(row_hash.cast("decimal(38,0)")), F.lit(0)).alias("h"),
        ).collect()[0]
        parts.append(f"{name}:{agg['n']}:{agg['h']}")
    return format(abs(hash_text("|".join(parts))), "x")


def hash_text(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "big")


REPORT = "table_name string, rule string, violations bigint"
PLANS = f"load_id string, batch string, {REPORT}"
DONE = "load_id string"


def journal_path(store: str, part: str) -> str:
    return f"{store.rstrip('/')}/_loads/{part}"


def _note(spark: SparkSession, store: str, part: str, rows: list[tuple], schema: str) -> None:
    """Add ``rows`` to a part of the journal, in one file."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(journal_path(store, part))


def _noted(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).json(journal_path(store, part))
    except AnalysisException:  # nothing was noted yet
        return spark.createDataFrame([], schema)


def write_plan(
    spark: SparkSession,
    store: str,
    batch: str,
    report: list[tuple],
    accepted: dict[str, DataFrame],
    load_id: str | None = None,
) -> None:
    """Journal the ``accepted`` rows of each table, and then the plan to append them.

    ``report`` has table_name, rule and violations for each table's rules.
    """
    load_id = load_id or uuid.uuid4().hex
    for name, rows in accepted.items():
        rows.write.parquet(journal_path(store, f"rows/{load_id}/{name}"))
    plan = [(load_id, batch, *r) for r in report]
    _note(spark, store, "plans", plan, PLANS)


def planned_load(spark: SparkSession, store: str, batch: str) -> str | None:
    """Id of the load whose plan has these batches, if there is one."""
    plan = _noted(spark, store, "plans", PLANS).where(F.col("batch") == batch).first()
    return plan["load_id"] if plan else None


def append_missing(spark: SparkSession, store: str, name: str, rows: DataFrame) -> None:
    """Append the rows whose id is not stored yet."""
    stored_ids = present_keys(read_table(spark, store, name).select("id"), rows, "id")
    append_table(rows.join(stored_ids, "id", "left_anti"), store, name)


def finish_open_loads(spark: SparkSession, store: str) -> list[Row]:
    """Append what planned loads have not appended yet; returns the plans' rows."""
    done = _noted(spark, store, "done", DONE)
    plan = _noted(spark, store, "plans", PLANS).join(done, "load_id", "left_anti").collect()
    for load_id in sorted({r["load_id"] for r in plan}):
        tables = {r["table_name"] for r in plan if r["load_id"] == load_id}
        for name in S.LOAD_ORDER:
            if name in tables:
                rows = spark.read.parquet(journal_path(store, f"rows/{load_id}/{name}"))
                append_missing(spark, store, name, rows)
        _note(spark, store, "done", [(load_id,)], DONE)
    return plan


# --------------------------------------------------------------- the loads


def _max_id(df: DataFrame) -> int:
    return int(df.agg(F.coalesce(F.max("id"), F.lit(0))).collect()[0][0])


def load_shop_batch(
    spark: SparkSession,
    store: str,
    batches: dict[str, DataFrame],
    tables: tuple[str, ...] = ("customers", "products", "shop_orders", "order_items"),
) -> DataFrame:
    """Check ``batches`` (keyed incoming_<table>) and append them to ``store``.

    Returns table_name, rule, violations. When every count is 0, the batches
    of ``tables`` are appended parents first; otherwise nothing is written.
    Order references may point to stored customers only; line references to
    stored or incoming orders and products. If an earlier load of the same
    batches stopped part-way, that one is finished and its report returned.
    """
    batch = batch_fingerprint({BATCH_OF[t]: batches[BATCH_OF[t]] for t in tables})
    report = [r for r in finish_open_loads(spark, store) if r["batch"] == batch]
    if not report:
        stored = {t: read_table(spark, store, t) for t in tables_needed(tables)}
        report = _check(stored, batches, tables).collect()
        if all(r["violations"] == 0 for r in report):
            accepted = {t: _accepted(t, stored[t], batches[BATCH_OF[t]]) for t in tables}
            write_plan(spark, store, batch, report, accepted)
            finish_open_loads(spark, store)
    return spark.createDataFrame([(r["table_name"], r["rule"], r["violations"]) for r in report], REPORT)


def _accepted(table: str, stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of a clean batch as they will be stored, with their ids."""
    if table == "customers":
        return prepare_customers(batch, _max_id(stored))
    if table == "products":
        return prepare_products(batch, _max_id(stored))
    return prepare_order_items(batch) if table == "order_items" else batch


def tables_needed(tables: tuple[str, ...]) -> tuple[str, ...]:
    need = set(tables)
    if "shop_orders" in tables:
        need.add("customers")
    if "order_items" in tables:
        need.update({"products", "shop_orders"})
    return tuple(sorted(need))


def _check(stored: dict[str, DataFrame], batches: dict[str, DataFrame], tables) -> DataFrame:
    parts = []

    def tag(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), "rule", "violations")

    if "customers" in tables:
        parts.append(tag("customers", customer_batch_rules(
            stored["customers"], batches["incoming_customers"])))
    if "products" in tables:
        parts.append(tag("products", product_batch_rules(
            stored["products"], batches["incoming_products"])))
    if "shop_orders" in tables:
        parts.append(tag("shop_orders", order_batch_rules(
            stored["customers"], stored["shop_orders"], batches["incoming_orders"])))
    if "order_items" in tables:
        empty_products = batches.get("incoming_products")
        empty_orders = batches.get("incoming_orders")
        parts.append(tag("order_items", order_item_batch_rules(
            stored["products"], stored["shop_orders"], stored["order_items"],
            empty_products, empty_orders, batches["incoming_order_items"])))
    return _union(parts)


def _single(spark: SparkSession, store: str, batches: dict[str, DataFrame], table: str):
    report = load_shop_batch(spark, store, batches, (table,))
    return report.where(F.col("table_name") == table).select("rule", "violations")


def load_customer_batch(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Append a customer batch only if no rule is violated; rule counts."""
    return _single(spark, store, {"incoming_customers": batch}, "customers")


def load_product_batch(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Conform and append a product batch only if no rule is violated."""
    return _single(spark, store, {"incoming_products": batch}, "products")


def load_order_batch(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Append an order batch only if no rule is violated."""
    return _single(spark, store, {"incoming_orders": batch}, "shop_orders")


def load_order_item_batch(
    spark: SparkSession,
    store: str,
    batch: DataFrame,
    new_products: DataFrame,
    new_orders: DataFrame,
) -> DataFrame:
    """Conform and append a line batch only if no rule is violated.

    Lines may refer to orders and products of the incoming batches as well
    as to stored ones.
    """
    batches = {
        "incoming_order_items": batch,
        "incoming_products": new_products,
        "incoming_orders": new_orders,
    }
    return _single(spark, store, batches, "order_items")


def resume_interrupted_load(
    spark: SparkSession, store: str, batches: dict[str, DataFrame]
) -> DataFrame:
    """Bring a shop load that may have stopped anywhere to its end; row counts after it.

    A load of these batches that is done already is not repeated.
    """
    finish_open_loads(spark, store)
    batch = batch_fingerprint({name: batches[name] for name in BATCH_OF.values()})
    if planned_load(spark, store, batch) is None:
        load_shop_batch(spark, store, batches)
    tables = {t: read_table(spark, store, t) for t in
              ("customers", "products", "shop_orders", "order_items")}
    return table_row_counts(tables)
