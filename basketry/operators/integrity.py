"""Load-time integrity: conform raw batches, assign ids, find violations.

A relational store refuses a row with a null required value, a repeated key
or a dangling reference. Parquet tables enforce none of that, so before a
batch is appended these functions list the offending rows; the loaders in
:mod:`basketry.plans.loads` refuse a batch when any list is non-empty.

Key checks pool the stored keys with the batch keys and count per key (one
shuffle, partially aggregated). Reference checks are anti joins of the batch
against the parent keys; the planner broadcasts whichever side is measured
small enough.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import conform_money, ntz
from basketry.schema import schema_of
from basketry.functions.sequence import row_numbers
from basketry.session import spread
from basketry.sources.tables import incoming_tables, shop_tables

# ---------------------------------------------------------------- conforming


def conform_incoming_products(batch: DataFrame) -> DataFrame:
    """Cast a raw product batch to stored types; flag prices that cannot fit."""
    price, ok = conform_money("price")
    return batch.select("id", "name", price.alias("price"), "created_at", ok.alias("price_ok"))


def conform_incoming_order_items(batch: DataFrame) -> DataFrame:
    """Cast a raw line batch to stored types; flag totals that cannot fit."""
    total, ok = conform_money("total_price")
    return batch.select(
        "id", "order_id", "product_id", "quantity", total.alias("total_price"), ok.alias("total_ok")
    )


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Cast a raw batch to a stored table's declared columns, by column name.

    Money is rounded half away from zero to cents from the value's shortest
    decimal text; a fractional integer is rounded before its cast rather than
    truncated. A value that cannot fit its column (NaN or too large money, an
    integer out of range) raises when the rows are computed, instead of
    turning silently into null. Nulls stay null: the null checks judge them.
    """
    out = []
    for f in schema_of(name).fields:
        if f.name not in df.columns:
            raise ValueError(f"{name}: batch has no column {f.name}")
        c = F.col(f.name)
        source = df.schema[f.name].dataType
        if isinstance(f.dataType, T.DecimalType) and isinstance(source, (T.DoubleType, T.FloatType)):
            amount, ok = conform_money(c)
            value = F.when(ok, amount).otherwise(
                F.raise_error(F.concat(F.lit(f"{name}.{f.name} cannot hold "), c.cast("string")))
            )
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)) and isinstance(
            source, (T.DoubleType, T.FloatType, T.DecimalType)
        ):
            value = F.round(c).try_cast(f.dataType)
            value = F.when(c.isNull() | value.isNotNull(), value).otherwise(
                F.raise_error(F.concat(F.lit(f"{name}.{f.name} cannot hold "), c.cast("string")))
            )
        else:
            value = c.cast(f.dataType)
        out.append(value.cast(f.dataType).alias(f.name))
    return df.select(*out)


def stamp_missing_created_at(batch: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Give ``now`` to a batch that has no created_at column.

    ``now`` is read once, on the driver, so the whole batch shares one
    stamp. A batch that has the column passes through unchanged: an explicit
    null stays null.
    """
    if "created_at" in batch.columns:
        return batch
    stamp = now if now is not None else dt.datetime.now()
    return batch.withColumn("created_at", ntz(stamp))


def assign_ids(
    batch: DataFrame, stored: DataFrame, order: list[str], id_col: str = "id"
) -> DataFrame:
    """Give rows with a null id the ids m+1, m+2, ... in ``order``.

    m is the largest stored id (0 for an empty table). Given ids are kept
    and not checked here. The numbering runs in parallel range slices (see
    :func:`basketry.functions.sequence.row_numbers`); the one-row maximum is
    a scalar subquery.
    """
    cols = batch.columns
    top = stored.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    fresh = row_numbers(batch.where(F.col(id_col).isNull()), order, "_n")
    numbered = fresh.withColumn(id_col, (top + F.col("_n")).cast("bigint")).select(*cols)
    return batch.where(F.col(id_col).isNotNull()).unionByName(numbered)


def assign_customer_ids(customers: DataFrame, batch: DataFrame) -> DataFrame:
    return assign_ids(batch, customers, ["email", "name", "created_at"])


def assign_product_ids(products: DataFrame, batch: DataFrame) -> DataFrame:
    return assign_ids(batch, products, ["name", "price", "created_at"])


# -------------------------------------------------------------- null checks


def null_violations(df: DataFrame, columns: dict[str, Column], keep: list[str]) -> DataFrame:
    """One row per (row, missing column): the ``keep`` columns and column_name.

    ``columns`` maps a column name to its "missing" predicate. One scan; a
    row missing several values gives several rows.
    """
    flags = F.array(*[F.when(pred, F.lit(name)) for name, pred in columns.items()])
    return df.select(*keep, F.explode(F.array_compact(flags)).alias("column_name"))


def customer_null_violations(batch: DataFrame) -> DataFrame:
    return null_violations(
        batch,
        {"email": F.col("email").isNull(), "name": F.col("name").isNull()},
        ["id", "email"],
    )


CUSTOMER_NULL_VIOLATIONS_SQL = """
SELECT id, email, 'email' AS column_name FROM incoming_customers WHERE email IS NULL
UNION ALL
SELECT id, email, 'name' FROM incoming_customers WHERE name IS NULL
"""


def order_item_null_violations(batch: DataFrame) -> DataFrame:
    return null_violations(
        batch,
        {
            "order_id": F.col("order_id").isNull(),
            "product_id": F.col("product_id").isNull(),
            "quantity": F.col("quantity").isNull(),
            "total_price": F.col("total_price").isNull() | F.isnan("total_price"),
        },
        ["id"],
    )


ORDER_ITEM_NULL_VIOLATIONS_SQL = """
SELECT id, 'order_id' AS column_name FROM incoming_order_items WHERE order_id IS NULL
UNION ALL SELECT id, 'product_id' FROM incoming_order_items WHERE product_id IS NULL
UNION ALL SELECT id, 'quantity' FROM incoming_order_items WHERE quantity IS NULL
UNION ALL SELECT id, 'total_price' FROM incoming_order_items
          WHERE total_price IS NULL OR isnan(total_price)
"""

# ---------------------------------------------------------------- key checks


def duplicate_keys(pools: list[DataFrame], key: str) -> DataFrame:
    """Values of ``key`` that occur more than once across the pooled rows."""
    pooled = None
    for p in pools:
        part = p.where(F.col(key).isNotNull()).select(key)
        pooled = part if pooled is None else pooled.unionByName(part)
    return (
        pooled.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_customer_ids(customers: DataFrame, batch: DataFrame) -> DataFrame:
    return duplicate_keys([customers, batch], "id")


DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT id, COUNT(*) AS occurrences FROM (
  SELECT id FROM customers UNION ALL SELECT id FROM incoming_customers WHERE id IS NOT NULL
) GROUP BY id HAVING COUNT(*) > 1
"""


def duplicate_customer_emails(customers: DataFrame, batch: DataFrame) -> DataFrame:
    return duplicate_keys([customers, batch], "email")


DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT email, COUNT(*) AS occurrences FROM (
  SELECT email FROM customers UNION ALL
  SELECT email FROM incoming_customers WHERE email IS NOT NULL
) GROUP BY email HAVING COUNT(*) > 1
"""


def duplicate_order_ids(orders: DataFrame, batch: DataFrame) -> DataFrame:
    return duplicate_keys([orders, batch], "id")


DUPLICATE_ORDER_IDS_SQL = """
SELECT id, COUNT(*) AS occurrences FROM (
  SELECT id FROM shop_orders UNION ALL SELECT id FROM incoming_orders
) GROUP BY id HAVING COUNT(*) > 1
"""


def duplicate_order_item_ids(items: DataFrame, batch: DataFrame) -> DataFrame:
    return duplicate_keys([items, batch], "id")


DUPLICATE_ORDER_ITEM_IDS_SQL = """
SELECT id, COUNT(*) AS occurrences FROM (
  SELECT id FROM order_items UNION ALL SELECT id FROM incoming_order_items
) GROUP BY id HAVING COUNT(*) > 1
"""

# ---------------------------------------------------------- reference checks


def orphan_rows(child: DataFrame, fk: str, parent_keys: DataFrame) -> DataFrame:
    """Rows of ``child`` whose non-null ``fk`` is none of ``parent_keys.id``."""
    parents = parent_keys.select(F.col("id").alias(fk))
    return (
        child.where(F.col(fk).isNotNull())
        .join(parents, fk, "left_anti")
        .select(*child.columns)
    )


def present_keys(stored_keys: DataFrame, batch: DataFrame, col: str, rows: int = 0) -> DataFrame:
    """The distinct values of ``batch.col`` that occur in ``stored_keys.col``.

    The stored side is filtered by the batch's keys (a semi join whose build
    side is the batch), so a large stored table is not shuffled when the
    batch is small, and what comes out is at most the batch's keys. Before
    that, the stored keys are cut to the batch's smallest..largest key: that
    range reaches the Parquet scan as a pushed filter, so row groups whose
    statistics lie outside it are skipped (a batch of new orders refers to
    recent ids, and the stored table is not read in full). ``rows``, the number of
    stored keys if known, keeps the tasks of the join small.
    """
    wanted = spread(batch.where(F.col(col).isNotNull()).select(col), rows, col).distinct()
    lo, hi = batch.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return wanted
    stored = stored_keys.select(col).where(F.col(col).between(F.lit(lo), F.lit(hi)))
    return stored.join(wanted, col, "left_semi").distinct()


def batch_orphans(batch: DataFrame, fk: str, parent_keys: DataFrame) -> DataFrame:
    """Batch rows whose non-null ``fk`` is none of ``parent_keys.id``."""
    parents = parent_keys.select(F.col("id").alias(fk))
    found = present_keys(parents, batch, fk)
    return (
        batch.where(F.col(fk).isNotNull())
        .join(found, fk, "left_anti")
        .select(*batch.columns)
    )


def orphan_incoming_orders(customers: DataFrame, batch: DataFrame) -> DataFrame:
    return batch_orphans(batch, "customer_id", customers).select("id", "customer_id", "created_at")


ORPHAN_INCOMING_ORDERS_SQL = """
SELECT id, customer_id, created_at FROM incoming_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id)
"""


def known_ids(*tables: DataFrame) -> DataFrame:
    """Non-null ids of several tables, as one key column ``id``."""
    out = None
    for t in tables:
        part = t.where(F.col("id").isNotNull()).select("id")
        out = part if out is None else out.unionByName(part)
    return out


def orphan_incoming_order_items(
    products: DataFrame,
    orders: DataFrame,
    new_products: DataFrame,
    new_orders: DataFrame,
    batch: DataFrame,
) -> DataFrame:
    """Incoming lines whose order or product exists neither stored nor incoming."""
    cols = ["id", "order_id", "product_id"]
    no_order = batch_orphans(batch.select(*cols), "order_id", known_ids(orders, new_orders))
    no_product = batch_orphans(
        batch.select(*cols), "product_id", known_ids(products, new_products)
    )
    return (
        no_order.withColumn("missing", F.lit("order"))
        .unionByName(no_product.withColumn("missing", F.lit("product")))
        .select(*cols, "missing")
    )


ORPHAN_INCOMING_ORDER_ITEMS_SQL = """
SELECT id, order_id, product_id, 'order' AS missing FROM incoming_order_items i
WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT id FROM shop_orders UNION ALL SELECT id FROM incoming_orders)
UNION ALL
SELECT id, order_id, product_id, 'product' FROM incoming_order_items i
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT id FROM products UNION ALL
                         SELECT id FROM incoming_products WHERE id IS NOT NULL)
"""

# ------------------------------------------------------------- stored audit


def _rows_sharing(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-null ``col`` value occurs in another row, one row per group."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def _orphan_groups(child: DataFrame, fk: str, parent_keys: DataFrame) -> DataFrame:
    """(fk, n): each non-null ``fk`` value with no parent, and its row count.

    The child rows are counted per key first (combined map-side), so the
    reference check joins one row per key -- a catalogue's worth for
    products -- instead of one row per child.
    """
    per_key = (
        child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    )
    return per_key.join(parent_keys.select(F.col("id").alias(fk)), fk, "left_anti")


def _sum_rows(name: str, groups: DataFrame) -> DataFrame:
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def stored_integrity_audit(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Recheck keys, required columns and references of the stored tables.

    Each table's null check rides along with its key's duplicate count in
    one aggregation by key, so a table is shuffled once for both. Reference
    checks count child rows per key before they meet the parent keys.
    """
    checks = [
        _key_audit("customers", customers, ["id", "email", "name"]),
        _sum_rows("customers_duplicate_email", _rows_sharing(customers, "email")),
        _key_audit("products", products, ["id", "name", "price"]),
        _key_audit("orders", orders, ["id", "customer_id"]),
        _sum_rows("orders_orphan_customer", _orphan_groups(orders, "customer_id", customers)),
        _key_audit("items", items, ["id", "order_id", "product_id", "quantity", "total_price"]),
        _sum_rows("items_orphan_order", _orphan_groups(items, "order_id", orders)),
        _sum_rows("items_orphan_product", _orphan_groups(items, "product_id", products)),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    order = [
        "customers_null", "customers_duplicate_id", "customers_duplicate_email",
        "products_null", "products_duplicate_id", "orders_null", "orders_duplicate_id",
        "orders_orphan_customer", "items_null", "items_duplicate_id", "items_orphan_order",
        "items_orphan_product",
    ]
    rank = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("check_name"))
    return out.orderBy(rank).select("check_name", "violations")


def _key_audit(prefix: str, df: DataFrame, required: list[str]) -> DataFrame:
    """<prefix>_null and <prefix>_duplicate_id rows from one aggregation by id."""
    missing = None
    for c in required:
        p = F.col(c).isNull()
        missing = p if missing is None else missing | p
    per_key = df.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(missing, F.lit(1))).alias("nulls")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("_null"),
        F.coalesce(
            F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("_dup"),
    )
    return totals.select(
        F.expr(
            f"stack(2, '{prefix}_null', _null, '{prefix}_duplicate_id', _dup)"
            " AS (check_name, violations)"
        )
    )


def _dup_sql(name: str, table: str, col: str) -> str:
    return (
        f"SELECT '{name}' AS check_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations FROM "
        f"(SELECT COUNT(*) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} "
        f"HAVING COUNT(*) > 1)"
    )


STORED_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        "SELECT 'customers_null' AS check_name, COUNT(*) AS violations FROM customers "
        "WHERE id IS NULL OR email IS NULL OR name IS NULL",
        _dup_sql("customers_duplicate_id", "customers", "id"),
        _dup_sql("customers_duplicate_email", "customers", "email"),
        "SELECT 'products_null', COUNT(*) FROM products "
        "WHERE id IS NULL OR name IS NULL OR price IS NULL",
        _dup_sql("products_duplicate_id", "products", "id"),
        "SELECT 'orders_null', COUNT(*) FROM shop_orders WHERE id IS NULL OR customer_id IS NULL",
        _dup_sql("orders_duplicate_id", "shop_orders", "id"),
        "SELECT 'orders_orphan_customer', COUNT(*) FROM shop_orders o "
        "WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers)",
        "SELECT 'items_null', COUNT(*) FROM order_items WHERE id IS NULL OR order_id IS NULL "
        "OR product_id IS NULL OR quantity IS NULL OR total_price IS NULL",
        _dup_sql("items_duplicate_id", "order_items", "id"),
        "SELECT 'items_orphan_order', COUNT(*) FROM order_items "
        "WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)",
        "SELECT 'items_orphan_product', COUNT(*) FROM order_items "
        "WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)",
    ]
)

# ------------------------------------------------------- store entry points


def conform_incoming_products_from_store(spark: SparkSession, store: str) -> DataFrame:
    return conform_incoming_products(incoming_tables(spark, store)["incoming_products"])


CONFORM_INCOMING_PRODUCTS_SQL = """
SELECT id, name,
  CASE WHEN NOT isnan(price) AND abs(round(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38,28)), 2)) < 100000000
       THEN CAST(round(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38,28)), 2) AS DECIMAL(10,2)) END AS price,
  created_at,
  price IS NULL OR (NOT isnan(price)
    AND abs(round(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38,28)), 2)) < 100000000) AS price_ok
FROM incoming_products
"""


def conform_incoming_order_items_from_store(spark: SparkSession, store: str) -> DataFrame:
    return conform_incoming_order_items(incoming_tables(spark, store)["incoming_order_items"])


CONFORM_INCOMING_ORDER_ITEMS_SQL = """
SELECT id, order_id, product_id, quantity,
  CASE WHEN NOT isnan(total_price)
        AND abs(round(TRY_CAST(CAST(total_price AS VARCHAR) AS DECIMAL(38,28)), 2)) < 100000000
       THEN CAST(round(TRY_CAST(CAST(total_price AS VARCHAR) AS DECIMAL(38,28)), 2) AS DECIMAL(10,2))
  END AS total_price,
  total_price IS NULL OR (NOT isnan(total_price)
    AND abs(round(TRY_CAST(CAST(total_price AS VARCHAR) AS DECIMAL(38,28)), 2)) < 100000000) AS total_ok
FROM incoming_order_items
"""


def assign_customer_ids_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return assign_customer_ids(t["customers"], incoming_tables(spark, store)["incoming_customers"])


ASSIGN_CUSTOMER_IDS_SQL = """
SELECT COALESCE(id, (SELECT MAX(id) FROM customers) + ROW_NUMBER() OVER (
         PARTITION BY id IS NULL ORDER BY email NULLS FIRST, name NULLS FIRST,
         created_at NULLS FIRST)) AS id,
       email, name, created_at
FROM incoming_customers
"""


def assign_product_ids_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return assign_product_ids(t["products"], incoming_tables(spark, store)["incoming_products"])


ASSIGN_PRODUCT_IDS_SQL = """
SELECT COALESCE(id, (SELECT MAX(id) FROM products) + ROW_NUMBER() OVER (
         PARTITION BY id IS NULL ORDER BY name NULLS FIRST, price NULLS FIRST,
         created_at NULLS FIRST)) AS id,
       name, price, created_at
FROM incoming_products
"""


def customer_null_violations_from_store(spark: SparkSession, store: str) -> DataFrame:
    return customer_null_violations(incoming_tables(spark, store)["incoming_customers"])


def order_item_null_violations_from_store(spark: SparkSession, store: str) -> DataFrame:
    return order_item_null_violations(incoming_tables(spark, store)["incoming_order_items"])


def duplicate_customer_ids_from_store(spark: SparkSession, store: str) -> DataFrame:
    return duplicate_customer_ids(
        shop_tables(spark, store)["customers"], incoming_tables(spark, store)["incoming_customers"]
    )


def duplicate_customer_emails_from_store(spark: SparkSession, store: str) -> DataFrame:
    return duplicate_customer_emails(
        shop_tables(spark, store)["customers"], incoming_tables(spark, store)["incoming_customers"]
    )


def duplicate_order_ids_from_store(spark: SparkSession, store: str) -> DataFrame:
    return duplicate_order_ids(
        shop_tables(spark, store)["shop_orders"], incoming_tables(spark, store)["incoming_orders"]
    )


def duplicate_order_item_ids_from_store(spark: SparkSession, store: str) -> DataFrame:
    return duplicate_order_item_ids(
        shop_tables(spark, store)["order_items"],
        incoming_tables(spark, store)["incoming_order_items"],
    )


def orphan_incoming_orders_from_store(spark: SparkSession, store: str) -> DataFrame:
    return orphan_incoming_orders(
        shop_tables(spark, store)["customers"], incoming_tables(spark, store)["incoming_orders"]
    )


def orphan_incoming_order_items_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    i = incoming_tables(spark, store)
    return orphan_incoming_order_items(
        t["products"],
        t["shop_orders"],
        i["incoming_products"],
        i["incoming_orders"],
        i["incoming_order_items"],
    )


def stored_integrity_audit_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    # Children are listed before their parents: a load running meanwhile
    # appends parents first, so no reference check sees a child too new for
    # the parents it was compared with.
    items = t["order_items"]
    orders = t["shop_orders"]
    return stored_integrity_audit(t["customers"], t["products"], orders, items)
