"""Customer accounts: merging doubles, projected value, and copies without real persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import exact_mean, month_start, months_between_starts
from basketry.operators.reports import customer_order_totals
from basketry.session import materialize
from basketry.sources.tables import shop_tables

# ------------------------------------------------------------ merged accounts


def account_map(customers: DataFrame) -> DataFrame:
    """``id`` of each account and ``kept_id``, the smallest id whose email is equal but for letter case."""
    # Lower case as a whole text would end a word with another sigma than it has inside.
    folded = customers.select("id", F.lower(F.translate("email", "Σ", "σ")).alias("folded"))
    kept = folded.groupBy("folded").agg(F.min("id").alias("kept_id"))
    return folded.join(kept, "folded").select("id", "kept_id")


def moved_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """``orders`` with each customer_id changed to the kept account; orders of unknown customers stay."""
    # Only accounts that are given up need a look-up, which are few.
    given_up = accounts.where("id != kept_id").select(F.col("id").alias("customer_id"), "kept_id")
    return orders.join(given_up, "customer_id", "left").select(
        *(F.coalesce("kept_id", c).alias(c) if c == "customer_id" else c for c in orders.columns)
    )


def merge_customer_accounts(target: str, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Merge accounts whose emails differ only in letter case; write the merged shop below ``target``.

    ``<target>/customers.parquet`` has the kept accounts, unchanged, and
    ``<target>/shop_orders.parquet`` all orders under these. Returns the kept accounts with
    ``accounts``, how many each stands for, and ``orders``, how many orders these had.
    """
    spark = customers.sparkSession
    accounts = materialize(account_map(customers))
    sizes = accounts.groupBy("kept_id").agg(F.count(F.lit(1)).alias("accounts"))
    customers.join(sizes, customers.id == sizes.kept_id, "left_semi").write.parquet(f"{target}/customers.parquet")
    moved_orders(orders, accounts).write.parquet(f"{target}/shop_orders.parquet")
    counts = spark.read.parquet(f"{target}/shop_orders.parquet").groupBy(F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias("orders"))
    return (
        spark.read.parquet(f"{target}/customers.parquet")
        .join(sizes.withColumnRenamed("kept_id", "id"), "id")
        .join(counts, "id", "left")
        .select("id", "email", "name", "created_at", "accounts", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
    )


MERGE_CUSTOMER_ACCOUNTS_SQL = """
WITH m AS (
  SELECT id, MIN(id) OVER (PARTITION BY lower(email)) AS kept FROM customers
), n AS (
  SELECT m.kept, COUNT(DISTINCT m.id) AS accounts, COUNT(o.id) AS orders
  FROM m LEFT JOIN shop_orders o ON o.customer_id = m.id GROUP BY m.kept
)
SELECT c.id, c.email, c.name, c.created_at, n.accounts, n.orders FROM customers c JOIN n ON n.kept = c.id
"""

# ------------------------------------------------------------- lifetime value


def customer_lifetime_value(
    customers: DataFrame, orders: DataFrame, items: DataFrame, horizon: int = 12, discount: float = 0.01
) -> DataFrame:
    """Spend expected of each customer over ``horizon`` months, discounted by ``discount`` a month.

    A customer goes on ordering as often, and for as much, as in the months from their first dated
    order to the latest order of the shop. Only orders with lines count.
    """
    last = orders.select(F.max("created_at")).scalar()
    dated = orders.select(F.col("id").alias("order_id"), "created_at")
    per_customer = (
        customer_order_totals(orders, items)
        .join(dated, "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("spend"), F.min("created_at").alias("first"))
    )
    months = months_between_starts(month_start(last), month_start("first")).cast("bigint") + 1
    # Orders a month times their mean value is spend a month.
    factor = sum((1 + discount) ** -t for t in range(1, horizon + 1))
    return (
        customers.select(F.col("id"), F.col("id").alias("customer_id"))
        .join(per_customer, "customer_id", "left")
        .withColumn("months", months)
        .select(
            "id",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            exact_mean(F.col("spend"), F.col("orders")).alias("average_order_value"),
            "months",
            (F.col("spend").cast("double") / F.col("months") * factor).alias("lifetime_value"),
        )
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH t AS (SELECT order_id, SUM(total_price) AS total FROM order_items GROUP BY order_id),
p AS (
  SELECT o.customer_id, COUNT(*) AS n, CAST(SUM(t.total) * 100 AS HUGEINT) AS s, MIN(o.created_at) AS first
  FROM shop_orders o JOIN t ON t.order_id = o.id GROUP BY o.customer_id
), m AS (
  SELECT *, date_diff('month', first, (SELECT MAX(created_at) FROM shop_orders)) + 1 AS months FROM p
)
SELECT c.id, COALESCE(m.n, 0) AS orders,
  CAST(CAST(sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n)) AS DECIMAL(38,0)) / CAST(1000000 AS DECIMAL(38,0)) AS DECIMAL(24,6)) AS average_order_value,
  m.months,
  (SELECT SUM(CAST(m.n AS DOUBLE) / m.months * (m.s / 100.0 / m.n) / pow(1.01, k)) FROM range(1, 13) r(k)) AS lifetime_value
FROM customers c LEFT JOIN m ON m.customer_id = c.id
"""

# --------------------------------------------------------------- pseudonyms

FIRST_NAMES = ["Ada", "Bruno", "Clara", "Dario", "Elif", "Farid", "Greta", "Hugo", "Ines", "Jonas", "Kaja", "Luca", "Mira", "Noor", "Otto", "Paula"]
LAST_NAMES = ["Abel", "Brandt", "Costa", "Dietz", "Ekberg", "Fabre", "Galli", "Holm", "Ivanov", "Jansen", "Keller", "Lund", "Moreau", "Novak", "Olsen", "Petit"]
DOMAINS = ["example.com", "example.org", "example.net"]


def _permuted(number: Column, seed: int, rounds: int = 4) -> Column:
    """A 64-bit number for each 64-bit number, different for different ones and in no visible order.

    Each round replaces one half by itself XOR a hash of the other and swaps them, which can be undone.
    """
    low = F.lit(0xFFFFFFFF).cast("bigint")
    left, right = F.shiftrightunsigned(number, 32), number.bitwiseAND(low)
    for i in range(rounds):
        left, right = right, left.bitwiseXOR(F.xxhash64(right, F.lit(seed), F.lit(i)).bitwiseAND(low))
    return F.shiftleft(left, 32).bitwiseOR(right)


def pseudonymise_customers(customers: DataFrame, seed: int = 42) -> DataFrame:
    """``customers`` with invented names and addresses; id and created_at stay, so reports give the same figures.

    Both depend on ``seed`` and id alone. An address holds the id in permuted form, so no two ids
    share one, and nothing has to be looked up or shuffled. Without ``seed`` it doesn't tell the id.
    """
    pick = lambda names, salt: F.get(F.array(*map(F.lit, names)), F.pmod(F.xxhash64("id", F.lit(seed), F.lit(salt)), F.lit(len(names))).cast("int"))
    first, last = pick(FIRST_NAMES, "first"), pick(LAST_NAMES, "last")
    token = F.lower(F.lpad(F.hex(_permuted(F.col("id"), seed)), 16, "0"))
    return customers.select(
        "id",
        F.concat(F.lower(first), F.lit("."), token, F.lit("@"), pick(DOMAINS, "domain")).alias("email"),
        F.concat_ws(" ", first, last).alias("name"),
        "created_at",
    )


# ---------------------------------------------------------------- on a store


def customer_lifetime_value_from_store(spark: SparkSession, store: str) -> DataFrame:
    t = shop_tables(spark, store)
    return customer_lifetime_value(t["customers"], t["shop_orders"], t["order_items"])


def pseudonymise_customers_from_store(spark: SparkSession, store: str) -> DataFrame:
    return pseudonymise_customers(shop_tables(spark, store)["customers"])
