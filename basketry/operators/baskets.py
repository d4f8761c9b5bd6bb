"""Basket mining: co-bought pairs, frequent itemsets, rules and product groups.

A basket is the set of distinct products on one order's lines. Baskets stay
as (order_id, product_id) rows throughout -- no basket is collected into an
array -- and every step is a join or aggregation keyed by order or product.

* Pairs and itemsets grow level by level (Apriori): only products that are
  frequent on their own can be part of a frequent set, and a k-set is
  counted by extending the baskets' (k-1)-set occurrences with one larger
  product of the same basket. The occurrence tables are checkpointed to the
  shared checkpoint folder between levels.
* Product groups are connected components of the product-order bipartite
  graph, found by min-label propagation: products never have to be paired
  up, so a best-selling product costs one row per order it is on, not one
  row per product it was bought with.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import materialize, spread
from basketry.sources.tables import shop_tables


def baskets(items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id): each order's basket, one row per product."""
    return items.select("order_id", "product_id").distinct()


def basket_count(items: DataFrame) -> int:
    """The number of baskets (orders with at least one line)."""
    return items.agg(F.countDistinct("order_id")).first()[0]


def _at_least(count: F.Column, share: float, total: F.Column) -> F.Column:
    """count >= share * total, compared exactly as count * q >= p * total."""
    ratio = Fraction(str(share))
    wide = "decimal(38,0)"
    lhs = count.cast(wide) * F.lit(ratio.denominator).cast(wide)
    rhs = total.cast(wide) * F.lit(ratio.numerator).cast(wide)
    return lhs >= rhs


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df)


def _frequent_singletons(b: DataFrame, keep) -> DataFrame:
    return b.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(keep)


def _pairs_within(rows: DataFrame, group: list[str]) -> DataFrame:
    """(group..., product_a, product_b) for every pair of products of a group."""
    left = rows.select(*group, F.col("product_id").alias("product_a"))
    right = rows.select(*group, F.col("product_id").alias("product_b"))
    return left.join(right, group).where(F.col("product_a") < F.col("product_b"))


def basket_pairs(items: DataFrame, min_orders: int = 2, large_basket: int = 100) -> DataFrame:
    """Unordered pairs of different products found together in >= min_orders baskets.

    Products in fewer than ``min_orders`` baskets are dropped first. Baskets
    of at most ``large_basket`` products contribute their pairs directly
    (at most large_basket^2 / 2 each). A larger basket never has its own
    pairs listed: a pair can only reach two baskets through it if a second
    basket holds both products too, so large baskets are intersected pairwise
    and only pairs inside an intersection are listed -- each of those is
    already in two baskets, i.e. part of the answer. Every candidate pair
    then gains the number of large baskets holding both of its products,
    found by joining the candidates to the large baskets' product lists.
    """
    if min_orders < 2:
        # Then a pair of one basket counts on its own: every basket is paired.
        large_basket = 2**62
    b = baskets(items)
    frequent = _frequent_singletons(b, F.col("orders") >= min_orders).select("product_id")
    rows = items.count()
    fb = spread(b.join(frequent, "product_id", "left_semi"), rows, "order_id")
    sizes = fb.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    # Every branch below reads the sized baskets: write them once.
    sized = _checkpoint(fb.join(sizes, "order_id"))
    small = spread(sized.where(F.col("_size") <= large_basket).select("order_id", "product_id"), rows, "order_id")
    large = sized.where(F.col("_size") > large_basket).select("order_id", "product_id")
    small_counts = (
        _pairs_within(small, ["order_id"])
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("_small"))
    )
    if large.isEmpty():
        # No large basket: every pair and its count comes from the small ones.
        return small_counts.where(F.col("_small") >= min_orders).select(
            "product_a", "product_b", F.col("_small").cast("bigint").alias("orders")
        )
    shared = (
        large.select(F.col("order_id").alias("_l1"), "product_id")
        .join(large.select(F.col("order_id").alias("_l2"), "product_id"), "product_id")
        .where(F.col("_l1") < F.col("_l2"))
    )
    from_large = _pairs_within(shared, ["_l1", "_l2"]).select("product_a", "product_b")
    candidates = (
        small_counts.select("product_a", "product_b").unionByName(from_large).distinct()
    )
    holders_a = large.select(F.col("order_id").alias("_l"), F.col("product_id").alias("product_a"))
    holders_b = large.select(F.col("order_id").alias("_l"), F.col("product_id").alias("product_b"))
    large_counts = (
        candidates.join(holders_a, "product_a")
        .join(holders_b, ["_l", "product_b"], "left_semi")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("_large"))
    )
    return (
        candidates.join(small_counts, ["product_a", "product_b"], "left")
        .join(large_counts, ["product_a", "product_b"], "left")
        .select(
            "product_a",
            "product_b",
            (F.coalesce("_small", F.lit(0)) + F.coalesce("_large", F.lit(0)))
            .cast("bigint")
            .alias("orders"),
        )
        .where(F.col("orders") >= min_orders)
    )


BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


def frequent_itemsets(
    items: DataFrame, min_support: float = 0.001, n: int | None = None
) -> DataFrame:
    """Every non-empty product set contained in >= min_support of the baskets.

    items: the product ids ascending; orders: the baskets containing them all.
    ``n`` is the number of baskets when the caller already knows it.
    """
    b = baskets(items)
    # N, the number of baskets: one number, computed once and used as a
    # constant by every level's support test.
    if n is None:
        n = basket_count(items)
    keep = _at_least(F.col("orders"), min_support, F.lit(n))

    singles = (
        b.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(keep)
    )
    singles = _checkpoint(singles)
    result = singles.select(F.array("product_id").alias("items"), "orders")
    # Occurrences of frequent sets: (order_id, items, last) with last = max item.
    # Every level extends them from the baskets of frequent products: written once.
    fb = _checkpoint(b.join(singles.select("product_id"), "product_id", "left_semi"))
    occ = fb.select("order_id", F.array("product_id").alias("items"),
                    F.col("product_id").alias("last"))
    while True:
        grown = (
            occ.join(fb.withColumnRenamed("product_id", "next"), "order_id")
            .where(F.col("next") > F.col("last"))
            .select(
                "order_id",
                F.concat("items", F.array("next")).alias("items"),
                F.col("next").alias("last"),
            )
        )
        counted = grown.groupBy("items").agg(F.count(F.lit(1)).alias("orders")).where(keep)
        counted = _checkpoint(counted)
        if counted.isEmpty():
            break
        result = result.unionByName(counted)
        occ = _checkpoint(grown.join(counted.select("items"), "items", "left_semi"))
    return result


def association_rules(
    items: DataFrame, min_support: float = 0.001, min_confidence: float = 0.1
) -> DataFrame:
    """Rules A -> c from frequent sets S = A + {c}, with support, confidence, lift."""
    count = basket_count(items)
    sets = frequent_itemsets(items, min_support, count)
    n = F.lit(count)
    big = sets.where(F.size("items") >= 2)
    split = big.select(
        "items", F.col("orders").alias("orders_s"), F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    ante = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("orders_a"))
    single = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("orders").alias("orders_c")
    )
    rules = split.join(ante, "antecedent").join(single, "consequent")
    confidence = F.col("orders_s") / F.col("orders_a")
    return rules.select(
        "antecedent",
        "consequent",
        (F.col("orders_s") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("orders_c") / n)).alias("lift"),
    ).where(_at_least(F.col("orders_s"), min_confidence, F.col("orders_a")))


def copurchase_components(items: DataFrame) -> DataFrame:
    """product_id, component: the smallest product id linked to it by shared orders."""
    # Orders with the same smallest product are linked by it, so they count as one order.
    held = baskets(items)
    smallest = held.groupBy("order_id").agg(F.min("product_id").alias("smallest"))
    linked = held.join(smallest, "order_id").select(F.col("smallest").alias("order_id"), "product_id")
    edges = _checkpoint(linked.distinct())
    labels = edges.select("product_id").distinct().withColumn("component", F.col("product_id"))
    labels = _checkpoint(labels)
    while True:
        order_min = (
            edges.join(labels, "product_id")
            .groupBy("order_id")
            .agg(F.min("component").alias("order_component"))
        )
        proposed = (
            edges.join(order_min, "order_id")
            .groupBy("product_id")
            .agg(F.min("order_component").alias("candidate"))
            .join(labels, "product_id")
            .select(
                "product_id",
                "component",
                F.least("candidate", "component").alias("_next"),
            )
        )
        # Pointer jumping: a product also takes its new label's own new label,
        # so a long chain of products settles in about log(length) rounds.
        hop = proposed.select(
            F.col("product_id").alias("_next"), F.col("_next").alias("_hop")
        )
        fresh = proposed.join(hop, "_next", "left").select(
            "product_id",
            F.least("_next", F.coalesce("_hop", "_next")).alias("new"),
            "component",
        ).select(
            "product_id",
            F.col("new").alias("component"),
            (F.col("new") < F.col("component")).alias("_moved"),
        )
        fresh = _checkpoint(fresh)
        settled = fresh.where("_moved").isEmpty()
        labels = fresh.select("product_id", "component")
        if settled:
            return labels


def basket_pairs_from_store(spark: SparkSession, store: str) -> DataFrame:
    return basket_pairs(shop_tables(spark, store)["order_items"])


def frequent_itemsets_from_store(spark: SparkSession, store: str) -> DataFrame:
    return frequent_itemsets(shop_tables(spark, store)["order_items"])


def association_rules_from_store(spark: SparkSession, store: str) -> DataFrame:
    return association_rules(shop_tables(spark, store)["order_items"])


def copurchase_components_from_store(spark: SparkSession, store: str) -> DataFrame:
    return copurchase_components(shop_tables(spark, store)["order_items"])
