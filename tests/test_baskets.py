"""Basket mining and sketches against brute force on small built baskets."""

import itertools
import random
from collections import Counter
from decimal import Decimal as D

import pytest

from basketry import schema as S
from basketry.operators import baskets, sketches


@pytest.fixture(scope="module")
def lines(spark):
    rng = random.Random(3)
    rows, line_id = [], 0
    for order in range(1, 400):
        size = rng.choice([1, 1, 2, 3, 4, 6])
        for _ in range(size):
            line_id += 1
            product = 1 if rng.random() < 0.3 else rng.randint(2, 25)  # a best seller
            rows.append((line_id, order, product, 1, D("1.00")))
    rows.append((line_id + 1, 1000, 90, 1, D("1.00")))  # a lone product
    rows.append((line_id + 2, 1001, 91, 1, D("1.00")))  # two linked only via order 1001
    rows.append((line_id + 3, 1001, 92, 2, D("2.00")))
    rows.append((line_id + 4, 1001, 92, 2, D("2.00")))  # repeated line
    return spark.createDataFrame(rows, S.ORDER_ITEMS)


def _baskets(lines):
    out = {}
    for r in lines.collect():
        out.setdefault(r["order_id"], set()).add(r["product_id"])
    return out


def test_pairs(lines):
    want = Counter()
    for b in _baskets(lines).values():
        want.update(itertools.combinations(sorted(b), 2))
    want = {k: v for k, v in want.items() if v >= 2}
    got = {(r[0], r[1]): r[2] for r in baskets.basket_pairs(lines).collect()}
    assert got == want


def _itemsets(bs, min_support):
    counts = Counter()
    for b in bs.values():
        for k in range(1, len(b) + 1):
            counts.update(itertools.combinations(sorted(b), k))
    n = len(bs)
    return {k: v for k, v in counts.items() if v >= min_support * n}, n


def test_frequent_itemsets(lines):
    want, _ = _itemsets(_baskets(lines), 0.02)
    got = {tuple(r["items"]): r["orders"] for r in baskets.frequent_itemsets(lines, 0.02).collect()}
    assert got == want


def test_association_rules(lines):
    sets, n = _itemsets(_baskets(lines), 0.02)
    want = {}
    for s, cnt in sets.items():
        if len(s) < 2:
            continue
        for c in s:
            a = tuple(x for x in s if x != c)
            conf = cnt / sets[a]
            if conf >= 0.3:
                want[(a, c)] = (round(cnt / n, 9), round(conf, 9), round(conf / (sets[(c,)] / n), 9))
    got = {
        (tuple(r["antecedent"]), r["consequent"]):
            (round(r["support"], 9), round(r["confidence"], 9), round(r["lift"], 9))
        for r in baskets.association_rules(lines, 0.02, 0.3).collect()
    }
    assert got == want


def test_components(lines):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for b in _baskets(lines).values():
        first = sorted(b)[0]
        for p in b:
            ra, rb = find(first), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    want = {p: min(q for q in parent if find(q) == find(p)) for p in parent}
    got = {r[0]: r[1] for r in baskets.copurchase_components(lines).collect()}
    assert got == want
    assert got[92] == 91 and got[90] == 90


def test_quantiles_within_rank_error(lines):
    rows = sketches.approx_order_total_quantiles(lines).collect()
    totals = sorted(
        sum(r["total_price"] for r in grp)
        for _, grp in itertools.groupby(
            sorted(lines.collect(), key=lambda r: r["order_id"]), key=lambda r: r["order_id"]
        )
    )
    n = len(totals)
    assert [r["quantile"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        target = -(-r["quantile"] * n // 1)
        ranks = [i + 1 for i, t in enumerate(totals) if t == r["order_total"]]
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters(lines):
    rows = {r[0]: r[1] for r in sketches.heavy_hitter_products(lines, 0.05).collect()}
    counts = Counter(r["product_id"] for r in lines.collect())
    n = sum(counts.values())
    assert set(rows) == {p for p, c in counts.items() if c >= 0.05 * n}
    assert all(rows[p] == counts[p] for p in rows)


def test_pairs_with_large_baskets(spark, lines):
    """Large baskets are never paired out, yet the counts equal brute force."""
    rng = random.Random(11)
    extra, line_id = [], 10_000
    for order in (5000, 5001, 5002):
        for product in rng.sample(range(1, 40), 25):
            line_id += 1
            extra.append((line_id, order, product, 1, D("1.00")))
    big = lines.unionByName(spark.createDataFrame(extra, S.ORDER_ITEMS))
    want = Counter()
    for b in _baskets(big).values():
        want.update(itertools.combinations(sorted(b), 2))
    for min_orders in (2, 3):
        expect = {k: v for k, v in want.items() if v >= min_orders}
        got = {(r[0], r[1]): r[2]
               for r in baskets.basket_pairs(big, min_orders, large_basket=4).collect()}
        assert got == expect


def test_components_of_a_long_chain(spark):
    # Order k holds products k and k+1: one chain of 60 products.
    rows = []
    for k in range(1, 60):
        rows += [(2 * k, k, k, 1, D("1.00")), (2 * k + 1, k, k + 1, 1, D("1.00"))]
    rows.append((500, 500, 200, 1, D("1.00")))
    chain = spark.createDataFrame(rows, S.ORDER_ITEMS)
    got = {r[0]: r[1] for r in baskets.copurchase_components(chain).collect()}
    assert got == {**{p: 1 for p in range(1, 61)}, 200: 200}


def test_pairs_of_many_baskets_are_dealt_over_many_tasks(spark, monkeypatch):
    from basketry import session

    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    tasks = 10 * spark.sparkContext.defaultParallelism
    lines = spark.range(10 * tasks).selectExpr("id div 2 order_id", "id % 4 product_id")
    pairs = baskets.basket_pairs(lines)
    assert f", {tasks}), REPARTITION_BY_NUM" in pairs._jdf.queryExecution().executedPlan().toString()
    each = 10 * tasks // 4
    assert sorted(tuple(r) for r in pairs.collect()) == [(0, 1, each), (2, 3, each)]
