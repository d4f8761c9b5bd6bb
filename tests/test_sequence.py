"""Balanced per-key sequences against a brute-force pandas computation."""

import random

from basketry.functions.sequence import ordered_slices, previous_value, row_numbers, running_sum


def _skewed(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 60)  # one key holds ~40%
        t = rng.randint(0, 500)  # repeated times: ties broken by id
        rows.append((i, key, t if rng.random() > 0.02 else None, rng.randint(-5, 50)))
    return spark.createDataFrame(rows, "id long, k long, t long, v long")


def test_running_sum_matches_pandas(spark):
    df = _skewed(spark)
    got = running_sum(df, "k", ["t", "id"], "v", "run", slices=16).toPandas()
    pdf = df.toPandas().sort_values(["k", "t", "id"], na_position="first")
    pdf["want"] = pdf.groupby("k")["v"].cumsum()
    merged = got.merge(pdf[["id", "want"]], on="id")
    assert len(merged) == len(pdf)
    assert (merged["run"] == merged["want"]).all()


def test_previous_value_matches_pandas(spark):
    df = _skewed(spark)
    got = previous_value(df, "k", ["t", "id"], "v", "prev", slices=16).toPandas()
    pdf = df.toPandas().sort_values(["k", "t", "id"], na_position="first")
    pdf["want"] = pdf.groupby("k")["v"].shift(1)
    merged = got.merge(pdf[["id", "want"]], on="id")
    same = (merged["prev"] == merged["want"]) | (merged["prev"].isna() & merged["want"].isna())
    assert same.all()


def test_row_numbers_are_dense_and_ordered(spark):
    rows = [(f"n{i % 37:03d}", i) for i in range(2000)] + [(None, -1), ("", -2)]
    df = spark.createDataFrame(rows, "name string, x long")
    got = row_numbers(df, ["name", "x"], "rn", slices=16).toPandas()
    assert sorted(got["rn"]) == list(range(1, len(rows) + 1))
    ordered = got.sort_values("rn")
    keys = list(zip(ordered["name"].fillna("\x00null"), ordered["x"]))
    expect = sorted(keys, key=lambda r: (r[0] != "\x00null", r[0], r[1]))
    assert keys == expect


def _shares(spark, df, order):
    sizes = [r["count"] for r in ordered_slices(df, order, slices=16).groupBy("_slice").count().collect()]
    return [n / sum(sizes) for n in sizes]


def test_a_hot_key_is_split(spark):
    df = _skewed(spark)
    assert max(_shares(spark, df, ["k", "t", "id"])) < 2 / 16


def test_values_that_begin_alike_or_lie_far_apart_are_cut_evenly(spark):
    """Made-up addresses with one long common beginning, and one id far above all others."""
    rows = [(f"customer.number.{i:06d}@example.com", i if i else 2**60) for i in range(4000)]
    df = spark.createDataFrame(rows, "email string, id long")
    assert max(_shares(spark, df, ["email"])) < 2 / 16
    assert max(_shares(spark, df, ["id"])) < 2 / 16
    numbered = row_numbers(df, ["email"], "n", slices=16).collect()
    assert [r["email"] for r in sorted(numbered, key=lambda r: r["n"])] == sorted(r[0] for r in rows)


def test_running_sum_over_all_rows_and_null_keys(spark):
    rows = [(None if i % 3 else 1, i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    whole, by_key = 0, {}
    expected = {}
    for k, t, v in rows:
        whole += v
        by_key[k] = by_key.get(k, 0) + v
        expected[t] = whole, by_key[k]
    for place, key in enumerate([None, "k"]):
        found = running_sum(df, key, ["t"], "v", "run", slices=9).collect()
        assert {r["t"]: r["run"] for r in found} == {t: e[place] for t, e in expected.items()}
