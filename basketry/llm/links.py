"""Groups of linked rows, found without listing all pairs of a bucket.

Similarity jobs put rows that may be alike into common buckets. Comparing all
pairs of a bucket costs the square of its size, and a bucket may hold a large
share of all rows. ``linked_groups`` first compares each row only with one
leader of each of its buckets. What that links is one group, whose rows need
no comparison among each other; only pairs of a bucket that still lie in
different groups are then compared, all of them, so that no link is lost. In
each bucket one group, mostly the largest, is never paired with itself.

Buckets don't depend on each other. Where there are many, they can be given in
parts: only one part at a time is then shuffled, and takes room on disk.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from basketry.llm.text import written

#: A function that stores rows and returns the stored ones, such as ``written``.
Write = Callable[[DataFrame], DataFrame]


def components(links: DataFrame, write: Write = written) -> DataFrame:
    """Connected components of ``links`` (a, b): each linked id with the smallest it reaches.

    Alternates two steps until nothing changes: every node's larger
    neighbours move to its smallest neighbour, then its smaller ones do. Both
    shrink paths to stars in about log(n) rounds. Smallest neighbours come
    from partial aggregates and joins, so a node with very many links is
    never gathered in one task.
    """
    edges, state = _measured(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(),
        write,
    )
    before = None
    while state != before:
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.distinct().join(least, "u")
        edges, state = _measured(
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where("u > v")
            .distinct(),
            write,
        )
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        roots.select("id", F.col("id").alias("component"))
    )


def _measured(edges: DataFrame, write: Write) -> tuple[DataFrame, dict]:
    """The edges, written, with their number and a sum of hashes that tells two sets apart."""
    seen = Observation()
    total = F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0))
    return write(edges.observe(seen, F.count("*").alias("n"), total.alias("total"))), seen.get


def shared_buckets(postings: DataFrame) -> DataFrame:
    """Rows of ``postings`` (key, id; repeats allowed) whose bucket holds more than one id, once each."""
    bucket = Window.partitionBy("key")
    return (
        postings.withColumn("lo", F.min("id").over(bucket))
        .withColumn("hi", F.max("id").over(bucket))
        .where("lo < hi")
        .select("key", "id")
        .distinct()
    )


def bucket_parts(postings: DataFrame, parts: int) -> list[DataFrame]:
    """``postings`` (key, id) in parts of about equally many buckets, each bucket whole in one of them."""
    return [postings.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == i) for i in range(parts)]


def linked_groups(
    shared: list[DataFrame],
    sketches: DataFrame,
    close: Callable[[Column, Column], Column],
    details: Callable[[DataFrame], DataFrame],
    linked: Callable[[Column, Column], Column],
    typical: Callable[[DataFrame], DataFrame] | None = None,
    few_buckets: bool = True,
    write: Write = written,
) -> DataFrame:
    """Component of every row that is linked with another, as (id, component).

    ``shared`` (key, id), the stored result of ``shared_buckets`` for each part, holds the buckets of each id, and
    ``sketches`` (id, sketch) what ``close`` needs to rule out most pairs cheaply.
    ``details`` is asked in each step for the ids (id) of the pairs left, and
    returns (id, detail); ``linked`` decides on two details. ``typical`` gets the ids (id) that the first
    leaders leave undecided, and returns those that may still be linked with each other, as (id, rank); the lowest
    rank of a bucket leads it next. With ``few_buckets`` each row carries all
    its buckets, which saves repeated pairs but takes much room where there are many, and needs them
    in one part. The component is the smallest id of the group. It reads what ``write`` has stored.
    """
    bucket = Window.partitionBy("key")
    ids = write(_ids(shared))
    sketches = write(sketches.join(ids, "id", "left_semi"))

    def verified(found: list[DataFrame]) -> DataFrame:
        pairs = reduce(DataFrame.union, [write(part) for part in found])
        if len(found) > 1:
            pairs = write(pairs.distinct())
        full = write(details(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
        return write(
            pairs.join(_side(full, "detail", "a"), "a")
            .join(_side(full, "detail", "b"), "b")
            .where(linked(F.col("detail_a"), F.col("detail_b")))
            .select("a", "b")
        )

    links = None
    undecided = [part.withColumn("component", F.col("id")) for part in shared]
    for turn in range(2):
        rank = []
        if turn and typical:
            ranks = write(typical(write(_ids(undecided))))
            shared = [write(part.join(ranks, "id").select("key", "id", "rank")) for part in undecided]
            undecided = [_undecided(part, groups) for part in shared]
            rank = ["rank"]
        order = F.struct(*rank, F.xxhash64("id", F.lit(turn)).alias("h"), "id", "component")
        found = verified([
            part.withColumn("leader", F.min(order).over(bucket))
            .where("component != leader.component")
            .select(F.greatest("id", "leader.id").alias("a"), F.least("id", "leader.id").alias("b"))
            .distinct()
            .join(_side(sketches, "sketch", "a"), "a")
            .join(_side(sketches, "sketch", "b"), "b")
            .where(close(F.col("sketch_a"), F.col("sketch_b")))
            .select("a", "b")
            for part in undecided
        ])
        links = found if links is None else links.union(found)
        # Not stored: this takes about as much room as the buckets, and is read once or twice.
        groups = components(links, write)
        undecided = [_undecided(part, groups) for part in shared]
    last = [_pairs_of_groups(part, sketches, close, few_buckets) for part in undecided]
    return components(links.union(verified(last)), write)


def _pairs_of_groups(
    undecided: DataFrame, sketches: DataFrame, close: Callable[[Column, Column], Column], few_buckets: bool
) -> DataFrame:
    """Close pairs (a, b) of a bucket that lie in different groups."""
    rows = undecided.join(sketches, "id").select("key", "id", "component", "first", "sketch")
    # The first group of a bucket is only compared with the others, and these with each other once.
    new = (F.col("component_a") != F.col("component_b")) & (F.col("first_b") | (F.col("id_a") > F.col("id_b")))
    if few_buckets:
        # A pair that shares several buckets is taken from the first of them only.
        rows = rows.join(undecided.groupBy("id").agg(F.collect_list("key").alias("keys")), "id").select(*rows.columns, "keys")
        new &= F.col("key") == F.array_min(F.array_intersect("keys_a", "keys_b"))
    pairs = (
        rows.where("not first").toDF("key", *(f"{c}_a" for c in rows.columns[1:]))
        .join(rows.toDF("key", *(f"{c}_b" for c in rows.columns[1:])), "key")
        .where(new & close(F.col("sketch_a"), F.col("sketch_b")))
        .select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b"))
    )
    return pairs if few_buckets else pairs.distinct()


def _ids(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [part.select("id") for part in parts]).distinct()


def _side(rows: DataFrame, value: str, side: str) -> DataFrame:
    return rows.select(F.col("id").alias(side), F.col(value).alias(f"{value}_{side}"))


def _undecided(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the buckets whose rows don't all lie in one group yet; ``first`` marks the group of the smallest id."""
    bucket = Window.partitionBy("key")
    return (
        shared.join(groups, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .withColumn("lo", F.min("component").over(bucket))
        .withColumn("hi", F.max("component").over(bucket))
        .where("lo < hi")
        .withColumn("first", F.col("component") == F.col("lo"))
        .drop("lo", "hi")
    )
