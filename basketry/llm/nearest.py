"""Nearest vectors by multiprobe p-stable hashing.

Each table cuts space into cells: a few random normal directions, each divided
into intervals of one width. A query visits its own cell and the perturbed
cells around it, in order of their estimated success: neighbours fall just
across the boundaries that the query lies closest to. Candidates of all tables
are merged and ranked by exact inner products.

The hash finds small distances. Inner products become distances when every
vector gets one more component that brings it to the largest length of its
group; queries get a zero there. Groups hold vectors of similar length and have
cells of their own, so that a few long vectors don't press all others together.

Queries that find too few rows search again in cells twice as wide, until they
have as many as asked for.

Equal vectors are kept as one with the smallest of their ids, as many as a
result can hold, and full cells are cut into blocks that are searched apart.
Neither loses a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.text import written

NEIGHBOURS = 20
QUERY_EVERY = 20
TABLES, DIRECTIONS, PROBES = 8, 4, 24
#: Width of an interval, for vectors of length 1.
WIDTH = 1.5
BLOCK_ROWS = 4_096
SEED = 20


class Cells:
    """The tables' directions, offsets and perturbations for vectors of ``size`` components.

    ``longest`` has the largest length of each group.
    """

    def __init__(self, size: int, longest: dict[int, float], width: float):
        rng = np.random.default_rng(SEED)
        self.longest, self.width = longest, width
        self.directions = rng.normal(size=(TABLES, size + 1, DIRECTIONS))
        self.offsets = rng.uniform(size=(TABLES, DIRECTIONS))
        self.moves = np.array(list(product((-1, 0, 1), repeat=DIRECTIONS)))
        self.factors = rng.integers(1, 1 << 62, DIRECTIONS + 1) | 1

    def places(self, unit: np.ndarray, extra: np.ndarray, table: int) -> np.ndarray:
        """Position of each vector in units of an interval, by direction."""
        return np.column_stack([unit, extra]) @ self.directions[table] / self.width + self.offsets[table]

    def key(self, cells: np.ndarray, groups: np.ndarray, table: int) -> np.ndarray:
        return ((cells * self.factors[:-1]).sum(-1) + groups * self.factors[-1]) * 31 + table

    def own(self, vectors: np.ndarray, groups: np.ndarray, table: int) -> np.ndarray:
        unit = vectors / np.array([self.longest[g] for g in groups])[:, None]
        extra = np.sqrt(np.maximum(0, 1 - (unit**2).sum(1)))
        return self.key(np.floor(self.places(unit, extra, table)).astype(np.int64), groups, table)

    def probes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Keys of the PROBES cells of each group most likely to hold near vectors, a row for each query."""
        # A query's length doesn't change the order of inner products.
        unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        place = self.places(unit, np.zeros(len(unit)), table)
        cell = np.floor(place)
        inside = (place - cell)[:, None, :]
        far = np.where(self.moves < 0, inside, np.where(self.moves > 0, 1 - inside, 0)) ** 2
        best = np.argsort(far.sum(2), axis=1, kind="stable")[:, :PROBES]
        cells = cell.astype(np.int64)[:, None, :] + self.moves[best]
        return np.column_stack([self.key(cells, np.array([g]), table) for g in self.longest])


def _nearest(queries: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the rows with the ``k`` largest inner products, ties included."""
    rough = queries @ rows.T
    for i, scores in enumerate(rough):
        least = np.partition(scores, -k)[-k] - 1e-9 * (1 + abs(scores).max()) if len(scores) > k else -np.inf
        found = np.flatnonzero(scores >= least)
        # Summed row by row, so that a pair has the same score wherever it meets.
        yield i, found, (rows[found] * queries[i]).sum(1)


def _search(once: DataFrame, asking: DataFrame, cells: Cells, k: int) -> DataFrame:
    """The ``k`` best rows of ``once`` (id, v, g) in the cells that each row of ``asking`` (id, v) visits: query, id, score."""

    def keyed(ask: bool):
        def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                x = np.stack(batch["v"])
                for t in range(TABLES):
                    keys = cells.probes(x, t) if ask else cells.own(x, batch["g"].to_numpy(), t)[:, None]
                    times = keys.shape[1]
                    yield pd.DataFrame({"key": keys.ravel(), "id": np.repeat(batch["id"].to_numpy(), times)})

        return keys

    stored = written(once.select("id", "v", "g").mapInPandas(keyed(False), "key bigint, id bigint"))
    asked = asking.mapInPandas(keyed(True), "key bigint, id bigint")
    full = stored.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    stored = stored.join(full, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    asked = asked.join(full, "key").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            ids, x = rows["id"].to_numpy(), np.stack(rows["v"])
            query_ids = queries["id"].to_numpy()
            for lo in range(0, len(queries), 1024):
                for i, found, scores in _nearest(np.stack(queries["v"][lo : lo + 1024]), x, k):
                    out.append(pd.DataFrame({"query": query_ids[lo + i], "id": ids[found], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "id": [], "score": []})

    columns = ["key", "block", "id", "v"]
    sides = [
        keys.join(rows.select("id", "v"), "id").select(columns).groupBy("key", "block")
        for keys, rows in ((asked, asking), (stored, once))
    ]
    found = sides[0].cogroup(sides[1]).applyInPandas(search, "query bigint, id bigint, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The ``neighbours`` rows with the largest inner product for each row where ``is_query`` holds.

    ``vectors`` has vec_id and embedding; other columns are ignored. Returns
    query_id, rank from 1, vec_id and score; ties go to the smaller vec_id, and
    a query is never its own neighbour. Rows without a vec_id, and vectors that
    are null, all zero, of another size than most, or have null or non-finite
    components take no part.
    """
    value = F.col("embedding").cast("array<double>")
    usable = vectors.select(F.col("vec_id").cast("bigint"), value.alias("v"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    usable = written(usable)
    sizes = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], empty)
    usable = usable.where(F.size("v") == sizes.n)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    # By powers of two, rounded: there are few groups, and lengths of about 1 share one.
    group = F.coalesce(F.greatest(F.lit(-1100), F.least(F.lit(1100), F.round(F.log2(length)))), F.lit(-1100)).cast("bigint")
    longest = {r.g: r.most for r in usable.groupBy(group.alias("g")).agg(F.max(length).alias("most")).orderBy("g").collect()}

    # One more than asked for, as a query doesn't count itself.
    once = usable.groupBy("v").agg(F.min("vec_id").alias("id"), F.max("asks").alias("asks"))
    once = written(once.withColumn("g", group))
    k = neighbours + 1
    most = min(k, once.count())
    asking, width, rounds = written(once.where("asks").select("id", "v")), WIDTH, []
    while not rounds or not asking.isEmpty():
        rounds.append(written(_search(once, asking, Cells(sizes.n, longest, width), k)))
        done = rounds[-1].groupBy("query").count().where(F.col("count") >= most)
        asking = written(asking.join(done, F.col("id") == F.col("query"), "left_anti"))
        width *= 2
    merged = reduce(DataFrame.union, rounds).distinct()

    # Back from different vectors to rows: the smallest ids of each, and every query that asks with one.
    by_id = Window.partitionBy("v").orderBy("vec_id")
    smallest = usable.select("v", "vec_id").withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k)
    holders = smallest.join(once.select("v", "id"), "v").select("id", "vec_id")
    queries = usable.where("asks").join(once.select("v", "id"), "v").select(
        F.col("id").alias("query"), F.col("vec_id").alias("query_id")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        merged.join(holders, "id")
        .join(queries, "query")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_from_store(spark: SparkSession, store: str) -> DataFrame:
    """The nearest stored embeddings of every twentieth id."""
    vectors = spark.read.parquet(f"{store}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % QUERY_EVERY == 0)
