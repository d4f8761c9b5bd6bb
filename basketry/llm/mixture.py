"""Sources mixed to target weights, dealt out to shards by a splitting tree.

Each source's documents are cut into random blocks. A source takes part in the
mix with whole rounds of its blocks and some more of them, until it holds its
target number of words. The taken blocks are dealt to output shards by a tree:
at each node, half of the blocks go either way, and how many of each source do
is drawn from the multivariate hypergeometric distribution. So every shard
holds a random sample of the whole mix, no block goes to two places, and
sources keep their exact quotas. Within a shard, documents are shuffled.

All draws come from hashes, so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.text import count_words, written

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_DOCUMENTS = 256
SHARD_WORDS = 1 << 20
SEED = 10


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target of each source from ``sizes`` (source, source_size, n_documents), a row each.

    Sources in code point order, null last, get the weights in turn and share
    the sum of all sizes by them. None gets more than MOST_REPEATS times its
    size; what exceeds that goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(order)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((turn - 1) % len(weights) + 1).cast("int")).cast("double")
    limit = (MOST_REPEATS * F.col("source_size")).cast("double")
    ranked = sizes.withColumn("rank", turn).withColumn("weight", weight).withColumn("most", limit)
    # A source is at its limit if sharing by weight up to that source's own level uses no more than all words.
    level = F.col("most") / F.col("weight")
    everything = Window.partitionBy()
    lower = Window.orderBy("level")
    spread = ranked.withColumn("level", level).withColumn("all_words", F.sum("source_size").over(everything))
    used = F.sum("most").over(lower) + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(lower))
    full = spread.withColumn("full", used <= F.col("all_words"))
    left = F.col("all_words") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    shared = F.least(F.col("most"), F.col("weight") * left / open_weight)
    return full.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(shared)).select(
        "source", "rank", "source_size", "n_documents", "target"
    )


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), body)[0]


def split_quotas(quotas: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """Deal the sources' blocks in ``quotas`` (rank, quota) out to ``shards`` shards.

    Returns (rank, shard, quota), summing to the given quotas. A node of the
    tree is one row with all its sources, split without any shuffle. Its left
    half gets its blocks one after the other: each is chosen with the number
    still wanted over the number still to come, which makes the counts by
    source a multivariate hypergeometric draw.
    """
    source = F.struct("rank", F.col("quota").cast("bigint").alias("quota"))
    nodes = quotas.agg(F.array_sort(F.collect_list(source)).alias("sources")).select(
        F.lit(0).alias("first"), F.lit(shards).alias("width"), "sources"
    )
    while shards > 1:
        left_width = F.floor(F.col("width") / 2).cast("int")
        total = F.aggregate("sources", F.lit(0).cast("bigint"), lambda s, x: s + x.quota)

        def draw(state: Column, x: Column) -> Column:
            """Go through the blocks of one source."""
            start = F.struct(state.wanted.alias("wanted"), state.coming.alias("coming"))

            def choose(s: Column, i: Column) -> Column:
                chance = (F.pmod(F.xxhash64(F.lit(seed), F.col("first"), F.col("width"), x["rank"], i), F.lit(1 << 40)) + 0.5) / (1 << 40)
                return F.struct(
                    (s.wanted - (chance * s.coming < s.wanted).cast("bigint")).alias("wanted"), (s.coming - 1).alias("coming")
                )

            blocks = F.when(x.quota > 0, F.sequence(F.lit(1).cast("bigint"), x.quota)).otherwise(F.array().cast("array<bigint>"))
            return _bound(
                F.aggregate(blocks, start, choose),
                lambda s: F.struct(
                    s.wanted.alias("wanted"), s.coming.alias("coming"), F.concat(state.taken, F.array(state.wanted - s.wanted)).alias("taken")
                ),
            )

        begin = F.struct(
            F.floor(total * left_width / F.col("width")).cast("bigint").alias("wanted"),
            total.alias("coming"),
            F.array().cast("array<bigint>").alias("taken"),
        )
        halved = nodes.where("width > 1").withColumn("left", F.aggregate("sources", begin, draw).taken)
        counts = {
            "left": F.zip_with("sources", "left", lambda x, n: F.struct(x["rank"].alias("rank"), n.alias("quota"))),
            "right": F.zip_with("sources", "left", lambda x, n: F.struct(x["rank"].alias("rank"), (x.quota - n).alias("quota"))),
        }
        halves = F.array(
            F.struct(F.col("first").alias("first"), left_width.alias("width"), counts["left"].alias("sources")),
            F.struct((F.col("first") + left_width).alias("first"), (F.col("width") - left_width).alias("width"), counts["right"].alias("sources")),
        )
        nodes = written(nodes.where("width = 1").union(halved.select(F.inline(halves))))
        shards = -(-shards // 2)
    return nodes.select(F.col("first").alias("shard"), F.inline("sources")).select("rank", "shard", "quota").where("quota > 0")


def _draw() -> Column:
    return F.xxhash64(F.lit(SEED), "doc_id")


def _block() -> Column:
    """The block of a document among those of its source, which has ``n_documents``."""
    return F.pmod(_draw(), F.ceil(F.col("n_documents") / BLOCK_DOCUMENTS)).cast("bigint")


def _taken_words(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """``documents`` with their block, and ``extra``: whether the last, partial round takes them."""
    rows = documents.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = written(rows.withColumn("draw", _draw()).withColumn("block", _block()))
    before = Window.partitionBy("rank").orderBy("block")
    sizes = rows.groupBy("rank", "block").agg(F.sum("size").alias("block_size"), F.first("rest").alias("rest"))
    sizes = sizes.withColumn("place", F.row_number().over(before) - 1).withColumn("upto", F.sum("block_size").over(before))
    sizes = written(sizes)
    rows = rows.join(sizes.select("rank", "block", "place", "block_size", "upto"), ["rank", "block"])
    # Of the block in which the rest ends, documents are taken in random order while they fit; the one that
    # comes nearest to what is still missing then goes in if it brings the source nearer to its target.
    left = F.col("rest") - (F.col("upto") - F.col("block_size"))
    edge = rows.where((left > 0) & (left < F.col("block_size"))).withColumn("left", left)
    inner = Window.partitionBy("rank").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    edge = edge.withColumn("run", F.sum("size").over(inner))
    fits = F.col("run") <= F.col("left")
    whole = Window.partitionBy("rank")
    edge = edge.withColumn("missing", F.col("left") - F.max(F.when(fits, F.col("run")).otherwise(0)).over(whole))
    off = F.abs(F.col("size") - F.col("missing"))
    nearest = F.min(F.when(~fits & (off < F.col("missing")), F.struct(off.alias("off"), "draw", "doc_id", "run"))).over(whole)
    chosen = fits | (nearest == F.struct(off.alias("off"), "draw", "doc_id", "run")).eqNullSafe(True)
    edge = edge.withColumn("extra", chosen).drop("left", "run", "missing")
    return rows.where((left <= 0) | (left >= F.col("block_size"))).withColumn("extra", left > 0).unionByName(edge)


def _dealt_rows(documents: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """What ``mixed_rows`` returns, with each row's ``block`` and its source's ``n_documents``."""
    documents = written(documents.select("doc_id", "source", "size"))
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
    rounds = F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MOST_REPEATS)).cast("bigint")
    sources = source_targets(sizes, weights).withColumn("rounds", F.coalesce(rounds, F.lit(0).cast("bigint")))
    sources = written(sources.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("rounds") * F.col("source_size"))))
    rows = written(_taken_words(documents, sources))
    blocks = rows.groupBy("rank").agg(
        (F.max("place") + 1).alias("blocks"), F.first("rounds").alias("rounds"), F.max(F.when(F.col("extra"), F.col("place") + 1)).alias("more")
    )
    blocks = written(blocks.withColumn("quota", F.col("blocks") * F.col("rounds") + F.coalesce("more", F.lit(0))))
    words = documents.agg(F.sum("size")).first()[0] or 0
    quotas = split_quotas(blocks.select("rank", "quota"), max(1, round(words / SHARD_WORDS)))
    # A source's blocks, round by round, go to the shards in turn, as many as their quotas say.
    upto = F.sum("quota").over(Window.partitionBy("rank").orderBy("shard"))
    dealt = quotas.withColumn("upto", upto).select(
        "rank", "shard", F.explode(F.sequence(F.col("upto") - F.col("quota"), F.col("upto") - 1)).alias("turn")
    )
    places = dealt.join(blocks.select("rank", "blocks", "rounds"), "rank").groupBy("rank", (F.col("turn") % F.col("blocks")).alias("place"))
    turns = F.sort_array(F.collect_list(F.struct(F.floor(F.col("turn") / F.col("blocks")).alias("round"), "shard")))
    shards = places.agg(turns.alias("turns"))
    copies = F.col("rounds") + F.col("extra").cast("bigint")
    return (
        rows.join(shards, ["rank", "place"], "left")
        .withColumn("taken", copies * F.col("size"))
        .withColumn("shards", F.transform(F.filter("turns", lambda t: t.round < copies), lambda t: t.shard))
        .withColumn("shards", F.coalesce("shards", F.array().cast("array<int>")))
    )


def mixed_rows(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How the mix uses each row of ``documents`` (doc_id, source, size).

    Adds ``source_size``, ``target`` (the source's), ``taken`` (words that the
    mix takes from the row, repeats counted) and ``shards`` (the shard of each
    copy). Documents are taken whole, at most MOST_REPEATS times. Documents
    without words are taken as often as others but add nothing.
    """
    return _dealt_rows(documents, weights).select("doc_id", "source", "size", "source_size", "target", "taken", "shards")


def _same(left: str, right: str, *columns: str) -> Column:
    return reduce(and_, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: ``documents`` (doc_id, source, text, ...) with each row as often as it is taken.

    Rows of a shard lie together, shuffled. Of rows that repeat a doc_id and
    its text, each is taken alike.
    """
    sized = documents.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    plan = written(_dealt_rows(sized, weights).select("doc_id", "source", "size", "n_documents", "block", "shards"))
    # All documents of a block go to the same shards, except in the one block of a source that is only partly taken.
    # So the texts meet small tables, and are shuffled once, to their shards.
    ends = written(plan.groupBy("source", "block").agg(F.min("shards").alias("_shards"), F.max("shards").alias("most")))
    partly = ends.where("_shards != most").select("source", "block")
    single = plan.alias("p").join(partly.alias("e"), _same("p", "e", "source", "block"), "left_semi")
    single = written(single.groupBy("doc_id", "source", "size").agg(F.first("shards").alias("_own")))
    sources = written(plan.groupBy("source").agg(F.first("n_documents").alias("n_documents")))
    taken = (
        documents.alias("d")
        .join(sources.alias("s"), _same("d", "s", "source"))
        .select(F.struct("d.*").alias("row"), "d.doc_id", "d.source", "n_documents")
        .withColumn("block", _block())
        .alias("d")
        .join(ends.alias("e"), _same("d", "e", "source", "block"))
        .join(single.alias("p"), _same("d", "p", "doc_id", "source") & (count_words(F.col("d.row.text")) == F.col("p.size")), "left")
        .withColumn("_shards", F.when(F.col("_shards") == F.col("most"), F.col("_shards")).otherwise(F.col("_own")))
    )
    copies = taken.select("row.*", F.posexplode("_shards").alias("_copy", "_shard"))
    shuffled = copies.repartition("_shard").sortWithinPartitions("_shard", F.xxhash64(F.lit(SEED), "_copy", "doc_id"))
    return shuffled.select(documents.columns)


def mixture_from_store(spark: SparkSession, store: str) -> DataFrame:
    """How the mix uses each stored document."""
    documents = spark.read.parquet(f"{store}/documents.parquet")
    return mixed_rows(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")))
