"""Ranked search for words: MaxScore with the joint maxima of term pairs.

Documents are ranked by a BM25 score in whole numbers. A first pass over the
texts counts the terms that the queries name; a second one goes through the
documents in blocks and keeps the best of each.

In a block every term has a list of the documents that hold it, with its share
of their scores (its impact), and the largest impact bounds what it can add. Terms
whose bounds together stay below the score to beat can't bring in a new document by
themselves: only documents that hold one of the other terms are scored. Frequent terms
seldom have their largest impacts in one document. So for pairs of these the lists are also
intersected beforehand, and the largest joint impact, where it is below the sum of
the two, takes its place. That rules out more terms, and more documents as the rest is added.

A document is skipped only if it can't reach the score to beat, so results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.text import SLICE_BYTES, copies, texts_as_bytes, written

RESULTS = 50
#: Bytes of query text that are searched for at a time; a longer query is searched for alone.
QUERY_BYTES = 1 << 20

_LETTERS = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
#: ASCII other than letters and figures becomes a space, A-Z become small letters, and all else stays.
_PLAIN = bytes(c if c in _LETTERS else 0x20 for c in range(256)).lower()


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    text, at = text.translate(_PLAIN), 0
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def count_terms(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """Length and term counts of each of ``documents`` (doc_id, text) that has a term.

    Returns doc_id, ``n``, its number of terms, and of the wanted ``terms`` it holds their numbers in that
    list, ``term``, and their occurrences, ``tf``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: i for i, t in enumerate(terms)}
        for batch in batches:
            ids, lengths, found = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_as_bytes(batch.column(1))):
                counts, n = Counter(), 0
                for part in terms_of(text):
                    counts.update(filter(number.__contains__, part))
                    n += len(part)
                if n:
                    ids.append(doc_id)
                    lengths.append(n)
                    found.append(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([[number[t] for t in c] for c in found], pa.list_(pa.int32())),
                    pa.array([list(c.values()) for c in found], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n", "term", "tf"],
            )

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "doc_id bigint, n bigint, term array<int>, tf array<bigint>")


class Block:
    """Posting lists of one block of documents, with the bounds that let a search skip."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int, pairs: set[tuple[int, int]]):
        """``documents``, ``terms`` and ``impacts`` have a value for each term of each of the ``size`` documents."""
        order = np.argsort(terms, kind="stable")
        present, starts = np.unique(terms[order], return_index=True)
        split = (np.split(x[order], starts[1:]) for x in (documents, impacts))
        self.lists = dict(zip(present.tolist(), zip(*split)))
        self.most = {t: int(i.max()) for t, (_, i) in self.lists.items()}
        self.scores, self.spare = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.joint = {(a, b): self._joint_maximum(a, b) for a, b in pairs if a in self.lists and b in self.lists}

    def _joint_maximum(self, a: int, b: int) -> int:
        """The most that a document gets from two terms, whether it holds both or one of them."""
        (docs_a, impacts_a), (docs_b, impacts_b) = self.lists[a], self.lists[b]
        self.spare[docs_a] = impacts_a
        both = (self.spare[docs_b] + impacts_b).max()
        self.spare[docs_a] = 0
        return max(int(both), self.most[a])

    def bounds(self, terms: list[int]) -> list[int]:
        """The most that the first i of ``terms`` add to a score, for each i, taken singly or as pairs of neighbours."""
        out = [0]
        for i, t in enumerate(terms):
            alone = out[i] + self.most[t]
            pair = (terms[i - 1], t) if i else None
            out.append(min(alone, out[i - 1] + self.joint[pair]) if pair in self.joint else alone)
        return out

    def search(self, query: list[int], k: int, to_beat: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the ``k`` best scores from ``to_beat`` on, ties included, and their scores."""
        terms = [t for t in query if t in self.lists]
        bound = self.bounds(terms)
        # Documents that hold none of the terms from here on can't reach the score to beat.
        first = sum(b < to_beat for b in bound[1:])
        scores, self.scores[:] = self.scores, 0
        for t in terms[first:]:
            docs, impacts = self.lists[t]
            scores[docs] += impacts
        left = np.flatnonzero(scores)
        for i in range(first - 1, -1, -1):
            left = left[scores[left] + bound[i + 1] >= to_beat]
            if not len(left):
                break
            docs, impacts = self.lists[terms[i]]
            self.spare[docs] = impacts
            scores[left] += self.spare[left]
            self.spare[docs] = 0
        left = left[scores[left] >= to_beat]
        if len(left) > k:
            left = left[scores[left] >= np.partition(scores[left], -k)[-k]]
        return left, scores[left]


def _best(counted: DataFrame, queries: dict[int, list[int]], weight: np.ndarray, n_documents: int, n_terms: int, k: int) -> DataFrame:
    """The best documents that each task finds for each query: item_id, doc_id, score.

    Queries list their terms by falling frequency, so that those which add least come first.
    """
    # Rare terms are seldom left out, so their pairs would bound nothing.
    pairs = {p for q in queries.values() for p in zip(q[: len(q) // 2 + 1], q[1 : len(q) // 2 + 1])}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: np.empty((0, 2), np.int64) for item in queries}
        for batch in batches:
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            document = np.repeat(np.arange(len(n)), np.diff(batch.column(2).offsets.to_numpy()))
            term, tf = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            m = 50 + (50 * n * n_documents) // n_terms
            impact = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[document]))
            block = Block(document, term, impact, len(n), pairs)
            for item, query in queries.items():
                known = best[item]
                found, scores = block.search(query, k, int(known[-1, 1]) if len(known) == k else 1)
                if len(found):
                    known = np.concatenate([known, np.column_stack([ids[found], scores])])
                    best[item] = known[np.lexsort((known[:, 0], -known[:, 1]))][:k]
        rows = np.concatenate([np.column_stack([np.full(len(b), item), b]) for item, b in best.items()])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], names=["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def _query_blocks(queries: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """Terms of each item, in blocks of about QUERY_BYTES of text."""
    block, size = {}, 0
    texts = queries.select(F.col("item_id").cast("bigint"), F.encode(F.col("text").cast("string"), "UTF-8").alias("text"))
    for row in texts.where("item_id is not null and text is not null").orderBy("item_id").toLocalIterator():
        if size + len(row.text) > QUERY_BYTES and block and row.item_id not in block:
            yield block
            block, size = {}, 0
        size += len(row.text)
        block.setdefault(row.item_id, set()).update(*terms_of(bytes(row.text)))
    yield block


def lexical_search(documents: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` best of ``documents`` (doc_id, text) for each of ``queries`` (item_id, text).

    Returns item_id, rank from 1, doc_id and score, a whole number above 0. Ties go to the smaller
    doc_id. Terms are runs of letters, figures and all characters outside ASCII, with only A-Z lower-cased.

    Each row is a document, also if it repeats another; one without a doc_id counts in the statistics
    but isn't returned. Null and empty texts have no terms. Rows that share an item_id are one
    query with the terms of all; queries without an item_id or terms have no results.

    The documents are read once for each QUERY_BYTES of query text.
    """
    spark = documents.sparkSession
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    with copies(spark) as copy:
        for block in _query_blocks(queries):
            terms = sorted(set().union(*block.values()))
            counted = copy(count_terms(documents, terms))
            n_documents, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
            frequency = np.zeros(len(terms), np.int64)
            for term, n in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():
                frequency[term] = n
            weight = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * f + 1))) for f in frequency.tolist()]
            number = {t: i for i, t in enumerate(terms)}
            numbered = {
                item: sorted((number[t] for t in own), key=lambda t: (-frequency[t], t)) for item, own in block.items()
            }
            if n_documents and terms:
                named = counted.where("doc_id is not null")
                best = _best(named, numbered, np.array(weight, np.int64), n_documents, n_terms, results)
                found = found.union(copy(best))
        rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
        ranked = found.withColumn("rank", rank).where(F.col("rank") <= results)
        return written(ranked.select("item_id", "rank", "doc_id", "score"))


def lexical_search_from_store(spark: SparkSession, store: str) -> DataFrame:
    """The best stored documents for each benchmark item."""
    return lexical_search(spark.read.parquet(f"{store}/documents.parquet"), spark.read.parquet(f"{store}/benchmark.parquet"))
