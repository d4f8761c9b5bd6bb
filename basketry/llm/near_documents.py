"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard check.

A document is the set of its distinct word shingles. Two documents are linked
if the sets' Jaccard similarity reaches the threshold; links are transitive.

Signatures come from two permutations of the 32-bit numbers: one scatters the
shingles, the other, shifted circularly by 0, 1, 2, ..., orders them anew for
each coordinate; a coordinate is the smallest value over the set. Documents
that agree on all coordinates of a band share a bucket, and the pairs that
buckets suggest are checked on the full sets.

Documents with equal sets form one class, compared as one. Documents without
words, or without text, are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.links import linked_groups, shared_buckets
from basketry.llm.text import slices, texts_as_bytes, written

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: 25 bands of 5 coordinates miss a pair of similarity 0.8 once in 20,000 times.
BANDS, BAND_ROWS = 25, 5
#: Coordinates, of which two bits each also make the sketch that rules out pairs.
COORDINATES = 128
#: A pair of similarity 0.8 differs in 19 of 128 two-bit values, give or take 4; more than 36 are as rare as
#: a pair that the bands miss.
SKETCH_DIFFERENCES = 36
#: Two sets differ in at least as many shingles as in these bits, so they rule out pairs without a miss.
PARITY_BITS = 1024
#: Word hashes that a task remembers.
REMEMBERED_WORDS = 1_000_000
SLICE_SHINGLES = 1 << 16


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles, A-Z lower-cased.

    A text of fewer words is one shingle. ``bytes.lower`` and ``bytes.split``
    change only A-Z and split only at the six ASCII white-space characters.
    """
    words = text.lower().split()
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, n)
    last = max(1, n - size + 1)
    total = np.full(last, min(n, size), np.uint64)
    for i in range(min(n, size)):
        total = _mix(total + h[i : i + last])
    return np.unique(total)


def _permuted(x: np.ndarray, out: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, applied in place to ``out = x``."""
    np.copyto(out, x)
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        np.right_shift(out, np.uint32(shift), out=spare)
        np.bitwise_xor(out, spare, out=out)
        np.multiply(out, np.uint32(factor), out=out)
    np.right_shift(out, np.uint32(16), out=spare)
    return np.bitwise_xor(out, spare, out=out)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Signature of each non-empty set, one row of coordinates per set."""
    sizes = np.array([len(s) for s in sets])
    signature = np.empty((len(sets), COORDINATES), np.uint32)
    for lo, hi in slices(sizes, SLICE_SHINGLES):
        flat = (np.concatenate(sets[lo:hi]) >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate(([0], np.cumsum(sizes[lo:hi])[:-1]))
        scattered, value, spare = np.empty_like(flat), np.empty_like(flat), np.empty_like(flat)
        _permuted(flat ^ np.uint32(0x9E3779B9), scattered, spare)
        for k in range(COORDINATES):
            _permuted(scattered + np.uint32(k), value, spare)
            signature[lo:hi, k] = np.minimum.reduceat(value, starts)
    return signature


def _as_long(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values, np.uint64).view(np.int64)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each value of the shingles' first bits, whether the set has an odd number of them."""
    counts = np.bincount((shingles >> np.uint64(64 - PARITY_BITS.bit_length() + 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _set_ids(sets: list[np.ndarray]) -> pa.Array:
    """One number for each set, the same for equal sets; null for empty ones."""
    ids = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64)
    return pa.array(_as_long(ids), mask=np.array([not len(s) for s in sets], bool))


def _describe(shingle_words: int):
    """Arrow function from (doc_id, text) to the set's size, id, buckets and sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(t, shingle_words, hashes) for t in texts_as_bytes(batch.column(1))]
            full = [i for i, s in enumerate(sets) if len(s)]
            signature = signatures([sets[i] for i in full])
            buckets = np.empty((len(full), BANDS), np.uint64)
            for b in range(BANDS):
                buckets[:, b] = b
                for k in range(b * BAND_ROWS, (b + 1) * BAND_ROWS):
                    buckets[:, b] = _mix(buckets[:, b] + signature[:, k])
            planes = [np.packbits((signature >> np.uint32(i) & np.uint32(1)).astype(np.uint8), axis=1) for i in (0, 1)]
            lengths = np.array([[len(sets[i])] for i in full], np.int64).reshape(-1, 1)
            odd = np.array([_parities(sets[i]) for i in full], np.int64).reshape(-1, PARITY_BITS // 64)
            sketch = np.concatenate([np.concatenate(planes, axis=1).view(np.int64), lengths, odd], axis=1)
            column: list[pa.Array] = []
            for values in (_as_long(buckets), sketch):
                rows: list[np.ndarray | None] = [None] * len(sets)
                for i, row in zip(full, values):
                    rows[i] = row
                column.append(pa.array(rows, pa.list_(pa.int64())))
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, _set_ids(sets), *column],
                names=["doc_id", "n_shingles", "id", "buckets", "sketch"],
            )

    return describe, "doc_id bigint, n_shingles bigint, id bigint, buckets array<bigint>, sketch array<bigint>"


def _sets(shingle_words: int):
    """Arrow function from (doc_id, text) to the whole set and its id."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            found = [shingle_set(t, shingle_words, hashes) for t in texts_as_bytes(batch.column(1))]
            for lo, hi in slices(np.array([8 * len(s) for s in found]), 1 << 24):
                part = [s.view(np.int64) for s in found[lo:hi]]
                yield pa.RecordBatch.from_arrays(
                    [_set_ids(found[lo:hi]), pa.array(part, pa.list_(pa.int64()))], names=["id", "detail"]
                )

    return sets, "id bigint, detail array<bigint>"


def _close(a: Column, b: Column, similarity_percent: int) -> Column:
    """Whether two sets may be similar: their sizes and parities allow it, and few two-bit values differ."""
    odd = reduce(add, (F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(5, 5 + PARITY_BITS // 64)))
    most = (100 - similarity_percent) * (a[4] + b[4])
    sizes = (100 * F.least(a[4], b[4]) >= similarity_percent * F.greatest(a[4], b[4])) & ((100 + similarity_percent) * odd <= most)
    differ = [F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[i + 2].bitwiseXOR(b[i + 2]))) for i in (0, 1)]
    return sizes & (differ[0] + differ[1] <= SKETCH_DIFFERENCES)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Group of each row of ``documents`` (doc_id, text; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest doc_id that links lead to, itself included,
    and ``kept``, true where the two are equal. Rows that repeat a doc_id are
    treated alike. A row without a doc_id joins no group: its component_id is
    null and it is kept.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    described = written(texts.mapInArrow(*_describe(shingle_words)))
    classes = written(
        described.where("id is not null and doc_id is not null")
        .groupBy("id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch"))
    )

    def whole_sets(ids: DataFrame) -> DataFrame:
        one_document = classes.join(ids, "id", "left_semi").select("doc_id")
        return texts.join(one_document, "doc_id", "left_semi").mapInArrow(*_sets(shingle_words))

    def typical(ids: DataFrame) -> DataFrame:
        """Share of the shingles of each set that none of the others has.

        A copy edited so much that it is linked with nothing has many of them, and is left out. The set with the
        fewest is the most typical of its group, and so the best to compare the others with.
        """
        shingles = whole_sets(ids).select("id", F.explode("detail").alias("shingle"))
        only = shingles.groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
        own = only.groupBy("id").agg(F.count("*").alias("own"))
        share = F.coalesce("own", F.lit(0)) / F.col("sketch")[4]
        ranked = classes.join(ids, "id", "left_semi").join(own, "id", "left").select("id", share.alias("rank"))
        return ranked.where(100 * F.col("rank") <= 100 - similarity_percent + 1e-6)

    def linked(a: Column, b: Column) -> Column:
        common = F.size(F.array_intersect(a, b)).cast("bigint")
        return 100 * common >= similarity_percent * (F.size(a) + F.size(b) - common)

    groups = linked_groups(
        [written(shared_buckets(classes.select(F.explode("buckets").alias("key"), "id")))],
        classes.select("id", "sketch"),
        lambda a, b: _close(a, b, similarity_percent),
        whole_sets,
        linked,
        typical,
    )
    grouped = classes.select("id", "doc_id").join(groups, "id", "left")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    members = grouped.join(smallest, "component", "left").select(
        "id", F.coalesce("smallest", "doc_id").alias("group_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return (
        described.select("doc_id", "n_shingles", "id")
        .join(members, "id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Rows of ``documents`` without the near copies of another: the smallest doc_id of each group stays.

    Rows without a doc_id stay. Of rows that repeat a kept doc_id, one stays.
    """
    groups = near_duplicate_groups(documents, shingle_words, similarity_percent)
    kept = written(groups.where("kept and doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")))
    once = documents.join(kept.where("n = 1"), "doc_id", "left_semi")
    repeated = documents.join(kept.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(documents.where("doc_id is null"))


def near_duplicates_from_store(spark: SparkSession, store: str) -> DataFrame:
    """Near-duplicate groups of the stored documents, on four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{store}/documents.parquet"), shingle_words=4)
