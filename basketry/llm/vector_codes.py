"""Short codes for vectors: product quantisation with exact assignment.

Vectors become integers and are cut into a few equal parts. Each part position
has a codebook, whose entries k-means moves to the middle of the parts that
are nearest to them; a vector's code names the nearest entry of each part.

The nearest entry is found by slicing. The coordinates of a codebook are sorted in each
dimension, and every place in that order carries a bit mask of the entries before
it. Two places bound the entries within a radius in that dimension, so the
difference of their masks marks these entries, and the masks of all dimensions ANDed
mark all that a ball of that radius can hold. Only those are measured. If the
nearest of them lies outside the ball, its distance is the next radius.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.text import written

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Scaled components of this size and more have squares that don't fit 64-bit errors.
TOO_LARGE = 1 << 27
#: Parts that are measured at a time.
BLOCK_ROWS = 512


class Slices:
    """The entries (rows) of one codebook, sorted in each dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, size = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        #: Mask of the first i entries in the order of a dimension, in words of 64 bits.
        self.before = np.zeros((size, count + 1, -(-count // 64)), np.uint64)
        for i in range(count):
            self.before[:, i + 1] = self.before[:, i]
            self.before[np.arange(size), i + 1, order[i] // 64] |= np.uint64(1) << (order[i] % 64).astype(np.uint64)

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Mask of the entries that differ from each point by ``radius`` at most in every dimension."""
        mask = np.full((len(points), self.before.shape[2]), ~np.uint64(0))
        for d in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, "right")
            mask &= self.before[d, high] ^ self.before[d, low]
        return mask

    def nearest(self, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the entry nearest to each point; the lower index of equals.

        ``radius`` is where the search begins and doesn't change what it finds.
        """
        index, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        left, radii = np.arange(len(points)), np.full(len(points), radius, np.int64)
        while len(left):
            mask = self.within(points[left], radii)
            row, entry = np.nonzero(np.unpackbits(mask.view(np.uint8), axis=1, bitorder="little"))
            away = ((points[left[row]] - self.entries[entry]) ** 2).sum(1)
            least = np.full(len(left), np.iinfo(np.int64).max)
            np.minimum.at(least, row, away)
            # Pairs come by row, then entry, so the first that is as near as any has the lowest index.
            rows, first = np.unique(row[away == least[row]], return_index=True)
            index[left[rows]] = entry[away == least[row]][first]
            distance[left] = least
            found = np.zeros(len(left), bool)
            found[rows] = True
            reach = np.where(found, np.ceil(np.sqrt(least.astype(float))).astype(np.int64) + 1, 2 * radii + 1)
            again = ~found | (least > radii**2)
            left, radii = left[again], reach[again]
        return index, distance


def _assigned(codebooks: list[Slices], values: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts, entries and squared distances of the vectors, block by block."""
    size = sum(c.entries.shape[1] for c in codebooks)
    scaled = np.floor(SCALE * values.flatten().to_numpy(zero_copy_only=False)).astype(np.int64)
    vectors = scaled.reshape(-1, len(codebooks), size // len(codebooks))
    radii = [1 << 10] * len(codebooks)
    for lo in range(0, len(vectors), BLOCK_ROWS):
        block = vectors[lo : lo + BLOCK_ROWS]
        found = [c.nearest(block[:, p], radii[p]) for p, c in enumerate(codebooks)]
        radii = [int(1.2 * np.sqrt(d.astype(float)).mean()) + 1 for _, d in found]
        yield block, np.stack([i for i, _ in found], 1), np.stack([d for _, d in found], 1)


def _improved(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks with each entry moved to the floored mean of the parts nearest to it."""
    parts, (count, size) = len(codebooks), codebooks[0].shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = [Slices(c) for c in codebooks]
        total, n = np.zeros((parts, count, size), np.int64), np.zeros((parts, count), np.int64)
        for batch in batches:
            for block, entries, _ in _assigned(sliced, batch.column(0)):
                for p in range(parts):
                    np.add.at(total[p], entries[:, p], block[:, p])
                    n[p] += np.bincount(entries[:, p], minlength=count)
        part, entry = np.nonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(n[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "total"],
        )

    # One row for each entry and task at most, so what is shuffled and collected doesn't grow with the vectors.
    totals = [F.sum(F.col("total")[i].cast("decimal(19,0)")).alias(f"total{i}") for i in range(size)]
    found = (
        vectors.select("v").mapInArrow(sums, "part bigint, entry bigint, n bigint, total array<bigint>")
        .groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect()
    )
    moved = [c.copy() for c in codebooks]
    for part, entry, n, *total in found:
        moved[part][entry] = [int(t) // n for t in total]
    return moved


def _first_vectors(vectors: DataFrame, count: int) -> list[np.ndarray]:
    """Scaled vectors of the ``count`` smallest ids; of rows that share an id, the smallest vector."""
    found, last = {}, None
    while len(found) < count:
        later = vectors.where("vec_id is not null" if last is None else F.col("vec_id") > last)
        rows = later.orderBy("vec_id", "v").limit(count).collect()
        if not rows:
            break
        for r in rows:
            found.setdefault(r.vec_id, r.v)
        last = rows[-1].vec_id
    return [np.floor(SCALE * np.array(v)).astype(np.int64) for v in list(found.values())[:count]]


def vector_codes(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` (vec_id, embedding, label; other columns are ignored), and the codebooks.

    The first has a row for each vector: vec_id, label, ``code``, two hexadecimal digits for each part, and
    ``error``, the squared distance to the entries it names. A codebook has an entry in each row, and is
    shorter if there are fewer vectors than ``entries`` (256 at most).

    Vectors are left out if they are null or empty, or have null or non-finite components, components
    beyond 2^17, or another size than the vector of the smallest id. Rows without a vec_id get codes but
    begin no codebook, and without any vec_id there are no codes. ``vectors`` is read ``rounds`` + 2 times. Raises ValueError if the size can't be
    divided by ``parts``.
    """
    value = F.col("embedding").cast("array<double>")
    usable = vectors.select(F.col("vec_id").cast("bigint"), "label", value.alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE / SCALE))
    )
    first = _first_vectors(usable.where(F.col("vec_id").isNotNull()), 1)
    schema = usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")).schema
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), []
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("v") == len(first[0]))
    start = np.stack(_first_vectors(usable, entries))
    codebooks = [np.ascontiguousarray(c) for c in np.split(start, parts, axis=1)]
    for _ in range(rounds):
        codebooks = _improved(usable, codebooks)

    def encode(values: pa.Array) -> pa.Array:
        codes, errors = [], []
        for _, index, distance in _assigned([Slices(c) for c in codebooks], values):
            codes += [bytes(i).hex() for i in index.astype(np.uint8)]
            errors += distance.sum(1).tolist()
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors, pa.int64())], names=["code", "error"])

    coded = F.arrow_udf(encode, "struct<code string, error bigint>")("v")
    return usable.select("vec_id", "label", coded.alias("c")).select("vec_id", "label", "c.*"), codebooks


def vector_code_report(vectors: DataFrame) -> DataFrame:
    """Code and error of each vector, with the error of all vectors of its label and a digest of the codebooks.

    Vectors without a label count as one label. The digest is the SHA-256 of all components of the
    codebooks, joined by commas.
    """
    codes, codebooks = vector_codes(vectors)
    codes = written(codes)
    components = ",".join(str(x) for c in codebooks for x in c.ravel())
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def vector_codes_from_store(spark: SparkSession, store: str) -> DataFrame:
    """Codes of the stored embeddings."""
    return vector_code_report(spark.read.parquet(f"{store}/embeddings.parquet"))
