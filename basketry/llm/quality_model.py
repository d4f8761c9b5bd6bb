"""Document quality scored by an additive model with pairwise interactions.

Each text is reduced to a few measurements. The model is a sum of lookup
tables, one for each measurement and one for each chosen pair, learned by
cyclic boosting: round after round, each table in turn gets the leaf values of
a shallow tree fitted to what the sum still gets wrong. A score looks up a
document's bins and adds the table entries.

Labels come from a bounded sample of labelled rows that are not held out.
Only the text is an input of a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.text import SLICE_BYTES, slices, texts_as_bytes, written

#: Labelled rows that the model is fitted on, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000
HELD_OUT_FOLDS = 5
ACCEPTED_SCORE = 0.3

MEASUREMENTS = [
    "log_words",
    "word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "stop_share",
    "non_ascii_share",
    "distinct_words",
    "distinct_lines",
    "words_per_line",
    "longest_word",
]
_KINDS = {"upper": range(65, 91), "digit": range(48, 58), "symbol": b"#*$%&|<>{}[]\\^~_=+@!", "stop": b".?:;,", "high": range(128, 256)}
_TABLES = [np.isin(np.arange(256), list(v)).astype(np.uint8) for v in _KINDS.values()]


def measure(texts: list[bytes]) -> np.ndarray:
    """Measurements of each text, a row each; an empty text has zeros."""
    sizes = np.array([len(t) for t in texts], np.int64)
    out = np.zeros((len(texts), len(MEASUREMENTS)))
    for lo, hi in slices(sizes, SLICE_BYTES):
        full = [i for i in range(lo, hi) if sizes[i]]
        if not full:
            continue
        data = np.frombuffer(b"".join(texts[i] for i in full), np.uint8)
        starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
        counts = [np.add.reduceat(table[data], starts, dtype=np.int64) for table in _TABLES]
        out[full, 2:7] = np.stack(counts, axis=1) / sizes[full, None]
    for i, text in enumerate(texts):
        words = text.split()
        if words:
            n, lines = len(words), [line for line in text.split(b"\n") if line.strip()]
            letters = sum(map(len, words))
            out[i, :2] = np.log1p(n), letters / n
            out[i, 7:] = len(set(words)) / n, len(set(lines)) / len(lines), n / len(lines), max(map(len, words))
    return out


@dataclass
class AdditiveModel:
    """Intercept, bin edges of each input, and a table for each input or pair of inputs."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = np.full(len(x), self.intercept)
        for inputs, table in self.tables.items():
            total += table[tuple(bins[:, j] for j in inputs)]
        return 1 / (1 + np.exp(-total))


def _leaves(g: np.ndarray, h: np.ndarray, penalty: float, leaves: int) -> np.ndarray:
    """Values by bin of a tree of up to ``leaves`` leaves that splits one axis best first."""
    cuts = [0, len(g)]
    value = lambda a, b: g[a:b].sum() ** 2 / (h[a:b].sum() + penalty)
    while len(cuts) <= leaves:
        options = [
            (value(a, c) + value(c, b) - value(a, b), c) for a, b in zip(cuts, cuts[1:]) for c in range(a + 1, b)
        ]
        if not options or max(options)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(options)[1]])
    out = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + penalty)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Gain and values by cell of the best tree with one split on each of two axes."""
    sums = [np.pad(m.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for m in (g, h)]
    parts = []
    for s in sums:
        low, left, up = s[1:-1, 1:-1], s[1:-1, -1:], s[-1:, 1:-1]
        parts.append(np.stack([low, left - low, up - low, s[-1, -1] - left - up + low]))
    if not parts[0].size:
        return 0.0, np.zeros(g.shape)
    gain = (parts[0] ** 2 / (parts[1] + penalty)).sum(0)
    r, c = np.unravel_index(gain.argmax(), gain.shape)
    leaf = parts[0][:, r, c] / (parts[1][:, r, c] + penalty)
    out = np.empty(g.shape)
    out[: r + 1, : c + 1], out[: r + 1, c + 1 :], out[r + 1 :, : c + 1], out[r + 1 :, c + 1 :] = leaf
    return float(gain[r, c]), out


def fit(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 5, bins: int = 32, rate: float = 0.15, penalty: float = 5.0
) -> AdditiveModel:
    """Learn the tables from measurements ``x`` and labels ``y`` of 0 and 1.

    With no rows, or one label only, the model scores all texts alike.
    """
    if not len(y):
        return AdditiveModel(0.0, [np.empty(0)] * x.shape[1])
    share = (y.sum() + 0.5) / (len(y) + 1)
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    model = AdditiveModel(float(np.log(share / (1 - share))), [np.unique(np.quantile(c, quantiles)) for c in x.T])
    at, size = model.bins(x), [len(e) + 1 for e in model.edges]
    total = np.full(len(y), model.intercept)

    def histograms(inputs: tuple[int, ...]) -> list[np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        shape = [size[j] for j in inputs]
        cell = np.ravel_multi_index([at[:, j] for j in inputs], shape)
        return [np.bincount(cell, w, int(np.prod(shape))).reshape(shape) for w in (y - p, p * (1 - p))]

    def boost(inputs: tuple[int, ...], step: np.ndarray) -> None:
        model.tables[inputs] = model.tables.get(inputs, 0) + rate * step
        total[:] += rate * step[tuple(at[:, j] for j in inputs)]

    for _ in range(rounds):
        for j in range(x.shape[1]):
            boost((j,), _leaves(*histograms((j,)), penalty, leaves=3))
    gains = {p: _quadrants(*histograms(p), penalty)[0] for p in combinations(range(x.shape[1]), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    for _ in range(rounds // 3):
        for inputs in chosen:
            boost(inputs, _quadrants(*histograms(inputs), penalty)[1])
    return model


def held_out(doc_id: Column, folds: int = HELD_OUT_FOLDS, fold: int = 0) -> Column:
    """Whether a document's label is kept from training: by the remainder of its id's CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on at most ``rows`` labelled documents that are not held out."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
    sample = written(usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = measure(texts_as_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(x), pa.list_(pa.float64()))], names=["y", "x"])

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    # The sample's number of rows is fixed, so its size is too.
    joined = texts.join(F.broadcast(sample), "doc_id").select(F.col("quality").cast("int"), "text")
    found = written(joined.mapInArrow(measured, "y int, x array<double>")).orderBy("y", "x").limit(rows).toPandas()
    x = np.array(found["x"].tolist(), float).reshape(-1, len(MEASUREMENTS))
    return fit(x, found["y"].to_numpy(float))


def scorer(model: AdditiveModel) -> Callable[[Column], Column]:
    """Column function that scores texts; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(measure(texts_as_bytes(texts))))

    return score


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``documents``: doc_id, held_out, score and predicted.

    ``score``, from 0 to 1, is higher the likelier the quality label is 1;
    ``predicted`` is 1 from ACCEPTED_SCORE on. Null and empty texts get the
    score of an empty text.
    """
    score = scorer(train(documents, labels))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text").cast("string")).alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def accepted(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose score is at least ACCEPTED_SCORE, unchanged."""
    score = scorer(train(documents, labels))
    return documents.where(score(F.col("text").cast("string")) >= ACCEPTED_SCORE)


def quality_scores_from_store(spark: SparkSession, store: str) -> DataFrame:
    """Quality scores of the stored documents, learned from the stored labels."""
    return quality_scores(*(spark.read.parquet(f"{store}/{t}.parquet") for t in ("documents", "labels")))
