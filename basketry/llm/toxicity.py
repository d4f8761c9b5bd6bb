"""Toxic passages tagged by a linear-chain conditional random field.

Every word of a text gets one of two tags, plain or toxic. The field weighs
each word by its spelling and beginnings, and each pair of neighbouring tags;
forward and backward messages give each word's probability of the toxic tag. A document's score
weighs the highest of them and the number of toxic words, as the training
documents teach; runs of toxic words are its offending spans.

Labels exist for documents only. Words of toxic training documents are
labelled toxic if their spelling or beginning is far more frequent there than
in other documents; all other words are labelled plain.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.quality_model import held_out
from basketry.llm.text import slices, texts_as_bytes, written

#: Documents of each label that the field is fitted on, at most, and their longest text in bytes.
TRAINING_ROWS = 1_000
TRAINING_BYTES = 20_000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 3, 1
ACCEPTED_SCORE = 0.7
SLICE_WORDS = 1 << 18
#: Words whose weight a task remembers.
REMEMBERED_WORDS = 1_000_000
#: Twice the log-likelihood ratio from which a feature tells toxic texts apart.
LEAST_SURPRISE = 16
#: Share of the toxic training texts that such a feature occurs in.
LEAST_SHARE = 0.03

#: A-Z to a-z; other ASCII characters than letters separate words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters; characters beyond ASCII count as letters."""
    return text.translate(_FOLD).split()


def _chain(first: np.ndarray, ratio: np.ndarray, trans: np.ndarray, block: int = 256) -> np.ndarray:
    """Odds carried along many chains that lie end to end in one array.

    From one word to the next the odds r become
    ``ratio * (trans[0, 1] + trans[1, 1] * r) / (trans[0, 0] + trans[1, 0] * r)``,
    and start anew where ``first`` is true. Such steps compose as 2 x 2
    matrices, so equal blocks are composed side by side first; then the blocks
    are passed through in order, and last each block's words side by side.
    """
    n = len(ratio)
    rows = -(-n // block)
    pad = rows * block - n
    ratio = np.pad(ratio, (0, pad), constant_values=1.0).reshape(rows, block)
    first = np.pad(first, (0, pad), constant_values=True).reshape(rows, block)
    a = np.where(first, 0.0, ratio * trans[1, 1])
    b = np.where(first, ratio, ratio * trans[0, 1])
    c = np.where(first, 0.0, trans[1, 0])
    d = np.where(first, 1.0, trans[0, 0])
    pa_, pb, pc, pd = np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)
    for t in range(block):
        at, bt, ct, dt = a[:, t], b[:, t], c[:, t], d[:, t]
        pa_, pb, pc, pd = at * pa_ + bt * pc, at * pb + bt * pd, ct * pa_ + dt * pc, ct * pb + dt * pd
        scale = np.maximum(np.maximum(pa_, pb), np.maximum(pc, pd))
        pa_, pb, pc, pd = pa_ / scale, pb / scale, pc / scale, pd / scale
    entry, r = np.empty(rows), 1.0
    for i in range(rows):
        entry[i] = r
        r = (pa_[i] * r + pb[i]) / (pc[i] * r + pd[i])
    out = np.empty((rows, block))
    r = entry
    for t in range(block):
        r = (a[:, t] * r + b[:, t]) / (c[:, t] * r + d[:, t])
        out[:, t] = r
    return out.ravel()[:n]


def features_of(word: bytes) -> list[bytes]:
    """The word itself, marked by a space, and its first 3 to 9 bytes."""
    return [word + b" ", *(word[:n] for n in range(3, min(len(word), 9) + 1))]


class TagField(dict):
    """Log weight for the toxic tag of each word met so far, and of neighbouring tags."""

    def __init__(self, features: dict[bytes, float], bias: float, pairs: np.ndarray, scale: np.ndarray = np.array([1.0, 0, 0, 0])):
        super().__init__()
        self.features, self.bias, self.pairs, self.scale = features, bias, pairs, scale

    def __reduce__(self):
        return TagField, (self.features, self.bias, self.pairs, self.scale)

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        get = self.features.get
        weight = self[word] = self.bias + sum(get(f, 0.0) for f in features_of(word))
        return weight

    def marginals(self, texts: list[list[bytes]]) -> np.ndarray:
        """Probability of the toxic tag for each word of non-empty texts, end to end."""
        weights = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), float)
        forward, after = messages(np.exp(weights), _starts(texts), np.exp(self.pairs))
        return 1 - 1 / (1 + forward * after)


def _starts(texts: list[list[bytes]]) -> np.ndarray:
    sizes = [len(t) for t in texts]
    first = np.zeros(sum(sizes), bool)
    first[np.cumsum([0, *sizes[:-1]])] = True
    return first


def messages(own: np.ndarray, first: np.ndarray, trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward odds with, and backward odds without, each word's own odds."""
    last = np.append(first[1:], True)
    # Backward odds times the word's own obey the forward rule on the reversed text.
    return _chain(first, own, trans), _chain(last[::-1], own[::-1], trans.T)[::-1] / own


def _unalike(texts: list[bytes]) -> list[list[bytes]]:
    """Words of the texts, without those that look like near copies of an earlier one."""
    seen, out = set(), []
    for words in map(words_of, texts):
        runs = {b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
        marks = {(seed, min(xxhash.xxh64_intdigest(r, seed) for r in runs)) for seed in range(4)}
        if words and not marks & seen:
            out.append(words)
        seen |= marks
    return out


def telling_features(toxic: list[list[bytes]], plain: list[list[bytes]]) -> set[bytes]:
    """Features at least five times as frequent in toxic texts, by more than chance explains."""
    counts = [Counter(f for words in side for f in {f for w in set(words) for f in features_of(w)}) for side in (toxic, plain)]
    n, m = len(toxic), len(plain)
    out = set()
    for feature, a in counts[0].items():
        b = counts[1][feature]
        if a >= 3 and a * (m + 1) >= 5 * (b + 0.5) * n:
            share = (a + b) / (n + m)
            surprise = a * np.log(a / (n * share)) + (b * np.log(b / (m * share)) if b else 0)
            if 2 * surprise >= LEAST_SURPRISE and a >= LEAST_SHARE * n:
                out.add(feature)
    return out


def fit(toxic: list[bytes], plain: list[bytes], steps: int = 30) -> TagField:
    """Fit the field on texts of both kinds by gradient ascent on the tags' likelihood."""
    sides = _unalike(toxic), _unalike(plain)
    telling = telling_features(*sides)
    texts = [*sides[0], *sides[1]]
    if not telling:
        return TagField({}, -12.0, np.zeros((2, 2)))
    word_ids = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
    ids = np.array([word_ids[w] for w in chain.from_iterable(texts)])
    first = _starts(texts)
    spread = Counter(f for w in word_ids for f in features_of(w))
    uses = Counter(f for words in texts for w in set(words) for f in (w + b" ",))
    known = {f: i for i, f in enumerate(f for f in spread if f in telling or spread[f] >= 20 or uses[f] >= 20)}
    links = np.array([(i, known[f]) for w, i in word_ids.items() for f in features_of(w) if f in known])
    seeds = np.array([any(f in telling for f in features_of(w)) for w in word_ids])
    toxic_words = sum(map(len, sides[0]))
    tag = seeds[ids] & (np.arange(len(ids)) < toxic_words)
    inner = ~first[1:]
    tags = np.array([[(inner & (tag[:-1] == i) & (tag[1:] == j)).sum() for j in (0, 1)] for i in (0, 1)], float)
    weights = [np.zeros(len(known)), np.array([-5.0]), np.zeros((2, 2))]
    squares = [np.full(w.shape, 1e-8) for w in weights]
    for _ in range(steps):
        by_word = weights[1] + np.bincount(links[:, 0], weights[0][links[:, 1]], len(word_ids))
        trans = np.exp(weights[2])
        own = np.exp(np.clip(by_word, -30, 30))[ids]
        forward, after = messages(own, first, trans)
        residual = np.bincount(ids, tag - 1 + 1 / (1 + forward * after), len(word_ids))
        # Probabilities of neighbouring tags, from the messages on both sides.
        left, right = forward[:-1], own[1:] * after[1:]
        cells = np.stack([trans[0, 0] + 0 * right, trans[0, 1] * right, trans[1, 0] * left, trans[1, 1] * left * right])
        expected = (cells / cells.sum(0))[:, inner].sum(1).reshape(2, 2)
        gradients = [
            np.bincount(links[:, 1], residual[links[:, 0]], len(known)) - 0.1 * weights[0],
            np.array([residual.sum()]),
            tags - expected - weights[2],
        ]
        for w, g, s in zip(weights, gradients, squares):
            s += g**2
            w += 0.7 * g / np.sqrt(s)
    field = TagField(dict(zip(known, weights[0].tolist())), float(weights[1][0]), weights[2])
    evidence = _evidence(field.marginals(texts), np.flatnonzero(first))
    field.scale = _calibrated(evidence, np.arange(len(texts)) < len(sides[0]))
    return field


def _evidence(p: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What a text's marginals say: the highest log odds, the number of toxic words, that of all, and 1."""
    peak = np.clip(np.maximum.reduceat(p, starts), 1e-9, 1 - 1e-9)
    toxic = np.add.reduceat(np.where(p >= 0.5, p, 0), starts)
    size = np.diff(np.append(starts, len(p)))
    return np.stack([np.log(peak / (1 - peak)), np.log1p(toxic), np.log(size), np.ones(len(starts))], axis=1)


def _calibrated(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights that turn evidence into the log odds of a text's label."""
    prior = np.array([1.0, 0.0, 0.0, 0.0])
    ridge = np.array([1.0, 0.3, 1.0, 0.01])
    beta = prior
    for _ in range(50):
        p = _share(evidence, beta)
        gradient = evidence.T @ (toxic - p) - ridge * (beta - prior)
        step = np.linalg.solve((evidence.T * (p * (1 - p))) @ evidence + np.diag(ridge), gradient)
        beta = beta + np.clip(step, -0.5, 0.5)
    return beta


def _share(evidence: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence @ beta, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TagField:
    """Fit the field on at most ``rows`` documents of each label that are not held out.

    Longer texts than TRAINING_BYTES are left out of training, never of scoring.
    """
    usable = labels.where(~held_out(F.col("doc_id"), HELD_OUT_FOLDS, HELD_OUT_FOLD)).select("doc_id", "toxic")
    by_hash = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("toxic") == k).orderBy(by_hash).limit(rows) for k in (1, 0)]
    sample = written(chosen[0].union(chosen[1]))
    # The sample's number of rows is fixed, so its size is too.
    texts = (
        documents.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .where(F.octet_length("text") <= TRAINING_BYTES)
        .select("toxic", "text")
    )
    found = texts.distinct().orderBy("toxic", "text").limit(2 * rows).collect()
    return fit(*([r.text.encode() for r in found if r.toxic == k] for k in (1, 0)))


def tag_texts(field: TagField) -> Callable[[pa.Array], pa.Array]:
    """Function from texts to their score and toxic spans, in code points, end exclusive."""

    def tag(texts: pa.Array) -> pa.Array:
        raw = texts_as_bytes(texts)
        scores, spans = np.zeros(len(raw)), [[] for _ in raw]
        for lo, hi in slices(np.array([len(t) // 6 for t in raw]), SLICE_WORDS):
            words = {i: w for i in range(lo, hi) if (w := words_of(raw[i]))}
            if not words:
                continue
            p = field.marginals(list(words.values()))
            starts = np.cumsum([0, *(len(w) for w in words.values())])[:-1]
            evidence = _evidence(p, starts)
            scores[list(words)] = _share(evidence, field.scale)
            for i, start, toxic in zip(words, starts, evidence[:, 1]):
                if toxic:
                    spans[i] = _spans(raw[i], words[i], p[start : start + len(words[i])] >= 0.5)
        kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        return pa.array([{"score": s, "spans": x} for s, x in zip(scores.tolist(), spans)], kind)

    return tag


def _spans(text: bytes, words: list[bytes], toxic: np.ndarray) -> list[dict[str, int]]:
    """Runs of toxic words as code point offsets."""
    folded, at, read, points, out = text.translate(_FOLD), 0, 0, 0, []
    for i, word in enumerate(words):
        start = folded.index(word, at)
        at = start + len(word)
        if toxic[i]:
            points, read = points + len(text[read:start].decode()), start
            begin = points
            points, read = points + len(text[read:at].decode()), at
            if i and toxic[i - 1]:
                out[-1]["end"] = points
            else:
                out.append({"start": begin, "end": points})
    return out


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``documents``: doc_id, held_out, score, predicted and spans.

    ``score``, from 0 to 1, is higher the likelier the toxic label is 1;
    ``predicted`` is 1 from ACCEPTED_SCORE on. ``spans`` holds start and end of
    each toxic passage. Null and empty texts, and texts without letters, score
    0 and have no spans.
    """
    tag = F.arrow_udf(tag_texts(train(documents, labels)), "struct<score double, spans array<struct<start bigint, end bigint>>>")
    hidden = held_out(F.col("doc_id"), HELD_OUT_FOLDS, HELD_OUT_FOLD).alias("held_out")
    found = documents.select("doc_id", hidden, tag(F.col("text").cast("string")).alias("found"))
    predicted = (F.col("found.score") >= ACCEPTED_SCORE).cast("int").alias("predicted")
    return found.select("doc_id", "held_out", "found.score", predicted, "found.spans")


def toxicity_from_store(spark: SparkSession, store: str) -> DataFrame:
    """Toxicity of the stored documents, learned from the stored labels."""
    return toxicity_scores(*(spark.read.parquet(f"{store}/{t}.parquet") for t in ("documents", "labels")))
