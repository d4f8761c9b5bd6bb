"""Documents packed into training sequences by conflict-constrained best fit.

A sequence has room for a fixed number of words and holds no two documents of
one source, nor two of one group of duplicates. Open sequences are ordered by
the room they have left, and each carries the sources and groups it holds as
bits. A document, longest first, goes to the tightest sequence that has room
and no conflict: the search starts at its length and moves on to the next
roomier sequences until one fits, and opens a new one if none does.

Documents longer than a sequence fill whole ones by themselves; only their
remainder looks for company. Batches of documents, random but of even size,
are packed side by side.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.text import WORD

CAPACITY = 2_048
#: Words packed by one task at a time, on average.
BATCH_WORDS = 1 << 19


def pack(sizes: list[int], sources: list[int], groups: list[int], capacity: int) -> list[int]:
    """Sequence number for each document, given its size (at most ``capacity``), source and group."""
    alike = [g for g, n in Counter(groups).items() if n > 1]
    bit = {name: 1 << i for i, name in enumerate([*(("s", s) for s in set(sources)), *(("g", g) for g in alike)])}
    bins: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    #: What all sequences with a certain room hold: a conflict with it rules out all of them at once.
    common = [0] * (capacity + 1)
    rooms: list[int] = []
    out, used = [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        held = bit["s", sources[i]] | bit.get(("g", groups[i]), 0)
        room, number, mask = capacity, used, 0
        for place in range(bisect_left(rooms, sizes[i]), len(rooms)):
            tried = rooms[place]
            if common[tried] & held:
                continue
            at = next((k for k, (m, _) in enumerate(bins[tried]) if not m & held), None)
            if at is not None:
                room, (mask, number) = tried, bins[tried].pop(at)
                if not bins[tried]:
                    rooms.pop(place)
                break
        used += number == used
        out[i] = number
        left = room - sizes[i]
        if left:
            if not bins[left]:
                insort(rooms, left)
                common[left] = -1
            bins[left].append((mask | held, number))
            common[left] &= mask | held
    return out


def _pieces(text: str, capacity: int) -> list[tuple[int, int, str]]:
    """First word, number of words and text of each piece of at most ``capacity`` words."""
    places = [m.span() for m in re.finditer(WORD, text)]
    if len(places) <= capacity:
        return [(0, len(places), text)] if places else []
    return [
        (i, len(part), text[part[0][0] : part[-1][1]])
        for i in range(0, len(places), capacity)
        for part in [places[i : i + capacity]]
    ]


_SEQUENCE = (
    "sequence_id string, n_words bigint, "
    "pieces array<struct<doc_id bigint, source string, first_word bigint, n_words bigint, text string>>"
)


def _pack_batch(capacity: int):
    def pack_batch(batch: pd.DataFrame) -> pd.DataFrame:
        rows = [
            (None if pd.isna(doc_id) else int(doc_id), source, group, *piece)
            for doc_id, source, group, text in zip(batch["doc_id"], batch["source"], batch["grp"], batch["text"])
            for piece in _pieces(text, capacity)
        ]
        rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[3], r[5]))
        numbers = pack([r[4] for r in rows], [r[1] for r in rows], [r[2] for r in rows], capacity)
        bins: dict[int, list[dict]] = {}
        for number, (doc_id, source, _, first, size, text) in zip(numbers, rows):
            bins.setdefault(number, []).append(
                {"doc_id": doc_id, "source": source, "first_word": first, "n_words": size, "text": text}
            )
        name = batch["batch"].iloc[0]
        return pd.DataFrame(
            {
                "sequence_id": [f"{name}-{n}" for n in bins],
                "n_words": [sum(p["n_words"] for p in pieces) for pieces in bins.values()],
                "pieces": list(bins.values()),
            }
        )

    return pack_batch


def pack_documents(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``documents`` (doc_id, text, source) into sequences of at most ``capacity`` words.

    Returns one row per sequence: ``sequence_id``, ``n_words``, and ``pieces``,
    an array of (doc_id, source, first_word, n_words, text), where long
    documents are cut between words. Every word of every document is in exactly
    one piece. Texts without words, or null, are in none. Documents whose words
    are equal, letter case aside, form one group of duplicates. A null source
    is a source like others.
    """
    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), text.alias("text"))
    rows = rows.where(F.col("text").rlike(WORD))
    # About six bytes a word; only the number of batches depends on it.
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    batches = max(1, round(size / 6 / BATCH_WORDS))
    group = F.xxhash64(F.regexp_replace(F.lower(F.trim("text")), r"\s+", " "))
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches))
    return (
        rows.withColumn("grp", group)
        .withColumn("batch", batch)
        .groupBy("batch")
        .applyInPandas(_pack_batch(capacity), _SEQUENCE)
    )


def packed_from_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored documents packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{store}/documents.parquet"))
