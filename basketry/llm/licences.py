"""Licence notices in texts, found by where their rarest words stand.

Two things are reported. Set phrases such as "all rights reserved" are found wherever
their words stand together. Whole notices are also found if some of their words are missing
or replaced: an index holds the words of each notice that the fewest documents have, with
their positions. Words of a text that stand in the index are looked up, and where
several are as far apart as in a notice, the notice begins at one and the same
place for each of them. A notice found so counts if the text also has its key phrases,
without which it would be another licence.

Each text is judged in its own row; only the counts of index words are gathered.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that are licences, or reserve rights, by themselves.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Licence, its notice, and phrases that have to be there. Wordings are those that the licences' publishers recommend.
NOTICES = [
    ("agpl", "licensed under the GNU Affero General Public License", ["affero general public license"]),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache license", "2 0"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ["redistribution and use", "are permitted"]),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ["creative commons attribution"]),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ["attribution noncommercial"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ["attribution sharealike"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", ["general public license version 2"]),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", ["general public license version 3"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ["without fee is hereby granted"]),
    ("lgpl", "licensed under the GNU Lesser General Public License", ["lesser general public license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["hereby granted free of charge"]),
    ("mit", "Released under the MIT License", ["mit license"]),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license"]),
    ("unlicense", "This is free and unencumbered software released into the public domain", ["released into the public domain"]),
]

#: The index holds the rarest quarter of a notice's words, but so many at least; this share of them has to stand in place.
LEAST_INDEXED, SHARE_IN_PLACE = 3, 0.6

#: Runs of ASCII characters other than letters and figures, in lower-cased text.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A place is where a notice begins times NUMBERS plus its number; notices may begin before the text does.
NUMBERS, BEFORE_TEXT = 64, 1_000


def _words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _with_words(documents: DataFrame) -> DataFrame:
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    words = F.array_remove(F.split(text, SEPARATORS), "")
    # Generated, so that later steps use the words instead of splitting the text again.
    return documents.select("doc_id", F.explode_outer(F.array(words)).alias("words"))


def notice_index(texts: DataFrame) -> dict[str, list[tuple[int, int]]]:
    """Number of the notice and position for each indexed word, by how many of ``texts`` (words) have it."""
    notices = [_words(notice) for _, notice, _ in NOTICES]
    known = F.array(*map(F.lit, sorted({w for n in notices for w in n})))
    held = texts.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in held.collect()}
    index: dict[str, list[tuple[int, int]]] = {}
    for number, words in enumerate(notices):
        # Words that no text has would take places in the index and find nothing.
        rarest = sorted(set(words), key=lambda w: (w not in frequency, frequency.get(w, 0), -len(w), w))
        for word in rarest[: max(LEAST_INDEXED, len(words) // 4)]:
            index.setdefault(word, []).extend((number, i) for i, w in enumerate(words) if w == word)
    return index


def _phrase_places(phrase: str) -> Column:
    """Positions of the words at which ``phrase`` begins."""
    words = phrase.split()
    here = lambda i: reduce(and_, (F.get("words", i + k) == w for k, w in enumerate(words)))
    present = reduce(and_, (F.array_contains("words", w) for w in words))
    every = F.sequence(F.lit(0), F.size("words") - 1)
    return F.when(present, F.filter(every, here)).otherwise(F.array().cast("array<int>"))


def _notice_places(index: dict[str, list[tuple[int, int]]]) -> Column:
    """Where each indexed word says that a notice begins, sorted, so that words that agree stand together."""
    begins = {w: [number - NUMBERS * (i - BEFORE_TEXT) for number, i in places] for w, places in index.items()}
    indexed = F.array(*map(F.lit, begins))
    at_word = F.map_from_arrays(indexed, F.array(*(F.array(*map(F.lit, b)).cast("array<bigint>") for b in begins.values())))
    found = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: x.w.isin(*begins))
    places = F.transform(found, lambda x: F.transform(F.element_at(at_word, x.w), lambda b: b + NUMBERS * x.i))
    return F.when(F.arrays_overlap("words", indexed), F.sort_array(F.flatten(places)))


def _most_in_place() -> Column:
    """For each notice the most indexed words that agree on one beginning."""
    none = F.array_repeat(F.lit(0), len(NOTICES))
    start = F.struct(F.lit(-1).cast("bigint").alias("place"), F.lit(0).alias("run"), none.alias("most"))

    def count(state: Column, place: Column) -> Column:
        run = F.when(state.place == place, state.run + 1).otherwise(1)
        longer = F.transform(state.most, lambda m, i: F.when(i == place % NUMBERS, F.greatest(m, run)).otherwise(m))
        return F.struct(place.alias("place"), run.alias("run"), longer.alias("most"))

    return F.aggregate("places", start, count, lambda state: state.most)


def licences(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices in each row of ``documents`` (doc_id, text; other columns are ignored).

    Returns doc_id, ``n_words``, ``phrases``, an array of label and word positions for each of
    PHRASES, and ``notices``, an array of label and the share of its indexed words in place, for each
    notice found. Null texts count as empty. The index is built from all rows, which are read twice.
    """
    texts = _with_words(documents)
    index = notice_index(texts)
    indexed = [len({w for w, places in index.items() for n, _ in places if n == number}) for number in range(len(NOTICES))]
    phrases = [F.struct(F.lit(label).alias("label"), _phrase_places(p).alias("places")) for p, label in PHRASES.items()]
    plain = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))

    def notice(number: int) -> Column:
        label, _, needed = NOTICES[number]
        share = F.get("most", F.lit(number)) / indexed[number]
        verified = reduce(and_, (F.contains(plain, F.lit(f" {p} ")) for p in needed))
        return F.when((share >= SHARE_IN_PLACE) & verified, F.struct(F.lit(label).alias("label"), share.alias("share")))

    return (
        texts.select("*", F.array(*phrases).alias("phrases"), _notice_places(index).alias("places"))
        .withColumn("most", _most_in_place())
        .select(
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            "phrases",
            F.when(F.col("most").isNull(), F.array().cast("array<struct<label string, share double>>"))
            .otherwise(F.array_compact(F.array(*map(notice, range(len(NOTICES)))))).alias("notices"),
        )
    )


def licence_report(documents: DataFrame) -> DataFrame:
    """Number and places of licence phrases in each document, and the labels of these and of whole notices.

    ``score`` is 1 if there is a phrase, and else the largest share of a notice's indexed words in place.
    """
    found = licences(documents).withColumn("at", F.flatten("phrases.places"))
    base = F.transform(F.filter("phrases", lambda p: F.size(p.places) > 0), lambda p: p.label)
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("at").cast("bigint").alias("n_base"),
        F.array_min("at").cast("bigint").alias("first_word"),
        F.array_max("at").cast("bigint").alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, "notices.label")).alias("labels"),
        F.when(F.size("at") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )


def licences_from_store(spark: SparkSession, store: str) -> DataFrame:
    """Licence phrases and notices in the stored documents."""
    return licence_report(spark.read.parquet(f"{store}/documents.parquet"))
