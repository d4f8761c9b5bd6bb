"""Vector codes, lexical search and licence notices on small made-up rows, against brute force."""

import math
import random
import re

import numpy as np
import pytest

from basketry.llm import lexical_search, licences, vector_codes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}
DOCUMENTS = "doc_id bigint, text string, words string, score string"
VECTORS = "vec_id bigint, embedding array<float>, label int, code string"


def terms(text):
    return TERM.findall((text or "").translate(SMALL))


# ------------------------------------------------------------- vector codes


def brute_codes(vectors, parts, entries, rounds):
    """Code and error of each of ``vectors`` (rows of whole numbers, by id), measuring every entry."""
    cut = np.split(vectors, parts, axis=1)
    books = [c[:entries].copy() for c in cut]

    def assign():
        away = [((c[:, None] - b[None]) ** 2).sum(2) for c, b in zip(cut, books)]
        return [a.argmin(1) for a in away], sum(a.min(1) for a in away)

    for _ in range(rounds):
        for c, b, own in zip(cut, books, assign()[0]):
            for e in set(own.tolist()):
                b[e] = c[own == e].sum(0) // (own == e).sum()
    index, error = assign()
    return [bytes(i).hex() for i in np.stack(index, 1).astype(np.uint8)], error.tolist()


def test_vector_codes_match_brute_force(spark):
    """Equal vectors, ties, rows out of order and vectors that can't be coded."""
    rng = np.random.default_rng(3)
    values = (rng.normal(size=(90, 8)) * 2).round(1)
    values[70:80] = values[3]
    values[80] = 1000
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(values)]
    odd = [(-3, None, 1, "x"), (-2, [1.0] * 7 + [None], 1, "x"), (-1, [math.inf] * 8, 1, "x"), (200, [1.0] * 4, 1, "x"), (201, [], 1, "x")]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows + odd, VECTORS).repartition(4)
    codes, books = vector_codes.vector_codes(table, parts=2, entries=20, rounds=3)
    found = sorted((r.vec_id, r.code, r.error) for r in codes.collect())
    scaled = np.floor(1024 * values.astype(np.float32).astype(float)).astype(np.int64)
    code, error = brute_codes(scaled, 2, 20, 3)
    assert found == list(zip(range(90), code, error))
    assert [b.shape for b in books] == [(20, 4)] * 2


def test_nearest_entry_doesnt_depend_on_where_the_search_begins():
    rng = np.random.default_rng(5)
    entries, points = rng.integers(-9, 9, (70, 3)), rng.integers(-12, 12, (300, 3))
    away = ((points[:, None] - entries[None]) ** 2).sum(2)
    for radius in (0, 1, 7, 1000):
        index, distance = vector_codes.Slices(entries).nearest(points, radius)
        assert (index == away.argmin(1)).all() and (distance == away.min(1)).all()


def test_vector_codes_of_nothing_and_of_repeated_rows(spark):
    assert vector_codes.vector_code_report(spark.createDataFrame([], VECTORS)).collect() == []
    twice = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0], None, "x")] * 2 + [(None, [1.0, 2.0, 3.0, 5.0], 7, "x")], VECTORS)
    found = vector_codes.vector_code_report(twice).collect()
    # The only entry of the last part lies at floor((4096 + 4096 + 5120) / 3) = 4437.
    near, far = (4437 - 4096) ** 2, (5120 - 4437) ** 2
    assert sorted((r.error, r.label_error) for r in found) == [(near, 2 * near), (near, 2 * near), (far, far)]
    with pytest.raises(ValueError):
        vector_codes.vector_codes(twice, parts=3)


# ----------------------------------------------------------- lexical search


def brute_ranking(documents, query, k):
    counted = [(r.doc_id, terms(r.text)) for r in documents if terms(r.text)]
    n_documents, length = len(counted), sum(len(t) for _, t in counted)
    scores = []
    for doc_id, own in counted:
        m, score = 50 + (50 * len(own) * n_documents) // length, 0
        for t in set(query) & set(own):
            df = sum(t in other for _, other in counted)
            weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
            score += weight * ((10**9 * own.count(t)) // (1000 * own.count(t) + 20 * m))
        if score > 0 and doc_id is not None:
            scores.append((-score, doc_id))
    return [(rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts of a skewed vocabulary: copies, blanks, nulls, a long text and one without an id."""
    rng = random.Random(7)
    words = ["of", "The", "ñu", "a1", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(150)]
    texts += [texts[0]] * 20 + ["", None, " .,; ", "w9 " * 30_000]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4], (None, "w59 w58 w57", "x", "y")], DOCUMENTS).repartition(5)


def test_ranking_matches_brute_force(spark, corpus):
    rng = random.Random(8)
    queries = [(i, " ".join(rng.choices(["of", "the", "Ñu", *(f"W{i}" for i in range(60))], k=rng.randint(1, 15)))) for i in range(30)]
    queries += [(30, "w1 w2"), (30, "w3"), (31, ""), (32, None), (33, "unheard"), (None, "w1")]
    table = spark.createDataFrame([(*q, "x") for q in queries], "item_id bigint, text string, rank string")
    found = {}
    for r in lexical_search.lexical_search(corpus, table, results=10).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    documents = corpus.collect()
    for item in range(34):
        query = [t for i, text in queries if i == item for t in terms(text)]
        assert found.get(item, []) == brute_ranking(documents, query, 10), item
    assert None not in found


def test_bounds_of_pairs_are_tighter_and_safe():
    """Two terms that never meet in one document add no more together than the larger of them."""
    documents, numbers, impacts = np.array([0, 1, 2, 2]), np.array([0, 1, 2, 0]), np.array([50, 60, 70, 1])
    block = lexical_search.Block(documents, numbers, impacts, 3, {(0, 1)})
    assert block.bounds([0, 1, 2]) == [0, 50, 60, 130]
    found, scores = block.search([0, 1, 2], 2, 1)
    assert dict(zip(found.tolist(), scores.tolist())) == {1: 60, 2: 71}


def test_search_of_nothing(spark, corpus):
    queries = spark.createDataFrame([(1, "w1")], "item_id bigint, text string")
    assert lexical_search.lexical_search(corpus.limit(0), queries).collect() == []
    assert lexical_search.lexical_search(corpus, queries.limit(0)).collect() == []


# ----------------------------------------------------------------- licences


def brute_phrases(text):
    words = terms(text)
    places = [
        (i, label)
        for phrase, label in licences.PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_match_brute_force_and_notices_are_found(spark):
    """Made-up texts around real licence wordings."""
    mit = "Permission is hereby granted, free of charge, to every person obtaining one copy of this software"
    texts = {
        "Some prose.\nReleased under the MIT License.": "mit",
        mit: "mit",
        "kommt mit der Software, under no licence at all": "",
        "CC-BY! cc by, and ALL rights  reserved; all rights reserved": "cc-by,reserved",
        "under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "general public licenses": "",
        "the license of the public is general": "",
        "Licensed under the Apache License, Version 2.0" + " filler words" * 40_000 + " cc by": "apache-2.0,cc-by",
        "": "",
        " .-, ": "",
        "ñcc by ccñ by cc": "",
        None: "",
    }
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + [rows[3], (None, "cc by", "x", "y")], DOCUMENTS)
    found = licences.licence_report(table).collect()
    expected = sorted(((i, *brute_phrases(t)) for i, t, *_ in [*rows, rows[3]]), key=str)
    base = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found if r.doc_id is not None]
    assert sorted(base, key=str) == expected
    labels = {r.doc_id: r.labels for r in found}
    assert [labels[i] for i in range(len(texts))] == list(texts.values())
    assert all((r.score > 0) == (r.labels != "") and 0 <= r.score <= 1 for r in found)


def test_licences_of_nothing(spark):
    assert licences.licence_report(spark.createDataFrame([], DOCUMENTS)).collect() == []
