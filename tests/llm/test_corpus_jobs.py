"""Corpus jobs on small made-up rows, against brute force, round trips and known answers."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import (
    links,
    main_text,
    mixture,
    near_documents,
    nearest,
    packing,
    private_data,
    quality_model,
    quality_rules,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: An extra column whose name some job also uses inside.
SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, key string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: near and exact copies, nulls, blanks, repeated rows and a long text."""
    rng = random.Random(1)
    base = prose(rng, 120)
    texts = [base, base, base.upper()]
    for _ in range(25):
        words = base.split()
        for _ in range(rng.randint(1, 8)):
            words[rng.randrange(120)] = prose(rng, 1)
        texts.append(" ".join(words))
    texts += [prose(rng, rng.randint(1, 90)) for _ in range(40)] + ["one two", "one  two\n", "", None, " \t\n", prose(rng, 5000)]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", len(t or ""), "x") for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no id here at all", "s1", 1, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_components(rows, size, percent):
    sets = {}
    for r in rows:
        words = WORD.findall((r.text or "").translate({c: c + 32 for c in range(65, 91)}))
        if words and r.doc_id is not None:
            sets[r.doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}
    parent = {r.doc_id: r.doc_id for r in rows if r.doc_id is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: root(d) for d in parent}


def test_near_duplicates_match_brute_force(documents):
    found = near_documents.near_duplicate_groups(documents, shingle_words=4).collect()
    expected = brute_components(documents.collect(), 4, 80)
    assert len(found) == documents.count()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)


def test_copies_edited_around_the_threshold_match_brute_force(spark):
    words = [f"w{i}" for i in range(120)]
    texts = []
    for copy in range(60):
        text = list(words)
        for edit in range(copy % 12):
            text[(7 * copy + 10 * edit) % 120] = f"x{copy}y{edit}"
        texts.append(" ".join(text))
    docs = spark.createDataFrame([(i, t, "s", 0, "x") for i, t in enumerate(texts)], SCHEMA)
    found = near_documents.near_duplicate_groups(docs, shingle_words=4).collect()
    expected = brute_components(docs.collect(), 4, 80)
    assert 1 < len(set(expected.values())) < 60
    assert {r.doc_id: r.component_id for r in found} == expected


def test_parities_differ_in_no_more_places_than_the_sets():
    rng = np.random.default_rng(3)
    for size in (1, 50, 5000):
        a = rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
        b = np.unique(np.concatenate([a[: size * 4 // 5], rng.integers(0, 1 << 63, size // 5, np.uint64)]))
        differ = near_documents._parities(a) ^ near_documents._parities(b)
        assert sum(int(x).bit_count() for x in differ.view(np.uint64)) <= len(np.setxor1d(a, b))


def test_parts_hold_whole_buckets_and_all_of_them(spark):
    postings = spark.range(4000).select(F.expr("id % 1000 AS key"), "id")
    parts = [part.collect() for part in links.bucket_parts(postings, 4)]
    assert sorted(r.id for part in parts for r in part) == list(range(4000))
    assert sum(len({r.key for r in part}) for part in parts) == 1000
    assert max(map(len, parts)) < 1400


def test_packing_keeps_every_word_once(documents, nothing):
    sequences = packing.pack_documents(documents, capacity=300).collect()
    pieces = [p for s in sequences for p in s.pieces]
    assert all(s.n_words == sum(p.n_words for p in s.pieces) <= 300 for s in sequences)
    assert all(len({p.source for p in s.pieces}) == len(s.pieces) for s in sequences)
    words = lambda texts: Counter(w for t in texts for w in WORD.findall(t or ""))
    assert words(p.text for p in pieces) == words(r.text for r in documents.collect())
    assert packing.pack_documents(nothing).count() == 0


def test_best_fit_takes_the_tightest_compatible_sequence():
    # Room is left of 4 and 5; the last piece fits the tighter one unless that holds its source.
    assert packing.pack([6, 5, 4], ["a", "b", "c"], [1, 2, 3], 10) == [0, 1, 0]
    assert packing.pack([6, 5, 4], ["a", "b", "a"], [1, 2, 3], 10) == [0, 1, 1]
    assert packing.pack([6, 5, 4], ["a", "b", "c"], [1, 2, 1], 10) == [0, 1, 1]


def test_mixture_meets_targets_and_deals_each_copy_once(spark, documents, nothing):
    rng = random.Random(2)
    rows = [(i, f"s{min(i % 7, 3)}" if i % 11 else None, rng.randint(0, 400)) for i in range(4000)]
    found = mixture.mixed_rows(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).collect()
    taken, target = Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r["size"] * len(r.shards) <= 3 * r["size"]
    assert sum(target.values()) == pytest.approx(sum(r[2] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 400 for s in target)
    assert mixture.mix(documents).columns == documents.columns
    assert mixture.mix(nothing).count() == 0


def test_mix_repeats_documents_as_planned_and_shuffles_texts_once(spark, capsys):
    rows = [(i, f"text {i} " * (i % 50), f"s{i % 3}" if i % 11 else None) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    sizes = [(i, source, len(text.split())) for i, text, source in rows]
    planned = mixture.mixed_rows(spark.createDataFrame(sizes, "doc_id bigint, source string, size bigint")).collect()
    mixed = mixture.mix(documents)
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.shards) for r in planned if r.shards})
    mixture.mix(documents).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_split_quotas_sum_to_what_was_given(spark):
    quotas = spark.createDataFrame([(1, 50), (2, 7), (3, 0)], "rank int, quota bigint")
    found = mixture.split_quotas(quotas, 5).collect()
    sums, shards = Counter(), Counter()
    for r in found:
        sums[r["rank"]] += r.quota
        shards[r.shard] += r.quota
    assert sums == {1: 50, 2: 7} and set(shards) == set(range(5)) and max(shards.values()) - min(shards.values()) <= 2


def test_nearest_vectors_reach_the_required_recall(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    x[100:160] = x[100]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = x @ x[q]
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-round(scores[i], 9), i))[:20]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits >= 0.9 * 600
    assert nearest.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_are_as_many_as_asked_for_when_lengths_differ_much(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[1] *= 100
    # All others lie far from these queries, in whatever cell they are.
    x[2:390, 0] = 5 + abs(x[2:390, 0])
    x[390:] = -x[2:12]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = nearest.nearest_vectors(vectors, F.col("vec_id") >= 380).collect()
    assert Counter(r.query_id for r in found) == {i: 20 for i in range(380, 400)}
    few = nearest.nearest_vectors(vectors.where("vec_id >= 385"), F.col("vec_id") >= 380).collect()
    assert Counter(r.query_id for r in few) == {i: 14 for i in range(385, 400)}


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav><div class="cookie notice">We
    use cookies</div><article><h1>Head &amp; tail</h1><script>var t="</p>";</script><p>One <b>two</b>\n three<br>four.<div class="ad">Buy
    </div><p>Short.</article><div id="comments"><p>A reader says something long enough to look like text of its own.</p></div><footer>&copy; x"""
    assert main_text.main_text(page) == "Head & tail\n\nOne two three four.\n\nShort."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p>") == ""
    plain = "<body><ul><li><a href=a>Home</a><li><a href=b>News</a></ul><p>" + "Long text. " * 20 + "</p><p>End.</p></body>"
    assert main_text.main_text(plain) == ("Long text. " * 20).strip() + "\n\nEnd."


def test_main_text_of_unmarked_pages_keeps_short_blocks_at_both_ends():
    long = "Long text. " * 20
    blocks = ["A heading", "By someone", long.strip(), "Short one.", '<a href="x">All of this is a link</a>', "Short two."]
    body = "".join(f"<div>{b}</div>\n" for b in blocks)
    wanted = "\n\n".join(re.sub("<.*?>", "", b) for b in blocks)
    assert main_text.main_text(body) == wanted
    around = f"<p>My site</p><nav><a href=a>Home</a></nav>{body}<div class=sidebar>{long}</div><p>All rights reserved</p>"
    assert main_text.main_text(around) == wanted
    links = "<div><a href=a>Home</a> <a href=b>News</a> <a href=c>About</a></div>"
    assert main_text.main_text(links + body + links) == wanted
    assert main_text.main_text(body.replace("<div>Short one", "<div class=ad>Buy</div><div>Short one")) == wanted


@pytest.mark.parametrize(
    "around",
    [
        '<div class="wrapper has-sidebar"><article>{}</article></div>',
        '<div class="content-sidebar-wrap"><main>{}</main></div>',
        '<div id="page" class="site header-fixed"><article>{}</article></div>',
        '<article><h1>Title</h1><div id="social-science">{}</div></article>',
    ],
)
def test_main_text_keeps_articles_in_elements_named_after_a_part_of_the_page(around):
    body = "<p>Long text that the page is about.</p><div class='share-buttons'>Share this</div><p>End.</p>"
    comments = "<div id='comments'><article>A reader's comment that is longer than all of the text above it, and then some.</article></div>"
    title = "Title\n\n" if "<h1>" in around else ""
    assert main_text.main_text(around.format(body) + comments) == f"{title}Long text that the page is about.\n\nEnd."


def test_main_texts_of_null_empty_and_repeated_rows(spark):
    rows = [(1, "a", "<article>One</article>"), (1, "a", "<article>One</article>"), (2, None, None), (None, "b", ""), (3, "c", "<p>Plain")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = sorted(main_text.main_texts(pages).collect(), key=str)
    wanted = [(1, "a", "One", 3), (1, "a", "One", 3), (2, None, "", 0), (None, "b", "", 0), (3, "c", "Plain", 5)]
    assert [tuple(r) for r in found] == sorted(wanted, key=lambda r: f"Row(page_id={r[0]}, url={r[1]!r}")
    assert main_text.main_texts(pages.limit(0)).count() == 0


def test_rules_count_repeated_words_as_brute_force(documents, nothing):
    found = quality_rules.apply_quality_rules(documents.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    for r in found:
        words = WORD.findall(texts[r.doc_id] or "")
        places = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
    assert quality_rules.apply_quality_rules(nothing).count() == 0


def test_private_data_by_form(documents, nothing):
    # Made-up addresses and numbers.
    text = "a.b@c.de x@y +1 (544) 555-8128, 1.2.3.4 or 1.2.3.400, 4111 1111 1111 1111 or 4111111111111112"
    spans = [(k, text[a:b]) for k, a, b in private_data.find_private_data(text)]
    assert spans == [("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (544) 555-8128")]
    assert private_data.private_data_report(documents).count() == documents.count()
    assert private_data.private_data_report(nothing).count() == 0


def test_terms_that_reveal_an_address_are_marked(spark):
    rng = random.Random(4)
    texts = [f"{prose(rng, 9)} zanzibarist {prose(rng, 2)} me@example.com {prose(rng, 9)}" for _ in range(6)]
    texts += [prose(rng, 20) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "s", 0, "x") for i, t in enumerate(texts)], SCHEMA)
    masked = {r.doc_id: r.text for r in private_data.sanitised(docs).collect()}
    assert all("zanzibarist" not in masked[i] and "<email>" in masked[i] for i in range(6))
    assert all(masked[i] == texts[i] for i in range(6, 66))


def test_terms_far_from_an_address_of_few_documents_are_marked(spark):
    """Made-up address in two documents, with a word that is nowhere else at their other end."""
    rng = random.Random(8)
    common = [prose(rng, 1) for _ in range(40)]
    texts = [f"zanzibarist {' '.join(rng.choices(common, k=60))} me@example.com" for _ in range(2)]
    texts += [" ".join(rng.choices(common, k=60)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "s", 0, "x") for i, t in enumerate(texts)], SCHEMA)
    masked = {r.doc_id: r.text for r in private_data.sanitised(docs).collect()}
    expected = [t.replace("zanzibarist", "").replace("me@example.com", "<email>") for t in texts]
    assert masked == dict(enumerate(expected))


@pytest.mark.parametrize("job, label, least", [(quality_model.quality_scores, "quality", 0.97), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, documents, nothing, job, label, least):
    stored, labels = (spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = job(stored, labels).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least
    found = job(documents, labels)
    assert found.count() == documents.count() and found.where("score is null or score < 0 or score > 1").count() == 0
    assert job(nothing, labels).count() == 0


def test_messages_match_the_plain_recursion():
    rng = np.random.default_rng(5)
    own, trans = rng.uniform(0.1, 3, 700), rng.uniform(0.5, 2, (2, 2))
    first = rng.random(700) < 0.01
    first[0] = True
    forward, _ = toxicity.messages(own, first, trans)
    odds = 0.0
    for i in range(700):
        odds = own[i] if first[i] else own[i] * (trans[0, 1] + trans[1, 1] * odds) / (trans[0, 0] + trans[1, 0] * odds)
        assert forward[i] == pytest.approx(odds)


def test_texts_without_copies_are_not_shuffled(spark):
    rows = spark.createDataFrame([(i, f"made-up text {i}") for i in range(50)], "key bigint, text string")
    once = private_data._without_copies(rows.union(rows.where("key < 5")))
    assert sorted(r.key for r in once.collect()) == list(range(50))
    # Only the texts of repeated keys pass through an aggregate, all others through a filter.
    plan = private_data._without_copies(rows).where("key >= 0")._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti, BuildRight" in plan
