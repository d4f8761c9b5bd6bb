"""Personal data in texts, and the words that would still reveal it.

Addresses and numbers are found by their form. Masking them is not enough if
other words of their documents occur with them only: by corpus counts, a term
reveals an entity as strongly as their pointwise mutual information, and fully
when that equals the entity's own information content. Terms that reveal more
than a set share of it are marked too, in the documents that mention the entity.

Few documents are weak evidence. So a term counts as if it were also in some
more documents, which mention the entity as often as the corpus does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.text import written

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
LEAST_TERM_LENGTH = 4
#: Share of an entity's information content from which a term reveals it.
DISCLOSURE = 0.9
#: Documents of average content that each term is also counted in.
PRIOR_DOCUMENTS = 1.0

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_TERM = re.compile(r"[^\W\d_]+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Goes from one @ to the next, as every address has one right after its first part."""
    end, at = 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_private_data(text: str) -> list[Span]:
    """Kind, start and end of each entity, by kind, then place; places count code points."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _entities(text: str, spans: list[Span]) -> list[int]:
    """A number for each different entity."""
    return sorted({xxhash.xxh64_intdigest(f"{kind}:{text[a:b].lower()}") - (1 << 63) for kind, a, b in spans})


def _terms_beside(text: str, spans: list[Span]) -> list[str]:
    """Different terms of a text with entities, other than the parts of these."""
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        parts.append(text[at:start])
        at = max(at, end)
    rest = " ".join((*parts, text[at:])) if spans else ""
    return sorted({t for t in _TERM.findall(rest.lower()) if len(t) >= LEAST_TERM_LENGTH})


_SPANS = "array<struct<kind string, start bigint, end bigint>>"
_FOUND = f"struct<spans {_SPANS}, entities array<bigint>, terms array<string>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _as_rows(spans: list[Span]) -> list[dict]:
    return [{"kind": k, "start": a, "end": b} for k, a, b in spans]


def _find(texts: pa.Array) -> pa.Array:
    spans, entities, terms = [], [], []
    for text in texts:
        text = text.as_py() or ""
        found = find_private_data(text)
        spans.append(_as_rows(found))
        entities.append(_entities(text, found))
        terms.append(_terms_beside(text, found))
    return pa.StructArray.from_arrays(
        [pa.array(spans, _SPAN_TYPE), pa.array(entities, pa.list_(pa.int64())), pa.array(terms, pa.list_(pa.string()))],
        names=["spans", "entities", "terms"],
    )


def _find_terms(texts: pa.Array, terms: pa.Array) -> pa.Array:
    out = []
    for text, wanted in zip(texts, terms):
        wanted = set(wanted.as_py())
        out.append(_as_rows([(TERM, *m.span()) for m in _TERM.finditer(text.as_py()) if m[0].lower() in wanted]))
    return pa.array(out, _SPAN_TYPE)


def _masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts with entities generalised to their kind and revealing terms removed."""
    out = []
    for text, found in zip(texts, spans):
        text, parts, at = text.as_py(), [], 0
        for s in sorted(found.as_py() or [], key=lambda s: (s["start"], -s["end"])):
            if text is not None and s["start"] >= at:
                parts += [text[at : s["start"]], "" if s["kind"] == TERM else f"<{s['kind']}>"]
            at = max(at, s["end"])
        out.append(text if text is None else "".join(parts) + text[at:])
    return pa.array(out, pa.string())


def _without_copies(texts: DataFrame) -> DataFrame:
    """One row of each ``key``. Only the keys are shuffled, and the texts of those that repeat."""
    repeated = written(texts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    once = texts.join(repeated, "key", "left_anti")
    return once.unionByName(texts.join(repeated, "key", "left_semi").dropDuplicates(["key"]))


def revealing_terms(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Pairs (entity, term) whose term reveals the entity.

    ``texts`` (key, text) is the whole corpus; ``mentions`` (key, entities,
    terms) holds the entities of each document that has any, and its terms.
    """
    each = mentions.select("key", F.explode("entities").alias("entity"), "terms")
    holders = each.groupBy("entity").agg(F.count("*").alias("with_entity"))
    together = each.select("entity", F.explode("terms").alias("term")).groupBy("entity", "term").agg(F.count("*").alias("together"))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    with_term = (
        _without_copies(texts)
        .select(F.explode(words).alias("term"))
        .where(F.length("term") >= LEAST_TERM_LENGTH)
        .groupBy(F.xxhash64("term").alias("number"))
        .agg(F.count("*").alias("with_term"))
    )
    total = F.lit(float(max(texts.select("key").distinct().count(), 1)))
    share = F.col("with_entity") / total
    seen = (F.col("together") + PRIOR_DOCUMENTS * share) / (F.greatest("together", "with_term") + PRIOR_DOCUMENTS)
    return (
        together.join(holders, "entity")
        .withColumn("number", F.xxhash64("term"))
        .join(with_term, "number")
        .where(F.log(seen) - F.log(share) >= -DISCLOSURE * F.log(share))
        .select("entity", "term")
    )


def private_spans(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) with ``key``, a number for the row, and ``found``, all its spans.

    Null texts count as empty.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    # Texts with entities are kept beside them, so that they needn't be looked up among all others again.
    found = written(
        texts.select("doc_id", "key", "text", F.arrow_udf(_find, _FOUND)("text").alias("f"))
        .select("doc_id", "key", "f.*", F.when(F.size("f.entities") > 0, F.col("text")).alias("text"))
    )
    mentions = written(found.where(F.size("entities") > 0).select("key", "entities", "terms", "text").dropDuplicates(["key"]))
    terms = revealing_terms(texts.select("key", "text"), mentions)
    wanted = (
        mentions.select("key", F.explode("entities").alias("entity"), F.col("terms").alias("own"))
        .join(terms, "entity")
        .where(F.array_contains("own", F.col("term")))
        .groupBy("key")
        .agg(F.collect_set("term").alias("terms"))
    )
    added = mentions.select("key", "text").join(wanted, "key").select("key", F.arrow_udf(_find_terms, _SPANS)("text", "terms").alias("added"))
    spans = F.concat("spans", F.coalesce("added", F.array().cast(_SPANS)))
    return found.join(added, "key", "left").select("doc_id", "key", "spans", spans.alias("found"))


def sanitised(documents: DataFrame) -> DataFrame:
    """``documents`` with entities in ``text`` replaced by their kind and revealing terms removed."""
    spans = private_spans(documents).where(F.size("found") > 0).dropDuplicates(["key"]).select(
        F.col("key").alias("_key"), F.col("found").alias("_found")
    )
    key = F.xxhash64("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")))
    marked = documents.withColumn("_key", key).join(spans, "_key", "left")
    text = F.when(F.col("_found").isNull(), F.col("text")).otherwise(F.arrow_udf(_masked, "string")("text", "_found"))
    return marked.withColumn("text", text).select(documents.columns)


def _listed(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.getField("end"))), ",")


def private_data_report(documents: DataFrame) -> DataFrame:
    """Entities found in each row of ``documents``.

    Returns doc_id, the number of entities of each kind, ``base_sha256``, the
    SHA-256 of their list, and ``spans``, the list of these and the revealing
    terms after them. Lists have the form kind:start:end, joined by commas.
    """
    spans = private_spans(documents)

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return spans.select(
        "doc_id", *map(count, KINDS), F.sha2(_listed("spans"), 256).alias("base_sha256"), _listed("found").alias("spans")
    )


def private_data_from_store(spark: SparkSession, store: str) -> DataFrame:
    """Personal data in the stored documents."""
    return private_data_report(spark.read.parquet(f"{store}/documents.parquet"))
