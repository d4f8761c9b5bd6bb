"""Quality rules applied as a short-circuit cascade.

Every rule rejects a document for one reason. On a sample, each rule's running
time and share of rejected documents are measured; rules that reject much for
little time come first, and a document that fails one is spared the rest. The
order changes only the time taken, and which of several reasons is named.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.text import BLANK_CHARACTERS, written

#: Documents that costs and selectivities are estimated on; they decide the rules' order only.
SAMPLE_ROWS = 500
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Reasons to reject a document, over its text and measurements.
RULES: dict[str, Column | Callable[[], Column]] = {
    "symbols": lambda: 5 * F.col("n_symbols") > F.col("n_words"),
    "word_length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
    "capitals": lambda: 2 * (F.length("text") - _length_without(F.col("text"), CAPITALS)) > F.col("word_chars"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.size(F.split("text", "\n")),
}


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, "")).cast("bigint")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def count_repeated_words(words: Column) -> Column:
    """Number of ``words`` that lie in a three-word window which occurs more than once."""

    def windows(hashes: Column) -> Column:
        firsts = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
        return F.transform(firsts, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def repeated(found: Column) -> Column:
        """Places of windows that have an equal neighbour when sorted."""
        by_value = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bound(
            by_value,
            lambda s: F.sort_array(
                F.transform(
                    F.filter(
                        s,
                        lambda x, i: (x.h == F.when(i > 0, F.get(s, i - 1).h)).eqNullSafe(True)
                        | (x.h == F.get(s, i + 1).h).eqNullSafe(True),
                    ),
                    lambda x: x.i,
                )
            ),
        )

    def covered(places: Column) -> Column:
        """Words in the windows at ``places``, overlaps counted once."""
        steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return _bound(
        _bound(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            _bound(repeated(found), covered)
        ),
    ).cast("bigint")


def measured(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) with the measurements that rules are made of; null text counts as empty."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\f\r", ""))) > 0)
    repeated_lines = _bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    whole = documents.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    # Split at white space, which takes less time than matching the words, and once for both counts.
    words = F.array_remove(F.split(text, f"[{BLANK_CHARACTERS}]+"), "")
    return whole.withColumn("words", words).select(
        "doc_id",
        "text",
        F.size("words").cast("bigint").alias("n_words"),
        _length_without(text, BLANK_CHARACTERS).alias("word_chars"),
        (F.length(text) - _length_without(text, SYMBOLS)).alias("n_symbols"),
        repeated_lines.cast("bigint").alias("n_dup_lines"),
        count_repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def by_rejection_per_cost(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules, those first that reject most documents of the sample per second."""
    worth = {}
    for name, rule in rules.items():
        share = sample.agg(F.avg(rule.eqNullSafe(True).cast("int")))
        share.first()  # compiles the rule, which the second run then doesn't
        began = time.perf_counter()
        rejected = share.first()[0] or 0.0
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -worth[name])


def first_failure(order: list[str], rules: dict[str, Column]) -> Column:
    """Name of the first rule in ``order`` that rejects a document; later ones aren't evaluated."""
    return reduce(lambda rest, name: F.when(rules[name], F.lit(name)).otherwise(rest), reversed(order), F.lit(None).cast("string"))


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """Measurements and verdict for each row of ``documents``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, ``base_failed`` (too few words, or too many of them in
    repeated windows), ``kept``, and ``failed_rule``, the rule that rejected a
    document which passed that base. Null and empty texts have no words and
    fail.
    """
    rules = {name: rule() for name, rule in RULES.items()}
    order = by_rejection_per_cost(written(measured(documents.limit(SAMPLE_ROWS))), rules)
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        measured(documents)
        .withColumn("base_failed", base_failed)
        .withColumn("failed_rule", F.when(~F.col("base_failed"), first_failure(order, rules)))
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
        .drop("text")
    )


def quality_rules_from_store(spark: SparkSession, store: str) -> DataFrame:
    """Quality rules over the stored documents."""
    return apply_quality_rules(spark.read.parquet(f"{store}/documents.parquet"))
