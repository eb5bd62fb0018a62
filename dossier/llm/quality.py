"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger keeps what was
measured and one bit for each rule that failed.  A policy is a named set of
rules; which documents it keeps, and what it would keep without one of its
rules, follows from the bits alone, without reading a text again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8  # words

# When a document fails each rule, given its measurements.  Bit i is rule i.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "shouting": lambda m: 5 * m["n_capitals"] > 2 * m["word_chars"],
    "odd_word_length": lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "standard": tuple(RULES),
}


def bits(policy: str) -> int:
    """The policy's rules as a mask."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def repeated_words(words: Column) -> Column:
    """Number of words in windows of eight that the text has twice or more.

    Windows are compared by 64-bit hashes.  Only a text with a repeated window
    has its windows sorted, to find which they are.
    """
    def hashed(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(codes) - WINDOW), lambda i: F.xxhash64(
            *[F.get(codes, i + k) for k in range(WINDOW)]))

    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        places = _with(pairs, lambda p: F.sort_array(F.transform(F.filter(
            p, lambda e, i: (e["w"] == F.get(p, i - 1)["w"]) | (e["w"] == F.get(p, i + 1)["w"])),
            lambda e: e["i"])))
        return _with(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(
                F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b))

    found = _with(F.transform(words, lambda w: F.xxhash64(w)), lambda codes: _with(hashed(codes), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)))
    return F.when(F.size(words) >= WINDOW, found).otherwise(0)


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``ledger``: the measurements and ``failed``, a mask
    of the rules that the row's text fails.

    A null text has no words and measures 0 throughout.  A column that is
    already called ``ledger`` is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(value, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD))

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)).cast("long")

    def judged(m: Column) -> Column:
        """The measurements with the mask, so that a filter on it repeats nothing."""
        failed = reduce(lambda a, b: a.bitwiseOR(b), [
            F.when(fails(m), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())])
        return m.withField("failed", failed.cast("long"))

    measured = _with(words, lambda w: _with(lines, lambda li: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count("[#*$%&|<>]").alias("n_symbols"),
        (F.size(li) - F.size(F.array_distinct(li))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(li).cast("long").alias("n_lines"),
        count(r"\p{Lu}").alias("n_capitals"))))

    kept = [F.col(f"`{c}`") for c in docs.columns if c != "ledger"]
    return docs.select(*kept, _with(measured, judged).alias("ledger"))


def fails(policy: str) -> Column:
    """Whether a row of a ledger fails any rule of the policy."""
    return F.col("ledger.failed").bitwiseAND(F.lit(bits(policy))) != 0


def ablations(ledger: DataFrame, policy: str = "standard") -> DataFrame:
    """``(rule, failing, decisive)`` for each rule of a policy: how many documents
    fail it, and how many of them the policy would keep without it."""
    counts = ledger.groupBy(F.col("ledger.failed").bitwiseAND(F.lit(bits(policy))).alias("failed")
                            ).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(bit).alias("bit"))
                                for rule, bit in zip(RULES, (1 << i for i in range(len(RULES))))
                                if rule in POLICIES[policy]])).alias("r")
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return counts.select("failed", "n", rules).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))), F.lit(0))
        .alias("decisive"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and say whether the standard policy keeps it."""
    ledger = quality_ledger(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return ledger.select("doc_id", *[f"ledger.{m}" for m in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        fails("base").alias("base_failed"), (~fails("standard")).alias("kept"), "ledger.failed")
