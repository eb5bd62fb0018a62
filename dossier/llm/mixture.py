"""Mix the sources of a corpus to target weights.

Every source gets a budget of words.  Its documents are put in a random but
repeatable order by a hash, and taken in that order until the budget is used
up.  A budget above the source's size repeats the whole source first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.operators.ordering import row_positions, running_sums

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of ``(source, source_size, weight)``.

    The targets share the sum of all sizes by weight.  None exceeds
    ``most_epochs`` times its source's size; what a source can't take is shared
    by the others.  In order of the level at which sources fill up, the common
    level is the first that the sources before it leave room for; no later one is
    higher, also where several sources fill up at the same level.
    """
    full = F.col("source_size") * most_epochs
    filled = running_sums(
        sizes.select("source", "source_size", "weight", full.alias("full"),
                     (full / F.col("weight")).alias("level")),
        [], ["level", "source"], ["full", "weight"], "before_")
    total, weights = sizes.agg(F.sum("source_size"), F.sum("weight")).first()
    common = (F.lit(total) - F.col("before_full")) / (F.lit(weights) - F.col("before_weight"))
    level = (filled.withColumn("common", common).where("common <= level")
             .agg(F.max("common")).first()[0])
    return sizes.withColumn("target", F.least(full.cast("double"),
                                              F.lit(level).cast("double") * F.col("weight")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                most_epochs: int = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, epochs)`` of every document.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  Sources take ``weights``
    in turn, by name, those without a name last.  ``epochs`` says how often the
    mix takes the document: as often as the whole source fits the target, and
    once more if at least half of the document lies before the cut.  Equal ids
    share a place in the order by size; equal rows may stand for each other.
    """
    sized = docs.select("doc_id", "source", "size", F.xxhash64(F.lit(seed), "doc_id").alias("key"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = row_positions(totals.withColumn("nameless", F.col("source").isNull()), [],
                           ["nameless", "source"], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("place") % len(weights) + 1).cast("int"))
    targets = source_targets(ranked.select("source", "source_size", weight.alias("weight")),
                             most_epochs).withColumnRenamed("source", "of")
    placed = running_sums(sized, ["source"], ["key", "doc_id", "size"], ["size"], "before_")
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    cut = F.col("target") - whole * F.col("source_size")
    more = F.col("before_size") + F.col("size") / 2 < cut
    return placed.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (whole + more.cast("int")).cast("int").alias("epochs"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the standard mix takes from each document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mixed = mix_sources(docs.select("doc_id", "source", word_count().alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("epochs")).alias("taken"))
