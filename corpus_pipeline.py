"""A corpus from raw documents to token ids, stage by stage.

Each stage takes the documents that the one before it wrote, and returns
documents again; the last returns their ids.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm import byte_bpe, mixture, near_duplicates, quality, repeated_passages
from dossier.operators.ordering import row_positions
from dossier.session import shared_path


PASSAGE = 220  # bytes; 51 words of prose are nearly always longer


def _as_documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the text as it is now."""
    return rows.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`")
                         for c in docs.columns])


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as one column ``row``, so that no names clash, with a
    ``number`` that only rows with the same id and text share.

    It is the id itself, for one text of each id.  Other texts of that id, and
    texts without an id, are documents of their own, with numbers above all ids.
    """
    keys = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"))
    several = keys.groupBy("doc_id").agg(F.min("text_hash").alias("first"),
                                         F.max("text_hash").alias("last")).where("first < last")
    others = (keys.join(several, "doc_id").where("text_hash > first").select("doc_id", "text_hash")
              .union(keys.where("doc_id IS NULL")).distinct().checkpoint())
    number = F.col("doc_id").cast("long")
    if others.isEmpty():
        return docs.select(number.alias("number"), F.struct("*").alias("row"))
    above = (keys.agg(F.max("doc_id")).first()[0] or 0) + 1
    placed = row_positions(others, [], ["doc_id", "text_hash"], "place").select(
        F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"),
        (F.col("place") + above).alias("new")).checkpoint()
    rows = docs.select(number.alias("own"), F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    return rows.join(placed, F.col("own").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")),
                     "left").select(F.coalesce("new", "own").alias("number"), "row")


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that pass every rule of the standard policy."""
    passed = quality.quality_ledger(docs).where(~quality.fails("standard"))
    return passed.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, as a single row.
    Different texts with the same id, or without one, are different documents."""
    numbered = _numbered(docs)
    found = near_duplicates.near_duplicates(
        numbered.select(F.col("number").alias("doc_id"), "row.text"))
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("number"))
    return numbered.join(first.distinct(), "number", "left_semi").dropDuplicates(["number"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages out of the texts that occur more than once, whole characters
    only.  Documents of which no word is left go."""
    cut = repeated_passages.cut_texts(docs, PASSAGE)
    return _as_documents(cut.where(F.col("text").rlike(mixture.WORD)), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    numbered = _numbered(docs)
    sized = numbered.select(F.col("number").alias("doc_id"), "row.source", "row.text").select(
        "doc_id", "source", mixture.word_count().alias("size"))
    mixed = mixture.mix_sources(sized)
    times = mixed.where("epochs > 0").groupBy(F.col("doc_id").alias("number")).agg(
        F.max("epochs").alias("epochs"))
    return numbered.join(times, "number").select(
        "row", F.explode(F.sequence(F.lit(1), "epochs"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document, with digests of the ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    return byte_bpe.round_trip(docs, ranks, keep_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = shared_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
