"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams, weighted by TF-IDF and scaled
to length 1.  Each language's sample texts are clustered, since a language
looks different in different registers, and every cluster keeps its centroid
and how near its own texts come to it.  A text gets the language of the
centroid with the largest cosine.  It is marked as not confident if that
cosine is below nearly all that the centroid's own texts reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIMENSIONS = 8192
UNKNOWN = "und"

SAMPLE_PER_LANGUAGE = 1000  # bound on the labelled texts that the model is fitted on
CENTROIDS = 4
REJECTED_SHARE = 0.005  # of a cluster's own texts, those that count as too far away


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of a text's hashed runs of one to three letters, in lower case.
    Everything that isn't a letter counts as a word's end."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(DIMENSIONS, np.float32)
    a = np.where(letter, points, 0)
    a = np.concatenate([[0], a[letter | np.append(letter[1:], True)], [0]]).astype(np.uint32)
    two = a[:-1] * np.uint32(0x9E3779B1) + a[1:]
    three = two[:-1] * np.uint32(0x85EBCA6B) + a[2:]
    runs = np.concatenate([a[a > 0] * np.uint32(0xC2B2AE35), two * np.uint32(0x27D4EB2F),
                           three * np.uint32(0x165667B1)])
    return np.bincount(runs >> np.uint32(19), minlength=DIMENSIONS).astype(np.float32)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1; a row without counts stays 0."""
    rows = np.log1p(counts) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids, and each row's centroid.  The first row
    starts the first cluster, and the row farthest from all so far each other."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[own == c].sum(axis=0) if (own == c).any() else centres[c]
                         for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres, (rows @ centres.T).argmax(axis=1)


@dataclass
class LanguageModel:
    """``languages[i]`` is the language of centroid ``i``; ``nearest[i]`` the least
    cosine at which a text still counts as one of its own."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    nearest: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, cosine and confidence of each text."""
        if not texts:
            return []
        counts = np.stack([ngram_counts(t) for t in texts])
        if not self.languages:
            return [(UNKNOWN, 0.0, False)] * len(texts)
        cosine = weighted(counts, self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        return [(self.languages[b], float(min(max(row[b], 0), 1)), bool(row[b] >= self.nearest[b]))
                if some else (UNKNOWN, 0.0, False)
                for b, row, some in zip(best, cosine, counts.any(axis=1))]


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
                  k: int = CENTROIDS) -> LanguageModel:
    """Fit a model on ``(text, lang)`` rows.

    Rows without a language or a letter are left out.  At most ``per_language``
    different texts of each language are used, those with the smallest hash; they are
    counted and clustered in one task per language.  They are chosen by hash alone, so
    only their own texts are shuffled.  Centroids and document
    frequencies, whose size depends on the number of languages alone, are
    gathered on the driver.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text", F.xxhash64("text").alias("key"))
    order = Window.partitionBy("lang").orderBy("key")
    chosen = usable.select("lang", "key").distinct().withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= per_language).drop("place")
    # At most per_language short rows of each language, so they can go to every task.
    sample = usable.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "key").agg(
        F.min("text").alias("text")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [ngram_counts(t.as_py()).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary())],
                                             ["lang", "counts"])

    counted = sample.mapInArrow(count, "lang string, counts binary").checkpoint()

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        counts = np.stack([np.frombuffer(c, np.float32) for c in rows["counts"]])
        return counts[counts.any(axis=1)]

    def frequencies(rows: pd.DataFrame) -> pd.DataFrame:
        counts = matrix(rows)
        seen = (counts > 0).sum(axis=0).astype(np.float64).tobytes()
        return pd.DataFrame({"n": [len(counts)], "seen": [seen]})

    found = counted.groupBy("lang").applyInPandas(frequencies, "n long, seen binary").collect()
    seen = sum((np.frombuffer(r["seen"]) for r in found), np.zeros(DIMENSIONS))
    idf = np.log((1 + sum(r["n"] for r in found)) / (1 + seen)).astype(np.float32) + 1

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        counts = matrix(rows)
        if not len(counts):
            return pd.DataFrame({"lang": [], "centroid": [], "nearest": []})
        unit = weighted(counts, idf)
        centres, own = cluster(unit, k)
        near = (unit * centres[own]).sum(axis=1)
        used = np.unique(own)
        return pd.DataFrame({
            "lang": rows["lang"].iloc[0], "centroid": [centres[c].tobytes() for c in used],
            "nearest": [float(np.quantile(near[own == c], REJECTED_SHARE)) for c in used]})

    fitted = sorted(counted.groupBy("lang").applyInPandas(
        centroids, "lang string, centroid binary, nearest double").collect())
    return LanguageModel(
        idf, [r["lang"] for r in fitted],
        np.array([np.frombuffer(r["centroid"], np.float32) for r in fitted]).reshape(-1, DIMENSIONS),
        np.array([r["nearest"] for r in fitted]))


def identify_languages(docs: DataFrame, model: LanguageModel, block: int = 256) -> DataFrame:
    """``(doc_id, lang_pred, score, confident)`` of each row of ``docs``.

    A text that is null or has no letter gets ``und`` and score 0.  ``score`` is
    the cosine to the nearest centroid.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                lang, score, sure = zip(*shared.value.predict(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                     pa.array(sure, pa.bool_())], ["doc_id", "lang_pred", "score", "confident"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, confident boolean")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model is fitted on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with a model fitted on the other three quarters."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_languages(docs.where(~held_out()).select("text", "lang"))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "confident")
