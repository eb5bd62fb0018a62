"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Each of its registers holds the
smallest of one random value per shingle, on a scale whose steps grow
exponentially and whose ends are cut off.  The registers of a union are the
larger ones of its parts, so sketches can be merged, and similar sets agree in
many registers, so documents that agree in a whole band of them are candidates.
The likelihood of the similarities that two sketches allow rules out most false
candidates; full sets decide on the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm.components import connected_components
from dossier.llm.substrings import mix, part_hashes, prefix_hashes

REGISTERS = 192
BAND = 6  # registers; 32 bands miss a pair of similarity 0.8 with probability 6e-5, of 0.85 3e-7
STEP = 1.001  # of the scale
RATE = 20.0
TOP = 2**16 - 2
DOUBT = 25.0  # how much less likely (as a logarithm) than the best a similarity may be
TILE_SETS = 256  # sets on each side of a tile, about
TILE_ITEMS = 1 << 21  # shingles on each side of a tile, about

_FACTORS = np.random.default_rng(11).integers(0, 2**63, REGISTERS, dtype=np.uint64) * 2 + 1
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, in lower case; of all
    words, if there are fewer.  Words are what stands between white space."""
    codes = _LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    inside = np.concatenate([[False], ~_SPACE[codes], [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(turns):
        return np.empty(0, np.uint64)
    own = part_hashes(prefix_hashes(codes), turns[::2], turns[1::2])
    n = min(words, len(own))
    runs = np.zeros(len(own) - n + 1, np.uint64)
    for i in range(n):
        runs = mix(runs * np.uint64(3) + own[i:len(own) - n + 1 + i])
    return np.unique(runs)


def sketch(items: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for start in range(0, len(items), 1024):
        part = items[start:start + 1024, None] * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    value = -np.log1p(-np.minimum((least + 1.0) / 2.0**64, 1 - 1e-15)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(STEP)), 0, TOP + 1).astype(np.uint16)


def plausible(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray,
              similarity: float) -> np.ndarray:
    """For rows of registers and sizes of sets, whether a Jaccard similarity of at
    least ``similarity`` is within ``DOUBT`` of the most likely one."""
    u = (n_a / (n_a + n_b))[:, None]
    grid = np.concatenate([np.linspace(0, similarity, 40, endpoint=False),
                           np.linspace(similarity, 1, 20)])[None, :]
    grid = np.minimum(grid, np.minimum(u / (1 - u), (1 - u) / u))

    def wins(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (STEP - 1) / STEP) / np.log(STEP), 1e-12, 1)

    more, less = wins(u - (1 - u) * grid), wins(1 - u - u * grid)
    likely = ((a > b).sum(axis=1)[:, None] * np.log(more) + (a < b).sum(axis=1)[:, None]
              * np.log(less) + (a == b).sum(axis=1)[:, None]
              * np.log(np.clip(1 - more - less, 1e-12, 1)))
    able = np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b)
    return able & (likely[:, 40:].max(axis=1) >= likely.max(axis=1) - DOUBT)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n_shingles, digest, registers, bands)`` of each row of ``docs``.
    Equal sets have equal digests; ``bands`` has a hash for each band of registers."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, registers, bands = [], [], [], []
            for text in batch.column(1):
                items = shingles(text.as_py(), words)
                sizes.append(len(items))
                digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                own = sketch(items)
                registers.append(own.tobytes())
                keys = np.arange(REGISTERS // BAND, dtype=np.uint64)
                for column in own.reshape(-1, BAND).T:
                    keys = mix(keys * np.uint64(3) + column)
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "registers", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        build, "doc_id long, n_shingles long, digest binary, registers binary, bands array<long>")


def full_sets(docs: DataFrame, asked: DataFrame, words: int) -> DataFrame:
    """``(doc_id, items)``, all shingles of each text of the documents whose ids ``asked`` has."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py(), words).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "items"])

    return (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
            .join(asked, "doc_id", "left_semi").dropDuplicates(["doc_id", "text_hash"])
            .drop("text_hash").mapInArrow(full, "doc_id long, items array<long>"))


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int,
             percent: int) -> DataFrame:
    """Of the pairs ``(a, b)``, those that are at least ``percent`` similar."""
    def side(name: str, table: DataFrame, *columns: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{c}_{name}")
                                                           for c in columns])

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16)
                        .reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
                sizes = [batch.column(c).to_numpy().astype(float)
                         for c in ("n_shingles_a", "n_shingles_b")]
                yield batch.select(["a", "b"]).filter(
                    pa.array(plausible(a, b, *sizes, percent / 100)))

    likely = (pairs.join(side("a", sets, "registers", "n_shingles"), "a")
              .join(side("b", sets, "registers", "n_shingles"), "b")
              .mapInArrow(screen, "a long, b long").checkpoint())
    asked = likely.select(F.col("a").alias("doc_id")).union(likely.select("b"))
    items = full_sets(docs, asked, words)
    common = F.size(F.array_intersect("items_a", "items_b"))
    return (likely.join(side("a", items, "items"), "a").join(side("b", items, "items"), "b")
            .where(100 * common >= percent * (F.size("items_a") + F.size("items_b") - common))
            .select("a", "b"))


def common_items(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many items each set on the left shares with each on the right."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), 4096):
        part = shared[start:start + 4096]
        has = [np.array([np.isin(part, own, assume_unique=True) for own in side], np.float32)
               for side in (left, right)]
        counts += (has[0] @ has[1].T).astype(np.int64)
    return counts


def _links_across(rows: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the components of documents in one ``area``.

    ``rows`` has ``(area, doc_id, size, part)``; documents whose part is not the
    area's own are compared with all others there.  Both sides are dealt into
    tiles of limited size, and a tile returns no pairs of documents, but for each
    part the smallest one that links lead to.
    """
    stray = F.col("part") != F.col("area")

    def tiles(own: Column) -> Column:
        """Into how many tiles the rows go for which ``own`` holds."""
        count = F.count(F.when(own, 1)) / TILE_SETS
        return F.ceil(F.greatest(count, F.sum(F.when(own, F.col("size"))) / TILE_ITEMS))

    areas = (rows.groupBy("area").agg(tiles(stray).alias("tall"), tiles(F.lit(True)).alias("wide"),
                                      F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low < high").select("area", "tall", "wide"))
    open_rows = rows.join(areas, "area").checkpoint()
    full = open_rows.join(full_sets(docs, open_rows.select("doc_id"), words), "doc_id")

    def dealt(side: DataFrame, is_left: bool) -> DataFrame:
        own, other = ("tall", "wide") if is_left else ("wide", "tall")
        return (side.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col(own)))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .select("area", F.col("own" if is_left else "other").alias("row"),
                        F.col("other" if is_left else "own").alias("column"),
                        F.lit(is_left).alias("is_left"), "part", "items"))

    def compare(tile: pa.Table) -> pa.Table:
        is_left = tile["is_left"].to_numpy()
        part = tile["part"].to_numpy()
        items = [i.values.to_numpy() for i in tile["items"]]
        sides = [np.flatnonzero(is_left), np.flatnonzero(~is_left)]
        low = part.copy()
        if len(sides[0]) and len(sides[1]):
            left, right = ([items[i] for i in side] for side in sides)
            common = common_items(left, right)
            sizes = np.array([len(i) for i in items])
            union = sizes[sides[0]][:, None] + sizes[sides[1]][None, :] - common
            linked = 100 * common >= percent * union
            while True:
                before = low.copy()
                for one, two, links in ((*sides, linked), (*sides[::-1], linked.T)):
                    heard = np.where(links, low[two][None, :], np.iinfo(np.int64).max).min(axis=1)
                    low[one] = np.minimum(low[one], heard)
                if (low == before).all():
                    break
        moved = low != part
        return pa.table({"a": low[moved], "b": part[moved]})

    return (dealt(full.where(stray), True).union(dealt(full, False))
            .groupBy("area", "row", "column").applyInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of each row of ``docs``.

    Documents are linked if their sets of shingles of ``words`` words have a
    Jaccard similarity of at least ``percent`` hundredths.  ``component_id`` is
    the smallest id that links lead to.  A text without words is linked with
    nothing.  Rows that repeat an id are one document, which each of its texts links
    to others; they share its component.  A row without an id gets no component.

    Documents with equal sets are one class, and only a class's smallest id is
    compared.  Each member of a band's bucket is first compared with the
    bucket's smallest member.  Members that this leaves in other components are
    compared with all others there, in tiles, so that no link is left out.  A
    bucket of copies of one text costs as many comparisons as it has members;
    one of texts that are almost similar enough costs their number squared.
    """
    signed = sketches(docs, words).checkpoint()
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("first"))
    member = filled.join(classes, "digest").select("doc_id", "first").distinct().checkpoint()
    sets = filled.join(member.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    banded = sets.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min(F.struct("doc_id", "n_shingles")).alias("hub"),
                                         F.count("*").alias("n")).where("n > 1")
    shared = banded.join(buckets, "band").select(
        "band", "doc_id", "n_shingles", "hub.doc_id", F.col("hub.n_shingles").alias("hub_size")
    ).toDF("band", "doc_id", "size", "hub", "hub_size").checkpoint()

    def able(a: str, b: str) -> Column:
        """Whether sets of these sizes can be similar enough."""
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    spokes = shared.where(able("size", "hub_size")).where("doc_id != hub").select(F.col("hub").alias("a"),
                                                  F.col("doc_id").alias("b")).distinct()
    several = member.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a < b")
    same = member.join(several.select("doc_id", "a"), "doc_id").where("first != a").select(
        "a", F.col("first").alias("b"))
    links = _similar(spokes, sets, docs, words, percent).select("a", "b").union(same).checkpoint()
    parts = connected_components(links)

    def part_of(rows: DataFrame, node: str, name: str) -> DataFrame:
        own = parts.select(F.col("node").alias(node), F.col("component").alias(name))
        return rows.join(own, node, "left").withColumn(name, F.coalesce(name, node))

    met = part_of(part_of(shared.where("doc_id != hub"), "hub", "area"), "doc_id", "part")
    more = _links_across(met.select("area", "doc_id", "size", "part").distinct(), docs, words,
                         percent).checkpoint()
    joined = connected_components(more).withColumnsRenamed({"node": "part", "component": "whole"})
    found = (part_of(member, "first", "part").join(joined, "part", "left")
             .withColumn("component", F.coalesce("whole", "part")))
    return (signed.select("doc_id", "n_shingles")
            .join(found.select("doc_id", "component").distinct(), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words; the
    smallest id of each group is kept."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), 3, 85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
