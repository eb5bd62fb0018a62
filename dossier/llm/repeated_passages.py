"""Remove passages that a corpus has more than once.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts
somewhere else.  Three steps find these strings, each on what the one before
left open, and no step brings all places of a passage into one task:

1. Every window has an anchor, the part of ``GRAM`` bytes with the least hash.
   Equal windows have equal anchors at the same distance, so only neighbours of
   anchors that occur twice matter.  Where the whole stretch of text around an
   anchor is there twice, all of its windows are repeated.
2. The other stretches are cut, by distance from the anchor, into blocks of
   ``BLOCK`` windows.  All windows of a block share its core, so a core that
   occurs once rules out the block.
3. The blocks of each repeated core differ in a few bytes before and after it.
   A suffix array of these bytes, with the core as a single symbol between
   them, puts equal windows next to each other.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm.substrings import part_hashes, prefix_hashes
from dossier.llm.suffix_array import suffix_array
from dossier.session import shared_path

WINDOW = 400
GRAM = 64
BLOCK = 16
PIECE = 1 << 20  # window starts that are looked at together; a power of two
SYMBOLS = 1 << 17  # of one suffix array, about
HOT = 10_000  # blocks with one core, beyond which each window is counted on its own
NUMBERS = 1 << 27  # that texts are told apart by before they are joined; 16 MB as bits
_BITS = 1 << 15  # in one bitmap of Spark's


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:len(values) - width + 1], before[width - 1:len(values)])


def stretches(text: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with a common anchor: the anchor's place, the first and last
    window, and hashes of the anchor and of the whole stretch, as arrays."""
    gram = min(GRAM, window // 2)
    low = np.uint64(2 * PIECE - 1)
    for base in range(0, len(text) - window + 1, PIECE):
        part = text[base:base + PIECE + window - 1]
        prefixes = prefix_hashes(part)
        places = np.arange(len(part) - gram + 1)
        hashes = part_hashes(prefixes, places, places + gram)
        anchors = (sliding_minimum((hashes & ~low) | places.astype(np.uint64),
                                   window - gram + 1) & low).astype(np.int64)
        turns = np.flatnonzero(np.diff(anchors)) + 1
        first = np.concatenate([[0], turns])
        last = np.concatenate([turns, [len(anchors)]]) - 1
        at = anchors[first]
        whole = part_hashes(prefixes, first, last + window) + (at - first).astype(np.uint64)
        yield at + base, first + base, last + base, hashes[at], whole


def repeated_starts(contexts: list[tuple[int, bytes, bytes]]) -> list[list[int]]:
    """Which windows each block shares with another one.

    A block is a core's number and the bytes before and after it; window ``d``
    has all but ``d`` of the ``BLOCK - 1`` bytes before it and ``d`` after it.
    """
    symbols: list[int] = []
    windows: dict[int, tuple[int, int]] = {}
    for i, (core, before, after) in enumerate(contexts):
        missing = BLOCK - 1 - len(before)
        for d in range(missing, len(after) + 1):
            windows[len(symbols) + d - missing] = (i, d)
        symbols += [*before, 256 + core, *after]
    found: list[set[int]] = [set() for _ in contexts]
    last, there = [], (0, 0)
    for start in suffix_array(symbols):
        if start in windows:
            own = symbols[start:start + BLOCK]
            if own == last:
                for i, d in (there, windows[start]):
                    found[i].add(d)
            last, there = own, windows[start]
    return [sorted(f) for f in found]


def _runs(numbers: list[int]) -> Iterator[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    for _, run in groupby(enumerate(numbers), lambda p: p[1] - p[0]):
        own = [n for _, n in run]
        yield own[0], own[-1]


def _possible(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` with a column ``possible``, false only if ``wanted`` doesn't have the text.

    Both have ``doc_id`` and ``text_hash``.  Wanted texts are marked in bitmaps of a fixed
    total size, which every task gets, so that other texts need not be shuffled to find that
    out.  The more are wanted, the more others are taken for possible, too.
    """
    number = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(NUMBERS))
    marks = wanted.select(number.alias("n")).groupBy(F.floor(F.col("n") / _BITS).alias("_page")).agg(
        F.bitmap_construct_agg(F.col("n") % _BITS).alias("_marks"))
    bit = number % _BITS
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.join(F.broadcast(marks), F.floor(number / _BITS) == F.col("_page"), "left")
            .withColumn("possible", F.coalesce(
                byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0, F.lit(False)))
            .drop("_page", "_marks"))


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[{"start": a, "end": b} for a, b in merged(s.as_py())] for s in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(spans, pairs)],
                                         ["doc_id", "text_hash", "spans"])


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, text_hash, spans)`` for each text with repeated windows; ``spans``
    lists ``(start, end)`` of the stretches of bytes that they cover, in order."""
    spark = docs.sparkSession
    row = "doc_id long, text_hash long, "
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(
        F.octet_length("text") >= window)

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text_hash, text in zip(*batch.columns):
                for at, first, last, key, whole in stretches(
                        np.frombuffer(text.as_py().encode(), np.uint8), window):
                    # The first and last window lie within one window before the anchor.
                    place = (at * window + at - first) * window + at - last
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(doc, len(at)), pa.repeat(text_hash, len(at)), pa.array(place),
                         pa.array(key.view(np.int64)), pa.array(whole.view(np.int64))],
                        ["doc_id", "text_hash", "place", "key", "whole"])

    folder = shared_path(spark, "repeated_passages", uuid.uuid4().hex)
    texts.mapInArrow(anchor, row + "place long, key long, whole long").write.parquet(folder)
    every = spark.read.parquet(folder)
    # Most anchors occur once.  They go before anything wider than a key is grouped.  The
    # others are stored first: Spark splits a frequent key's rows only if it joins stored tables.
    often = every.groupBy("key").count().where("count > 1").select("key").checkpoint()
    runs = every.join(often, "key", "left_semi").checkpoint()
    kinds = runs.groupBy("key", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "place")).alias("one")).checkpoint()
    at = F.floor(F.col("place") / window**2)
    first = at - F.floor(F.col("place") / window) % window
    last = at - F.col("place") % window
    again = kinds.where("n > 1").select("key", "whole")
    entire = runs.join(again, ["key", "whole"], "left_semi").select(
        "doc_id", "text_hash", first.alias("start"), (last + window).alias("end"))

    mixed = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest")).where(
        "kinds > 1 AND fewest = 1").select("key")
    asked = (kinds.join(mixed, "key", "left_semi").select("one.*", (F.col("n") == 1).alias("open"))
             .groupBy("doc_id", "text_hash")
             .agg(F.collect_list(F.struct(at.alias("at"), first.alias("first"), last.alias("last"), "open"))
                  .alias("runs")).checkpoint())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side = BLOCK - 1
        for batch in batches:
            for doc, text_hash, found, text in zip(*batch.columns):
                data = text.as_py().encode()
                prefixes = prefix_hashes(np.frombuffer(data, np.uint8))
                starts, is_open = [], []
                for run in found.as_py():
                    own = np.arange((run["first"] - run["at"]) // BLOCK,
                                    (run["last"] - run["at"]) // BLOCK + 1) * BLOCK + run["at"]
                    starts.append(own)
                    is_open.append(np.full(len(own), run["open"]))
                # Blocks of two anchors may be the same place, which must count once.
                start, number = np.unique(np.concatenate(starts), return_inverse=True)
                flags = np.zeros(len(start), bool)
                np.logical_or.at(flags, number, np.concatenate(is_open))
                core = part_hashes(prefixes, start + side, start + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc, len(start)), pa.repeat(text_hash, len(start)), pa.array(start),
                     pa.array(flags), pa.array(core.view(np.int64)),
                     pa.array([data[max(0, s):s + side] for s in start.tolist()], pa.binary()),
                     pa.array([data[s + window:s + window + side] for s in start.tolist()],
                              pa.binary())],
                    ["doc_id", "text_hash", "start", "open", "core", "before", "after"])

    blocks = (_possible(texts, asked).where("possible").dropDuplicates(["doc_id", "text_hash"])
              .join(asked, ["doc_id", "text_hash"])
              .select("doc_id", "text_hash", "runs", "text")
              .mapInArrow(cut, row + "start long, open boolean, core long, before binary, "
                                     "after binary").checkpoint())
    cores = blocks.groupBy("core").agg(F.count("*").alias("n"), F.max("open").alias("any_open")
                                       ).where("n > 1 AND any_open").select("core", "n")
    shared = blocks.join(cores, "core")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, groups = 0, {}
        for batch in batches:
            for *owner, core, before, after in zip(*[c.to_pylist() for c in batch.columns]):
                if core not in groups and waiting > SYMBOLS:
                    yield _settled(groups, window)
                    waiting, groups = 0, {}
                groups.setdefault(core, defaultdict(list))[before, after].append(owner)
                waiting += 2 * BLOCK
        yield _settled(groups, window)

    columns = ["doc_id", "text_hash", "start", "open", "core", "before", "after"]
    few = (shared.where(F.col("n") <= HOT).select(*columns).repartition("core")
           .sortWithinPartitions("core").mapInArrow(compare, row + "start long, end long"))
    missing = F.lit(BLOCK - 1) - F.octet_length("before")
    each = (shared.where((F.col("n") > HOT) & (missing <= F.octet_length("after")))
            .withColumn("d", F.explode(F.sequence(missing, F.octet_length("after"))))
            .withColumn("edge", F.concat(F.substring("before", F.col("d") - missing + 1, F.lit(BLOCK)),
                                         F.substring("after", F.lit(1), F.col("d"))))
            .select("doc_id", "text_hash", (F.col("start") + F.col("d")).alias("start"), "open",
                    "core", "d", "edge"))
    twice = each.groupBy("core", "d", "edge").count().where("count > 1")
    many = each.where("open").join(twice, ["core", "d", "edge"], "left_semi").select(
        "doc_id", "text_hash", "start", (F.col("start") + window).alias("end"))
    return entire.union(few).union(many).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")).mapInArrow(
            _in_order, row + "spans array<struct<start: long, end: long>>").checkpoint()


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """``texts`` (with ``doc_id`` and ``text_hash``) and their ``spans``, null if they have
    none.  Only texts that may have some are shuffled."""
    marked = _possible(texts, spans)
    return marked.where("possible").join(spans, ["doc_id", "text_hash"], "left").select(
        *texts.columns, "spans").union(marked.where("NOT possible").select(
            *texts.columns, F.lit(None).alias("spans")))


def _settled(groups: dict[int, dict[tuple[bytes, bytes], list]], window: int) -> pa.RecordBatch:
    """The repeated stretches of blocks that are grouped by core and context."""
    contexts, owners, out = [], [], []
    for number, kinds in enumerate(groups.values()):
        for (before, after), rows in kinds.items():
            if len(rows) > 1:
                out += [(r, BLOCK - 1 - len(before), len(after)) for r in rows
                        if r[3] and BLOCK - 1 - len(before) <= len(after)]
            if len(kinds) > 1:
                contexts.append((number, before, after))
                owners.append(rows)
    for rows, shared in zip(owners, repeated_starts(contexts) if contexts else []):
        if len(rows) == 1 and rows[0][3]:
            out += [(rows[0], a, b) for a, b in _runs(shared)]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r, _, _ in out], pa.int64()),
         pa.array([r[1] for r, _, _ in out], pa.int64()),
         pa.array([r[2] + a for r, a, _ in out], pa.int64()),
         pa.array([r[2] + b + window for r, _, b in out], pa.int64())],
        ["doc_id", "text_hash", "start", "end"])


def merged(spans: Iterable[dict] | None) -> list[tuple[int, int]]:
    """Spans in order, with those joined that touch or overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in ([] if spans is None else spans)):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, text_hash, n_bytes, removed, kept)`` of each row of ``docs``.

    ``removed`` lists ``(start, end)`` of each stretch of bytes that lies in a
    string of ``window`` bytes found twice or more, in all texts together;
    ``kept`` has the other bytes.  All places of such a string go, the first
    included.  Matches never run from one text into another.  A null text
    counts as empty; a repeated row counts as a copy.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for spans, text in zip(*batch.columns[2:]):
                data, cuts = text.as_py().encode(), merged(spans.as_py())
                edges = [0, *[e for cut in cuts for e in cut], len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in cuts])
                kept.append(b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])]))
            pairs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(removed, pairs),
                 pa.array(kept, pa.binary())], ["doc_id", "text_hash", "n_bytes", "removed", "kept"])

    return (_with_spans(texts.withColumn("text_hash", F.xxhash64("text")), repeated_spans(texts, window))
            .select("doc_id", "text_hash", "spans", "text")
            .mapInArrow(remove, "doc_id long, text_hash long, n_bytes long, "
                                "removed array<struct<start: long, end: long>>, kept binary"))


def cut_texts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the repeated strings of ``window`` bytes cut out of ``text``.
    Characters that a string has only a part of stay whole."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if found is not None and len(found):
                data, at, kept = text.encode(), 0, []
                for start, end in merged(found):
                    while start < end and data[start] & 0xC0 == 0x80:
                        start += 1
                    while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
                        end -= 1
                    kept.append(data[at:start])
                    at = end
                text = b"".join([*kept, data[at:]]).decode()
            out.append(text)
        return pd.Series(out, dtype=object)

    # Otherwise a filter on the new text would cut each text twice, in two workers at once.
    cut = cut.asNondeterministic()
    # The text's hash tells texts without an id apart.
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id")
    own = docs.select(doc, F.xxhash64("text").alias("text_hash"), "text",
                      F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    found = _with_spans(own, repeated_spans(own.select("doc_id", "text"), window))
    return found.select(*[cut("text", "spans").alias("text") if c == "text" else F.col("row")[c].alias(c)
                          for c in docs.columns])


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in repeated strings of 400 bytes, and what is
    left: its digest, and as ``text``, where a character cut in half becomes U+FFFD."""
    found = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    taken = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", taken.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
