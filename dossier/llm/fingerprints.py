"""Fingerprints of documents that show how much of their bytes two texts share.

Each window of 32 bytes has an entropy.  Windows whose entropy is improbable in the
corpus say more about a text than common ones, so the rarest window of each
neighbourhood becomes a feature if enough neighbourhoods choose it.  Features are
hashed into a chain of Bloom filters, a new one whenever the last is full.  Two
fingerprints are compared by the bits that their filters have in common beyond
what chance would give.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 32  # bytes of a feature, and windows in a neighbourhood; a power of two
CHOSEN = 8  # neighbourhoods that must choose a window
SHORT, RUN = 128, 8  # in texts of fewer bytes, every run of so many is a feature
FILTER_BITS, FILTER_FEATURES = 2048, 160
CHUNK = 1 << 16  # windows that are worked on at once
GROUP = 1 << 22  # bytes of texts that are handled together, about

_UNIT = 2**12
# What n equal bytes in a window take off its entropy, in whole numbers, so that sums are exact.
_COST = np.array([0] + [round(n * math.log2(n) * _UNIT) for n in range(1, WINDOW + 1)], np.int32)
_STEP = np.diff(_COST, prepend=0).astype(np.int32)
_WHOLE = int(_COST[-1])
_SHIFT = 9
LEVELS = (_WHOLE >> _SHIFT) + 1  # entropies that are told apart; the next number means none
DULL = LEVELS // 10  # below this, a window is a run of few different bytes

# Odd factors of a multiplicative hash, one for each eight bytes of a feature.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0xD6E8FEB86659FD93], np.uint64)


def _entropies(data: np.ndarray) -> np.ndarray:
    ahead, behind = np.ones((2, len(data)), np.uint8)  # copies of a byte within a window of it
    for apart in range(1, WINDOW):
        same = (data[apart:] == data[:-apart]).view(np.uint8)
        ahead[:-apart] += same
        behind[apart:] += same
    costs = np.empty(len(data) - WINDOW + 1, np.int32)
    costs[0] = _COST[np.bincount(data[:WINDOW])].sum()
    costs[1:] = _STEP[behind[WINDOW:]] - _STEP[ahead[:-WINDOW]]
    return ((_WHOLE - np.cumsum(costs, dtype=np.int32)) >> _SHIFT).astype(np.uint16)


def entropies(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``texts`` joined, the entropy of the window at each byte, and where texts start.

    Windows that leave their text have no entropy.  As many of them lie between two texts,
    and before the first, as a neighbourhood has windows but one, so none sees two texts.
    """
    joined = np.frombuffer(b"".join([bytes(WINDOW - 1), *texts]), np.uint8)
    levels = np.concatenate([_entropies(joined[start:start + CHUNK + WINDOW - 1])
                             for start in range(0, len(joined) - WINDOW + 1, CHUNK)]
                            + [np.zeros(min(len(joined), WINDOW - 1), np.uint16)])
    ends = np.cumsum([WINDOW - 1, *map(len, texts)])
    outside = np.zeros(len(joined) + 1, np.int32)
    np.add.at(outside, np.maximum(ends - WINDOW + 1, np.concatenate([[0], ends[:-1]])), 1)
    np.add.at(outside, ends, -1)
    levels[np.cumsum(outside[:-1]) > 0] = LEVELS
    return joined, levels, ends[:-1]


def features(levels: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Where the windows start that enough neighbourhoods choose as their rarest."""
    found, votes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(levels) - WINDOW + 1, CHUNK):
        part = ranks[levels[start:start + CHUNK + WINDOW - 1]]
        best = part * (2 * CHUNK) + np.arange(len(part), dtype=np.int32)
        apart = 1
        while apart < WINDOW:
            best = np.minimum(best[:-apart], best[apart:])
            apart *= 2
        chosen = best % (2 * CHUNK)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        found.append(chosen[first] + np.int64(start))
        votes.append(np.diff(first, append=len(chosen)))
    # A window near the end of one chunk gets votes from the next one, too.
    places, own = np.unique(np.concatenate(found), return_inverse=True)
    enough = np.bincount(own, np.concatenate(votes), len(places)) >= CHOSEN
    return places[enough & (levels[places] >= DULL) & (levels[places] < LEVELS)]


def locate(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """Where the features of each text start."""
    _, levels, starts = entropies(texts)
    places = features(levels, ranks)
    cuts = np.searchsorted(places, starts)
    return [own - start for own, start in zip(np.split(places, cuts)[1:], starts)]


def bloom_filters(texts: list[bytes], places: list[np.ndarray]) -> list[np.ndarray]:
    """The Bloom filters of each text, one in each row, as bits.

    ``places`` says where the features of each text start.  A short text has too few
    windows to choose from, so all of its short runs count.  If a longer one has no
    feature, its first window stands for it.  Empty texts have no filters.
    """
    pieces, sizes = [], []
    for data, own in zip(texts, places):
        if len(data) >= SHORT:
            windows = [data[i:i + WINDOW] for i in own.tolist()] or [data[:WINDOW]]
        else:
            windows = [data[i:i + RUN].ljust(WINDOW, b"\0")
                       for i in range(max(min(len(data), 1), len(data) - RUN + 1))]
        pieces += windows
        sizes.append(len(windows))
    hashes = np.zeros(len(pieces), np.uint64)
    for words, factor in zip(np.frombuffer(b"".join(pieces), "<u8").reshape(-1, WINDOW // 8).T, _FACTORS):
        hashes = (hashes ^ words) * factor
        hashes ^= hashes >> np.uint64(29)
    sizes = np.array(sizes, np.int64)
    number = np.arange(len(pieces)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    filters = -(-sizes // FILTER_FEATURES)
    own = np.repeat(np.cumsum(filters) - filters, sizes) + number // FILTER_FEATURES
    bits = np.zeros((filters.sum(), FILTER_BITS), bool)
    for shift in range(0, 55, 11):
        bits[own, (hashes >> np.uint64(shift)) % np.uint64(FILTER_BITS)] = True
    return np.split(bits, np.cumsum(filters)[:-1])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How much of the fingerprint with fewer bits is in the other, from 0 to 1.

    Each filter counts by its bits, with its best match.  Bits that two filters
    would share by chance are taken off.  Two empty fingerprints are equal.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if (len(a), a.sum()) > (len(b), b.sum()):
        a, b = b, a
    size, other = a.sum(axis=1), b.sum(axis=1)
    best = np.zeros(len(a))
    for start in range(0, len(b), 256):
        common = a.astype(np.float32) @ b[start:start + 256].T.astype(np.float32)
        few = np.minimum(size[:, None], other[start:start + 256])
        chance = size[:, None] * other[start:start + 256] / FILTER_BITS
        best = np.maximum(best, ((common - chance) / (few - chance)).max(axis=1))
    return float(min(1.0, (best * size).sum() / size.sum()))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of ``batches`` in groups of limited size; the text comes first, null as empty."""
    group, size = [], 0
    for batch in batches:
        for text, *others in zip(*batch.columns):
            text = text.as_py() or ""
            group.append((text, *[o.as_py() for o in others]))
            size += len(text)
            if size >= GROUP:
                yield group
                group, size = [], 0
    if group:
        yield group


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """For each entropy, how many entropies are rarer among all windows of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for group in _groups(batches):
            levels = entropies([text.encode() for text, in group])[1]
            counts += np.bincount(levels, minlength=LEVELS + 1)[:LEVELS]
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS)), pa.array(counts)],
                                         ["level", "windows"])

    counts = np.zeros(LEVELS, np.int64)
    for level, windows in docs.select("text").mapInArrow(count, "level long, windows long").groupBy(
            "level").agg(F.sum("windows")).collect():
        counts[level] = windows
    counts[:DULL] = np.iinfo(np.int64).max  # never rare
    ranks = np.full(LEVELS + 1, LEVELS, np.int32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    return ranks


def in_order(docs: DataFrame, parts: int) -> DataFrame:
    """``text``, ``doc_id`` and ``last``, in partitions of consecutive ids that are sorted.

    Each partition ends with rows marked ``last``: the ones that begin the next
    partition, so that every row is followed by its successor.  After the largest id
    comes the smallest.  Null ids come first.  Rows with the same id are ordered by text.
    """
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place"))
    shares = [i / parts for i in range(1, parts)]
    found = ids.agg(F.min("place"), F.percentile_approx("place", shares or [0.5], 100 * parts)).first()
    starts = np.unique(np.array([found[0], *(found[1] if shares and found[1] else [])], object)
                       if found[0] is not None else np.zeros(0)).astype(np.int64)

    @F.pandas_udf("array<int>")
    def homes(place: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, place, side="right") - 1
        begins = starts[own] == place.to_numpy()
        return pd.Series([[p, (p - 1) % len(starts)] if b else [p] for p, b in zip(own, begins)])

    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return (docs.select("doc_id", "text", F.posexplode(homes(place)).alias("last", "home"))
            .repartitionById(max(1, len(starts)), F.col("home"))
            .sortWithinPartitions("last", F.col("doc_id").asc_nulls_first(), "text")
            .select("text", "doc_id", (F.col("last") == 1).alias("last")))


def edited_fingerprints(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Fingerprints of each text and of a version that ends like the next document.

    The version has the last quarter of its characters replaced by as many from the
    start of the next text.  Null texts count as empty.  Columns other than ``doc_id``
    and ``text`` are ignored.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def compare(rows: list[tuple]) -> Iterator[tuple]:
        """Results for all ``rows`` but the last, each compared with the one after it."""
        edited, kept, known = [], [], []
        for (text, _, data, places, _), after in zip(rows, rows[1:]):
            quarter = len(text) // 4
            head = text[:len(text) - quarter]
            edited.append((head + after[0][:quarter]).encode())
            # Features whose neighbourhoods end before the change are known already.
            same = max(0, len(head.encode()) - 2 * WINDOW)
            kept.append(max(0, same - WINDOW))
            known.append(places[places < same] if kept[-1] else places[:0])
        changed = []
        located = locate([data[start:] for data, start in zip(edited, kept)], ranks)
        for old, start, new in zip(known, kept, located):
            settled = start + WINDOW if start else 0
            changed.append(np.concatenate([old, new[new + start >= settled] + start]))
        for (text, doc_id, _, _, own), after, other, data in zip(
                rows, rows[1:], bloom_filters(edited, changed), edited):
            yield (doc_id, len(text), hashlib.sha256(data).hexdigest(),
                   np.packbits(own).tobytes().hex(), np.packbits(other).tobytes().hex(),
                   likeness(own, other), likeness(own, after[4]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for group in _groups(batches):
            ended = [last for _, _, last in group]
            group = group[:ended.index(True) + 1] if True in ended else group
            texts = [text.encode() for text, _, _ in group]
            places = locate(texts, ranks)
            rows += [(text, doc_id, data, own, filters) for (text, doc_id, _), data, own, filters
                     in zip(group, texts, places, bloom_filters(texts, places))]
            if len(rows) > 1:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in compare(rows)], types)
            rows = rows[-1:]
            if True in ended:
                break

    names = [part.split()[0] for part in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    types = pa.schema([(part.split()[0], kinds[part.split()[1]]) for part in schema.split(", ")])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_order(docs, parts).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and their edited versions, and how alike they are."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return edited_fingerprints(docs, entropy_ranks(docs))
