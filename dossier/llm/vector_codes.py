"""Short codes for vectors, from codebooks that Lloyd's algorithm fits in place.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position.  For fitting, the parts live in
blocks that are partitioned by position, entry and salt.  In each round the
tasks that own blocks add up their resident members, which gives the new
entries.  Then they look for members that are now nearer to another entry.  Only
these are shuffled; all others stay where they are.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm.top_k import whole_numbers

POSITIONS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
BLOCK = 4096  # parts in one block at most
LARGEST = 2**27  # up to here 64 bits hold the squared distances of parts of up to 127 components

_BLOCKS = "position int, entry int, salt int, members binary, moved boolean"


def _parts(vectors: pa.ListArray, positions: int, width: int) -> np.ndarray:
    """``vectors`` as an array of (row, position, component)."""
    rows = np.zeros((len(vectors), positions * width), np.int64)
    sizes = np.diff(vectors.offsets.to_numpy())
    rows[np.arange(positions * width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.clip(rows, -LARGEST, LARGEST).reshape(-1, positions, width)


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of several, and its squared distance."""
    distances = np.stack([((parts - entry) ** 2).sum(axis=1) for entry in entries])
    best = distances.argmin(axis=0)
    return best, distances[best, np.arange(len(parts))]


def _blocks(position: int, members: np.ndarray, entry: np.ndarray, salts: int, moved: bool) -> list[tuple]:
    """``members`` of one position in blocks of one entry each."""
    out = []
    for e in np.unique(entry):
        own = members[entry == e].astype(np.int32)
        for start in range(0, len(own), BLOCK):
            block = own[start:start + BLOCK].tobytes()
            out.append((position, int(e), zlib.crc32(block) % salts, block, moved))
    return out


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
        ["position", "entry", "salt", "members", "moved"])


def fit_codebooks(vectors: DataFrame, positions: int = POSITIONS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> np.ndarray:
    """The codebooks of ``vectors`` as an array of (position, entry, component).

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows
    without a vector take no part, other columns are ignored.  Codebooks start as
    the parts of the vectors with the smallest ids (of equal ids, the smaller
    vectors; null ids come last), and have fewer entries if there are fewer
    vectors.  Shorter vectors are filled up with zeros, and components beyond
    2**27 in size count as that.  A new entry is the mean of its parts, rounded
    down; an entry without parts stays.  Sums are exact, so results don't depend
    on how rows are distributed.
    """
    usable = vectors.where("vector IS NOT NULL").select("vec_id", "vector")
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // positions))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return np.zeros((positions, 0, width), np.int64)
    books = _parts(pa.array([r["vector"] for r in first], pa.list_(pa.int64())),
                   positions, width).swapaxes(0, 1)
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Enough keys to fill all tasks evenly, and few enough that each task owns few entries.
    salts = -(-8 * tasks // (positions * len(first)))
    owners = ["position", "entry", "salt"]

    def settle(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _parts(batch.column(0), positions, width)
            found = [b for p in range(positions) for b in _blocks(
                p, parts[:, p], _nearest(parts[:, p], books[p])[0], salts, True)]
            if found:
                yield _batch(found)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*books.shape[:2], width + 1), np.int64)  # last: how many parts
        for batch in batches:
            for position, entry, members in zip(*(c.to_pylist() for c in batch.columns)):
                parts = np.frombuffer(members, np.int32).reshape(-1, width)
                sums[position, entry, :-1] += parts.sum(axis=0, dtype=np.int64)
                sums[position, entry, -1] += len(parts)
        position, entry = np.nonzero(sums[..., -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(position), pa.array(entry),
             pa.array(sums[position, entry].tolist(), pa.list_(pa.int64()))],
            ["position", "entry", "sums"])

    def release(books: np.ndarray):
        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for position, entry, salt, members in zip(*(c.to_pylist() for c in batch.columns)):
                    parts = np.frombuffer(members, np.int32).reshape(-1, width)
                    best, _ = _nearest(parts.astype(np.int64), books[position])
                    stays = best == entry
                    if stays.any():
                        found.append((position, entry, salt, parts[stays].tobytes(), False))
                    found += _blocks(position, parts[~stays], best[~stays], salts, True)
                if found:
                    yield _batch(found)
        return blocks

    settled = usable.select("vector").mapInArrow(settle, _BLOCKS)
    resident = settled.repartition(*owners).drop("moved").checkpoint()
    for done in range(1, rounds + 1):
        totals = resident.select("position", "entry", "members").mapInArrow(
            add_up, "position long, entry long, sums array<long>").groupBy("position", "entry").agg(
                F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)])).collect()
        sums = np.zeros((*books.shape[:2], width + 1), np.int64)
        for position, entry, total in totals:
            sums[position, entry] = total
        counts = sums[..., -1:]
        books = np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), books)
        if done < rounds:
            checked = resident.mapInArrow(release(books), _BLOCKS).checkpoint()
            resident = checked.where("NOT moved").drop("moved").union(
                checked.where("moved").drop("moved").repartition(*owners)).coalesce(tasks)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep`` with the ``code`` of each vector, two hex digits for each part, and
    its ``error``, the squared distance to the entries that the code names.

    Rows without a vector are left out.  ``keep`` names columns other than these two.
    """
    positions, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _parts(batch.column(0), positions, width)
            best, error = zip(*(_nearest(parts[:, p], books[p]) for p in range(positions)))
            codes = [bytes(row).hex() for row in np.stack(best, axis=1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(codes, pa.string()),
                                              pa.array(sum(error))], [*keep, "code", "error"])

    rows = vectors.where("vector IS NOT NULL").select("vector", *keep)
    schema = vectors.select(*keep).schema.add("code", "string").add("error", "long")
    if not books.shape[1]:
        return vectors.sparkSession.createDataFrame([], schema)
    return rows.mapInArrow(encode, schema)


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by position, entry and component."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding with its error, the error of all embeddings with the
    same label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        "vec_id", "label", whole_numbers("embedding", SCALE).alias("vector"))
    books = fit_codebooks(vectors)
    codes = encode_vectors(vectors, books, ["vec_id", "label"])
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error",
        F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
