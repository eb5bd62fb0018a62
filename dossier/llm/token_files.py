"""Token-id files: frequency-ranked ids in byte-aligned variable-length code.

The most frequent id gets rank 0, so that most ids of a corpus fit one byte.
Each document is stored as two byte strings.  ``control`` holds two bits per
id, four ids to a byte: how many data bytes the id's rank takes, less one.
``data`` holds the ranks' bytes, lowest first, without their leading zeros.  A
reader turns a control byte into the places of its four ranks by one table
lookup, for a whole document at a time.

The files are Parquet tables in a folder of their own: ``shards`` with one row
per document in ascending id order, and ``ranks`` with the id of each rank.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dossier.session import shared_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
TOGETHER = 1 << 23  # bytes of text whose words are found together, about
JOINT = 4096  # words that the tokenizer gets as one text
REMEMBERED = 600_000  # words
LONGEST = 48  # characters of a word that is remembered

# The characters of Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Row c: which of the 16 byte places of four ranks hold data under control byte c.
PLACES = np.array([[b <= (c >> (2 * i) & 3) for i in range(4) for b in range(4)]
                   for c in range(256)])


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """``(control, data)`` of an array of ranks below 2**32."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[:len(ranks)] = ranks
    sizes = ((padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF))
    four = sizes.reshape(-1, 4)
    control = (four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6).astype(np.uint8)
    used = PLACES[control].reshape(-1, 4)[:len(ranks)]
    return control.tobytes(), padded[:len(ranks)].view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack`` stored."""
    used = PLACES[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[used] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


class Encoder:
    """Encodes many texts at once, each different word only once.

    No token runs from a character that isn't white space into a space, so a text
    can be cut there.  Words are found, and told apart, for all texts together.
    Ids of words are remembered; ``REMEMBERED`` and those of the last texts at most.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._uncut = "|".join(["^ ", f"[{WHITE_SPACE}] ", *special])
        self._opening = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._opening[[i for token, i in self._tokenizer.get_vocab().items()
                       if token.startswith("Ġ")]] = True
        self._known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]

    def _after_space(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it."""
        known = self._known
        missing = [w for w in words if w not in known]
        # In a joint text, each id that starts with a space opens a word.
        joint = [w for w in missing if w and not w[-1].isspace()]
        fresh = {}
        for at in range(0, len(joint), JOINT):
            part = joint[at:at + JOINT]
            codes = self._whole([" " + " ".join(part)])[0]
            starts = (4 * np.flatnonzero(self._opening[np.frombuffer(codes, "<u4")])).tolist()
            fresh.update((w, codes[a:b]) for w, a, b in zip(part, starts, [*starts[1:], len(codes)]))
        if len(joint) < len(missing):
            alone = [w for w in missing if w not in fresh]
            fresh.update(zip(alone, self._whole([" " + w for w in alone])))
        known.update(fresh)
        found = [known[w] for w in words]
        if len(known) > REMEMBERED:  # frequent words are among the last ones, too
            self._known = {w: c for w, c in zip(words, found) if len(w) <= LONGEST}
        return found

    def _cut(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of texts that can be cut at every space."""
        parts = pc.split_pattern(texts, " ")
        ends = parts.offsets.to_numpy()
        words = parts.flatten().dictionary_encode()
        firsts = pc.list_element(parts, 0).to_pylist()
        codes = [*self._after_space(words.dictionary.to_pylist()), *self._whole(firsts)]
        own = words.indices.to_numpy().copy()
        own[ends[:-1]] = len(words.dictionary) + np.arange(len(firsts))  # no space before these
        joined = pa.array(codes, pa.large_binary()).take(pa.array(own))
        after = np.frombuffer(joined.buffers()[1], np.int64)[ends] // 4
        return np.split(np.frombuffer(joined.buffers()[2], "<u4", after[-1]), after[1:-1])

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for one that is null."""
        texts = pc.fill_null(texts, "")
        piece = np.cumsum(pc.binary_length(texts).to_numpy()) // TOGETHER
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
        for start, end in zip(edges, edges[1:]):
            own = texts[start:end]
            uncut = pc.match_substring_regex(own, self._uncut)
            cut = own.filter(pc.invert(uncut))
            found = iter(self._cut(cut) if len(cut) else [])
            for text, is_uncut in zip(own, uncut.to_pylist()):
                yield np.frombuffer(self._whole([text.as_py()])[0], "<u4") if is_uncut else next(found)


@cache
def _encoder(path: str) -> Encoder:
    """The encoder of a tokenizer, kept for the life of a worker."""
    return Encoder(path)


def _packed(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The numbers that each row's ``n_tokens``, ``control`` and ``data`` hold."""
    for n, control, data in zip(*(batch.column(c) for c in ("n_tokens", "control", "data"))):
        yield unpack(control.as_py(), data.as_py(), n.as_py())


def _with_numbers(batch: pa.RecordBatch, numbers: Iterator[np.ndarray]) -> pa.RecordBatch:
    """``doc_id`` of a batch and, packed, an array of numbers for each row."""
    rows = [(len(x), *pack(x)) for x in numbers]
    return pa.RecordBatch.from_arrays(
        [batch.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in
                            enumerate((pa.int64(), pa.binary(), pa.binary())))],
        ["doc_id", "n_tokens", "control", "data"])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` to each, and write the files into ``folder``.

    A null or empty text is stored as its end id alone.  Repeated rows are
    stored as often as they come, rows without an id before all others.  Other
    columns of ``docs`` are ignored.  Texts are encoded once, into the table
    ``encoded``; the ranks follow from it.  They are at most one per id of the
    vocabulary, and the only thing that passes through the driver.
    """
    spark = docs.sparkSession
    packed = "doc_id long, n_tokens long, control binary, data binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            yield _with_numbers(batch, (np.append(found, np.uint32(end_id))
                                        for found in encoder.ids(batch.column(1))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for numbers in _packed(batch):
                seen = np.bincount(numbers, minlength=len(total))
                seen[:len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, packed)
     .write.option("compression", "zstd").parquet(f"{folder}/encoded"))
    encoded = spark.read.parquet(f"{folder}/encoded")
    counts = encoded.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    ranked = [r["token"] for r in counts.orderBy(F.desc("n"), "token").collect()]
    spark.createDataFrame(list(enumerate(ranked)), "rank long, token long").coalesce(1).write.parquet(
        f"{folder}/ranks")
    rank_of = np.zeros(max(ranked, default=0) + 1, "<u4")
    rank_of[ranked] = np.arange(len(ranked))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turn ids into ranks and number them in a shard, whose documents come in order."""
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ranked = _with_numbers(batch, (rank_of[numbers] for numbers in _packed(batch)))
            ends = start + np.cumsum(batch.column("n_tokens").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), shard, np.int32)),
                 pa.array(ends - batch.column("n_tokens").to_numpy()), *ranked.columns],
                ["shard", "shard_start", *ranked.schema.names])
            start = int(ends[-1]) if len(ends) else start

    # Ranks follow the shuffle, which first samples its input and would find them twice.
    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(place, "shard int, shard_start long, " + packed).write.parquet(f"{folder}/shards"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of each stored document.

    ``ids`` holds little-endian unsigned 32-bit integers; ``start`` counts the
    ids of all documents before this one.
    """
    by_rank = np.array([r["token"] for r in
                        spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], "<u4")
    shards = spark.read.parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (shards.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
               .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [by_rank[ranks].tobytes() for ranks in _packed(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())],
                                             ["doc_id", "start", "n_tokens", "ids"])

    return (shards.join(offsets, "shard")
            .select("doc_id", (F.col("offset") + F.col("shard_start")).alias("start"),
                    "n_tokens", "control", "data")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and report what they hold:
    place, length and checksum of each document's ids."""
    folder = shared_path(spark, "token_files", uuid.uuid4().hex)
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder,
                      os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
