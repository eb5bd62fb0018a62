"""Byte-level BPE encoding of texts of any length, and decoding.

A text is cut into chunks that overlap.  Each chunk is split by the
tokeniser's pattern on its own, so one long text keeps many tasks busy.  A cut
may fall inside a match, so the first matches of a chunk may be wrong; but as
soon as a chunk has a match boundary where the chunk before it has one too,
both go on alike, because a match depends on nothing before it.  The chunks
are stitched at the first such place, and the resulting pieces are encoded.
Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

CHUNK = 32_768  # characters of a chunk, without the part it shares with the next
OVERLAP = 1_024


class ByteBpe:
    """Encodes pieces by a rank file and remembers at most ``capacity`` of them."""

    def __init__(self, path: str, capacity: int = 200_000) -> None:
        import regex
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                      special_tokens={})
        # \s of the pattern is Unicode's White_Space, without the four separators
        # that other definitions add.
        self._split = regex.compile(PATTERN.replace(r"\S", r"\P{White_Space}")
                                    .replace(r"[^\s", r"[^\p{White_Space}")
                                    .replace(r"\s", r"\p{White_Space}"))
        self._capacity, self._known = capacity, {}
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self._bytes[i] = token

    def pieces(self, text: str) -> list[str]:
        """The matches of the tokeniser's pattern; together they are the text."""
        return self._split.findall(text)

    def next_end(self, text: str, start: int) -> int:
        """Where the match that starts at ``start`` ends."""
        return self._split.match(text, start).end()

    def sure_ends(self, chunk: str, at_end: bool) -> np.ndarray:
        """Where the matches of a chunk end.  Unless the chunk is ``at_end`` of its
        text, those are left out that more text could change: the last match,
        and any within the length of a contraction from the chunk's end."""
        ends = np.cumsum([len(p) for p in self.pieces(chunk)], dtype=np.int64)
        return ends if at_end else ends[:-1][ends[:-1] <= len(chunk) - 3]

    def encode(self, pieces: list[str]) -> bytes:
        """The ids of pieces, as little-endian unsigned 32-bit integers."""
        known, out = self._known, []
        for p in pieces:
            found = known.get(p)
            if found is None:
                found = np.array(self._bpe._encode_single_piece(p), "<u4").tobytes()
                if len(known) < self._capacity and len(p) <= 48:
                    known[p] = found
            out.append(found)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def stitch(text: str, ends: list[np.ndarray], bpe: ByteBpe) -> list[str]:
    """The pieces of ``text``, from the places where the matches of its chunks end.

    A chunk takes over at the first boundary of the chunk before it that it has
    as well.  Where the overlap has none, because one match fills it, matching
    goes on from the last sure boundary until it meets one of the next chunk's.
    """
    places = [np.zeros(1, np.int64)]
    for own in ends:
        at, known = int(places[-1][-1]), set(own.tolist())
        while at not in known and 0 < at < len(text):
            at = bpe.next_end(text, at)
            places.append(np.array([at]))
        places.append(own[own > at])
        places = [p for p in places if len(p)]
    cuts = np.concatenate(places).tolist()
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def encode_texts(docs: DataFrame, ranks: str, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """``(doc_id, ids)``: the ids of each row's text, as little-endian unsigned
    32-bit integers.

    A null or empty text has no ids.  Repeated rows are returned as often as
    they come.  Texts over ``chunk + overlap`` characters are split in chunks.
    Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > chunk + overlap

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks)
        for batch in batches:
            ids = [bpe.encode(bpe.pieces(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())],
                                             ["doc_id", "ids"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks)
        for batch in batches:
            ends = [(bpe.sure_ends(t.as_py(), last.as_py()) + n.as_py() * chunk).tobytes()
                    for t, n, last in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(ends, pa.binary())],
                                             ["doc_id", "text_hash", "part", "n", "ends"])

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        bpe, copies = _bpe(ranks), int((parts["n"] == 0).sum())
        parts = parts.drop_duplicates("n").sort_values("n")
        text = "".join([*parts["part"].str[:chunk][:-1], parts["part"].iloc[-1]])
        ids = bpe.encode(stitch(text, [np.frombuffer(e, np.int64) for e in parts["ends"]], bpe))
        return pd.DataFrame({"doc_id": [parts["doc_id"].iloc[0]] * copies, "ids": [ids] * copies})

    last = F.ceil((F.length("text") - overlap) / chunk) - 1
    chunks = (rows.where(long)
              .select("doc_id", F.xxhash64("text").alias("text_hash"), "text", last.alias("last"),
                      F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("n"))
              .select("doc_id", "text_hash",
                      F.substring("text", (F.col("n") * chunk + 1).cast("int"),
                                  F.lit(chunk + overlap)).alias("part"),
                      "n", (F.col("n") == F.col("last")).alias("at_end"))
              .repartition("doc_id", "n"))
    stitched = (chunks.mapInArrow(split, "doc_id long, text_hash long, part string, n long, "
                                         "ends binary")
                .groupBy("doc_id", "text_hash").applyInPandas(join, "doc_id long, ids binary"))
    return rows.where(~long).mapInArrow(encode, "doc_id long, ids binary").unionByName(stitched)


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids, text)``: the rows of ``encode_texts`` with the UTF-8 bytes
    that their ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks)
        for batch in batches:
            text = [bpe.decode(i.as_py()) for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.binary())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids binary, text binary")


def round_trip(docs: DataFrame, ranks: str, keep_ids: bool = False) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: length and digest of
    each text's ids, and the digest of the bytes they decode to; with
    ``keep_ids``, the ids as well.

    The ids are stored before they are decoded.  In one go, each task would keep
    two Python workers at once, each with the whole vocabulary in memory.
    """
    return decode_ids(encode_texts(docs, ranks).checkpoint(), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
        *(["ids"] if keep_ids else []))


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode its ids, and report digests of both."""
    return round_trip(spark.read.parquet(f"{root}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
