"""Exact token counts of every prefix of a text, by dynamic programming.

Byte-pair merging has a property that makes its output a chain: a sequence of
pieces is what the tokeniser gives for their text if and only if every two
neighbours are what it gives for their joined text.  So the last piece of each
prefix follows from shorter prefixes: it is the one piece that ends there and
fits the last piece of the prefix before it.  One pass over a text gives the
count at every prefix, where encoding each prefix anew would take a pass each.

A text's counts are stored as one signed byte for each character: how much the
count changes when the character is added.  Their running sum answers how many
tokens a truncated text has, and how much text a budget of tokens holds.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

SPACE = "▁"  # how the pieces write a space
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PrefixCounter:
    """Counts tokens of a sentencepiece BPE model at every prefix of a text.

    No piece but a run of spaces holds a space after another character, so a
    text's words are independent.  The changes of at most ``capacity`` words
    are remembered.
    """

    def __init__(self, path: str, capacity: int = 1_000_000) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.cost = {model.id_to_piece(i): -model.get_score(i) for i in range(model.vocab_size())
                     if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                             or model.is_unused(i))}
        # Every ending of a piece, and whether it is a piece itself.
        self.endings = {p[i:]: p[i:] in self.cost for p in self.cost for i in range(len(p))}
        self._capacity, self._known = capacity, {}
        self._fits: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by merging its best pair again and again."""
        parts, never = list(text), float("inf")
        while len(parts) > 1:
            costs = [self.cost.get(a + b, never) for a, b in zip(parts, parts[1:])]
            best = min(costs)
            if best == never:
                break
            i = costs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when their texts are joined."""
        found = self._fits.get((left, right))
        if found is None:
            if len(self._fits) > self._capacity:
                self._fits.clear()
            found = self._fits[left, right] = self.merge(left + right) == [left, right]
        return found

    def word(self, word: str) -> bytes:
        """The change of the count at each character of a word."""
        last, count, changes = [""], [0], []
        for end in range(1, len(word) + 1):
            # A character that no piece has takes one token for each of its bytes.
            piece, total = "", count[-1] + len(word[end - 1].encode())
            for start in range(end - 1, -1, -1):
                ending = word[start:end]
                whole = self.endings.get(ending)
                if whole is None:
                    break
                if whole and (not last[start] or self.fits(last[start], ending)):
                    piece, total = ending, count[start] + 1
                    break
            changes.append((total - count[-1]) & 0xFF)
            last.append(piece)
            count.append(total)
        return bytes(changes)

    def changes(self, text: str) -> bytes:
        """The change of the count at each character of ``text``."""
        if not text:
            return b""
        if text[0] == " " or "  " in text or SPACE in text:
            words = _WORD.findall(SPACE + text.replace(" ", SPACE))
        else:
            words = [SPACE + w for w in text.split(" ")]
        known, out = self._known, []
        for w in words:
            found = known.get(w)
            if found is None:
                found = self.word(w)
                if len(known) < self._capacity and len(w) <= 48:
                    known[w] = found
            out.append(found)
        joined = b"".join(out)
        # The model puts a space before each text; it belongs to the first character.
        first = np.frombuffer(joined[:2], np.int8).sum(dtype=np.int8)
        return first.tobytes() + joined[2:]


def counts(changes: bytes) -> np.ndarray:
    """The token count of every prefix, from one character up."""
    return np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64)


def longest_within(changes: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    inside = np.flatnonzero(counts(changes) <= budget)
    return int(inside[-1]) + 1 if len(inside) else 0


@cache
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, tokenizer: str, budget: int = TOKEN_LIMIT,
                        keep_changes: bool = True) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, budget_chars, changes)`` of each row of ``docs``.

    ``n_bytes`` is the text's length in UTF-8.  ``n_tokens`` counts the whole text without begin or end tokens.
    ``budget_chars`` is how many characters of the text ``budget`` tokens hold.
    ``changes`` holds the counts of all prefixes, for ``counts`` and
    ``longest_within``; it is null if ``keep_changes`` is off.  A null text
    counts as empty, with 0 tokens.  Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            found = [counter.changes(t.as_py() or "") for t in batch.column(1)]
            totals = [int(np.frombuffer(c, np.int8).sum(dtype=np.int64)) for c in found]
            held = [len(c) if n <= budget else longest_within(c, budget)
                    for c, n in zip(found, totals)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(pc.binary_length(batch.column(1)), 0).cast("int64"),
                 pa.array(totals, pa.int64()), pa.array(held, pa.int64()),
                 pa.array(found if keep_changes else [None] * len(found), pa.binary())],
                ["doc_id", "n_bytes", "n_tokens", "budget_chars", "changes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, budget_chars long, changes binary")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    counted = prefix_token_counts(spark.read.parquet(f"{root}/documents.parquet"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
                                  keep_changes=False)
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "budget_chars")
