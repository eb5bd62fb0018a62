"""Find licence notices by their rarest words and the places these stand at.

Each licence has one or more templates: the usual words of a notice, some of which form
a key phrase that must be there in full.  The index lists, for the rarest words
of every key phrase, the template and the word's place in it.  A file's rare
licence words are looked up; where those of one template stand at the same
distance as in the template, its key phrase is verified.  How rare a word is
follows from the number of documents that have it.

Index and templates are constant tables inside one expression, so a further template
adds entries to them and no work for texts without its words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 2  # that a template is looked up by
LONGEST = 2**32  # more words than a text can have


@dataclass(frozen=True)
class Template:
    """A licence notice; ``key`` is the part of ``notice`` that must match in full."""

    label: str
    notice: str
    key: str
    common: bool = False  # one of the notices that are also counted

    @property
    def offset(self) -> int:
        """The place of the key phrase's first word in the notice."""
        return len(self.notice[:self.notice.index(self.key)].split())


TEMPLATES = (
    Template("mit", "released under the mit license", "under the mit license", True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
             "this software and associated documentation files the software to deal in the software "
             "without restriction", "to deal in the software without restriction"),
    Template("apache-2", "licensed under the apache license version 2 0",
             "apache license version 2", True),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", True),
    Template("gpl-3", "licensed under the gnu general public license version 3",
             "gnu general public license version 3"),
    Template("gpl-3", "under the terms of the gnu general public license as published by the free "
             "software foundation either version 3 of the license or at your option any later version",
             "gnu general public license as published by the free software foundation either version 3"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification",
             "redistribution and use in source and binary forms"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0",
             "mozilla public license v 2"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def file_words(text: str) -> Column:
    """A text's words in lower case: runs of digits, letters and characters beyond ASCII."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATOR),
                    lambda w: w != "")


def document_frequencies(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """In how many rows each word of a key phrase occurs; one count per such word."""
    words = F.array(*[F.lit(w) for w in sorted({w for t in TEMPLATES for w in t.key.split()})])
    found = docs.select(F.explode(F.array_intersect(words, file_words(text))).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def _template_table() -> Column:
    """All templates as one constant array."""
    return F.array(*[F.struct(
        F.lit(t.label).alias("label"), F.lit(t.common).alias("common"), F.lit(t.offset).alias("offset"),
        F.array(*map(F.lit, t.key.split())).alias("key"),
        F.array(*map(F.lit, t.notice.split())).alias("notice")) for t in TEMPLATES])


def _postings(frequencies: dict[str, int]) -> list[dict[str, list[tuple[int, int]]]]:
    """For the rarest word of every key phrase, the second rarest and so on: the templates
    that have it there, and its place in their key phrases."""
    index: list[dict[str, list[tuple[int, int]]]] = [{} for _ in range(RARE_WORDS)]
    for number, template in enumerate(TEMPLATES):
        rare = sorted(enumerate(template.key.split()), key=lambda p: (frequencies.get(p[1], 0), p))
        for own, (place, word) in zip(index, rare * RARE_WORDS):
            own.setdefault(word, []).append((number, place))
    return index


def scan_licences(docs: DataFrame, frequencies: dict[str, int], text: str = "text") -> DataFrame:
    """``docs`` with a column ``licences``: ``n_words`` of the text and ``found``, an
    array of ``(label, common, start, score)`` with a row for each notice.

    ``start`` counts words from 0 to the key phrase; ``score`` is the share of
    the whole notice that stands there.  A null text has no words.  A column
    that is already called ``licences`` is replaced.
    """
    templates, index = _template_table(), _postings(frequencies)
    indexed = sorted(set().union(*index))

    def candidates(hits: Column, postings: dict[str, list[tuple[int, int]]]) -> Column:
        """Template and start of the key phrases that the words in ``hits`` may belong to,
        as one number each."""
        table = F.create_map(*[c for word, entries in postings.items() for c in (F.lit(word), F.array(*[
            F.struct(F.lit(n).alias("template"), F.lit(place).alias("place")) for n, place in entries]))])
        return F.flatten(F.transform(F.filter(hits, lambda h: h["word"].isin(list(postings))), lambda h: F.transform(
            F.filter(table[h["word"]], lambda p: p["place"] <= h["at"]),
            lambda p: p["template"] * F.lit(LONGEST) + h["at"] - p["place"])))

    def notice(words: Column, template: Column, start: Column) -> Column:
        there = F.filter(template["notice"], lambda w, i: F.get(words, start + i - template["offset"]) == w)
        return F.struct(template["label"].alias("label"), template["common"].alias("common"),
                        start.alias("start"), (F.size(there) / F.size(template["notice"])).alias("score"))

    def scan(words: Column) -> Column:
        hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                        lambda h: h["word"].isin(indexed))

        def verified(h: Column) -> Column:
            both = candidates(h, index[0])
            for postings in index[1:]:
                both = F.array_intersect(both, candidates(h, postings))
            placed = F.transform(F.array_sort(both), lambda c: F.struct(
                F.get(templates, (c / LONGEST).cast("int")).alias("template"),
                (c % LONGEST).cast("int").alias("start")))
            kept = F.filter(placed, lambda p: F.slice(
                words, p["start"] + 1, F.size(p["template"]["key"])) == p["template"]["key"])
            return F.transform(kept, lambda p: notice(words, p["template"], p["start"]))

        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.transform(F.array(hits), verified)[0].alias("found"))

    kept = [F.col(f"`{c}`") for c in docs.columns if c != "licences"]
    return docs.select(*kept, F.transform(F.array(file_words(text)), scan)[0].alias("licences"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: how many of the common ones, where the
    first and the last stand, and the labels of all."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = F.col("licences.found")
    common = F.filter(found, lambda n: n["common"])
    labels = [F.array_join(F.array_sort(F.array_distinct(n["label"])), ",") for n in (common, found)]
    return scan_licences(docs, document_frequencies(docs)).select(
        "doc_id", "licences.n_words", F.size(common).cast("long").alias("n_base"),
        F.array_min(common["start"]).cast("long").alias("first_word"),
        F.array_max(common["start"]).cast("long").alias("last_word"),
        labels[0].alias("base_labels"), labels[1].alias("labels"),
        F.coalesce(F.array_max(found["score"]), F.lit(0.0)).alias("score"))
