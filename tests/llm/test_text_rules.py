"""Quality rules and licence notices against plain Python versions."""

import re
from collections import Counter

from dossier.llm import licences, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measure(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_ledger_measures_and_policies(docs, texts):
    ledger = quality.quality_ledger(docs).withColumn("bad", quality.fails("base"))
    rows = ledger.collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = measure(texts[r["doc_id"]])
        assert tuple(r["ledger"])[:5] == found
        assert r["bad"] == (found[0] < 20 or 100 * found[4] > 30 * found[0])
    failed = [r["ledger"]["failed"] for r in rows]
    for r in quality.ablations(ledger).collect():
        bit = 1 << list(quality.RULES).index(r["rule"])
        assert r["failing"] == sum(bool(f & bit) for f in failed)
        assert r["decisive"] == sum(f == bit for f in failed)


def test_ledger_of_no_documents(no_docs):
    assert quality.quality_ledger(no_docs).isEmpty()


def test_licences_own_texts(spark):
    texts = ['Permission is hereby granted, free of charge, to any person obtaining a copy of this '
             'software and associated documentation files (the "Software"), to deal in the Software '
             'without restriction, including without limitation the rights to use, copy, modify',
             "under the terms of the GNU General Public License as published by the Free Software "
             "Foundation, either version 3 of the License, or (at your option) any later version."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.scan_licences(docs, licences.document_frequencies(docs))
    rows = {r["doc_id"]: [(n["label"], n["common"], n["score"]) for n in r["licences"]["found"]]
            for r in found.collect()}
    assert rows == {0: [("mit", False, 1.0)], 1: [("gpl-3", False, 1.0)]}


def test_licence_notices(spark):
    texts = ["Released under the MIT License. Under the MIT license, too", "under the mit-license",
             "under the permissive mit license", "All rights reserved", None, "",
             "Apache License, Version 2.0; CC BY-NC 4.0", "cc by cc by nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.scan_licences(docs, licences.document_frequencies(docs))
    rows = {r["doc_id"]: [(n["label"], n["start"]) for n in r["licences"]["found"]]
            for r in found.collect()}
    assert rows == {0: [("mit", 1), ("mit", 5)], 1: [("mit", 0)], 2: [],
                    3: [("all-rights-reserved", 0)], 4: [], 5: [],
                    6: [("apache-2", 0), ("cc-by-nc", 5)], 7: [("cc-by-nc", 2)]}


def plain_licences(text):
    """Word count and all places of the common phrases, by comparing every place."""
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_common_licences_match_a_plain_search(spark, scratch):
    texts = [None, "", "CC-BY-NC cc by cc by nc by nc", "under the MIT license, under the mit License 2",
             "apache license version 2 under the mit", "x " * 5000 + "Apache License (Version 2.0) cc by nc",
             "license mit the under", "cc by nc " * 300, "écc by nc İcc by nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in licences.document_licences(spark, scratch).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain_licences(text)
        assert set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""} and 0 <= r["score"] <= 1
