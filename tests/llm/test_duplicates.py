"""Repeated passages, near-duplicates and suffix sorting against brute force."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dossier.llm import near_duplicates, repeated_passages
from dossier.llm.components import connected_components
from dossier.llm.suffix_array import suffix_array


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffix_array(symbols):
    assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("hot", [10_000, 3])
def test_repeated_passages(docs, texts, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT", hot)
    window, data = 60, [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    rows = repeated_passages.without_repeats(docs, window).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = data[r["doc_id"]]
        gone = set()
        for i in range(len(own) - window + 1):
            if seen[own[i:i + window]] > 1:
                gone.update(range(i, i + window))
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(own) if i not in gone)
        assert {i for s in r["removed"] for i in range(s["start"], s["end"])} == gone


def test_cut_texts_keep_whole_characters(spark):
    docs = spark.createDataFrame([(0, "aé" + "ö" * 50 + "b"), (1, "cè" + "ö" * 50 + "d"), (2, None)],
                                 "doc_id long, text string")
    cut = {r["doc_id"]: r["text"] for r in repeated_passages.cut_texts(docs, 90).collect()}
    assert cut == {0: "aéb", 1: "cèd", 2: None}


def test_document_repeats_return_what_is_left(spark, scratch):
    passage = "é".join(str(n) for n in range(1000, 1100))
    rows = [(1, f"one {passage}"), (2, f"{passage} two"), (3, "three"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r["text"] for r in repeated_passages.document_repeats(spark, scratch).collect()}
    assert found == {1: "one ", 2: " two", 3: "three", 4: ""}


def brute_force_components(texts, words, percent):
    sets = [set(near_duplicates.shingles(t, words).tolist()) for t in texts]
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return dict(enumerate(part))


def test_near_duplicates(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefghij") * 3 + str(rng.randrange(99)) for _ in range(80))
             for _ in range(12)]
    for t in texts[:6]:  # a chain of copies, each with one more word changed
        words = t.split()
        for i in (5, 30, 60):
            words[i] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0].upper(), None, "", " ", "one", "One", "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_force_components(texts, 5, 80)
    assert near_duplicates.near_duplicates(docs.where("false")).isEmpty()


def test_links_between_texts_that_their_bucket_s_first_is_not_similar_to(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 7)
    rng = random.Random(8)
    base = [f"word{i}" for i in range(120)]
    texts = []
    for n in range(70):  # invented: one text with few to many words changed, some of them alike
        own = list(base)
        for i in rng.sample(range(0, 120, 4), rng.randrange(1, 12)):
            own[i] = f"other{i}" if n % 2 else f"own{n}"
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = brute_force_components(texts, 3, 85)
    assert 3 < len(set(expected.values())) < 70
    rows = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_texts_with_one_id_are_one_document(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in ("sun", "milk", "frog"))
    rows = [(1, one), (3, one), (3, two), (5, two), (6, three), (None, three)]  # 3 has two texts
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found) == [
        (0, None), (1, 1), (3, 1), (3, 1), (5, 1), (6, 6)]
