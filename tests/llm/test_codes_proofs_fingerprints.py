"""Vector codes, Merkle proofs and fingerprints against plain versions."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from dossier.llm import fingerprints, manifest, vector_codes


def plain_codebooks(vectors, positions, entries, rounds):
    parts = vectors.reshape(len(vectors), positions, -1)
    books = parts[:entries].swapaxes(0, 1).copy()

    def distances():
        return ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)

    for _ in range(rounds):
        own = distances().argmin(axis=2)
        for p in range(positions):
            for e in range(entries):
                members = parts[own[:, p] == e, p]
                if len(members):
                    books[p, e] = members.sum(axis=0) // len(members)
    return books, distances()


def test_codes_equal_lloyd_s_algorithm_on_one_machine(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 7)
    rng = np.random.default_rng(9)
    vectors = rng.integers(-4000, 4000, (500, 12))
    vectors[100:260] = vectors[100]  # a large group of copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(-5, None, "y")]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>, entry string").repartition(7)
    books = vector_codes.fit_codebooks(data, 3, 8, 5)
    expected, distances = plain_codebooks(vectors, 3, 8, 5)
    assert (books == expected).all()
    found = {r["vec_id"]: r for r in vector_codes.encode_vectors(data, books, ["vec_id", "entry"]).collect()}
    assert len(found) == 500
    for i in range(500):
        assert bytes.fromhex(found[i]["code"]) == bytes(distances[i].argmin(axis=1).tolist())
        assert found[i]["error"] == distances[i].min(axis=1).sum()


def test_codebooks_of_few_uneven_or_no_vectors(spark):
    data = spark.createDataFrame([(1, [5, 6, 7]), (2, [1]), (2, []), (None, [2**40])],
                                 "vec_id long, vector array<long>")
    books = vector_codes.fit_codebooks(data, 2, 16, 2)
    assert books.shape == (2, 4, 2) and books.max() == vector_codes.LARGEST
    assert vector_codes.encode_vectors(data, books, ["vec_id"]).count() == 4
    nothing = vector_codes.fit_codebooks(data.where("false"), 2)
    assert vector_codes.encode_vectors(data.where("false"), nothing, ["vec_id"]).isEmpty()


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(digests):
    """The root over ``digests``, and the siblings of each on the way there."""
    paths, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 3)
        for start in runs:
            run = digests[start:start + 3]
            for i in range(len(run)):
                for leaf in below[start + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
        below = [sum(below[start:start + 3], []) for start in runs]
        digests = [digest(*digests[start:start + 3]) for start in runs]
    return digests[0], paths


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (31, 1, 9, 4), (1, 1, 1, 1)])
def test_proofs_lead_to_the_root(spark, sizes):
    groups = [None, "B", "a", "é"]
    rows = [(10 * i + 7 * g % 5, groups[g], f"text {i}" if i % 4 else None)
            for g, size in enumerate(sizes) for i in range(size)]
    docs = spark.createDataFrame(rows, "id long, part string, leaf string").repartition(3)
    root, proofs = manifest.merkle_proofs(
        docs.select("id", "part", manifest.row_digest("id", "leaf").alias("digest")),
        "part", ["id"], "digest", ["id", "part"])
    trees = [plain_tree([digest(f"{len(str(i))}:{i}", f"{len(t)}:{t}" if t else "-")
                         for i, p, t in rows if p == groups[g]]) for g in range(len(sizes))]
    expected, across = plain_tree([t[0] for t in trees])
    assert root == expected
    found = {(r["part"], r["id"]): [(s["before"].hex(), s["after"].hex()) for s in r["proof"]]
             for r in proofs.collect()}
    assert len(found) == len(rows)
    for g, (_, paths) in enumerate(trees):
        for (i, _, _), path in zip([r for r in rows if r[1] == groups[g]], paths):
            assert found[groups[g], i] == path + across[g]
    folded = proofs.select(manifest.fold(proofs["leaf"], proofs["proof"])).distinct().collect()
    assert [bytes(r[0]).hex() for r in folded] == [root]


def test_proofs_of_repeated_rows_and_of_none(spark):
    rows = spark.createDataFrame([(1, "a", b"x"), (1, "a", b"x"), (1, "a", b"y"), (None, None, b"z")],
                                 "id long, part string, digest binary")
    root, proofs = manifest.merkle_proofs(rows, "part", ["id"], "digest", ["id"])
    leaves = proofs.select(manifest.fold(proofs["leaf"], proofs["proof"])).collect()
    assert {bytes(r[0]).hex() for r in leaves} == {root} and len(leaves) == 4
    root, proofs = manifest.merkle_proofs(rows.where("false"), "part", ["id"], "digest", ["id"])
    assert root == digest() and proofs.isEmpty()


def test_entropies_of_windows(texts):
    data = [(t or "").encode() for t in texts]
    joined, levels, starts = fingerprints.entropies(data)
    size, last = fingerprints.WINDOW, fingerprints.LEVELS
    for text, start in zip(data, starts):
        own = levels[start:start + len(text)]
        assert (own[max(0, len(text) - size + 1):] == last).all()
        for i in range(0, len(text) - size + 1, 5):
            shares = [n / size for n in Counter(text[i:i + size]).values()]
            entropy = -sum(p * math.log2(p) for p in shares) / math.log2(size)
            assert abs(own[i] - entropy * (last - 1)) < 1.5


def test_fingerprints(docs, texts, monkeypatch):
    ranks = fingerprints.entropy_ranks(docs)

    def plain(text):
        data = [text.encode()]
        return fingerprints.bloom_filters(data, fingerprints.locate(data, ranks))[0]

    monkeypatch.setattr(fingerprints, "GROUP", 3000)
    rows = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs, ranks).collect()}
    assert sorted(rows) == list(range(len(texts)))
    near = []
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        quarter, r = len(text) // 4, rows[i]
        edited = text[:len(text) - quarter] + after[:quarter]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == digest(edited)
        assert r["fingerprint"] == np.packbits(plain(text)).tobytes().hex()
        assert r["edited_fingerprint"] == np.packbits(plain(edited)).tobytes().hex()
        assert r["near_edited"] == fingerprints.likeness(plain(text), plain(edited))
        assert r["near_next"] == fingerprints.likeness(plain(text), plain(after))
        if 400 < len(text) < 9000 and text != after:
            near.append(r["near_edited"])
    assert np.mean(near) > 0.6


def test_fingerprints_of_odd_ids(spark):
    rows = [(None, "no id"), (3, "first"), (3, None), (3, "first"), (2**60, "last")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ranks = fingerprints.entropy_ranks(docs)
    found = fingerprints.edited_fingerprints(docs, ranks).collect()
    assert sorted((r["doc_id"] or 0, r["n_chars"]) for r in found) == [
        (0, 5), (3, 0), (3, 5), (3, 5), (2**60, 4)]
    assert fingerprints.edited_fingerprints(docs.where("false"), ranks).isEmpty()
