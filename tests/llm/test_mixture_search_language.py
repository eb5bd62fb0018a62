"""Source mixture, exact search and language identification."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dossier.llm import language, mixture, top_k
from dossier.operators.ordering import running_sums


def test_mixture_meets_its_targets(spark):
    rows = [(i, ("a", "b", None)[min(i // 300, 2)], i % 9) for i in range(1000)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, source string, size long")
    first, again = (sorted(map(tuple, mixture.mix_sources(d).collect()), key=str)
                    for d in (docs, docs.repartition(7)))
    assert first == again and len(first) == 1001
    total, weights = sum(r[2] for r in first), {"a": 1, "b": 2, None: 3}
    for source, weight in weights.items():
        own = [r for r in first if r[1] == source]
        assert own[0][4] == pytest.approx(total * weight / 6)
        assert sum(r[2] * r[5] for r in own) == pytest.approx(own[0][4], abs=9)


def test_targets_stop_at_three_epochs(spark):
    sizes = spark.createDataFrame([("a", 900, 1), ("b", 10, 2), ("c", 90, 3)],
                                  "source string, source_size long, weight int")
    found = {r["source"]: r["target"] for r in mixture.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 700, "b": 30, "c": 270})


def test_targets_of_sources_that_fill_up_together(spark, monkeypatch):
    sizes = spark.createDataFrame([(f"source{i}", 100, 2) for i in range(60)],
                                  "source string, source_size long, weight int")
    # The result must not depend on the order of rows; the source that fills up last comes last.
    monkeypatch.setattr(mixture, "running_sums", lambda *a: running_sums(*a).coalesce(1)
                        .sortWithinPartitions("before_full").checkpoint())
    found = {r["source"]: r["target"] for r in mixture.source_targets(sizes).collect()}
    assert found == pytest.approx({f"source{i}": 100 for i in range(60)})


def test_search_is_exact(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-900, 900, (300, 8))
    vectors[40:90] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
             for r in top_k.exact_top_k(data.where("vec_id % 20 = 0"), data, 5).collect()}
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort([np.arange(300), -scores]) if i != q][:5]
        assert [found.pop((q, r)) for r in range(1, 6)] == [(i, scores[i]) for i in best]
    assert not found
    assert top_k.exact_top_k(data.where("false"), data).isEmpty()


def test_search_spreads_ids_with_a_common_step(spark, monkeypatch):
    scores = top_k._scores

    def bounded(queries, data):
        assert len(data) <= 100
        return scores(queries, data)

    monkeypatch.setattr(top_k, "SLICE", 50)
    monkeypatch.setattr(top_k, "_scores", bounded)
    vectors = np.random.default_rng(6).integers(-900, 900, (400, 8))
    data = spark.createDataFrame([(8 * i, v.tolist()) for i, v in enumerate(vectors)],
                                 "vec_id long, vector array<long>")
    found = top_k.exact_top_k(data.where("vec_id = 0"), data, 5).orderBy("rank").collect()
    best = [i for i in np.argsort(-(vectors @ vectors[0]), kind="stable") if i][:5]
    assert [r["vec_id"] for r in found] == [8 * i for i in best]


def test_unusable_vectors_become_null(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([None],), (None,), ([float("inf")],)]
    found = spark.createDataFrame(rows, "v array<double>").select(top_k.whole_numbers("v"))
    assert [r[0] for r in found.collect()] == [[512, -2], None, None, None, None]


def test_copies_take_one_place_in_a_language_s_sample(spark):
    texts = spark.createDataFrame([(w * 9, "en") for w in ("sun ", "milk ", "bird ", "frog ")],
                                  "text string, lang string")
    least = texts.orderBy(F.xxhash64("text")).limit(1)
    copies = least.crossJoin(spark.range(20)).select("text", "lang")
    assert len(language.fit_languages(texts.union(copies), 4, 4).languages) == 4


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    rows = language.document_languages(spark, f"{data_dir}/odd").join(
        docs.select("doc_id", "lang", "text"), "doc_id").collect()
    held = [r for r in rows if r["held_out"] and r["lang"] and r["text"]]
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["lang_pred"] == language.UNKNOWN for r in rows if not r["text"])
