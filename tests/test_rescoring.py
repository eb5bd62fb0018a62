"""Updated scores and their reasons, by a model fitted on a small table set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dossier.plans import rescoring
from dossier.plans.application_update import latest_applications, updated_applications
from dossier.plans.history_features import load_tables
from dossier.plans.preprocess import PreprocessState
from dossier.plans.training import PRODUCTION, fitted_run, score_prepared, scoring_rows
from dossier.sources.tables import read_table


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    return root, fitted_run(spark, root, "default", PRODUCTION, reuse=True)


def test_scores_after_an_update_equal_scores_built_anew(spark, fitted):
    root, model = fitted
    found = {r["SK_ID_CURR"]: r for r in rescoring.rescore_after_update(spark, root).collect()}
    people, tables = read_table(spark, root, "application_test"), load_tables(spark, root)
    old, update = tables["previous_application"], read_table(spark, root, "previous_application_update")
    merged = updated_applications(old, latest_applications(update, old.columns)).checkpoint()
    tables["previous_application"] = merged
    anew = {r[0]: r[1] for r in rescoring.score_applicants(people, tables, model).collect()}
    assert found.keys() == anew.keys() and len(found) == people.count()
    assert all(found[k]["SCORE_AFTER"] == pytest.approx(anew[k], abs=1e-9) for k in anew)
    same = [r for r in found.values() if r["CHANGED_APPLICATIONS"] == 0]
    assert 0 < len(same) < len(found)
    assert all(r["SCORE_BEFORE"] == r["SCORE_AFTER"] for r in same)

    stored = spark.createDataFrame([(k, v["SCORE_AFTER"]) for k, v in found.items()], "SK_ID_CURR long, SCORE double")
    again = rescoring.rescore(people, tables, update, stored, model).collect()
    assert all(r["CHANGED_APPLICATIONS"] == 0 and r["SCORE_AFTER"] == found[r["SK_ID_CURR"]]["SCORE_AFTER"]
               for r in again)


def test_reasons_of_a_known_score(spark):
    rows = spark.createDataFrame([(1, 1.0, 5.0, 2.0, 2), (2, 0.0, 0.0, 0.0, 1), (3, -1.0, 4.0, 4.0, 1)],
                                 "SK_ID_CURR long, a double, b double, c double, code int")
    found = rescoring.score_reasons(
        rows, {"a": 0.0, "b": 0.0, "c": 0.0, "code": 1}, {"a": "a", "b": "z", "c": "b", "code": "word"},
        lambda df: df.withColumn("SCORE", F.expr("a + b + c + 3 * code")), reasons=3).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, 1, "z", 5.0, 14.0), (1, 2, "word", 3.0, 14.0), (1, 3, "b", 2.0, 14.0),
        (3, 1, "b", 4.0, 10.0), (3, 2, "z", 4.0, 10.0)]


def test_new_scores_have_at_most_three_reasons(spark, fitted):
    root, _ = fitted
    found = rescoring.explain_new_scores(spark, root).collect()
    assert found and all(r["EFFECT"] > 0 and 1 <= r["REASON"] <= 3 for r in found)
    assert len({(r["SK_ID_CURR"], r["REASON"]) for r in found}) == len(found)
    features = set(spark.read.parquet(f"{fitted[1]}/features").columns)
    assert {r["FEATURE"] for r in found} <= features


def test_reasons_of_the_network_equal_those_of_scoring_every_change(spark, fitted):
    root, model = fitted
    state = PreprocessState.load(spark, f"{model}/state")
    typical = rescoring.typical_values(spark.read.parquet(f"{model}/features").where("SPLIT = 'train'"), state)
    names = {r["FEATURE"]: r["SOURCE"] for r in state.catalog.collect()}
    rows = scoring_rows(spark, root, model).limit(3).checkpoint()
    changed = []
    for row in rows.collect():
        own = row.asDict()
        changed.append({**own, "CHANGED": None})
        changed += [{**own, f: type(own[f])(v), "CHANGED": names[f]} for f, v in typical.items() if own[f] != v]
    scored = score_prepared(spark, model, spark.createDataFrame(
        changed, rows.withColumn("CHANGED", F.lit(None).cast("string")).schema)).select(
        "SK_ID_CURR", "CHANGED", "SCORE").collect()
    found = rescoring.network_reasons(rows, typical, names, state, model).collect()
    whole = {k: s for k, f, s in scored if f is None}
    for k, score in whole.items():
        lost = sorted((s - score, f) for i, f, s in scored if i == k and f is not None and s < score)[:3]
        own = sorted((r for r in found if r["SK_ID_CURR"] == k), key=lambda r: r["REASON"])
        assert [r["FEATURE"] for r in own] == [f for _, f in lost]
        assert [r["EFFECT"] for r in own] == pytest.approx([-s for s, _ in lost], abs=1e-12)
