"""Folds, their models and the report over them."""

from __future__ import annotations

import hashlib

import pytest

from dossier.plans import cross_validation
from dossier.plans.training import TrainingConfig, split_features
from dossier.sources.tables import read_table


def test_every_applicant_is_scored_once_outside_its_fold(spark, data_dir, scratch):
    root, out = f"{data_dir}/sf0.001", f"{scratch}/run"
    quick = TrainingConfig(max_rounds=1, iterations_per_round=2, keep_improved=True)
    found = cross_validation.cross_validate(spark, root, out, quick).collect()
    labels = {r[0]: r[1] for r in read_table(spark, root, "application_train").select("SK_ID_CURR", "TARGET").collect()}
    assert len(found) == len(labels) and {r["SK_ID_CURR"]: r["TARGET"] for r in found} == labels
    for r in found:
        bucket = int(hashlib.md5(f"42:{r['SK_ID_CURR']}".encode()).hexdigest()[:8], 16) % 100
        assert r["FOLD"] == bucket // 20 and 0 <= r["SCORE"] <= 1
    report = {r["FOLD"]: r for r in spark.read.parquet(f"{out}/report").collect()}
    assert set(report) == {"0", "1", "2", "3", "4", "mean", "deviation"}
    losses = [report[str(i)]["LOG_LOSS"] for i in range(5)]
    assert report["mean"]["LOG_LOSS"] == pytest.approx(sum(losses) / 5)


def test_the_first_fold_is_the_usual_split(spark, data_dir):
    usual = split_features(spark, f"{data_dir}/sf0.001").select("SK_ID_CURR", "BUCKET", "SPLIT").checkpoint()
    assert cross_validation.fold_split(usual, 0).exceptAll(usual).isEmpty()
    held = [cross_validation.fold_split(usual, k).where("SPLIT = 'test'") for k in range(5)]
    assert sum(h.count() for h in held) == usual.count()


def test_report_of_two_folds(spark):
    scored = spark.createDataFrame([(0, 1, 0.9), (0, 0, 0.1), (1, 1, 0.4), (1, 0, 0.6)],
                                   "FOLD int, TARGET int, SCORE double")
    found = {r["FOLD"]: (r["ACCURACY"], r["AUC"]) for r in cross_validation.fold_report(scored).collect()}
    assert found == {"0": (1.0, 1.0), "1": (0.0, 0.0), "mean": (0.5, 0.5), "deviation": (0.5, 0.5)}
