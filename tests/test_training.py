"""Early stopping, resume, reload, layout and held-out accuracy of the classifier."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dossier.operators.metrics import log_loss_value
from dossier.plans import history_features, training
from dossier.plans.credit_schema import SCORING_APPLICANTS
from dossier.plans.preprocess import fit_preprocessing
from dossier.sources.tables import read_table

FAST = training.TrainingConfig(max_rounds=4, iterations_per_round=3)


def test_early_stopping_rule():
    losses = [1.0, 0.9, 0.895, 0.894, 0.893, 0.892, 0.891, 0.5]
    flags, stop = training.early_stopping(losses[:7])
    assert flags == [True, True, False, False, False, False, False] and stop
    _, stop6 = training.early_stopping(losses[:6])
    assert not stop6


def test_resume_equals_uninterrupted_run(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    prepared, state = training.prepare(spark, root, f"{scratch}/a")
    straight = training.train_rounds(spark, f"{scratch}/a", prepared, state, FAST).collect()
    prepared_b, state_b = training.prepare(spark, root, f"{scratch}/b")
    training.train_rounds(spark, f"{scratch}/b", prepared_b, state_b, FAST, stop_after=2)
    resumed = training.train_rounds(spark, f"{scratch}/b", prepared_b, state_b, FAST).collect()
    assert [r["ROUND"] for r in resumed] == [r["ROUND"] for r in straight]
    for a, b in zip(straight, resumed):
        assert math.isclose(a["VAL_LOSS"], b["VAL_LOSS"], rel_tol=1e-9)
        assert a["IMPROVED"] == b["IMPROVED"]


def test_reloaded_model_scores_identically(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    out = f"{scratch}/run"
    prepared, state = training.prepare(spark, root, out)
    training.train_rounds(spark, out, prepared, state, FAST)
    rows = training.scoring_rows(spark, root, out)
    first = dict(training.score_prepared(spark, out, rows).select("SK_ID_CURR", "SCORE").collect())
    fresh = spark.newSession()
    again = dict(training.score_prepared(fresh, out, training.scoring_rows(fresh, root, out))
                 .select("SK_ID_CURR", "SCORE").collect())
    assert first == again and len(first) == rows.count()
    assert all(0.0 <= v <= 1.0 for v in first.values())


def test_saving_and_reloading_builds_the_features_once(spark, data_dir, scratch, monkeypatch):
    root, builds = f"{data_dir}/sf0.001", []
    prepared, state = training.prepare(spark, root, scratch)
    training.train_rounds(spark, scratch, prepared, state, training.TrainingConfig(max_rounds=1, iterations_per_round=1))
    build = training.applicant_features
    monkeypatch.setattr(training, "applicant_features", lambda *a: builds.append(a) or build(*a))
    monkeypatch.setattr(training, "fitted_run", lambda *a, **k: scratch)
    scores = training.save_and_reload_model(spark, root).collect()
    assert len(builds) == 1
    assert len(scores) == read_table(spark, root, SCORING_APPLICANTS).count() > 0
    assert all(0 <= r["SCORE_SAVED"] == r["SCORE_RELOADED"] <= 1 for r in scores)


def test_state_ignores_rows_outside_training_split(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    features = training.split_features(spark, root)
    a = fit_preprocessing(features)
    changed = features.withColumn(
        "AMT_INCOME_TOTAL", F.when(F.col("SPLIT") != "train", F.lit(1e12))
        .otherwise(F.col("AMT_INCOME_TOTAL")))
    b = fit_preprocessing(changed)
    assert sorted(map(tuple, a.scaling.collect())) == sorted(map(tuple, b.scaling.collect()))
    assert sorted(map(tuple, a.vocabulary.collect())) == sorted(map(tuple, b.vocabulary.collect()))


# The feature order of the original layout from its position 120 on, as its
# recorded catalogues list it (columns pruned there are absent).
ORIGINAL_TAIL = [
    "LOAN_INCOME_RATIO", "ANNUITY_INCOME_RATIO", "ANNUITY_LENGTH", "PREV_APP_COUNT",
    "TOTAL_PREV_LOAN_AMT", "AMT_ANNUITY_PAVG", "AMT_APPLICATION", "AMT_CREDIT_PAVG",
    "AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE_PAVG", "HOUR_APPR_PROCESS_START_PAVG",
    "NFLAG_LAST_APPL_IN_DAY", "RATE_DOWN_PAYMENT", "DAYS_DECISION", "SELLERPLACE_AREA",
    "CNT_PAYMENT", "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE", "DAYS_TERMINATION", "NFLAG_INSURED_ON_APPROVAL",
    "NAME_CONTRACT_TYPE_BAVG", "WEEKDAY_APPR_PROCESS_START_BAVG", "FLAG_LAST_APPL_PER_CONTRACT",
    "NAME_CASH_LOAN_PURPOSE", "NAME_CONTRACT_STATUS", "NAME_PAYMENT_TYPE", "CODE_REJECT_REASON",
    "NAME_TYPE_SUITE_BAVG", "NAME_CLIENT_TYPE", "NAME_GOODS_CATEGORY", "NAME_PORTFOLIO",
    "NAME_PRODUCT_TYPE", "CHANNEL_TYPE", "NAME_SELLER_INDUSTRY", "NAME_YIELD_GROUP",
    "PRODUCT_COMBINATION", "SK_ID_PREV_CCAVG", "MONTHS_BALANCE", "AMT_BALANCE",
    "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_CURRENT", "AMT_PAYMENT_TOTAL_CURRENT",
    "AMT_RECEIVABLE_PRINCIPAL", "AMT_RECIVABLE", "AMT_TOTAL_RECEIVABLE", "CNT_DRAWINGS_CURRENT",
    "SK_DPD", "SK_DPD_DEF", "NAME_CONTRACT_STATUS_CCAVG", "DAYS_CREDIT", "CREDIT_DAY_OVERDUE",
    "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT", "AMT_CREDIT_MAX_OVERDUE", "CNT_CREDIT_PROLONG",
    "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE",
    "DAYS_CREDIT_UPDATE", "AMT_ANNUITY_BAVG", "STATUS", "CNT_INSTALMENT",
    "CNT_INSTALMENT_FUTURE", "SK_DPD_CAVG", "SK_DPD_DEF_CAVG", "NAME_CONTRACT_STATUS_CAVG",
    "SK_ID_PREV_IAVG", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
    "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT", "SK_ID_CURR_CNT_BUREAU",
    "SK_ID_CURR_CNT_CRED_CARD", "SK_ID_CURR_CNT_POS_CASH", "SK_ID_CURR_CNT_INSTALL",
]


def test_compat_layout_keeps_original_order(spark, data_dir):
    cols = history_features.build_applicant_features_compat(spark, f"{data_dir}/sf0.001").columns
    assert len(cols) == len(set(cols)) == 200
    assert cols[200 - len(ORIGINAL_TAIL):] == ORIGINAL_TAIL
    recorded = {0: "NAME_CONTRACT_TYPE", 4: "CNT_CHILDREN", 8: "AMT_GOODS_PRICE",
                14: "REGION_POPULATION_RELATIVE", 25: "FLAG_EMAIL", 27: "CNT_FAM_MEMBERS",
                32: "REG_REGION_NOT_LIVE_REGION", 39: "EXT_SOURCE_1", 86: "TOTALAREA_MODE",
                142: "NAME_CONTRACT_TYPE_BAVG"}
    assert {i: cols[i] for i in recorded} == recorded


def test_held_out_accuracy_at_scale(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    out = f"{scratch}/run"
    prepared, state = training.prepare(spark, root, out)
    training.train_rounds(spark, out, prepared, state, training.PRODUCTION)
    metrics = {r["SPLIT"]: r for r in training.split_metrics(
        training.score_prepared(spark, out, prepared)).collect()}
    train, test = metrics["train"], metrics["test"]
    rate = train["POSITIVES"] / train["ROWS"]
    constant = (test["POSITIVES"] * log_loss_value(1, rate)
                + (test["ROWS"] - test["POSITIVES"]) * log_loss_value(0, rate)) / test["ROWS"]
    assert test["AUC"] >= 0.65
    assert test["LOG_LOSS"] < constant
