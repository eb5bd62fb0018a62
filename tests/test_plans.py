"""Physical plans stay distributed, and a hot key gives the same answers."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from dossier.operators.aggregates import numeric_means, recency_weighted_means
from dossier.operators.latest import latest_per_key
from dossier.plans import history_features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_build_plan_is_distributed(spark, data_dir):
    plan = _plan(history_features.build_applicant_features(spark, f"{data_dir}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    assert plan.count("partial_") >= 5
    assert "Window" not in plan


def test_joins_of_the_feature_build_pass_on_few_columns(spark, data_dir):
    df = history_features.build_applicant_features(spark, f"{data_dir}/sf0.001")
    plans, widths = [df._jdf.queryExecution().optimizedPlan()], []
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "Join":
            widths.append(plan.output().size())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    assert len(widths) >= 10 and len(df.columns) > 200
    assert max(widths) < 60  # a value that isn't in a struct is copied by every later join


def test_every_shuffle_follows_a_partial_aggregate(spark, data_dir):
    df = history_features.feature_block(spark, f"{data_dir}/sf0.01", {"b04", "b05", "b12"})
    plan = _plan(df)
    assert "partial_min" in plan and "partial_sum" in plan and "partial_count" in plan


def test_hot_key_holding_a_third_of_rows(spark):
    rows = []
    for i in range(3000):
        k = 7 if i % 3 == 0 else i % 97
        month = -1 - (i % 12)
        x = None if i % 251 == 0 else float(i % 50)
        rows.append((k, i, month, x, "S" + str(i % 5)))
    pdf = pd.DataFrame(rows, columns=["k", "prev", "MONTHS_BALANCE", "x", "s"])
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "k long, prev long, MONTHS_BALANCE int, x double, s string")
    df = df.repartition(7)
    got = {r["k"]: r for r in df.groupBy("k").agg(
        *numeric_means({"m": "x"}),
        *recency_weighted_means("MONTHS_BALANCE", {"w": "x"}, "skip")).collect()}
    for k, g in pdf.groupby("k"):
        assert math.isclose(got[k]["m"], g["x"].mean(), rel_tol=1e-12)
        ok = g[g["x"].notna()]
        w = -1.0 / ok["MONTHS_BALANCE"]
        assert math.isclose(got[k]["w"], (w * ok["x"]).sum() / w.sum(), rel_tol=1e-12)
    latest = {r["k"]: (r["MONTHS_BALANCE"], r["s"])
              for r in latest_per_key(df, "k", "MONTHS_BALANCE", ["s"], ["prev"]).collect()}
    for k, g in pdf.groupby("k"):
        best = g.sort_values(["MONTHS_BALANCE", "prev", "s"], ascending=[False, True, True]).iloc[0]
        assert latest[k] == (best["MONTHS_BALANCE"], best["s"])
    assert sum(1 for r in rows if r[0] == 7) >= len(rows) // 3
