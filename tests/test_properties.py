"""Laws of the jobs whose exact output is left open, and hand-computed cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dossier.operators.aggregates import (
    categorical_modes,
    count_and_sum,
    numeric_means,
    recency_weighted_means,
)
from dossier.operators.encoding import fit_vocabulary, standard_scale, minmax_scale
from dossier.operators.latest import latest_per_key
from dossier.operators.metrics import binary_metrics, rank_auc, threshold_bucket
from dossier.operators.ordering import row_positions
from dossier.operators.sampling import shuffle_batches
from dossier.plans import evaluation, model_inputs


def test_shuffle_batches_are_permutations(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = model_inputs.shuffled_batches(spark, root)
    n = model_inputs.training_applicants(spark, root).count()
    rows = out.collect()
    by_epoch: dict[int, list] = {}
    for r in rows:
        by_epoch.setdefault(r["EPOCH"], []).append(r)
    assert sorted(by_epoch) == [0, 1, 2]
    orders = []
    for e, rs in by_epoch.items():
        assert sorted(r["POSITION"] for r in rs) == list(range(n))
        assert all(r["BATCH_ID"] == r["POSITION"] // 250 for r in rs)
        orders.append([r["SK_ID_CURR"] for r in sorted(rs, key=lambda r: r["POSITION"])])
    assert orders[0] != orders[1] != orders[2]


def test_shuffle_batches_ignore_partitioning(spark):
    df = spark.range(601).withColumnRenamed("id", "k")
    a = {(r[0], r[1]): r[2] for r in shuffle_batches(df, "k", [0], 7).select(
        "EPOCH", "k", "POSITION").collect()}
    b = {(r[0], r[1]): r[2] for r in shuffle_batches(df.repartition(13), "k", [0], 7).select(
        "EPOCH", "k", "POSITION").collect()}
    assert a == b
    sizes = shuffle_batches(df, "k", [0], 7).groupBy("BATCH_ID").count().orderBy("BATCH_ID")
    assert [r["count"] for r in sizes.collect()] == [250, 250, 101]


def test_row_positions_with_hot_group(spark):
    # One group holds most rows; positions are still a gapless permutation.
    df = spark.range(5000).select(F.when(F.col("id") < 4000, 0).otherwise(F.col("id") % 7)
                                  .alias("g"), F.col("id").alias("v"))
    out = row_positions(df.repartition(9), ["g"], ["v"]).collect()
    groups: dict[int, list] = {}
    for r in out:
        groups.setdefault(r["g"], []).append((r["v"], r["POSITION"]))
    for g, pairs in groups.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(len(pairs)))


def test_histogram_auc_close_to_exact(spark, data_dir):
    for tables in ("odd", "sf0.01"):
        root = f"{data_dir}/{tables}"
        approx = {r["SPLIT"]: r for r in evaluation.approx_baseline_auc(spark, root).collect()}
        exact = {r["SPLIT"]: r for r in evaluation.baseline_roc_auc(spark, root).collect()}
        counts = dict(evaluation.scored_baseline(spark, root).groupBy("SPLIT").count().collect())
        for split, r in approx.items():
            assert r["ROWS"] == counts[split]
            e = exact[split]["AUC_EXACT"]
            if e is None:
                assert r["APPROX_AUC"] is None
            else:
                assert abs(r["APPROX_AUC"] - e) <= 0.005


def test_hand_computed_metrics(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y long, p double")
    m = binary_metrics(df.withColumn("g", F.lit("a")), ["g"], "y", "p").first()
    assert math.isclose(m["LOG_LOSS"], 0.472288, abs_tol=1e-6)
    assert m["ACCURACY"] == 0.75
    auc = rank_auc(df.withColumn("g", F.lit("a")), ["g"], "y", "p").first()["AUC"]
    assert auc == 0.75
    auc200 = rank_auc(df.withColumn("g", F.lit("a")), ["g"], "y",
                      threshold_bucket("p"), "A").first()["A"]
    assert auc200 == 0.75
    one = rank_auc(df.where("y = 1").withColumn("g", F.lit("a")), ["g"], "y", "p").first()
    assert one["AUC"] is None


def test_hand_computed_aggregates(spark):
    child = spark.createDataFrame(
        [(1, 100.0), (1, 300.0), (2, None), (None, 5.0)], "k long, v double")
    got = {r["k"]: r for r in child.where("k is not null").groupBy("k").agg(
        *count_and_sum("v", "n", "s"), *numeric_means({"m": "v"})).collect()}
    assert (got[1]["n"], got[1]["s"], got[1]["m"]) == (2, 400.0, 200.0)
    assert (got[2]["n"], got[2]["s"], got[2]["m"]) == (1, 0.0, None)

    modes = spark.createDataFrame(
        [(1, "Refused"), (1, "Approved"), (2, None), (2, None), (2, "Approved"), (3, "NA"),
         (3, ""), (3, "b")], "k long, s string")
    m = dict(modes.groupBy("k").agg(*categorical_modes({"m": "s"})).collect())
    assert m == {1: "Approved", 2: "NULL", 3: "NULL"}

    months = spark.createDataFrame(
        [(1, -1, 10.0), (1, -2, 20.0), (1, -4, 40.0), (2, -1, 10.0), (2, -2, None),
         (3, 0, 10.0), (3, -1, 20.0)], "k long, MONTHS_BALANCE int, x double")
    exprs = recency_weighted_means("MONTHS_BALANCE", {"x": "x", "mb": "MONTHS_BALANCE"})
    w = {r["k"]: r for r in months.groupBy("k").agg(*exprs).collect()}
    assert math.isclose(w[1]["x"], 120 / 7) and math.isclose(w[1]["mb"], -12 / 7)
    assert w[2]["x"] is None and w[3]["x"] is None
    skip = {r["k"]: r["x"] for r in months.groupBy("k").agg(
        *recency_weighted_means("MONTHS_BALANCE", {"x": "x"}, "skip")).collect()}
    assert skip[2] == 10.0 and skip[3] == 20.0


def test_latest_row_tie_breaks(spark):
    rows = spark.createDataFrame(
        [(1, 5, -2, "A"), (1, 5, -1, "C"), (1, 5, -1, "B"), (2, 9, -1, None), (2, 9, -1, "Z")],
        "k long, prev long, m int, s string")
    got = {r["k"]: r["s"] for r in latest_per_key(rows, "k", "m", ["s"], ["prev"]).collect()}
    assert got == {1: "B", 2: "Z"}


def test_vocabulary_codes(spark):
    df = spark.createDataFrame([("New",), (None,), ("XNA",), ("low",), ("NA",)], "s string")
    codes = {r["VALUE"]: r["CODE"] for r in fit_vocabulary(df, ["s"]).collect()}
    assert codes == {"NULL": 0, "New": 1, "XNA": 2, "low": 3}
    second = spark.createDataFrame([("0",), ("2",), ("10",), (None,)], "s string")
    codes = {r["VALUE"]: r["CODE"] for r in fit_vocabulary(second, ["s"]).collect()}
    assert codes == {"0": 0, "10": 1, "2": 2, "NULL": 3}


def test_scalers_on_hand_cases(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, 0.0), (2, 2.0, 5.0, 1.0), (3, 3.0, 5.0, 2.0),
                                (4, None, 5.0, None)], "k long, a double, c double, d double")
    z = {r["k"]: (r["a"], r["c"]) for r in standard_scale(df, ["a", "c"]).collect()}
    expect = {1: -0.447214, 2: 0.447214, 3: 1.341641, 4: -1.341641}
    for k, v in expect.items():
        assert math.isclose(z[k][0], v, abs_tol=1e-6) and z[k][1] == 0.0
    mm = {r["k"]: r["d"] for r in minmax_scale(df.where("k < 4"), ["d"], fill=None).collect()}
    assert mm == {1: 0.0, 2: 0.5, 3: 1.0}


def test_attach_labels_by_key(spark):
    from dossier.operators.joins import attach_labels, attach_features

    feats = spark.createDataFrame([(2, 0.5), (1, 0.1), (3, 0.9)], "k long, x double")
    target = spark.createDataFrame([(1, 0.0, 1.0), (2, 1.0, 0.0)], "k long, `0` double, `1` double")
    got = {r["k"]: r["TARGET"] for r in attach_labels(feats.repartition(3), target, "k", "1",
                                                       "TARGET").collect()}
    assert got == {1: 1.0, 2: 0.0, 3: None}
    block = spark.createDataFrame([(1, 7.0)], "k long, x double")
    joined = attach_features(feats, block, "k", "_B")
    assert joined.columns == ["k", "x", "x_B"]


def test_name_clash_raises():
    from dossier.plans.preprocess import normalized_names

    assert normalized_names(["A B", "C"]) == {"A B": "A_B", "C": "C"}
    with pytest.raises(ValueError):
        normalized_names(["A B", "A_B"])
