"""Category codes without joins are those of the joined vocabulary."""

from __future__ import annotations

from pyspark.sql import functions as F

from dossier.operators.encoding import apply_vocabulary, fit_scaling, fit_vocabulary, index_categories


def test_indexed_categories_equal_joined_ones_without_a_join(spark):
    columns = ["kind", "of size"]
    known = spark.createDataFrame([(1, "b", 10), (2, None, 9), (3, "A", 10), (4, "", None)],
                                  "id long, kind string, `of size` int")
    later = spark.createDataFrame([(1, "b", 9), (1, "new", 10), (2, "NA", 7), (3, None, None), (4, "a", 10)],
                                  "id long, kind string, `of size` int")
    vocabulary = fit_vocabulary(known, columns)
    coded = index_categories(later, vocabulary, columns)
    assert sorted(coded.collect()) == sorted(apply_vocabulary(later, vocabulary, columns).collect())
    assert coded.where(F.col("kind") == -1).count() == 2
    assert "Join" not in coded._jdf.queryExecution().optimizedPlan().toString()


def test_no_known_value_codes_every_row_as_unseen(spark):
    rows = spark.createDataFrame([("a",), (None,)], "kind string")
    vocabulary = fit_vocabulary(rows.limit(0), ["kind"])
    assert [r["kind"] for r in index_categories(rows, vocabulary, ["kind"]).collect()] == [-1, -1]


def test_scaling_and_missing_share_come_from_one_pass(spark):
    rows = spark.createDataFrame([(1.0, 1), (float("nan"), 2), (None, 3), (3.0, None)], "x double, n int")
    found = {r["FEATURE"]: r for r in fit_scaling(rows, ["x", "n"], null_ratio=True).collect()}
    assert (found["x"]["NULL_RATIO"], found["x"]["MEAN"], found["x"]["MAX"]) == (0.5, 1.0, 3.0)
    assert (found["n"]["NULL_RATIO"], found["n"]["MEAN"]) == (0.25, 1.5)
