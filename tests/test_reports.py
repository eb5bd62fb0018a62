"""Drift, exchanged features and join shapes on hand-made cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dossier.functions.hashing import row_digest
from dossier.plans import join_shapes
from dossier.plans.drift import feature_drift
from dossier.plans.importance import exchanged, source_columns
from dossier.plans.history_features import load_tables
from dossier.sources.tables import read_table
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame


def shift(*shares):
    pairs = [(max(t, 0.0001), max(s, 0.0001)) for t, s in shares]
    return sum((s - t) * math.log(s / t) for t, s in pairs)


def test_drift_of_numbers_ties_texts_and_missing_cells(spark):
    # Deciles of "even" are 2, 4 .. 18; of "tied" 1 five times, then 2 three times and 3.
    train = [(i, 1, float(i), [1, 2, 3][(i > 10) + (i > 17)] * 1.0, "ab"[i % 2], None) for i in range(1, 21)]
    new = [(1, 2.0, 1.0, "a", 5.0), (2, 2.0000001, 9.0, "NA", None), (3, 19.0, -5.0, "c", None),
           (4, float("nan"), 2.5, "", None)]
    kinds = "even double, tied double, word string, empty double"
    got = {r["FEATURE"]: r for r in feature_drift(
        spark.createDataFrame(train, f"SK_ID_CURR long, TARGET long, {kinds}"),
        spark.createDataFrame(new, f"SK_ID_CURR long, {kinds}")).collect()}
    assert set(got) == {"even", "tied", "word", "empty"}
    assert got["even"]["PSI"] == pytest.approx(shift((.1, .5), (.1, .25), (0, .25), *[(.1, 0)] * 8))
    assert got["tied"]["PSI"] == pytest.approx(shift((.5, .5), (.35, 0), (.15, .25), (0, .25)))
    assert got["word"]["PSI"] == pytest.approx(shift((.5, .25), (.5, 0), (0, .25), (0, .5)))
    assert got["empty"]["PSI"] == pytest.approx(shift((1, .75), (0, .25)))
    assert got["even"]["NULL_SHARE_SCORING"] == .25 and got["word"]["NULL_SHARE_SCORING"] == .5
    assert got["even"]["MEAN_TRAIN"] == pytest.approx(10.5)
    assert got["tied"]["MEAN_SCORING"] == pytest.approx(7.5 / 4)
    assert got["word"]["MEAN_TRAIN"] is None and got["empty"]["MEAN_TRAIN"] is None


def test_exchanged_columns_come_from_one_other_row(spark):
    rows = spark.createDataFrame([(i, i * 10, i * 10, -i) for i in range(50)], "id long, a long, b long, c long")
    found = exchanged(rows, "id", {"first": ["a", "b"], "second": ["c"]}).collect()
    assert len(found) == 150
    for variant in (None, "first", "second"):
        own = [r for r in found if r["VARIANT"] == variant]
        assert sorted(r["a"] for r in own) == [i * 10 for i in range(50)]
        assert all(r["a"] == r["b"] for r in own)
        assert all((r["a"] == 10 * r["id"]) == (variant != "first") for r in own)
        assert all((r["c"] == -r["id"]) == (variant != "second") for r in own)


def test_every_feature_has_one_source_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    columns = source_columns(read_table(spark, root, "application_train"), load_tables(spark, root))
    assert len(columns) == 7
    every = [c for own in columns.values() for c in own]
    assert len(every) == len(set(every))
    assert columns["bureau_balance"] == ["MONTHS_BALANCE_B_B", "STATUS"]


def test_join_shapes_match_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_frames_match(spark_frame(join_shapes.join_stage_shapes(spark, root)),
                        duckdb_frame(root, join_shapes.JOIN_STAGE_SHAPES_SQL), ["STAGE"])


def test_join_shapes_show_a_join_that_multiplies(spark):
    base = spark.range(10)
    good, bad = base.where("id < 5"), base.union(base.where(F.col("id") == 3))
    found = join_shapes.stage_shapes(base, [[(good, 2)], [(bad, 1), (good, 3)]], "id", 4).collect()
    assert [tuple(r) for r in found] == [(1, 10, 10, 4), (2, 10, 10, 6), (3, 11, 10, 10)]


def test_row_digests_tell_apart_what_a_distinct_does(spark):
    rows = spark.createDataFrame(
        [(1, None, "a", 0.5), (None, 1, "a", 0.5), (1, None, "a", 0.5), (1, 1, None, float("nan")),
         (1, 1, None, float("nan")), (1, 1, "", None), (1, 1, None, None), (None, None, None, 0.0),
         (None, None, None, -0.0)], "x int, y int, `z z` string, w double")
    assert rows.groupBy(row_digest(rows.columns)).count().count() == rows.distinct().count() == 6
