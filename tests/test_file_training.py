"""Publishing exported files, reading them with inferred types, and training from them."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from dossier.operators.joins import attach_only_label
from dossier.plans import export
from dossier.plans.file_training import train_from_files
from dossier.plans.training import TrainingConfig, prepare
from dossier.sources.text_files import column_types, read_csv_table


def test_types_ignore_missing_cells(spark, scratch):
    rows = [("1", "NA", "1e3", "x", None, "9223372036854775808", "-7"), ("NULL", "2.5", "#N/A", "nan", "NaN", "1", "+7"),
            ("1 2", "-.5", "4.", "3", "null", "2", "n/a")]
    cells = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    kinds = {"a": "string", "b": "double", "c": "double", "d": "string", "e": "double", "f": "double", "g": "bigint"}
    assert column_types(cells) == kinds
    cells.coalesce(1).write.option("header", True).csv(f"{scratch}/cells")
    back = read_csv_table(spark, f"{scratch}/cells")
    assert dict(back.dtypes) == kinds
    assert sorted((r["b"] is None, r["b"]) for r in back.where("b IS NOT NULL").collect()) == [
        (False, -0.5), (False, 2.5)]
    assert back.where("d IS NULL").count() == 1 and back.where("e IS NOT NULL").isEmpty()


@pytest.mark.parametrize("labels", [[(1, 0)], [(1, 0), (2, 1), (2, 1)], [(1, 0), (2, None)]])
def test_a_missing_or_double_label_fails_the_job(spark, labels):
    features = spark.createDataFrame([(1, 5.0), (2, 6.0)], "id long, x double")
    targets = spark.createDataFrame(labels, "id long, y long")
    with pytest.raises(PySparkException, match="id 2 has . labels instead of one"):
        attach_only_label(features, targets, "id", "y").collect()


def test_a_stop_between_two_files_leaves_the_earlier_set(spark, scratch):
    def files(n):
        return {"a": spark.range(n), "b": spark.range(2 * n)}

    export.publish_files(files(2), scratch)
    broken = files(5) | {"b": spark.range(3).selectExpr("raise_error('stopped') AS id")}
    with pytest.raises(PySparkException):
        export.publish_files(broken, scratch)
    assert {n: df.count() for n, df in export.latest_files(spark, scratch).items()} == {"a": 2, "b": 4}
    export.publish_files(files(3), scratch)
    assert {n: df.count() for n, df in export.latest_files(spark, scratch).items()} == {"a": 3, "b": 6}


def test_training_from_files_in_any_order(spark, data_dir, scratch):
    prepared, state = prepare(spark, f"{data_dir}/sf0.001", f"{scratch}/source")
    files = export.training_files(prepared, state)
    config = TrainingConfig(max_rounds=2, iterations_per_round=2, keep_improved=True)
    results = []
    for i, parts in enumerate((1, 5)):
        export.publish_files({n: df.repartition(parts) for n, df in files.items()}, f"{scratch}/{i}")
        scored = train_from_files(spark, export.latest_files(spark, f"{scratch}/{i}"), f"{scratch}/run{i}", config)
        results.append({r["SK_ID_CURR"]: (r["TARGET"], r["SPLIT"]) for r in scored.collect()})
        assert scored.where("SCORE BETWEEN 0 AND 1").count() == len(results[-1])
    assert results[0] == results[1] == {
        r["SK_ID_CURR"]: (r["TARGET"], r["SPLIT"]) for r in prepared.collect()}
    history = spark.read.parquet(f"{scratch}/run0/history")
    assert {"TRAIN_LOSS", "VAL_LOSS", "TRAIN_ACCURACY", "VAL_ACCURACY", "TRAIN_AUC", "VAL_AUC"} <= set(history.columns)
    assert history.count() == 2
    held_out = read_csv_table(spark, f"{scratch}/run0/test_rows")
    assert held_out.count() == sum(split == "test" for _, split in results[0].values())
