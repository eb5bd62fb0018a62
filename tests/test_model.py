"""Model inputs by hand, and a saved model that scores like the fitted one."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from dossier.operators.model import (
    classifier,
    input_pipeline,
    input_width,
    load_model,
    positive_probability,
    save_model,
    with_category_slots,
)

WIDTHS = {"colour": 3, "shape": 2}


def test_inputs_are_numbers_then_one_block_for_each_category(spark):
    rows = spark.createDataFrame([(1, 0.5, 2, 0), (2, -1.0, 0, 1), (3, 0.0, -1, 7)],
                                 "id long, x double, colour int, shape int")
    slots = with_category_slots(rows, WIDTHS)
    made = input_pipeline(["x"], WIDTHS).fit(slots).transform(slots)
    assert {r["id"]: r["features"].toArray().tolist() for r in made.collect()} == {
        1: [0.5, 0, 0, 1, 1, 0], 2: [-1, 1, 0, 0, 0, 1],
        3: [0, 0, 0, 0, 0, 0]}  # codes outside the vocabulary have no input
    assert input_width(["x"], WIDTHS) == 6


def test_saved_model_scores_like_the_fitted_one(spark, scratch):
    rows = spark.createDataFrame([(i, (i % 10) / 10, i % 3, i % 2, float(i % 10 > 6)) for i in range(80)],
                                 "id long, x double, colour int, shape int, label double")
    slots = with_category_slots(rows, WIDTHS)
    inputs = input_pipeline(["x"], WIDTHS).fit(slots)
    fitted = classifier(6, "label", 15).fit(inputs.transform(slots))
    model = PipelineModel(stages=[*inputs.stages, fitted])

    def scores(of):
        return {r["id"]: r["SCORE"] for r in positive_probability(of.transform(slots)).collect()}

    first = scores(model)
    save_model(model, f"{scratch}/model")
    assert scores(load_model(f"{scratch}/model")) == first
    assert len(set(first.values())) > 10
