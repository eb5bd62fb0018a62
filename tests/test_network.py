"""Gradients by differences, and weights that score alike here and in Spark ML."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from dossier.operators.metrics import rank_auc
from dossier.operators.model import (
    input_pipeline, layer_widths, model_of_weights, positive_probability, with_category_slots)
from dossier.operators.network import (
    BATCH, DECAY, RATE, fit_weights, gradient, initial_weights, network_inputs, network_scores, unpacked, _forward)

WIDTHS = {"colour": 3, "shape": 2}


def test_gradient_equals_differences_of_the_loss():
    layers, rng = [5, 4, 3, 2], np.random.default_rng(1)
    weights = initial_weights(layers, 3).astype(np.float64)
    x, y = rng.normal(size=(20, 5)), rng.integers(0, 2, 20).astype(np.float64)

    def loss(w):
        p = _forward(unpacked(w, layers), x)[1]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    steps = np.eye(len(weights)) * 1e-5
    expected = [(loss(weights + s) - loss(weights - s)) / 2e-5 for s in steps]
    assert np.allclose(gradient(weights, layers, x, y), expected, atol=1e-8)


def test_every_pass_takes_its_steps_in_32_bits(spark):
    rows = spark.range(256).select((F.col("id") % 2).alias("label"), (F.col("id") / 100 - 1).alias("x"),
                                   (F.col("id") % 3).cast("int").alias("colour"), F.lit(0).alias("shape"))
    inputs = network_inputs(rows.coalesce(1), ["x"], WIDTHS, "label").checkpoint()
    layers = layer_widths(6)
    found = fit_weights(inputs, "label", layers, 2, initial_weights(layers, 7))
    x, y = np.zeros((256, 6), np.float32), np.arange(256, dtype=np.float32) % 2
    x[:, 0], x[np.arange(256), 1 + np.arange(256) % 3], x[:, 4] = np.arange(256) / 100 - 1, 1, 1
    w = initial_weights(layers, 7)
    mean, square, decayed = np.zeros_like(w), np.zeros_like(w), np.zeros_like(w)
    for matrix, _ in unpacked(decayed, layers):
        matrix[:] = RATE * DECAY
    for step in range(1, 2 * 256 // BATCH + 1):
        part = slice((step - 1) * BATCH % 256, (step - 1) * BATCH % 256 + BATCH)
        g = gradient(w, layers, x[part], y[part])
        mean += 0.1 * (g - mean)
        square += 0.001 * (g * g - square)
        w -= decayed * w + RATE / (1 - 0.9 ** step) * mean / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)
    assert w.dtype == np.float32 and np.array_equal(found, w)


def test_a_few_passes_over_several_tasks_learn_and_score_like_spark_ml(spark):
    rows = spark.range(6000).select("id", (F.rand(5) - 0.5).alias("x"), (F.col("id") % 4).cast("int").alias("colour"),
                                    (F.col("id") % 3 - 1).cast("int").alias("shape"))
    rows = rows.withColumn("label", (F.col("x") + F.col("colour") / 10 > 0.2).cast("long")).checkpoint()
    inputs = network_inputs(rows, ["x"], WIDTHS, "id", "label").repartition(3, "id").sortWithinPartitions("id")
    layers = layer_widths(6)
    weights = fit_weights(inputs, "label", layers, 12, initial_weights(layers, 42))
    scored = network_scores(inputs, layers, weights, "id", "label")
    assert rank_auc(scored, [], "label", "SCORE").first()["AUC"] > 0.95
    slots = with_category_slots(rows, WIDTHS)
    made = input_pipeline(["x"], WIDTHS).fit(slots).transform(slots)
    by_spark = dict(positive_probability(model_of_weights(spark, 6, weights).transform(made)).select("id", "SCORE").collect())
    assert all(abs(by_spark[r["id"]] - r["SCORE"]) < 1e-5 for r in scored.collect())
