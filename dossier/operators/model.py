"""Model input assembly and the feed-forward classifier on Spark ML.

Categorical codes become one-hot blocks as wide as their training
vocabulary (an unseen code gives a zero block); continuous features pass
through; ``VectorAssembler`` joins them.  The classifier is Spark ML's
multilayer perceptron with sigmoid hidden layers and a two-way softmax
output.  Its weights may come from elsewhere, such as ``operators/network.py``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HIDDEN_LAYERS = (80, 80, 40)


def _slot(col: str) -> str:
    return f"_slot_{col}"


def with_category_slots(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Add one nominal index column per categorical: the code itself, or the
    extra last slot for a code outside the training vocabulary.  The slot
    count travels as ML metadata, so the encoder never has to scan for it."""
    cols = {}
    for c, k in widths.items():
        code = F.col(c).cast("int")
        slot = F.when((code >= 0) & (code < k), code).otherwise(F.lit(k)).cast("double")
        meta = {"ml_attr": {"type": "nominal", "num_vals": int(k) + 1, "name": _slot(c)}}
        cols[_slot(c)] = slot.alias(_slot(c), metadata=meta)
    return df.withColumns(cols)


def input_pipeline(continuous: Sequence[str], widths: Mapping[str, int],
                   output: str = "features") -> Pipeline:
    """One-hot blocks (dropping the unseen slot, so width = vocabulary size)
    followed by the assembler."""
    cats = list(widths)
    stages = []
    if cats:
        stages.append(OneHotEncoder(inputCols=[_slot(c) for c in cats],
                                    outputCols=[f"_hot_{c}" for c in cats], dropLast=True,
                                    handleInvalid="error"))
    stages.append(VectorAssembler(inputCols=list(continuous) + [f"_hot_{c}" for c in cats],
                                  outputCol=output, handleInvalid="error"))
    return Pipeline(stages=stages)


def input_width(continuous: Sequence[str], widths: Mapping[str, int]) -> int:
    return len(continuous) + sum(int(k) for k in widths.values())


def classifier(n_inputs: int, label: str, max_iter: int, seed: int = 42,
               initial_weights=None, features: str = "features") -> MultilayerPerceptronClassifier:
    """Binary feed-forward classifier with hidden layers 80, 80, 40."""
    mlp = MultilayerPerceptronClassifier(
        featuresCol=features, labelCol=label, layers=layer_widths(n_inputs),
        maxIter=max_iter, seed=seed, solver="l-bfgs", blockSize=128, tol=1e-9)
    if initial_weights is not None:
        mlp.setInitialWeights(initial_weights)
    return mlp


def layer_widths(n_inputs: int) -> list[int]:
    return [n_inputs, *HIDDEN_LAYERS, 2]


def model_of_weights(spark: SparkSession, n_inputs: int, weights) -> MultilayerPerceptronClassificationModel:
    """The classifier with exactly these ``weights``: fitting without an iteration keeps them."""
    nothing = spark.createDataFrame([(0.0, Vectors.sparse(n_inputs, {})), (1.0, Vectors.sparse(n_inputs, {}))],
                                    ["label", "features"]).coalesce(1)
    return classifier(n_inputs, "label", 0, initial_weights=Vectors.dense(weights)).fit(nothing)


def positive_probability(scored: DataFrame, name: str = "SCORE") -> DataFrame:
    """Add the probability of class 1 as a double column."""
    return scored.withColumn(name, vector_to_array(F.col("probability"))[1])


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
