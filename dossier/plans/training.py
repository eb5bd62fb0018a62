"""Train, evaluate, checkpoint, resume, save and apply the default classifier.

The job: build the wide features, split applicants by a seeded hash of their
id, fit preprocessing on the training split, then fit the classifier in
rounds.  Each round continues from the previous round's weights, is
checkpointed to shared storage and adds one row to a history table.  The stopping
rule needs only losses, which come with the pass that stores a round's scores;
areas under the curve follow for all rounds at once.  Training
stops after ``patience`` rounds without a validation-loss gain of more than
``min_delta``, keeping the last weights.  A stopped run resumes from its last
checkpoint under the same rule.
"""

from __future__ import annotations

import math
import time
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dossier.operators.metrics import binary_metrics, log_loss_term, rank_auc
from dossier.operators.model import (
    input_pipeline,
    input_width,
    layer_widths,
    load_model,
    model_of_weights,
    positive_probability,
    save_model,
    with_category_slots,
)
from dossier.operators.network import (
    ROWS_PER_TASK,
    fit_blocks,
    initial_weights,
    input_blocks,
    network_inputs,
    network_scores,
)
from dossier.operators.sampling import assign_split
from dossier.plans.credit_schema import APPLICANTS, KEY, LABEL, SCORING_APPLICANTS
from dossier.plans.history_features import applicant_features
from dossier.plans.preprocess import (
    CATEGORICAL,
    CONTINUOUS,
    PreprocessState,
    apply_preprocessing,
    fit_preprocessing,
)
from dossier.session import input_tag, shared_path

SEED = 42
ROUND_COLUMNS = "TRAIN_LOSS double, VAL_LOSS double, TRAIN_ACCURACY double, " \
                "VAL_ACCURACY double, IMPROVED boolean"
HISTORY_COLUMNS = ("ROUND", "TRAIN_LOSS", "VAL_LOSS", "VAL_ACCURACY", "VAL_AUC", "IMPROVED")


@dataclass(frozen=True)
class TrainingConfig:
    seed: int = SEED
    max_rounds: int = 50
    iterations_per_round: int = 6  # passes over the training rows; few, so that early stopping ends near the best round
    min_delta: float = 0.01
    patience: int = 5
    keep_improved: bool = False  # the last improving round's weights, not the last round's


# The model that scores applicants must not be one that training has since overfitted.
PRODUCTION = TrainingConfig(keep_improved=True)


def early_stopping(val_losses: list[float], min_delta: float = 0.01,
                   patience: int = 5) -> tuple[list[bool], bool]:
    """Improvement flags of each round and whether training must stop.

    A round improves when its loss is below ``best - min_delta``, ``best``
    being the loss of the last improving round (infinite before any); only an
    improving round moves ``best``.  Training stops after ``patience``
    consecutive rounds without improvement.
    """
    best, wait, flags = math.inf, 0, []
    for loss in val_losses:
        improved = loss < best - min_delta
        flags.append(improved)
        if improved:
            best, wait = loss, 0
        else:
            wait += 1
    return flags, wait >= patience


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_dir(spark: SparkSession, root: str, name: str) -> str:
    """The shared folder of one named training run over the tables under ``root``."""
    return shared_path(spark, "training", input_tag(root), name)


def split_features(spark: SparkSession, root: str, applicants: str = APPLICANTS) -> DataFrame:
    """The wide applicant features with their seeded split."""
    return assign_split(applicant_features(spark, root, applicants), KEY, SEED)


def prepare(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, PreprocessState]:
    """Build the split feature table, fit preprocessing on its training split,
    apply it to every applicant, and write all three under ``out``.  Each is
    read back from storage, so every fitting pass and every round starts from
    stored rows instead of recomputing the feature build."""
    split_features(spark, root).write.mode("overwrite").parquet(f"{out}/features")
    return prepare_features(spark.read.parquet(f"{out}/features"), out)


def prepare_features(features: DataFrame, out: str) -> tuple[DataFrame, PreprocessState]:
    """Fit preprocessing on the training split of stored ``features``, apply it to all of
    them, and write both results under ``out``."""
    spark = features.sparkSession
    state = fit_preprocessing(features)
    state.save(f"{out}/state")
    state = PreprocessState.load(spark, f"{out}/state")
    apply_preprocessing(features, state).write.mode("overwrite").parquet(f"{out}/prepared")
    return spark.read.parquet(f"{out}/prepared"), state


def category_widths(state: PreprocessState) -> tuple[list[str], dict[str, int]]:
    """Continuous features in order, and each categorical's vocabulary size."""
    catalog = state.catalog.orderBy("COLUMN_INDEX").collect()
    sizes = {r["FEATURE"]: r["count"] for r in state.vocabulary.groupBy("FEATURE").count().collect()}
    continuous = [r["FEATURE"] for r in catalog if r["ROLE"] == CONTINUOUS]
    widths = {r["FEATURE"]: int(sizes[r["SOURCE"]]) for r in catalog if r["ROLE"] == CATEGORICAL}
    return continuous, widths


def _scored(model, rows: DataFrame) -> DataFrame:
    return positive_probability(model.transform(rows))


def _store_scores(scored: DataFrame, path: str) -> dict[str, float]:
    """Write split, label and score of ``scored``; return loss and accuracy of both splits."""
    seen = Observation()
    y, measures = F.col(LABEL), []
    for split, name in (("train", "TRAIN"), ("validation", "VAL")):
        own = F.col("SPLIT") == split
        measures += [F.avg(F.when(own, log_loss_term(LABEL, "SCORE"))).alias(f"{name}_LOSS"),
                     F.avg(F.when(own, ((F.col("SCORE") > 0.5) == (y == 1)).cast("double")))
                     .alias(f"{name}_ACCURACY")]
    scored.observe(seen, *measures).write.mode(
        "overwrite").parquet(path)
    return seen.get


def train_rounds(spark: SparkSession, out: str, prepared: DataFrame, state: PreprocessState,
                 config: TrainingConfig = TrainingConfig(), stop_after: int | None = None
                 ) -> DataFrame:
    """Fit the classifier on rows that ``state`` prepared; see ``fit_rounds``."""
    return fit_rounds(spark, out, prepared, *category_widths(state), config, stop_after)


def fit_rounds(spark: SparkSession, out: str, prepared: DataFrame, continuous: list[str],
               widths: dict[str, int], config: TrainingConfig = TrainingConfig(),
               stop_after: int | None = None) -> DataFrame:
    """Fit the classifier round by round under the early-stopping rule.

    ``prepared`` has the columns ``continuous`` and those that ``widths`` gives the
    number of categories of.  Resumes from ``out`` when it already holds checkpoints
    and rounds.  ``stop_after`` ends this call after that many new rounds (an
    interrupted run), leaving checkpoints to resume from.  Returns the history table.
    """
    inputs_path = f"{out}/inputs"
    if _exists(spark, inputs_path):
        inputs = PipelineModel.load(inputs_path)
    else:
        train = prepared.where(F.col("SPLIT") == "train")
        inputs = input_pipeline(continuous, widths).fit(with_category_slots(train, widths))
        inputs.write().overwrite().save(inputs_path)

    fitted_on = prepared.where(F.col("SPLIT").isin("train", "validation"))
    n_inputs = input_width(continuous, widths)
    layers = layer_widths(n_inputs)
    tasks = min(spark.sparkContext.defaultParallelism, fitted_on.count() // ROWS_PER_TASK + 1)
    # Rows keep their places when a run is resumed, and so do the steps of training.
    rows = network_inputs(fitted_on, continuous, widths, KEY, "SPLIT", LABEL).repartition(tasks, KEY) \
        .sortWithinPartitions(F.xxhash64(F.lit(config.seed), KEY)).persist()
    blocks = input_blocks(rows.where("SPLIT = 'train'"), LABEL).persist()

    rounds_path = f"{out}/rounds"
    done = []
    if _exists(spark, rounds_path):
        done = spark.read.parquet(rounds_path).orderBy("ROUND").collect()
    losses = [r["VAL_LOSS"] for r in done]
    flags, stopped = early_stopping(losses, config.min_delta, config.patience)
    weights = initial_weights(layers, config.seed)
    if done:
        last = MultilayerPerceptronClassificationModel.load(
            f"{out}/checkpoints/round_{done[-1]['ROUND']:03d}")
        weights = last.weights.toArray().astype("float32")
    new_rounds = 0
    while not stopped and len(losses) < config.max_rounds:
        if stop_after is not None and new_rounds >= stop_after:
            break
        rnd = len(losses) + 1
        weights = fit_blocks(blocks, layers, config.iterations_per_round, weights)
        model_of_weights(spark, n_inputs, weights).write().overwrite().save(f"{out}/checkpoints/round_{rnd:03d}")
        m = _store_scores(network_scores(rows, layers, weights, "SPLIT", LABEL), f"{out}/round_scores/ROUND={rnd}")
        losses.append(m["VAL_LOSS"])
        flags, stopped = early_stopping(losses, config.min_delta, config.patience)
        # One partition per round: a replayed round overwrites only itself.
        spark.createDataFrame([(m["TRAIN_LOSS"], m["VAL_LOSS"], m["TRAIN_ACCURACY"],
                                m["VAL_ACCURACY"], flags[-1])], ROUND_COLUMNS).coalesce(1) \
            .write.mode("overwrite").parquet(f"{rounds_path}/ROUND={rnd}")
        new_rounds += 1
    blocks.unpersist()
    rows.unpersist()
    if stopped or len(losses) >= config.max_rounds:
        kept = max(i for i, improved in enumerate(flags, 1) if improved or not config.keep_improved)
        model = MultilayerPerceptronClassificationModel.load(f"{out}/checkpoints/round_{kept:03d}")
        save_model(PipelineModel(stages=[*inputs.stages, model]), f"{out}/model")
    _write_history(spark, out)
    return read_history(spark, f"{out}/history")


def _write_history(spark: SparkSession, out: str) -> None:
    """One row for each stored round: loss, accuracy and AUC on both splits."""
    scores = spark.read.parquet(f"{out}/round_scores")
    areas = rank_auc(scores, ["ROUND", "SPLIT"], LABEL, "SCORE").groupBy("ROUND").agg(
        F.max(F.when(F.col("SPLIT") == "train", F.col("AUC"))).alias("TRAIN_AUC"),
        F.max(F.when(F.col("SPLIT") == "validation", F.col("AUC"))).alias("VAL_AUC"))
    spark.read.parquet(f"{out}/rounds").join(areas, "ROUND").coalesce(1).write.mode(
        "overwrite").parquet(f"{out}/history")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The per-round history, one row per completed round.  The stored table also has
    the accuracy and AUC on the training split."""
    return spark.read.parquet(path).select(*HISTORY_COLUMNS).orderBy("ROUND")


def new_run(spark: SparkSession, root: str, name: str) -> str:
    """A fresh folder for one training run of job ``name``; runs never share one."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{run_dir(spark, root, name)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def _publish(spark: SparkSession, root: str, name: str, out: str) -> None:
    """Record ``out`` as the latest completed run of job ``name``."""
    spark.createDataFrame([(out,)], "RUN string").coalesce(1).write.mode("overwrite") \
        .parquet(f"{run_dir(spark, root, name)}/latest")


def latest_run(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the latest completed run of job ``name``, if any."""
    pointer = f"{run_dir(spark, root, name)}/latest"
    if not _exists(spark, pointer):
        return None
    out = spark.read.parquet(pointer).first()["RUN"]
    return out if _exists(spark, f"{out}/model") else None


def fitted_run(spark: SparkSession, root: str, name: str,
               config: TrainingConfig = TrainingConfig(), reuse: bool = False) -> str:
    """Run a complete training in a fresh folder, or with ``reuse`` find the
    latest completed one; return its folder."""
    if reuse:
        found = latest_run(spark, root, name)
        if found is not None:
            return found
    out = new_run(spark, root, name)
    prepared, state = prepare(spark, root, out)
    train_rounds(spark, out, prepared, state, config)
    _publish(spark, root, name, out)
    return out


def score_prepared(spark: SparkSession, out: str, prepared: DataFrame) -> DataFrame:
    """Probability of default for model-ready rows, with the run's saved model."""
    state = PreprocessState.load(spark, f"{out}/state")
    _, widths = category_widths(state)
    model = load_model(f"{out}/model")
    return _scored(model, with_category_slots(prepared, widths))


def split_metrics(scored: DataFrame) -> DataFrame:
    """Rows, positives, log loss, accuracy and rank AUC per split."""
    m = binary_metrics(scored, ["SPLIT"], LABEL, "SCORE")
    return m.join(rank_auc(scored, ["SPLIT"], LABEL, "SCORE"), "SPLIT") \
        .select("SPLIT", "ROWS", "POSITIVES", "LOG_LOSS", "ACCURACY", "AUC")


# ------------------------------------------------------------------- jobs

def prepare_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready applicant table: ids dropped, text coded, sparse numeric
    features pruned, zero-filled and scaled, with state fitted on training rows."""
    prepared, _ = prepare(spark, root, new_run(spark, root, "prepare"))
    return prepared


def train_default_model(spark: SparkSession, root: str) -> DataFrame:
    """The whole training job; returns loss, accuracy and AUC on all three splits.

    Writes the held-out test rows with their label, a checkpoint after every
    round, the per-round history and the final model under the run folder.
    """
    out = fitted_run(spark, root, "default", PRODUCTION)
    prepared = spark.read.parquet(f"{out}/prepared")
    prepared.where(F.col("SPLIT") == "test").write.mode("overwrite").parquet(f"{out}/test_rows")
    return split_metrics(score_prepared(spark, out, prepared))


def early_stopping_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-round training and validation metrics of a run until validation loss stalls."""
    out = fitted_run(spark, root, "history")
    return read_history(spark, f"{out}/history")


def fit_default_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on the training split and score the held-out test applicants."""
    out = fitted_run(spark, root, "classifier", PRODUCTION)
    prepared = spark.read.parquet(f"{out}/prepared").where(F.col("SPLIT") == "test")
    return score_prepared(spark, out, prepared).select(KEY, LABEL, "SCORE")


def resume_training_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Interrupt a run after two rounds, then resume it from its last
    checkpoint and finish under the same rule; returns the full history."""
    out = new_run(spark, root, "resumed")
    prepared, state = prepare(spark, root, out)
    train_rounds(spark, out, prepared, state, stop_after=2)
    state = PreprocessState.load(spark, f"{out}/state")
    return train_rounds(spark, out, spark.read.parquet(f"{out}/prepared"), state)


def scoring_rows(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Applicants awaiting a score, with the run's fitted state applied unchanged."""
    state = PreprocessState.load(spark, f"{out}/state")
    features = applicant_features(spark, root, SCORING_APPLICANTS)
    return apply_preprocessing(features, state)


def score_new_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Probability of default of every applicant awaiting a decision, from the
    saved model and training-fitted state; written as a table.

    Uses the latest model that ``train_default_model`` or a scoring job fitted for the
    tables under ``root``.  After replacing these tables, train again first.
    """
    out = fitted_run(spark, root, "default", PRODUCTION, reuse=True)
    scores = score_prepared(spark, out, scoring_rows(spark, root, out)).select(KEY, "SCORE")
    path = f"{out}/scores"
    scores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def save_and_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Score applicants awaiting a decision with the model in memory, save it and
    its state, and score them again with both reloaded in a new session.

    The features, which depend on neither, are built once and stored.
    """
    out = fitted_run(spark, root, "default", PRODUCTION, reuse=True)
    copy = f"{out}/saved-{uuid.uuid4().hex[:8]}"
    applicant_features(spark, root, SCORING_APPLICANTS).write.parquet(f"{copy}/features")
    state = PreprocessState.load(spark, f"{out}/state")
    rows = apply_preprocessing(spark.read.parquet(f"{copy}/features"), state)
    _, widths = category_widths(state)
    model = load_model(f"{out}/model")
    before = _scored(model, with_category_slots(rows, widths)).select(
        KEY, F.col("SCORE").alias("SCORE_SAVED"))
    state.save(f"{copy}/state")
    save_model(model, f"{copy}/model")
    fresh = spark.newSession()
    reloaded = PreprocessState.load(fresh, f"{copy}/state")
    after = score_prepared(fresh, copy, apply_preprocessing(
        fresh.read.parquet(f"{copy}/features"), reloaded)).select(
        KEY, F.col("SCORE").alias("SCORE_RELOADED"))
    path = f"{copy}/scores"
    before.join(after, KEY).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def assemble_model_input(spark: SparkSession, root: str) -> DataFrame:
    """Each applicant's model input vector: continuous features, then one block
    per categorical as wide as its training vocabulary."""
    out = new_run(spark, root, "inputs")
    prepared, state = prepare(spark, root, out)
    continuous, widths = category_widths(state)
    train = prepared.where(F.col("SPLIT") == "train")
    pipe = input_pipeline(continuous, widths).fit(with_category_slots(train, widths))
    rows = pipe.transform(with_category_slots(prepared, widths))
    from pyspark.ml.functions import vector_to_array

    return rows.select(KEY, "SPLIT", LABEL, vector_to_array("features").alias("INPUT"),
                       F.lit(input_width(continuous, widths)).alias("N_INPUTS"))
