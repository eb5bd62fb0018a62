"""Cross-validation of the default model: how far its quality depends on the split."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions import split_name
from dossier.operators.metrics import binary_metrics, rank_auc
from dossier.plans.credit_schema import KEY, LABEL
from dossier.plans.training import (
    PRODUCTION,
    TrainingConfig,
    prepare_features,
    score_prepared,
    split_features,
    train_rounds,
)
from dossier.session import new_run_path

FOLDS = 5
BUCKETS = 100
MEASURES = ("LOG_LOSS", "ACCURACY", "AUC")


def fold_split(features: DataFrame, fold: int) -> DataFrame:
    """``features`` with the split in which ``fold`` is held out.

    The buckets of the usual split are turned by one fold's width at a time.  So fold 0 is
    its test split, and validation applicants come from the other folds.
    """
    width = BUCKETS // FOLDS
    turned = features.withColumn("BUCKET", F.pmod(F.col("BUCKET") - fold * width, F.lit(BUCKETS)))
    return turned.withColumn("SPLIT", split_name("BUCKET", width, 16))


def fold_report(scored: DataFrame) -> DataFrame:
    """Log loss, accuracy and AUC per fold, then their mean and standard deviation."""
    folds = binary_metrics(scored, ["FOLD"], LABEL, "SCORE").join(
        rank_auc(scored, ["FOLD"], LABEL, "SCORE"), "FOLD").select(
        F.col("FOLD").cast("string").alias("FOLD"), *MEASURES).checkpoint()
    report = folds
    for name, over in (("mean", F.avg), ("deviation", F.stddev_pop)):
        report = report.unionByName(folds.agg(*[over(m).alias(m) for m in MEASURES]).withColumn("FOLD", F.lit(name)))
    return report


def cross_validate(spark: SparkSession, root: str, out: str, config: TrainingConfig = PRODUCTION) -> DataFrame:
    """Score every applicant with preprocessing and a model fitted on the other folds.

    Features are built once, and the folds are fitted at the same time.  Each fold's state,
    model and scores are written under ``out``, and so is the report, as ``report``.
    """
    split_features(spark, root).write.parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")

    def score_fold(fold: int) -> None:
        own = f"{out}/fold_{fold}"
        prepared, state = prepare_features(fold_split(features, fold), own)
        train_rounds(spark, own, prepared, state, config)
        score_prepared(spark, own, prepared.where("SPLIT = 'test'")).select(
            KEY, F.lit(fold).alias("FOLD"), F.col(LABEL).cast("long").alias(LABEL), "SCORE").write.parquet(
            f"{out}/scores/part={fold}")

    with ThreadPool(FOLDS) as pool:
        pool.map(inheritable_thread_target(spark)(score_fold), range(FOLDS))
    scored = spark.read.parquet(f"{out}/scores").drop("part")
    fold_report(scored).write.parquet(f"{out}/report")
    return scored


def cross_validate_default_model(spark: SparkSession, root: str) -> DataFrame:
    """A score for every training applicant from a model that never saw it."""
    return cross_validate(spark, root, new_run_path(spark, root, "cross_validation"))
