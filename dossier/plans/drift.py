"""Compare the features of applicants to be scored with those the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions import numeric_columns, string_columns
from dossier.functions.sql_text import ident, number, text
from dossier.operators.encoding import _sql_string
from dossier.operators.ordering import running_sums
from dossier.operators.sampling import assign_split
from dossier.plans.credit_schema import APPLICANTS, KEY, LABEL, SCORING_APPLICANTS
from dossier.plans.history_features import applicant_features

LEAST_SHARE = 0.0001


def _cells(df: DataFrame, scoring: int) -> DataFrame:
    """One row per cell: the feature, and its value as a number or a text, null if missing."""
    cells = [f"named_struct('FEATURE', {_sql_string(c)}, 'x', {number(c)}, 'word', CAST(NULL AS STRING), "
             "'is_number', true)" for c in numeric_columns(df, exclude=[KEY, LABEL])]
    cells += [f"named_struct('FEATURE', {_sql_string(c)}, 'x', CAST(NULL AS DOUBLE), 'word', {text(c)}, "
              "'is_number', false)" for c in string_columns(df)]
    return df.selectExpr(f"inline(array({', '.join(cells)}))", f"{scoring} AS scoring")


def feature_drift(train: DataFrame, scoring: DataFrame) -> DataFrame:
    """Missing share and mean of each feature on both sides, and how far they differ.

    ``PSI`` adds up ``(s - t) * ln(s / t)`` over groups, ``s`` and ``t`` being the group's
    shares of scoring and training rows, at least 0.0001 each.  Missing cells are a
    group, each distinct text is one, and numbers, rounded to 6 decimals, are cut at
    the training deciles.  Decile k is the smallest training value with at least k
    tenths at or below it, and belongs to the lower group.  Features are the columns that
    both tables have, other than the id and the label.

    All deciles come from one distributed rank over the distinct values of all features.
    """
    shared = [c for c in train.columns if c in scoring.columns]
    sizes = [max(1, n) for n in (train.count(), scoring.count())]
    cells = _cells(train.select(*shared), 0).unionByName(_cells(scoring.select(*shared), 1))
    value = F.round("x", 6)
    values = (cells.groupBy("FEATURE", "is_number", "word", value.alias("value"))
              .agg(F.count_if(F.col("scoring") == 0).alias("trained"),
                   F.count_if(F.col("scoring") == 1).alias("scored"),
                   F.sum(F.when(F.col("scoring") == 0, F.col("x"))).alias("train_sum"),
                   F.sum(F.when(F.col("scoring") == 1, F.col("x"))).alias("scoring_sum"))
              .withColumn("missing", F.col("value").isNull() & F.col("word").isNull())
              .checkpoint())
    present = values.where("NOT missing")
    profile = values.groupBy("FEATURE").agg(
        *[F.sum(F.when(F.col("missing"), F.col(n)).otherwise(0)).alias(f"no_{n}") for n in ("trained", "scored")],
        *[F.sum(F.when(~F.col("missing"), F.col(n)).otherwise(0)).alias(f"all_{n}") for n in ("trained", "scored")],
        F.sum("train_sum").alias("train_sum"), F.sum("scoring_sum").alias("scoring_sum"))
    # A value lies above decile k if k tenths of the training values are smaller than it.
    below = running_sums(present.where("is_number").select("FEATURE", "value", "trained", "scored"),
                         ["FEATURE"], ["value"], ["trained"], "below_")
    tenth = F.least(F.lit(9), F.coalesce(F.floor(F.try_divide(
        10 * F.col("below_trained"), F.col("all_trained"))), F.lit(0))).cast("string")
    groups = (below.join(profile.select("FEATURE", "all_trained"), "FEATURE")
              .groupBy("FEATURE", tenth.alias("part"))
              .agg(F.sum("trained").alias("trained"), F.sum("scored").alias("scored"))
              .unionByName(present.where("NOT is_number").select(
                  "FEATURE", F.col("word").alias("part"), "trained", "scored"))
              .unionByName(values.where("missing").select(
                  "FEATURE", F.lit(None).cast("string").alias("part"), "trained", "scored")))
    t, s = (F.greatest(F.col(n) / size, F.lit(LEAST_SHARE)) for n, size in zip(("trained", "scored"), sizes))
    shifts = groups.groupBy("FEATURE").agg(F.sum((s - t) * F.log(s / t)).alias("PSI"))
    return profile.join(shifts, "FEATURE").select(
        "FEATURE", (F.col("no_trained") / sizes[0]).alias("NULL_SHARE_TRAIN"),
        (F.col("no_scored") / sizes[1]).alias("NULL_SHARE_SCORING"),
        F.try_divide("train_sum", "all_trained").alias("MEAN_TRAIN"),
        F.try_divide("scoring_sum", "all_scored").alias("MEAN_SCORING"), "PSI")


def scoring_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of every feature from the training split to the applicants awaiting a score."""
    train = assign_split(applicant_features(spark, root, APPLICANTS), KEY).where(
        "SPLIT = 'train'").drop("SPLIT", "BUCKET")
    return feature_drift(train, applicant_features(spark, root, SCORING_APPLICANTS))
