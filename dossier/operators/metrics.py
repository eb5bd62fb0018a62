"""Binary-classification metrics as grouped aggregations.

Every metric is computed per group (for instance per split) from a label
column and a probability column; only one small row per group is produced.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.operators.ordering import running_sums

EPSILON = 1e-7


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_loss_term(label: str | Column, score: str | Column, eps: float = EPSILON) -> Column:
    """Cross-entropy of one row with the probability clipped to [eps, 1 - eps]."""
    y = _col(label).cast("double")
    q = F.least(F.greatest(_col(score).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def binary_metrics(scored: DataFrame, by: Sequence[str], label: str, score: str,
                   threshold: float = 0.5) -> DataFrame:
    """``ROWS``, ``POSITIVES``, ``LOG_LOSS`` and ``ACCURACY`` per group.

    A row is predicted positive when ``score > threshold``.
    """
    y = F.col(label)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("ROWS"),
        F.count_if(y == 1).cast("long").alias("POSITIVES"),
        F.avg(log_loss_term(label, score)).alias("LOG_LOSS"),
        F.avg(((F.col(score) > threshold) == (y == 1)).cast("double")).alias("ACCURACY"),
    )


def rank_auc(scored: DataFrame, by: Sequence[str], label: str, score: str | Column,
             name: str = "AUC") -> DataFrame:
    """Probability that a random positive outscores a random negative, ties
    counting half, per group; null when a group holds one class only.

    Rows are first reduced to class counts per distinct score (map-side), then
    each score's count of lower-scored negatives comes from a distributed
    running sum, so no group is ever ranked inside one task.
    """
    by = list(by)
    s = _col(score).alias("_s")
    counts = (scored.select(*by, s, F.col(label).alias("_y"))
              .groupBy(*by, "_s")
              .agg(F.count_if(F.col("_y") == 1).alias("_pos"),
                   F.count_if(F.col("_y") != 1).alias("_neg")))
    cum = running_sums(counts, by, ["_s"], ["_neg"], prefix="_below")
    wins = F.col("_pos") * (F.col("_below_neg") + F.lit(0.5) * F.col("_neg"))
    agg = cum.groupBy(*by).agg(F.sum(wins).alias("_w"), F.sum("_pos").alias("_p"),
                               F.sum("_neg").alias("_n"))
    return agg.select(*by, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                  F.col("_w") / (F.col("_p") * F.col("_n"))).alias(name))


def threshold_bucket(score: str | Column, thresholds: int = 200) -> Column:
    """Bucket of a score on ``thresholds`` evenly spaced thresholds:
    ``clamp(ceil((thresholds - 1) * p) - 1, 0, thresholds - 2)``.  The rank
    AUC of the bucket equals the trapezoid area under the thresholded curve."""
    k = thresholds - 1
    b = F.ceil(F.lit(float(k)) * _col(score).cast("double")) - 1
    return F.least(F.greatest(b, F.lit(0)), F.lit(k - 1))


def histogram_auc(scored: DataFrame, by: Sequence[str], label: str, score: str,
                  bins: int = 1000, name: str = "APPROX_AUC") -> DataFrame:
    """AUC from a histogram of scores instead of an exact rank.

    Bins end at quantiles of all scores, so each holds about ``1 / bins`` of the
    rows wherever the scores lie; a more frequent score opens a bin.  Pairs that
    share a bin count half, which bounds the error by about ``1 / bins``.
    """
    shares = [i / bins for i in range(1, bins)]
    edges = scored.agg(F.percentile_approx(score, shares, 10 * bins)).first()[0] or []
    splits = [-math.inf, *sorted(set(edges) - {math.inf, -math.inf}), math.inf]
    if len(splits) < 3:
        return rank_auc(scored, by, label, score, name)
    binned = Bucketizer(splits=splits, inputCol=score, outputCol="_bin").transform(
        scored.select(*by, label, F.col(score).cast("double").alias(score)))
    return rank_auc(binned, by, label, "_bin", name)


def clip_probability(p: float, eps: float = EPSILON) -> float:
    return min(max(p, eps), 1.0 - eps)


def log_loss_value(y: int, p: float) -> float:
    q = clip_probability(p)
    return -(y * math.log(q) + (1 - y) * math.log(1 - q))
