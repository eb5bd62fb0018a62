"""Metric checks on a fixed-formula score, independent of any model.

The score ``p = 1 - EXT_SOURCE_2`` (0.5 when missing) is a transparent
baseline: it tests the metric definitions and gives the floor a trained
model must beat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions import clean_number
from dossier.operators.metrics import binary_metrics, histogram_auc, rank_auc, threshold_bucket
from dossier.operators.sampling import assign_split
from dossier.plans.credit_schema import APPLICANTS, KEY, LABEL
from dossier.plans.model_inputs import SEED, _BUCKET_SQL, _split_sql
from dossier.sources.tables import read_table


def baseline_score() -> Column:
    return F.coalesce(F.lit(1.0) - clean_number("EXT_SOURCE_2"), F.lit(0.5))


def scored_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Applicants with SPLIT, TARGET and the baseline score ``P``."""
    app = read_table(spark, root, APPLICANTS).select(KEY, LABEL, "EXT_SOURCE_2")
    return assign_split(app, KEY, SEED).select(KEY, "SPLIT", LABEL, baseline_score().alias("P"))


def baseline_binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives, log loss and accuracy of the baseline score per split."""
    return binary_metrics(scored_baseline(spark, root), ["SPLIT"], LABEL, "P")


_SCORED_SQL = f"""(SELECT SK_ID_CURR, TARGET, {_split_sql()} AS SPLIT,
  coalesce(1.0 - CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END, 0.5) AS P
  FROM application_train)"""
BASELINE_BINARY_METRICS_SQL = f"""
SELECT SPLIT, count(*) AS ROWS, count(*) FILTER (WHERE TARGET = 1) AS POSITIVES,
  avg(-(TARGET * ln(least(greatest(P, 1e-7), 1 - 1e-7))
        + (1 - TARGET) * ln(1 - least(greatest(P, 1e-7), 1 - 1e-7)))) AS LOG_LOSS,
  avg(CASE WHEN (P > 0.5) = (TARGET = 1) THEN 1.0 ELSE 0.0 END) AS ACCURACY
FROM {_SCORED_SQL} GROUP BY SPLIT
"""


def baseline_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact rank AUC and 200-threshold AUC of the baseline score per split."""
    scored = scored_baseline(spark, root)
    exact = rank_auc(scored, ["SPLIT"], LABEL, "P", "AUC_EXACT")
    bucketed = rank_auc(scored, ["SPLIT"], LABEL, threshold_bucket("P", 200), "AUC_200")
    return exact.join(bucketed, "SPLIT")


def _auc_sql(score: str, name: str) -> str:
    return f"""(SELECT SPLIT, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
      sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS {name}
    FROM (SELECT SPLIT, s, pos, neg,
            coalesce(sum(neg) OVER (PARTITION BY SPLIT ORDER BY s
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
          FROM (SELECT SPLIT, {score} AS s, count(*) FILTER (WHERE TARGET = 1) AS pos,
                       count(*) FILTER (WHERE TARGET <> 1) AS neg
                FROM {_SCORED_SQL} GROUP BY SPLIT, s))
    GROUP BY SPLIT)"""


BASELINE_ROC_AUC_SQL = f"""
SELECT e.SPLIT, e.AUC_EXACT, b.AUC_200
FROM {_auc_sql('P', 'AUC_EXACT')} e
JOIN {_auc_sql('least(greatest(ceil(199 * P) - 1, 0), 198)', 'AUC_200')} b USING (SPLIT)
"""


def approx_baseline_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per-split AUC of the baseline score from a score histogram, without an
    exact rank over all rows, and the split's exact row count."""
    scored = scored_baseline(spark, root)
    rows = scored.groupBy("SPLIT").agg(F.count(F.lit(1)).cast("long").alias("ROWS"))
    return rows.join(histogram_auc(scored, ["SPLIT"], LABEL, "P"), "SPLIT")
