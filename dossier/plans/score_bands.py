"""Risk bands of held-out applicants, from which an approval cut-off is chosen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dossier.operators.ordering import row_positions
from dossier.plans.credit_schema import KEY, LABEL
from dossier.plans.training import fit_default_classifier

BANDS = 10


def risk_bands(scored: DataFrame, bands: int = BANDS) -> DataFrame:
    """Defaults per band of equally many applicants, the riskiest in band 1.

    ``scored`` has an id, a label and ``SCORE``.  Equal scores are ordered by id.
    ``CAUGHT_SHARE`` is the share of all defaults in this band and the riskier
    ones; it is null if nobody defaulted.  No applicants give no bands.
    """
    rows = scored.select(KEY, LABEL, "SCORE", (-F.col("SCORE")).alias("_order"))
    ranked = row_positions(rows, [], ["_order", KEY], "_position")
    size = ranked.agg(F.count("*").alias("_n"))
    band = F.ceil(F.lit(bands) * (F.col("_position") + 1) / F.col("_n")).cast("int")
    riskier = Window.orderBy("BAND").rowsBetween(Window.unboundedPreceding, 0)
    everyone = Window.partitionBy()
    defaults = F.col("DEFAULTS")
    return (ranked.join(F.broadcast(size)).groupBy(band.alias("BAND"))
            .agg(F.count("*").alias("APPLICANTS"),
                 F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).alias("DEFAULTS"),
                 F.avg("SCORE").alias("MEAN_SCORE"), F.min("SCORE").alias("MIN_SCORE"),
                 F.max("SCORE").alias("MAX_SCORE"))
            .select("BAND", "APPLICANTS", "DEFAULTS",
                    (defaults / F.col("APPLICANTS")).alias("DEFAULT_RATE"),
                    "MEAN_SCORE", "MIN_SCORE", "MAX_SCORE",
                    F.try_divide(F.sum(defaults).over(riskier), F.sum(defaults).over(everyone))
                    .alias("CAUGHT_SHARE")))


def score_band_report(spark: SparkSession, root: str) -> DataFrame:
    """Train the default classifier and report the held-out applicants by risk band."""
    return risk_bands(fit_default_classifier(spark, root))
