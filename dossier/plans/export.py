"""Write the preprocessing outputs as headed text files for other tools.

Files: the model-ready feature matrix, the one-hot target, the continuous and
categorical catalogues, and the held-out test rows with their label.  Every
row file carries the applicant id, so features and labels are reunited by key,
never by row position.

The five belong together, so they are published as one set: each set has a folder
of its own, and its manifest is written when all of its files are complete.
Readers take the latest set that has a manifest.  A job that stops between two
files therefore leaves the earlier set in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dossier.plans.credit_schema import KEY, LABEL
from dossier.plans.preprocess import CATEGORICAL, CONTINUOUS, PreprocessState
from dossier.plans.training import new_run, prepare
from dossier.sources.text_files import read_csv_table, write_table

MANIFEST = "PUBLISHED long, NAME string, PATH string, ROWS long, N_COLUMNS int"


def publish_files(files: Mapping[str, DataFrame], store: str) -> DataFrame:
    """Write ``files`` as the next set in ``store``; return its manifest, one row per file."""
    folder, rows, published = f"{store}/files/{uuid.uuid4().hex}", [], time.time_ns()
    for name, df in files.items():
        count = Observation()
        write_table(df.observe(count, F.count(F.lit(1)).alias("n")), f"{folder}/{name}", "csv")
        rows.append((published, name, f"{folder}/{name}", count.get["n"], len(df.columns)))
    spark = next(iter(files.values())).sparkSession
    manifest = spark.createDataFrame(rows, MANIFEST).coalesce(1)
    manifest.write.mode("append").parquet(f"{store}/manifest")
    return manifest.drop("PUBLISHED")


def latest_files(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The files of the latest complete set in ``store``, with inferred types."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{store}/manifest").collect()
    latest = max(r["PUBLISHED"] for r in manifest)
    return {r["NAME"]: read_csv_table(spark, r["PATH"]) for r in manifest if r["PUBLISHED"] == latest}


def training_files(prepared: DataFrame, state: PreprocessState) -> dict[str, DataFrame]:
    """The five outputs of preprocessing by file name."""
    features = [c for c in prepared.columns if c not in (KEY, LABEL, "SPLIT")]
    t = F.col(LABEL)

    def catalog(role: str) -> DataFrame:
        return state.catalog.where(F.col("ROLE") == role).select(
            F.col("FEATURE").alias("feature"), F.col("COLUMN_INDEX").alias("column_index"))

    return {
        "features": prepared.select(KEY, *features),
        "target": prepared.select(KEY, F.when(t == 0, 1.0).otherwise(0.0).alias("0"),
                                  F.when(t == 1, 1.0).otherwise(0.0).alias("1")),
        "continuous_catalog": catalog(CONTINUOUS),
        "categorical_catalog": catalog(CATEGORICAL),
        "test_rows": prepared.where(F.col("SPLIT") == "test").select(KEY, *features, LABEL),
    }


def export_training_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the five files and return a manifest: name, path, rows, columns."""
    out = new_run(spark, root, "export")
    return publish_files(training_files(*prepare(spark, root, out)), out)
