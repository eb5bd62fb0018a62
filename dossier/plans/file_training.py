"""Train the default classifier from exported text files alone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.sql_text import ident
from dossier.operators.joins import attach_only_label
from dossier.operators.model import load_model, positive_probability, with_category_slots
from dossier.operators.sampling import assign_split
from dossier.plans.credit_schema import KEY, LABEL
from dossier.plans.preprocess import normalized_names
from dossier.plans.training import PRODUCTION, SEED, TrainingConfig, fit_rounds
from dossier.sources.text_files import write_table


def train_from_files(spark: SparkSession, files: Mapping[str, DataFrame], out: str,
                     config: TrainingConfig = PRODUCTION) -> DataFrame:
    """Label, split and score of every applicant in ``files``, from a model trained on them.

    ``files`` holds ``features`` and ``target``, both with the applicant id, and the
    catalogues ``continuous_catalog`` and ``categorical_catalog``, which decide what each
    feature is; a column in neither is left out.  The label is the target's
    second indicator column.  The job fails unless every feature row has exactly one.
    Spaces in names become underscores.  A category's codes count from 0; codes
    beyond those of the training split get no input of their own.

    Writes the prepared rows, the held-out test rows with their label, a checkpoint and
    metrics of every round, and the final model under ``out``.
    """
    features = files["features"].withColumnsRenamed(normalized_names(files["features"].columns))
    positive = [c for c in files["target"].columns if c != KEY][1]
    role = {name: [r["feature"].replace(" ", "_") for r in
                   files[f"{name}_catalog"].orderBy("column_index").collect()]
            for name in ("continuous", "categorical")}
    labelled = assign_split(attach_only_label(features, files["target"], KEY, positive, LABEL), KEY, SEED)
    labelled.selectExpr(
        f"CAST({KEY} AS BIGINT)", f"CAST({LABEL} AS BIGINT)", "SPLIT",
        *[f"CAST({ident(c)} AS DOUBLE)" for c in role["continuous"]],
        *[f"CAST({ident(c)} AS INT)" for c in role["categorical"]]).write.parquet(f"{out}/prepared")
    prepared = spark.read.parquet(f"{out}/prepared")
    write_table(prepared.where("SPLIT = 'test'").drop("SPLIT"), f"{out}/test_rows", "csv")
    widths = {}
    if role["categorical"]:
        largest = prepared.where("SPLIT = 'train'").agg(
            *[F.max(F.col(c)).alias(c) for c in role["categorical"]]).first()
        widths = {c: max(0, largest[c] if largest[c] is not None else 0) + 1
                  for c in role["categorical"]}
    fit_rounds(spark, out, prepared, role["continuous"], widths, config)
    scored = load_model(f"{out}/model").transform(with_category_slots(prepared, widths))
    return positive_probability(scored).select(KEY, LABEL, "SPLIT", "SCORE")
