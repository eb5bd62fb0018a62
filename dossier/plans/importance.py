"""How much each source table adds to the default model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.operators.metrics import rank_auc
from dossier.operators.ordering import row_positions
from dossier.plans.credit_schema import APPLICANTS, BUREAU_BALANCE, KEY, LABEL
from dossier.plans.history_features import load_tables, plan_blocks, plan_names, ratio_names
from dossier.plans.training import PRODUCTION, SEED, fitted_run, score_prepared
from dossier.sources.tables import read_table


def source_columns(applicants: DataFrame, tables: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """The feature columns that come from each source table."""
    blocks = plan_blocks(tables)
    plan_names(applicants.columns, blocks)
    out = {APPLICANTS: [c for c in applicants.columns if c not in (KEY, LABEL)] + ratio_names()}
    for b in blocks:
        table = BUREAU_BALANCE if b.name == "b07" else b.child
        out.setdefault(table, []).extend(b.final.values())
    return out


def exchanged(rows: DataFrame, key: str, groups: Mapping[str, list[str]], seed: int = SEED) -> DataFrame:
    """``rows`` once as they are (``VARIANT`` null) and once for each group of columns,
    in which every row has the group's values of another row.

    Rows are ranked by a seeded hash, and each takes the values of the next, the last
    those of the first.  So all values of a group come from one row and each row gives
    its values once.  A single row keeps its own.
    """
    ranked = row_positions(rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))), [], ["_h", key],
                           "_place").drop("_h").checkpoint()
    size = ranked.count()
    moved = [c for group in groups.values() for c in group]
    givers = ranked.select(F.pmod(F.col("_place") - 1, F.lit(max(1, size))).alias("_place"),
                           *[F.col(c).alias(f"_other_{c}") for c in moved])
    pairs = ranked.join(givers, "_place").checkpoint()
    out = pairs.select(F.lit(None).cast("string").alias("VARIANT"), *rows.columns)
    for name, group in groups.items():
        out = out.union(pairs.select(F.lit(name), *[
            F.col(f"_other_{c}").alias(c) if c in group else F.col(c) for c in rows.columns]))
    return out


def source_table_importance(spark: SparkSession, root: str) -> DataFrame:
    """Loss of AUC on held-out applicants when the features of one source table are
    exchanged between them, for each table.  The model is fitted once."""
    out = fitted_run(spark, root, "importance", PRODUCTION)
    test = spark.read.parquet(f"{out}/prepared").where("SPLIT = 'test'")
    sources = source_columns(read_table(spark, root, APPLICANTS), load_tables(spark, root))
    groups = {t: [c for c in cols if c in test.columns] for t, cols in sources.items()}
    scored = score_prepared(spark, out, exchanged(test, KEY, groups)).select("VARIANT", LABEL, "SCORE")
    areas = rank_auc(scored.checkpoint(), ["VARIANT"], LABEL, "SCORE").checkpoint()
    intact = areas.where("VARIANT IS NULL").select(F.col("AUC").alias("AUC_INTACT"))
    names = spark.createDataFrame([(t,) for t in groups], "TABLE_NAME string")
    return (names.join(F.broadcast(intact), how="left").join(areas, F.col("TABLE_NAME") == F.col("VARIANT"), "left")
            .select("TABLE_NAME", "AUC_INTACT", F.col("AUC").alias("AUC_EXCHANGED"),
                    (F.col("AUC_INTACT") - F.col("AUC")).alias("AUC_LOSS")))
