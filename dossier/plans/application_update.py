"""Apply later extracts of previous applications to a stored feature table.

A store holds versions.  Each has all applications and the previous-application
features of every applicant, and a record of versions says which update led to
it.  An update is compared with the stored applications row by row.  Only
applicants with an application that was added, changed or moved get new features;
all others keep theirs.  The record is written last, so a job that stops halfway
leaves the earlier version in place, and an update that was applied before
changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions import clean_number
from dossier.plans.blocks import (
    PREVIOUS_CATEGORICAL_MODES_SQL,
    PREVIOUS_COUNT_AND_TOTAL_SQL,
    PREVIOUS_NUMERIC_MEANS_SQL,
)
from dossier.plans.credit_schema import (
    APPLICANTS,
    KEY,
    PREV_ID,
    PREVIOUS,
    PREVIOUS_NUMERIC,
    STRING_COLUMNS,
)
from dossier.plans.history_features import build_features, load_tables
from dossier.session import new_run_path
from dossier.sources.tables import read_table

BLOCKS = {"b01", "b02", "b03"}
VERSIONS = "VERSION int, APPLIED string, FOLDER string"


def _features(applicants: DataFrame, tables: Mapping[str, DataFrame], previous: DataFrame,
              refreshed: bool) -> DataFrame:
    made = build_features(applicants, {**tables, PREVIOUS: previous}, only=BLOCKS,
                          with_applicant_columns=False)
    return made.withColumn("REFRESHED", F.lit(refreshed))


def _row(df: DataFrame, columns: list[str]) -> F.Column:
    """The values of ``columns``, NaN being null, as one value to compare."""
    kinds = dict(df.dtypes)
    return F.struct(*[(clean_number(df[c]) if kinds[c] in ("double", "float") else df[c]).alias(c)
                      for c in columns])


def latest_applications(update: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``update``, stored, without those that have no id.  Of several with
    one id, the largest stays."""
    others = [c for c in columns if c != PREV_ID]
    return update.where(F.col(PREV_ID).isNotNull()).groupBy(PREV_ID).agg(
        F.max(F.struct(*others)).alias("_new")).select(PREV_ID, "_new.*").checkpoint()


def changed_applications(old: DataFrame, new: DataFrame) -> DataFrame:
    """Applicant and id of each application in ``new`` that ``old`` lacks or has with other
    values.  One that moves between two applicants has a row for each."""
    others = [c for c in old.columns if c != PREV_ID]
    # The stored table meets only the ids of the update, which can be sent to it if they are few.
    before = old.join(new.select(PREV_ID), PREV_ID, "left_semi").select(
        PREV_ID, F.col(KEY).alias("_was"), _row(old, others).alias("_old"))
    compared = new.select(PREV_ID, KEY, _row(new, others).alias("_new")).join(before, PREV_ID, "left")
    return compared.where("_old IS NULL OR NOT (_new <=> _old)").select(
        PREV_ID, F.explode(F.array_distinct(F.array(KEY, "_was"))).alias(KEY)).where(F.col(KEY).isNotNull())


def updated_applications(old: DataFrame, new: DataFrame) -> DataFrame:
    """``old`` with the applications of ``new`` added or put in place of those with their ids."""
    return old.join(new.select(PREV_ID), PREV_ID, "left_anti").select(*old.columns).unionByName(
        new.select(*old.columns))


def _content(update: DataFrame) -> str:
    """A digest of the rows of ``update``, whatever their order."""
    sums = [F.sum(F.xxhash64(F.lit(salt), *sorted(update.columns)).cast("decimal(38,0)"))
            for salt in (1, 2)]
    return " ".join(str(v) for v in update.agg(F.count(F.lit(1)), *sums).first())


def _record(spark: SparkSession, store: str, version: int, applied: str, folder: str) -> None:
    spark.createDataFrame([(version, applied, folder)], VERSIONS).coalesce(1).write.mode(
        "append").parquet(f"{store}/versions")


def store_first_extract(applicants: DataFrame, tables: Mapping[str, DataFrame], store: str) -> DataFrame:
    """Write the first version: the previous applications in ``tables`` and their features.
    ``store`` must be a new folder."""
    spark, folder = applicants.sparkSession, f"{store}/{uuid.uuid4().hex}"
    tables[PREVIOUS].write.parquet(f"{folder}/applications")
    _features(applicants, tables, tables[PREVIOUS], False).write.parquet(f"{folder}/features")
    _record(spark, store, 0, "", folder)
    return spark.read.parquet(f"{folder}/features")


def apply_update(applicants: DataFrame, tables: Mapping[str, DataFrame], update: DataFrame,
                 store: str) -> DataFrame:
    """The features of all ``applicants`` after ``update``, as stored in the next version.

    A row of ``update`` replaces the application with its id in every column, or is
    new.  Rows without an id are left out; of several with one id, the largest
    counts.  ``REFRESHED`` says whether an application that the applicant has before or
    after the update is new or differs in any column.  An update that the store
    already has leaves everything as it is.  ``tables`` gives the layout of the features.
    """
    spark = applicants.sparkSession
    versions = spark.read.parquet(f"{store}/versions").orderBy("VERSION").collect()
    last, content = versions[-1], _content(update)
    if content in {v["APPLIED"] for v in versions}:
        return spark.read.parquet(f"{last['FOLDER']}/features")
    folder = f"{store}/{uuid.uuid4().hex}"
    old = spark.read.parquet(f"{last['FOLDER']}/applications")
    new = latest_applications(update, old.columns)
    changed_applications(old, new).select(KEY).distinct().write.parquet(f"{folder}/refreshed")
    updated_applications(old, new).write.parquet(f"{folder}/applications")

    touched = spark.read.parquet(f"{folder}/refreshed")
    current = spark.read.parquet(f"{folder}/applications")
    fresh = _features(applicants.join(touched, KEY, "left_semi"), tables,
                      current.join(touched, KEY, "left_semi"), True)
    kept = spark.read.parquet(f"{last['FOLDER']}/features").join(touched, KEY, "left_anti")
    kept.withColumn("REFRESHED", F.lit(False)).unionByName(fresh).write.parquet(f"{folder}/features")
    _record(spark, store, last["VERSION"] + 1, content, folder)
    return spark.read.parquet(f"{folder}/features")


def apply_previous_application_update(spark: SparkSession, root: str) -> DataFrame:
    """Previous-application features of the training applicants after the later extract."""
    applicants, tables = read_table(spark, root, APPLICANTS), load_tables(spark, root)
    store = new_run_path(spark, root, "application_update")
    store_first_extract(applicants, tables, store)
    return apply_update(applicants, tables, read_table(spark, root, "previous_application_update"), store)


def _updated(sql: str) -> str:
    return sql.replace("previous_application", "updated_application")


_DIFFERS = " OR ".join(
    [f"p.{c} IS DISTINCT FROM u.{c}" for c in (KEY, *STRING_COLUMNS[PREVIOUS])]
    + [f"(CASE WHEN isnan(p.{c}) THEN NULL ELSE p.{c} END) IS DISTINCT FROM "
       f"(CASE WHEN isnan(u.{c}) THEN NULL ELSE u.{c} END)" for c in PREVIOUS_NUMERIC])

APPLY_PREVIOUS_APPLICATION_UPDATE_SQL = f"""
WITH updated_application AS (
  SELECT * FROM previous_application
  WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application_update)
  UNION ALL BY NAME SELECT * FROM previous_application_update),
changed AS (
  SELECT p.SK_ID_CURR AS before, u.SK_ID_CURR AS after
  FROM previous_application_update u LEFT JOIN previous_application p USING (SK_ID_PREV)
  WHERE p.SK_ID_PREV IS NULL OR {_DIFFERS}),
touched AS (SELECT before AS id FROM changed UNION SELECT after FROM changed)
SELECT *, SK_ID_CURR IN (SELECT id FROM touched WHERE id IS NOT NULL) AS REFRESHED
FROM ({_updated(PREVIOUS_COUNT_AND_TOTAL_SQL)})
JOIN ({_updated(PREVIOUS_NUMERIC_MEANS_SQL)}) USING (SK_ID_CURR)
JOIN ({_updated(PREVIOUS_CATEGORICAL_MODES_SQL)}) USING (SK_ID_CURR)
"""
