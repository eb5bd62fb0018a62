"""Turn applicant columns into model inputs: labels, splits, codes, scaling.

Fitted state (vocabularies, scaling statistics) is a small table that can be
saved and applied unchanged to applicants who arrive later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions import is_missing, safe_ratio
from dossier.operators.encoding import (
    UNSEEN_CODE,
    fit_scaling,
    fit_vocabulary,
    long_values,
    minmax_scale_expr,
    standard_scale_expr,
)
from dossier.operators.sampling import assign_split, shuffle_batches
from dossier.plans.credit_schema import (
    APPLICANTS,
    DECLARED_APPLICANT_CATEGORICALS,
    HOUR_COLUMN,
    KEY,
    LABEL,
    SCORING_APPLICANTS,
    STRING_COLUMNS,
)
from dossier.plans.sql_helpers import cat, num, q, ratio
from dossier.session import new_run_path
from dossier.sources.tables import read_table

SEED = 42
TRAIN_FROM_BUCKET = 36

_APP_STRINGS = STRING_COLUMNS[APPLICANTS]
_BUCKET_SQL = ("CAST(CAST(('0x' || substr(md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 8)) "
               "AS UBIGINT) % 100 AS INTEGER)")


def _split_sql(bucket: str = _BUCKET_SQL) -> str:
    return (f"CASE WHEN {bucket} < 20 THEN 'test' WHEN {bucket} < 36 THEN 'validation' "
            f"ELSE 'train' END")


def continuous_columns(df: DataFrame) -> list[str]:
    """The double-typed applicant columns (not the key, label or hour)."""
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() == "double" and f.name not in (KEY, LABEL, HOUR_COLUMN)]


def _vocab_join(df: DataFrame, vocab: DataFrame, how: str) -> DataFrame:
    return df.join(vocab, ["FEATURE", "VALUE"], how)


def _long(columns: dict[str, Column], key: str = KEY, value: str = "VALUE") -> Column:
    return F.explode(F.array(*[F.struct(F.lit(f).alias("FEATURE"), c.alias(value))
                               for f, c in columns.items()]))


# ------------------------------------------------------------------ labels

def target_table(spark: SparkSession, root: str) -> DataFrame:
    """Label per applicant with its two one-hot indicator columns."""
    app = read_table(spark, root, APPLICANTS)
    t = F.col(LABEL)
    return app.select(KEY, LABEL, F.when(t == 0, 1.0).otherwise(0.0).alias("0"),
                      F.when(t == 1, 1.0).otherwise(0.0).alias("1"))


TARGET_TABLE_SQL = """
SELECT SK_ID_CURR, TARGET, CASE WHEN TARGET = 0 THEN 1.0 ELSE 0.0 END AS "0",
       CASE WHEN TARGET = 1 THEN 1.0 ELSE 0.0 END AS "1"
FROM application_train
"""


def train_val_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded hash split of every training applicant: 20 % test, 16 %
    validation, 64 % train."""
    app = read_table(spark, root, APPLICANTS).select(KEY)
    return assign_split(app, KEY, SEED)


TRAIN_VAL_TEST_SPLIT_SQL = f"""
SELECT SK_ID_CURR, {_BUCKET_SQL} AS BUCKET, {_split_sql()} AS SPLIT FROM application_train
"""


def training_applicants(spark: SparkSession, root: str) -> DataFrame:
    """The training split of the training applicants."""
    app = read_table(spark, root, APPLICANTS)
    return assign_split(app, KEY, SEED).where(F.col("SPLIT") == "train").drop("BUCKET", "SPLIT")


def shuffled_batches(spark: SparkSession, root: str) -> DataFrame:
    """Shuffled positions and batches of 250 of the training split, epochs 0-2."""
    return shuffle_batches(training_applicants(spark, root), KEY, [0, 1, 2], SEED, 250)


# --------------------------------------------------------------- encoding

def category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Label-encoding vocabulary of every text column of the applicant table."""
    app = read_table(spark, root, APPLICANTS)
    return fit_vocabulary(app, list(_APP_STRINGS))


def _vocab_sql(table: str = "application_train", where: str = "") -> str:
    cols = ", ".join(f"{cat(c)} AS {q(c)}" for c in _APP_STRINGS)
    on = ", ".join(q(c) for c in _APP_STRINGS)
    return f"""
  SELECT FEATURE, VALUE,
         CAST(row_number() OVER (PARTITION BY FEATURE ORDER BY VALUE) - 1 AS INTEGER) AS CODE
  FROM (SELECT DISTINCT FEATURE, VALUE FROM (
    UNPIVOT (SELECT {cols} FROM {table} {where}) ON {on} INTO NAME FEATURE VALUE VALUE))"""


def _long_sql(table: str) -> str:
    cols = ", ".join(f"{cat(c)} AS {q(c)}" for c in _APP_STRINGS)
    on = ", ".join(q(c) for c in _APP_STRINGS)
    return (f"(UNPIVOT (SELECT SK_ID_CURR, {cols} FROM {table}) ON {on} "
            f"INTO NAME FEATURE VALUE VALUE)")


CATEGORY_CODES_SQL = _vocab_sql()


def encoded_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Code of every text value of every applicant, one row per (applicant, column)."""
    app = read_table(spark, root, APPLICANTS)
    vocab = fit_vocabulary(app, list(_APP_STRINGS))
    return (_vocab_join(long_values(app, KEY, list(_APP_STRINGS)), vocab, "inner")
            .select(KEY, "FEATURE", "CODE"))


ENCODED_APPLICANTS_SQL = f"""
SELECT l.SK_ID_CURR, l.FEATURE, v.CODE
FROM {_long_sql('application_train')} l JOIN ({_vocab_sql()}) v USING (FEATURE, VALUE)
"""


def encode_unseen_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Training vocabulary applied to applicants awaiting a score; values never
    seen in training get -1."""
    train = read_table(spark, root, APPLICANTS)
    test = read_table(spark, root, SCORING_APPLICANTS)
    vocab = fit_vocabulary(train, list(_APP_STRINGS))
    coded = _vocab_join(long_values(test, KEY, list(_APP_STRINGS)), vocab, "left")
    return coded.select(KEY, "FEATURE",
                        F.coalesce(F.col("CODE"), F.lit(UNSEEN_CODE)).cast("int").alias("CODE"))


ENCODE_UNSEEN_APPLICANTS_SQL = f"""
SELECT l.SK_ID_CURR, l.FEATURE, CAST(coalesce(v.CODE, -1) AS INTEGER) AS CODE
FROM {_long_sql('application_test')} l LEFT JOIN ({_vocab_sql()}) v USING (FEATURE, VALUE)
"""


def category_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of each categorical and of the label on the training
    split: the width of each category input of the model."""
    train = training_applicants(spark, root)
    values = {c: F.coalesce(F.when(~F.col(c).isin("", "NA"), F.col(c)), F.lit("NULL"))
              for c in _APP_STRINGS}
    values[HOUR_COLUMN] = F.col(HOUR_COLUMN).cast("string")
    values[LABEL] = F.col(LABEL).cast("string")
    pairs = train.select(_long(values).alias("p")).select("p.FEATURE", "p.VALUE").distinct()
    return pairs.groupBy("FEATURE").agg(F.count(F.lit(1)).alias("CARDINALITY"))


CATEGORY_CARDINALITY_SQL = f"""
WITH t AS (SELECT * FROM application_train WHERE {_BUCKET_SQL} >= 36)
SELECT FEATURE, CAST(count(DISTINCT VALUE) AS BIGINT) AS CARDINALITY FROM (
  UNPIVOT (SELECT {", ".join(f"{cat(c)} AS {q(c)}" for c in _APP_STRINGS)},
                  CAST(HOUR_APPR_PROCESS_START AS VARCHAR) AS HOUR_APPR_PROCESS_START,
                  CAST(TARGET AS VARCHAR) AS TARGET FROM t)
  ON COLUMNS(*) INTO NAME FEATURE VALUE VALUE)
GROUP BY FEATURE
"""


# ----------------------------------------------------------------- catalog

def feature_catalog(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Applicant features that survive pruning, with role and 0-based position.

    Numeric candidates more than ``threshold`` missing are dropped; text
    columns never are.  Categorical means text-typed or the hour.
    """
    app = read_table(spark, root, APPLICANTS)
    ratios = {"LOAN_INCOME_RATIO": safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
              "ANNUITY_INCOME_RATIO": safe_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
              "ANNUITY_LENGTH": safe_ratio("AMT_CREDIT", "AMT_ANNUITY")}
    df = app.withColumns(ratios)
    candidates = [c for c in df.columns if c not in (KEY, LABEL)]
    strings = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    numeric = [c for c in candidates if c not in strings]
    ratios_row = df.agg(F.count(F.lit(1)).alias("_n"), *[
        F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(numeric)])
    position = {c: i for i, c in enumerate(candidates)}
    entries = F.explode(F.array(*[
        F.struct(F.lit(c.replace(" ", "_")).alias("FEATURE"), F.lit(position[c]).alias("_pos"),
                 F.lit("categorical" if c in strings or c == HOUR_COLUMN else "continuous")
                 .alias("ROLE"),
                 (F.lit(0.0) if c in strings else F.col(f"_m{numeric.index(c)}") / F.col("_n"))
                 .alias("_ratio"))
        for c in candidates]))
    kept = (ratios_row.select(entries.alias("e")).select("e.*")
            .where(F.col("_ratio") <= F.lit(threshold)))
    from dossier.operators.ordering import row_positions

    ranked = row_positions(kept.withColumn("_g", F.lit(0)), ["_g"], ["_pos"], "_idx")
    return ranked.select("FEATURE", F.col("_idx").cast("int").alias("COLUMN_INDEX"), "ROLE")


_RATIO_VIEW = f"""(SELECT *, {ratio('AMT_CREDIT', 'AMT_INCOME_TOTAL')} AS LOAN_INCOME_RATIO,
     {ratio('AMT_ANNUITY', 'AMT_INCOME_TOTAL')} AS ANNUITY_INCOME_RATIO,
     {ratio('AMT_CREDIT', 'AMT_ANNUITY')} AS ANNUITY_LENGTH FROM application_train)"""
FEATURE_CATALOG_SQL = f"""
WITH f AS {_RATIO_VIEW},
miss AS (SELECT FEATURE, NULL_COUNT FROM (UNPIVOT (
  SELECT CAST(sum(CASE WHEN coalesce(isnan(CAST(COLUMNS(lambda c: c NOT IN (
    {", ".join("'" + c + "'" for c in _APP_STRINGS)})) AS DOUBLE)), true) THEN 1 ELSE 0 END)
    AS BIGINT) FROM f) ON COLUMNS(*) INTO NAME FEATURE VALUE NULL_COUNT)),
cand AS (
  SELECT column_name AS FEATURE, ordinal_position AS pos, data_type
  FROM information_schema.columns WHERE table_name = 'application_train'
    AND column_name NOT IN ('SK_ID_CURR', 'TARGET')
  UNION ALL SELECT 'LOAN_INCOME_RATIO', 100001, 'DOUBLE'
  UNION ALL SELECT 'ANNUITY_INCOME_RATIO', 100002, 'DOUBLE'
  UNION ALL SELECT 'ANNUITY_LENGTH', 100003, 'DOUBLE'),
kept AS (
  SELECT c.FEATURE, c.pos, c.data_type FROM cand c LEFT JOIN miss m USING (FEATURE)
  WHERE c.data_type = 'VARCHAR' OR m.NULL_COUNT / (SELECT count(*) FROM application_train) <= 0.8)
SELECT replace(FEATURE, ' ', '_') AS FEATURE,
       CAST(row_number() OVER (ORDER BY pos) - 1 AS INTEGER) AS COLUMN_INDEX,
       CASE WHEN data_type = 'VARCHAR' OR FEATURE = 'HOUR_APPR_PROCESS_START'
            THEN 'categorical' ELSE 'continuous' END AS ROLE
FROM kept
"""


# ----------------------------------------------------------------- scaling

def standard_scaled_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled, z-scored continuous applicant columns, one row per
    (applicant, column); the deviation is the population one."""
    app = read_table(spark, root, APPLICANTS)
    cols = continuous_columns(app)
    stats = {r["FEATURE"]: r for r in fit_scaling(app, cols, fill=0.0).collect()}
    values = {c: standard_scale_expr(c, stats[c]["MEAN"], stats[c]["STD"]) for c in cols}
    return app.select(KEY, _long(values).alias("p")).select(KEY, "p.FEATURE", "p.VALUE")


def _continuous_long_sql(where: str = "") -> str:
    exclude = ", ".join(q(c) for c in (*_APP_STRINGS, "TARGET", "HOUR_APPR_PROCESS_START"))
    return f"""(SELECT SK_ID_CURR, FEATURE,
        CASE WHEN v IS NULL OR isnan(v) THEN 0.0 ELSE v END AS x FROM (
    SELECT * FROM (SELECT * EXCLUDE ({exclude}) FROM application_train {where})
    UNPIVOT INCLUDE NULLS (v FOR FEATURE IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))))"""


STANDARD_SCALED_APPLICANTS_SQL = f"""
SELECT SK_ID_CURR, FEATURE,
  CASE WHEN stddev_pop(x) OVER w = 0 THEN 0.0 ELSE (x - avg(x) OVER w) / stddev_pop(x) OVER w END
    AS VALUE
FROM {_continuous_long_sql()}
WINDOW w AS (PARTITION BY FEATURE)
"""


def _declared_codes(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Applicants with the declared categoricals as numbers: text columns as
    codes fitted on all applicant rows, the hour as stored."""
    app = read_table(spark, root, APPLICANTS)
    declared = list(DECLARED_APPLICANT_CATEGORICALS)
    texts = [c for c in declared if c in _APP_STRINGS]
    vocab = fit_vocabulary(app, texts)
    from dossier.operators.encoding import apply_vocabulary

    coded = apply_vocabulary(app.select(KEY, *declared), vocab, texts)
    return coded, declared


def minmax_scaled_categoricals(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the declared categorical applicant columns rescaled to [0, 1]."""
    coded, declared = _declared_codes(spark, root)
    stats = {r["FEATURE"]: r for r in fit_scaling(coded, declared, fill=None).collect()}
    values = {c: minmax_scale_expr(c, stats[c]["MIN"], stats[c]["MAX"], fill=None)
              for c in declared}
    return coded.select(KEY, _long(values).alias("p")).select(KEY, "p.FEATURE", "p.VALUE")


def categorical_inputs_compat(spark: SparkSession, root: str) -> DataFrame:
    """Original model input of the declared categoricals: min-max scaled codes
    truncated to integers, so only the largest code keeps a 1."""
    scaled = minmax_scaled_categoricals(spark, root)
    return scaled.select(KEY, "FEATURE", F.col("VALUE").cast("long").alias("VALUE"))


def _declared_long_sql() -> str:
    texts = [c for c in DECLARED_APPLICANT_CATEGORICALS if c in _APP_STRINGS]
    cols = ", ".join(f"{cat(c)} AS {q(c)}" for c in texts)
    on = ", ".join(q(c) for c in texts)
    return f"""(
  SELECT l.SK_ID_CURR, l.FEATURE, CAST(v.CODE AS DOUBLE) AS c
  FROM (UNPIVOT (SELECT SK_ID_CURR, {cols} FROM application_train) ON {on}
        INTO NAME FEATURE VALUE VALUE) l JOIN ({_vocab_sql()}) v USING (FEATURE, VALUE)
  UNION ALL
  SELECT SK_ID_CURR, 'HOUR_APPR_PROCESS_START', CAST(HOUR_APPR_PROCESS_START AS DOUBLE)
  FROM application_train)"""


_MINMAX_VALUE = ("CASE WHEN max(c) OVER w = min(c) OVER w THEN 0.0 "
                 "ELSE (c - min(c) OVER w) / (max(c) OVER w - min(c) OVER w) END")
MINMAX_SCALED_CATEGORICALS_SQL = f"""
SELECT SK_ID_CURR, FEATURE, {_MINMAX_VALUE} AS VALUE
FROM {_declared_long_sql()} WINDOW w AS (PARTITION BY FEATURE)
"""
CATEGORICAL_INPUTS_COMPAT_SQL = f"""
SELECT SK_ID_CURR, FEATURE, CAST(trunc({_MINMAX_VALUE}) AS BIGINT) AS VALUE
FROM {_declared_long_sql()} WINDOW w AS (PARTITION BY FEATURE)
"""


def fit_scaler_state(spark: SparkSession, root: str) -> DataFrame:
    """Scaling statistics of the continuous columns over the training split
    only, saved as a table for reuse at scoring time."""
    train = training_applicants(spark, root)
    stats = fit_scaling(train, continuous_columns(train), fill=0.0)
    path = new_run_path(spark, root, "scaler_state")
    stats.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FIT_SCALER_STATE_SQL = f"""
SELECT FEATURE, avg(x) AS MEAN, stddev_pop(x) AS STD, min(x) AS MIN, max(x) AS MAX
FROM {_continuous_long_sql(f"WHERE {_BUCKET_SQL} >= 36")}
GROUP BY FEATURE
"""
