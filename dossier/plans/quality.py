"""Data-quality reports over the credit tables.

They size what the feature build will face: missing values, columns too
empty to keep, broken keys, months that make recency weights unusable, how
many applicants each history table covers, and how large each category
vocabulary is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions import is_missing, numeric_columns
from dossier.functions.hashing import row_digest
from dossier.operators.profiling import (
    approx_distinct_categories,
    covered_keys,
    null_profile,
    orphan_rows,
    sparse_columns,
    table_shape,
)
from dossier.plans.credit_schema import (
    APPLICANT_HISTORY_TABLES,
    APPLICANTS,
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_ID,
    CARDS,
    HISTORY_TABLES,
    INSTALMENTS,
    KEY,
    MONTH,
    MONTHLY_TABLES,
    POS_CASH,
    PREV_ID,
    PREVIOUS,
    SCORING_APPLICANTS,
    SOURCE_TABLES,
    STRING_COLUMNS,
)
from dossier.plans.history_features import feature_block
from dossier.session import new_run_path
from dossier.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _in_list(names) -> str:
    return ", ".join("'" + n + "'" for n in names)


def _profile_sql(table: str, strings: tuple[str, ...]) -> str:
    """DuckDB: (FEATURE, NULL_COUNT) of every column of ``table``."""
    parts = []
    if strings:
        parts.append(
            "CAST(sum(CASE WHEN coalesce(isnan(CAST(COLUMNS(lambda c: c NOT IN ("
            f"{_in_list(strings)})) AS DOUBLE)), true) THEN 1 ELSE 0 END) AS BIGINT)")
        parts.append(
            "CAST(sum(CASE WHEN coalesce(COLUMNS(lambda c: c IN ("
            f"{_in_list(strings)})) IN ('', 'NA'), true) THEN 1 ELSE 0 END) AS BIGINT)")
    else:
        parts.append("CAST(sum(CASE WHEN coalesce(isnan(CAST(COLUMNS(*) AS DOUBLE)), true) "
                     "THEN 1 ELSE 0 END) AS BIGINT)")
    return (f"(SELECT FEATURE, NULL_COUNT FROM (UNPIVOT (SELECT {', '.join(parts)} FROM {table}) "
            f"ON COLUMNS(*) INTO NAME FEATURE VALUE NULL_COUNT))")


def null_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing count and ratio of every training-applicant column that has any."""
    return null_profile(read_table(spark, root, APPLICANTS))


NULL_PROFILE_SQL = f"""
SELECT FEATURE, NULL_COUNT, NULL_COUNT / (SELECT count(*) FROM application_train) AS NULL_RATIO
FROM {_profile_sql('application_train', STRING_COLUMNS[APPLICANTS])}
WHERE NULL_COUNT > 0
"""


def sparse_source_columns(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Columns of every source table whose missing ratio is above ``threshold``."""
    frames = []
    for t in SOURCE_TABLES:
        sparse = sparse_columns(read_table(spark, root, t), threshold)
        frames.append(sparse.select(F.lit(t).alias("TABLE_NAME"), "FEATURE", "NULL_RATIO"))
    return _union(frames)


SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABLE_NAME, FEATURE, NULL_COUNT / (SELECT count(*) FROM {t}) AS NULL_RATIO "
    f"FROM {_profile_sql(t, STRING_COLUMNS[t])} "
    f"WHERE NULL_COUNT / (SELECT count(*) FROM {t}) > 0.8"
    for t in SOURCE_TABLES)


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of each source table."""
    return _union([table_shape(read_table(spark, root, t), t) for t in SOURCE_TABLES])


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABLE_NAME, (SELECT count(*) FROM {t}) AS N_ROWS, "
    f"CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER)"
    f" AS N_COLUMNS"
    for t in SOURCE_TABLES)


def _metric(df: DataFrame, table: str, metric: str, value: str) -> DataFrame:
    return df.select(F.lit(table).alias("TABLE_NAME"), F.lit(metric).alias("METRIC"),
                     F.col(value).cast("long").alias("VALUE"))


def _key_metrics(spark: SparkSession, root: str, table: str) -> list[DataFrame]:
    """``(TABLE_NAME, METRIC, VALUE)`` rows of one history table."""
    df = read_table(spark, root, table)
    # Rows, repeats and null applicant ids in one pass: copies are counted per
    # distinct row (map-side), then summed.  Only digests of rows are shuffled.
    counts = [F.count(F.lit(1)).alias("_n")]
    if KEY in df.columns:
        counts.append(F.count_if(F.col(KEY).isNull()).alias("_no_key"))
    copies = df.groupBy(row_digest(df.columns).alias("_row")).agg(*counts)
    stats = [F.sum("_n").alias("N_ROWS"), F.sum(F.col("_n") - 1).alias("REPEATED_ROWS")]
    if KEY in df.columns:
        stats.append(F.sum("_no_key").alias("NULL_CURR"))
    totals = copies.agg(*stats)
    out = [_metric(totals, table, m, m) for m in totals.columns]
    if KEY in df.columns:
        applicants = (read_table(spark, root, APPLICANTS).select(KEY)
                      .unionByName(read_table(spark, root, SCORING_APPLICANTS).select(KEY)))
        out.append(_metric(orphan_rows(df, KEY, applicants, KEY), table, "ORPHAN_CURR",
                           "ORPHANS"))
    if table in (CARDS, POS_CASH, INSTALMENTS):
        parent = orphan_rows(df, PREV_ID, read_table(spark, root, PREVIOUS), PREV_ID)
        out.append(_metric(parent, table, "ORPHAN_PARENT", "ORPHANS"))
    elif table == BUREAU_BALANCE:
        parent = orphan_rows(df, BUREAU_ID, read_table(spark, root, BUREAU), BUREAU_ID)
        out.append(_metric(parent, table, "ORPHAN_PARENT", "ORPHANS"))
    return out


_KEY_METRICS = ("N_ROWS", "NULL_CURR", "ORPHAN_CURR", "ORPHAN_PARENT", "REPEATED_ROWS")


def history_key_validation(spark: SparkSession, root: str) -> DataFrame:
    """Key health of every history table, written as a report table.

    Null applicant ids, applicant ids unknown to both applicant tables, parent
    ids unknown to their parent table, and exact repeated rows.  The report is
    written under the shared folder and read back, so it is one durable table.
    """
    metrics = _union([m for t in HISTORY_TABLES for m in _key_metrics(spark, root, t)])
    report = metrics.groupBy("TABLE_NAME").agg(*[
        F.max(F.when(F.col("METRIC") == m, F.col("VALUE"))).alias(m) for m in _KEY_METRICS])
    path = new_run_path(spark, root, "key_validation")
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _key_sql(t: str) -> str:
    has_curr = t != BUREAU_BALANCE
    null_curr = "count(*) FILTER (WHERE SK_ID_CURR IS NULL)" if has_curr else "CAST(NULL AS BIGINT)"
    orphan_curr = ("count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN "
                   "(SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM "
                   "application_test))") if has_curr else "CAST(NULL AS BIGINT)"
    if t in (CARDS, POS_CASH, INSTALMENTS):
        parent = ("count(*) FILTER (WHERE SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN "
                  "(SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL))")
    elif t == BUREAU_BALANCE:
        parent = ("count(*) FILTER (WHERE SK_ID_BUREAU NOT IN "
                  "(SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL))")
    else:
        parent = "CAST(NULL AS BIGINT)"
    return (f"SELECT '{t}' AS TABLE_NAME, count(*) AS N_ROWS, {null_curr} AS NULL_CURR, "
            f"{orphan_curr} AS ORPHAN_CURR, {parent} AS ORPHAN_PARENT, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS REPEATED_ROWS "
            f"FROM {t}")


HISTORY_KEY_VALIDATION_SQL = "\nUNION ALL\n".join(_key_sql(t) for t in HISTORY_TABLES)


def invalid_month_rows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rows whose month is missing, current (0) or in the future."""
    frames = []
    for t in MONTHLY_TABLES:
        df = read_table(spark, root, t)
        m = F.col(MONTH)
        bad = m.isNull() | (m >= 0)
        affected = (F.count_distinct(F.when(bad, F.col(KEY))) if KEY in df.columns
                    else F.lit(None)).cast("long")
        frames.append(df.agg(
            F.count(F.lit(1)).alias("N_ROWS"), F.count_if(m.isNull()).alias("NULL_MONTH"),
            F.count_if(m == 0).alias("ZERO_MONTH"), F.count_if(m > 0).alias("POSITIVE_MONTH"),
            affected.alias("AFFECTED_APPLICANTS"),
        ).select(F.lit(t).alias("TABLE_NAME"), *[F.col(c).cast("long") for c in (
            "N_ROWS", "NULL_MONTH", "ZERO_MONTH", "POSITIVE_MONTH", "AFFECTED_APPLICANTS")]))
    return _union(frames)


INVALID_MONTH_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABLE_NAME, count(*) AS N_ROWS, "
    f"count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) AS NULL_MONTH, "
    f"count(*) FILTER (WHERE MONTHS_BALANCE = 0) AS ZERO_MONTH, "
    f"count(*) FILTER (WHERE MONTHS_BALANCE > 0) AS POSITIVE_MONTH, "
    + ("CAST(NULL AS BIGINT)" if t == BUREAU_BALANCE else
       "count(DISTINCT SK_ID_CURR) FILTER (WHERE MONTHS_BALANCE IS NULL OR MONTHS_BALANCE >= 0)")
    + f" AS AFFECTED_APPLICANTS FROM {t}"
    for t in MONTHLY_TABLES)


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Training applicants with any row in each applicant-keyed history table."""
    applicants = read_table(spark, root, APPLICANTS)
    frames = []
    for t in APPLICANT_HISTORY_TABLES:
        c = covered_keys(applicants, KEY, read_table(spark, root, t))
        frames.append(c.select(F.lit(t).alias("TABLE_NAME"),
                               F.col("ENTITIES").cast("long").alias("APPLICANTS"),
                               F.col("COVERED").cast("long"),
                               (F.col("COVERED") / F.col("ENTITIES")).alias("COVERED_SHARE")))
    return _union(frames)


HISTORY_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABLE_NAME, count(*) AS APPLICANTS, "
    f"count(*) FILTER (WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM {t} WHERE SK_ID_CURR IS NOT NULL))"
    f" AS COVERED, COVERED / APPLICANTS AS COVERED_SHARE FROM application_train"
    for t in APPLICANT_HISTORY_TABLES)


def approx_category_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values of every text column of every source table.

    Sizes the vocabularies before they are built.  One sketch per column keeps a
    bounded number of hashes, for a standard error below 1 %.
    """
    frames = []
    for t in SOURCE_TABLES:
        df = read_table(spark, root, t)
        frames.append(approx_distinct_categories(df).select(
            F.lit(t).alias("TABLE_NAME"), "FEATURE", "APPROX_DISTINCT"))
    return _union(frames)


_SPARSE_FEATURE_BLOCKS = {"ratios", "b01", "b02", "b04", "b06", "b07", "b08", "b09", "b10",
                          "b11", "b12", "b13", "b14"}


def sparse_feature_columns(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Numeric history features that are too empty once joined to applicants."""
    features = feature_block(spark, root, _SPARSE_FEATURE_BLOCKS)
    numeric = numeric_columns(features, exclude=[KEY])
    return sparse_columns(features, threshold, numeric).select("FEATURE", "NULL_RATIO")


def _sparse_feature_sql() -> str:
    from dossier.plans import blocks as b

    parts = [b.LOAN_RATIOS_SQL, b.PREVIOUS_COUNT_AND_TOTAL_SQL, b.PREVIOUS_NUMERIC_MEANS_SQL,
             b.CARD_WEIGHTED_MEANS_SQL, b.BUREAU_FEATURES_SQL, b.POS_FEATURES_SQL,
             b.INSTALMENT_FEATURES_SQL, b.HISTORY_ROW_COUNTS_SQL]
    joined = " JOIN ".join(f"({p}) t{i}" + (" USING (SK_ID_CURR)" if i else "")
                           for i, p in enumerate(parts))
    return f"""
WITH f AS (SELECT * FROM {joined}),
p AS (SELECT FEATURE, NULL_COUNT FROM (UNPIVOT (
  SELECT CAST(sum(CASE WHEN COLUMNS(* EXCLUDE (SK_ID_CURR, STATUS, NAME_CONTRACT_STATUS_CAVG)) IS NULL
                  THEN 1 ELSE 0 END) AS BIGINT) FROM f)
  ON COLUMNS(*) INTO NAME FEATURE VALUE NULL_COUNT))
SELECT FEATURE, NULL_COUNT / (SELECT count(*) FROM application_train) AS NULL_RATIO FROM p
WHERE NULL_COUNT / (SELECT count(*) FROM application_train) > 0.8
"""


SPARSE_FEATURE_COLUMNS_SQL = _sparse_feature_sql()
