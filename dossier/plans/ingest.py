"""Load the eight raw credit tables into a staging area with a load report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dossier.plans.credit_schema import ID_COLUMNS, SOURCE_TABLES, STRING_COLUMNS, declared_type
from dossier.session import new_run_path
from dossier.sources.staging import check_schema, stage_table
from dossier.sources.tables import read_table


def ingest_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Stage every source table under ``out``; the load report is written last
    and read back."""
    reports = []
    for t in SOURCE_TABLES:
        df = read_table(spark, root, t)
        check_schema(df, t, declared_type)
        reports.append(stage_table(df, t, ID_COLUMNS, out))
    report = reduce(lambda a, b: a.unionByName(b), reports)
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/load_report")
    return spark.read.parquet(f"{out}/load_report")


def ingest_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Staged tables, quarantined rows and the load report of the tables under ``root``."""
    return ingest_tables(spark, root, new_run_path(spark, root, "staging"))


def _ingest_sql(t: str) -> str:
    strings = STRING_COLUMNS[t]
    in_list = ", ".join("'" + s + "'" for s in strings)
    nan = ("CAST(sum(CASE WHEN isnan(CAST(COLUMNS(lambda c: c NOT IN ("
           + (in_list or "''") + ")) AS DOUBLE)) THEN 1 ELSE 0 END) AS BIGINT)")
    token = ("CAST(sum(CASE WHEN COLUMNS(lambda c: c IN (" + in_list
             + ")) IN ('', 'NA') THEN 1 ELSE 0 END) AS BIGINT)") if strings else None
    return f"""(
  WITH s AS (SELECT * FROM {t} WHERE NOT ({_held_expr(t)})),
  n AS (SELECT coalesce(sum(v), 0) AS v FROM (UNPIVOT (SELECT {nan} FROM s)
        ON COLUMNS(*) INTO NAME f VALUE v)),
  k AS ({"SELECT coalesce(sum(v), 0) AS v FROM (UNPIVOT (SELECT " + token + " FROM s) ON COLUMNS(*) INTO NAME f VALUE v)" if token else "SELECT 0 AS v"})
  SELECT '{t}' AS TABLE_NAME, (SELECT count(*) FROM {t}) AS ROWS_READ,
         (SELECT count(*) FROM s) AS ROWS_STAGED,
         (SELECT count(*) FROM {t}) - (SELECT count(*) FROM s) AS ROWS_QUARANTINED,
         CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')
              AS INTEGER) AS N_COLUMNS,
         CAST((SELECT v FROM n) AS BIGINT) AS NAN_TO_NULL,
         CAST((SELECT v FROM k) AS BIGINT) AS TOKEN_TO_NULL)"""


# Id columns of each table: a row missing any of them is quarantined.
_TABLE_IDS = {
    "application_train": ("SK_ID_CURR",), "application_test": ("SK_ID_CURR",),
    "previous_application": ("SK_ID_PREV", "SK_ID_CURR"),
    "bureau": ("SK_ID_CURR", "SK_ID_BUREAU"), "bureau_balance": ("SK_ID_BUREAU",),
    "credit_card_balance": ("SK_ID_PREV", "SK_ID_CURR"),
    "pos_cash_balance": ("SK_ID_PREV", "SK_ID_CURR"),
    "installments_payments": ("SK_ID_PREV", "SK_ID_CURR"),
}


def _held_expr(t: str) -> str:
    return " OR ".join(f"{c} IS NULL" for c in _TABLE_IDS[t])


INGEST_RAW_TABLES_SQL = "\nUNION ALL\n".join(f"SELECT * FROM {_ingest_sql(t)}" for t in SOURCE_TABLES)
