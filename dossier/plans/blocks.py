"""The history blocks of the applicant feature table, one job each.

Every job returns one row per applicant of the applicant table, keeping
applicants without history (their block columns are null).  Column names are
those the blocks get inside the full feature table.  Each job has a DuckDB
statement beside it that states the same result over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.plans.credit_schema import (
    BUREAU_NUMERIC,
    CARD_NUMERIC,
    INSTALMENT_NUMERIC,
    POS_WEIGHTED_COLUMNS,
    PREVIOUS_NUMERIC,
    STRING_COLUMNS,
    PREVIOUS,
)
from dossier.plans.history_features import feature_block
from dossier.plans.sql_helpers import cat, num, q, ratio, select_list, txt, weighted

_APPLICANT_NAMES = {"AMT_ANNUITY", "AMT_CREDIT", "AMT_GOODS_PRICE", "HOUR_APPR_PROCESS_START",
                    "NAME_CONTRACT_TYPE", "WEEKDAY_APPR_PROCESS_START", "NAME_TYPE_SUITE"}


def _suffixed(cols, suffix, taken=_APPLICANT_NAMES):
    return {c: (c + suffix if c in taken else c) for c in cols}


def loan_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Credit/income, annuity/income and credit/annuity per training applicant."""
    return feature_block(spark, root, {"ratios"})


LOAN_RATIOS_SQL = f"""
SELECT SK_ID_CURR,
  {ratio('AMT_CREDIT', 'AMT_INCOME_TOTAL')} AS LOAN_INCOME_RATIO,
  {ratio('AMT_ANNUITY', 'AMT_INCOME_TOTAL')} AS ANNUITY_INCOME_RATIO,
  {ratio('AMT_CREDIT', 'AMT_ANNUITY')} AS ANNUITY_LENGTH
FROM application_train
"""


def previous_count_and_total(spark: SparkSession, root: str) -> DataFrame:
    """Number of previous applications and their total credit per applicant."""
    return feature_block(spark, root, {"b01"})


PREVIOUS_COUNT_AND_TOTAL_SQL = f"""
SELECT a.SK_ID_CURR, p.n AS PREV_APP_COUNT, p.s AS TOTAL_PREV_LOAN_AMT
FROM application_train a LEFT JOIN (
  SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS n,
         coalesce(sum({num('AMT_CREDIT')}), 0.0) AS s
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
) p USING (SK_ID_CURR)
"""


def previous_numeric_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every numeric previous-application column per applicant."""
    return feature_block(spark, root, {"b02"})


_PREV_MEANS = _suffixed(PREVIOUS_NUMERIC, "_PAVG")
PREVIOUS_NUMERIC_MEANS_SQL = f"""
SELECT a.SK_ID_CURR, {", ".join("p." + q(n) for n in _PREV_MEANS.values())}
FROM application_train a LEFT JOIN (
  SELECT SK_ID_CURR,
  {select_list({n: f"avg({num(c)})" for c, n in _PREV_MEANS.items()})}
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
) p USING (SK_ID_CURR)
"""


def bureau_numeric_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every numeric bureau column per applicant."""
    return feature_block(spark, root, {"b06"})


_BUREAU_MEANS = _suffixed(BUREAU_NUMERIC, "_BAVG")
_BUREAU_MEANS_SELECT = select_list({n: f"avg({num(c)})" for c, n in _BUREAU_MEANS.items()})
BUREAU_NUMERIC_MEANS_SQL = f"""
SELECT a.SK_ID_CURR, {", ".join("b." + q(n) for n in _BUREAU_MEANS.values())}
FROM application_train a LEFT JOIN (
  SELECT SK_ID_CURR,
  {_BUREAU_MEANS_SELECT}
  FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
) b USING (SK_ID_CURR)
"""


def instalment_numeric_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every instalment payment column per applicant."""
    return feature_block(spark, root, {"b10"})


_INST_SELECT = select_list({c: f"avg({num(c)})" for c in INSTALMENT_NUMERIC})
INSTALMENT_NUMERIC_MEANS_SQL = f"""
SELECT a.SK_ID_CURR, {", ".join("i." + q(n) for n in INSTALMENT_NUMERIC)}
FROM application_train a LEFT JOIN (
  SELECT SK_ID_CURR,
  {_INST_SELECT}
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
) i USING (SK_ID_CURR)
"""


def previous_categorical_modes(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent value of each previous-application text column per applicant."""
    return feature_block(spark, root, {"b03"})


_PREV_STRINGS = _suffixed(STRING_COLUMNS[PREVIOUS], "_BAVG")
_PREV_MODES_CTE = f"""
long AS (
  UNPIVOT (SELECT SK_ID_CURR, {", ".join(f"{cat(c)} AS {q(c)}" for c in STRING_COLUMNS[PREVIOUS])}
           FROM previous_application WHERE SK_ID_CURR IS NOT NULL)
  ON {", ".join(q(c) for c in STRING_COLUMNS[PREVIOUS])} INTO NAME feature VALUE v
),
counted AS (SELECT SK_ID_CURR, feature, v, count(*) AS n FROM long GROUP BY ALL),
best AS (
  SELECT SK_ID_CURR, feature, v FROM (
    SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR, feature ORDER BY n DESC, v) AS rn
    FROM counted) WHERE rn = 1
)"""
PREVIOUS_CATEGORICAL_MODES_SQL = f"""
WITH {_PREV_MODES_CTE}
SELECT a.SK_ID_CURR,
  {select_list({n: f"coalesce(max(v) FILTER (WHERE feature = '{c}'), 'NO_HISTORY')"
                for c, n in _PREV_STRINGS.items()})}
FROM application_train a LEFT JOIN best b USING (SK_ID_CURR)
GROUP BY a.SK_ID_CURR
"""


def previous_modes_compat(spark: SparkSession, root: str) -> DataFrame:
    """Original mode encoding: per applicant with previous applications and per
    text column, the decimal text of the winning value's label code, the codes
    being fitted over all previous applications."""
    from dossier.operators.encoding import fit_vocabulary, long_values
    from dossier.sources.tables import read_table

    prev = read_table(spark, root, PREVIOUS)
    applicants = read_table(spark, root, "application_train").select("SK_ID_CURR")
    strings = list(STRING_COLUMNS[PREVIOUS])
    modes = feature_block(spark, root, {"b03"})
    named = dict(_PREV_STRINGS)
    with_rows = (prev.where(F.col("SK_ID_CURR").isNotNull()).select("SK_ID_CURR").distinct()
                 .join(applicants, "SK_ID_CURR"))
    long = long_values(modes.join(with_rows, "SK_ID_CURR"), "SK_ID_CURR", named)
    vocab = fit_vocabulary(prev, strings)
    coded = long.join(vocab, ["FEATURE", "VALUE"])
    return coded.select("SK_ID_CURR", "FEATURE", F.col("CODE").cast("string").alias("MODE_CODE"))


PREVIOUS_MODES_COMPAT_SQL = f"""
WITH {_PREV_MODES_CTE},
vocab AS (
  SELECT feature, v, CAST(row_number() OVER (PARTITION BY feature ORDER BY v) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT feature, v FROM (
    UNPIVOT (SELECT {", ".join(f"{cat(c)} AS {q(c)}" for c in STRING_COLUMNS[PREVIOUS])}
             FROM previous_application)
    ON {", ".join(q(c) for c in STRING_COLUMNS[PREVIOUS])} INTO NAME feature VALUE v))
)
SELECT b.SK_ID_CURR, b.feature AS FEATURE, CAST(vocab.code AS VARCHAR) AS MODE_CODE
FROM best b JOIN vocab USING (feature, v)
WHERE b.SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train)
"""


def card_weighted_means(spark: SparkSession, root: str) -> DataFrame:
    """Recency-weighted mean of every numeric card column per applicant; one
    unusable row voids the applicant's value for that column."""
    return feature_block(spark, root, {"b04"})


def card_weighted_means_skip_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Recency-weighted card means where unusable rows drop out instead."""
    return feature_block(spark, root, {"b04"}, weighted_nulls="skip")


def _card_weighted_sql(skip: bool) -> str:
    return f"""
SELECT a.SK_ID_CURR, {", ".join("c." + q(n) for n in CARD_NUMERIC)}
FROM application_train a LEFT JOIN (
  SELECT SK_ID_CURR,
  {select_list({c: weighted(c, skip) for c in CARD_NUMERIC})}
  FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
) c USING (SK_ID_CURR)
"""


CARD_WEIGHTED_MEANS_SQL = _card_weighted_sql(False)
CARD_WEIGHTED_MEANS_SKIP_NULLS_SQL = _card_weighted_sql(True)


def pos_weighted_means(spark: SparkSession, root: str) -> DataFrame:
    """Recency-weighted means of four point-of-sale columns per applicant."""
    return feature_block(spark, root, {"b08"})


_POS_NAMES = {"CNT_INSTALMENT": "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE": "CNT_INSTALMENT_FUTURE",
              "SK_DPD": "SK_DPD_CAVG", "SK_DPD_DEF": "SK_DPD_DEF_CAVG"}
_POS_WEIGHTED_SELECT = select_list({n: weighted(c) for c, n in _POS_NAMES.items()})
POS_WEIGHTED_MEANS_SQL = f"""
SELECT a.SK_ID_CURR, {", ".join("p." + q(n) for n in _POS_NAMES.values())}
FROM application_train a LEFT JOIN (
  SELECT SK_ID_CURR,
  {_POS_WEIGHTED_SELECT}
  FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
) p USING (SK_ID_CURR)
"""
assert tuple(_POS_NAMES) == POS_WEIGHTED_COLUMNS


def history_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per applicant in the bureau, card, point-of-sale and instalment tables."""
    return feature_block(spark, root, {"b11", "b12", "b13", "b14"})


def _count_sql(table: str) -> str:
    return (f"(SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS n FROM {table} "
            f"WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR)")


HISTORY_ROW_COUNTS_SQL = f"""
SELECT a.SK_ID_CURR, b.n AS SK_ID_CURR_CNT_BUREAU, c.n AS SK_ID_CURR_CNT_CRED_CARD,
       p.n AS SK_ID_CURR_CNT_POS_CASH, i.n AS SK_ID_CURR_CNT_INSTALL
FROM application_train a
LEFT JOIN {_count_sql('bureau')} b USING (SK_ID_CURR)
LEFT JOIN {_count_sql('credit_card_balance')} c USING (SK_ID_CURR)
LEFT JOIN {_count_sql('pos_cash_balance')} p USING (SK_ID_CURR)
LEFT JOIN {_count_sql('installments_payments')} i USING (SK_ID_CURR)
"""


def previous_credit_slice(spark: SparkSession, root: str) -> DataFrame:
    """Loan-to-income ratio and the count, total and mean of previous credit."""
    df = feature_block(spark, root, {"ratios", "b01", "b02"})
    return df.select("SK_ID_CURR", "LOAN_INCOME_RATIO", "PREV_APP_COUNT",
                     "TOTAL_PREV_LOAN_AMT", "AMT_CREDIT_PAVG")


PREVIOUS_CREDIT_SLICE_SQL = f"""
SELECT a.SK_ID_CURR, {ratio('AMT_CREDIT', 'AMT_INCOME_TOTAL')} AS LOAN_INCOME_RATIO,
       p.n AS PREV_APP_COUNT, p.s AS TOTAL_PREV_LOAN_AMT, p.m AS AMT_CREDIT_PAVG
FROM application_train a LEFT JOIN (
  SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS n,
         coalesce(sum({num('AMT_CREDIT')}), 0.0) AS s, avg({num('AMT_CREDIT')}) AS m
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
) p USING (SK_ID_CURR)
"""


def latest_card_status(spark: SparkSession, root: str) -> DataFrame:
    """Contract status on each applicant's newest card month."""
    return feature_block(spark, root, {"b05"})


def _latest_status_sql(table: str, name: str) -> str:
    return f"""
SELECT a.SK_ID_CURR, {txt('s')} AS {name}
FROM application_train a LEFT JOIN (
  SELECT SK_ID_CURR, NAME_CONTRACT_STATUS AS s,
         row_number() OVER (PARTITION BY SK_ID_CURR
                            ORDER BY MONTHS_BALANCE DESC, SK_ID_PREV, NAME_CONTRACT_STATUS NULLS LAST) AS rn
  FROM {table} WHERE SK_ID_CURR IS NOT NULL AND MONTHS_BALANCE IS NOT NULL
) c ON a.SK_ID_CURR = c.SK_ID_CURR AND c.rn = 1
"""


LATEST_CARD_STATUS_SQL = _latest_status_sql("credit_card_balance", "NAME_CONTRACT_STATUS_CCAVG")


def latest_pos_status(spark: SparkSession, root: str) -> DataFrame:
    """Contract status on each applicant's newest point-of-sale month."""
    return feature_block(spark, root, {"b09"})


LATEST_POS_STATUS_SQL = _latest_status_sql("pos_cash_balance", "NAME_CONTRACT_STATUS_CAVG")


def latest_bureau_month(spark: SparkSession, root: str) -> DataFrame:
    """Newest month and status of every bureau credit with monthly balances."""
    from dossier.operators.latest import latest_per_key
    from dossier.sources.tables import read_table

    return latest_per_key(read_table(spark, root, "bureau_balance"), "SK_ID_BUREAU",
                          "MONTHS_BALANCE", ["STATUS"])


_LATEST_PER_CREDIT = """
SELECT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM (
  SELECT *, row_number() OVER (PARTITION BY SK_ID_BUREAU ORDER BY MONTHS_BALANCE DESC, STATUS) AS rn
  FROM bureau_balance) WHERE rn = 1"""
LATEST_BUREAU_MONTH_SQL = _LATEST_PER_CREDIT


def latest_bureau_status(spark: SparkSession, root: str) -> DataFrame:
    """Newest bureau monthly status over each applicant's own credits."""
    return feature_block(spark, root, {"b07"})


_LATEST_VIA_OWN_CREDITS = """
(SELECT SK_ID_CURR, MONTHS_BALANCE, STATUS FROM (
  SELECT o.SK_ID_CURR, bb.MONTHS_BALANCE, bb.STATUS,
         row_number() OVER (PARTITION BY o.SK_ID_CURR
                            ORDER BY bb.MONTHS_BALANCE DESC, bb.SK_ID_BUREAU, bb.STATUS) AS rn
  FROM (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau WHERE SK_ID_CURR IS NOT NULL) o
  JOIN bureau_balance bb USING (SK_ID_BUREAU)) WHERE rn = 1)"""
LATEST_BUREAU_STATUS_SQL = f"""
SELECT a.SK_ID_CURR, r.MONTHS_BALANCE AS MONTHS_BALANCE_B_B, r.STATUS
FROM application_train a LEFT JOIN {_LATEST_VIA_OWN_CREDITS} r USING (SK_ID_CURR)
"""


def latest_bureau_status_compat(spark: SparkSession, root: str) -> DataFrame:
    """Original bureau-balance lookup on each applicant's mean bureau credit id."""
    return feature_block(spark, root, {"b07"}, compat=True)


LATEST_BUREAU_STATUS_COMPAT_SQL = f"""
WITH m AS (SELECT SK_ID_CURR, avg(CAST(SK_ID_BUREAU AS DOUBLE)) AS mid
           FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
l AS ({_LATEST_PER_CREDIT})
SELECT a.SK_ID_CURR, l.MONTHS_BALANCE AS MONTHS_BALANCE_B_B, l.STATUS
FROM application_train a LEFT JOIN m USING (SK_ID_CURR)
LEFT JOIN l ON CAST(l.SK_ID_BUREAU AS DOUBLE) = m.mid
"""


def bureau_features(spark: SparkSession, root: str) -> DataFrame:
    """The bureau block: numeric means, newest monthly status and row count."""
    return feature_block(spark, root, {"b06", "b07", "b11"})


BUREAU_FEATURES_SQL = f"""
SELECT a.SK_ID_CURR, {", ".join("b." + q(n) for n in _BUREAU_MEANS.values())},
       r.MONTHS_BALANCE AS MONTHS_BALANCE_B_B, r.STATUS, b.n AS SK_ID_CURR_CNT_BUREAU
FROM application_train a LEFT JOIN (
  SELECT SK_ID_CURR,
  {_BUREAU_MEANS_SELECT},
  CAST(count(*) AS BIGINT) AS n
  FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
) b USING (SK_ID_CURR)
LEFT JOIN {_LATEST_VIA_OWN_CREDITS} r USING (SK_ID_CURR)
"""


def card_features(spark: SparkSession, root: str) -> DataFrame:
    """The card block: weighted means, newest status and row count."""
    return feature_block(spark, root, {"b04", "b05", "b12"})


CARD_FEATURES_SQL = f"""
SELECT w.*, s.NAME_CONTRACT_STATUS_CCAVG, n.n AS SK_ID_CURR_CNT_CRED_CARD
FROM ({CARD_WEIGHTED_MEANS_SQL}) w
JOIN ({LATEST_CARD_STATUS_SQL}) s USING (SK_ID_CURR)
LEFT JOIN {_count_sql('credit_card_balance')} n USING (SK_ID_CURR)
"""


def pos_features(spark: SparkSession, root: str) -> DataFrame:
    """The point-of-sale block: four weighted means, newest status and row count."""
    return feature_block(spark, root, {"b08", "b09", "b13"})


POS_FEATURES_SQL = f"""
SELECT w.*, s.NAME_CONTRACT_STATUS_CAVG, n.n AS SK_ID_CURR_CNT_POS_CASH
FROM ({POS_WEIGHTED_MEANS_SQL}) w
JOIN ({LATEST_POS_STATUS_SQL}) s USING (SK_ID_CURR)
LEFT JOIN {_count_sql('pos_cash_balance')} n USING (SK_ID_CURR)
"""


def instalment_features(spark: SparkSession, root: str) -> DataFrame:
    """The instalment block: payment-record means and row count."""
    return feature_block(spark, root, {"b10", "b14"})


INSTALMENT_FEATURES_SQL = f"""
SELECT a.SK_ID_CURR, {", ".join("i." + q(n) for n in INSTALMENT_NUMERIC)}, i.n AS SK_ID_CURR_CNT_INSTALL
FROM application_train a LEFT JOIN (
  SELECT SK_ID_CURR,
  {_INST_SELECT},
  CAST(count(*) AS BIGINT) AS n
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
) i USING (SK_ID_CURR)
"""
