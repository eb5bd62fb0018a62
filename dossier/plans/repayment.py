"""How applicants repaid earlier loans, and how current loans will be repaid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.sql_text import number
from dossier.plans.credit_schema import APPLICANTS, CARDS, INSTALMENTS, KEY, MONTH, POS_CASH, PREV_ID
from dossier.plans.sql_helpers import num
from dossier.sources.tables import read_table

MONTHS = 12
ENDED = 5


def punctuality(payments: DataFrame) -> DataFrame:
    """One row per applicant with payments: how late and how incomplete they were.

    An instalment is an applicant's payments with the same loan and instalment number.
    It is as late as its last payment is after its first due day, and its unpaid part is
    what is missing from its largest due amount; less than 1 is a rounding difference.
    Overpaying one instalment doesn't make up for another.
    """
    instalments = payments.where(F.col(KEY).isNotNull()).groupBy(
        KEY, PREV_ID, "NUM_INSTALMENT_NUMBER").agg(
        F.expr(f"max({number('DAYS_ENTRY_PAYMENT')}) - min({number('DAYS_INSTALMENT')})").alias("days"),
        F.expr(f"coalesce(max({number('AMT_INSTALMENT')}), 0)").alias("due"),
        F.expr(f"coalesce(sum({number('AMT_PAYMENT')}), 0)").alias("paid")).withColumn("late", F.expr("if(days < 0, 0, days)"))
    return instalments.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("INSTALMENTS"),
        F.expr("avg(CASE WHEN late > 0 THEN 1D WHEN late = 0 THEN 0D END)").alias("LATE_SHARE"),
        F.avg("late").alias("MEAN_DAYS_LATE"), F.max("late").alias("MAX_DAYS_LATE"),
        F.expr("try_divide(sum(if(due - paid < 1, 0, due - paid)), sum(due))").alias("UNPAID_SHARE"))


def repayment_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Punctuality and completeness of every training applicant's earlier instalments."""
    people = read_table(spark, root, APPLICANTS).select(KEY)
    return people.join(punctuality(read_table(spark, root, INSTALMENTS)), KEY, "left")


REPAYMENT_BEHAVIOUR_SQL = f"""
WITH instalments AS (
  SELECT SK_ID_CURR, max({num('DAYS_ENTRY_PAYMENT')}) - min({num('DAYS_INSTALMENT')}) AS days,
    CASE WHEN days < 0 THEN 0 ELSE days END AS late,
    coalesce(max({num('AMT_INSTALMENT')}), 0) AS due,
    due - coalesce(sum({num('AMT_PAYMENT')}), 0) AS unpaid
  FROM installments_payments GROUP BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER)
SELECT a.SK_ID_CURR, nullif(count(i.due), 0) AS INSTALMENTS,
  count(*) FILTER (WHERE late > 0) / nullif(count(late), 0) AS LATE_SHARE,
  avg(late) AS MEAN_DAYS_LATE, max(late) AS MAX_DAYS_LATE,
  sum(CASE WHEN unpaid < 1 THEN 0 ELSE unpaid END) / nullif(sum(due), 0) AS UNPAID_SHARE
FROM application_train a LEFT JOIN instalments i USING (SK_ID_CURR) GROUP BY a.SK_ID_CURR
"""

_STAGE = "CASE WHEN dpd <= 0 THEN 0 WHEN dpd <= 30 THEN 1 WHEN dpd <= 60 THEN 2 WHEN dpd <= 90 THEN 3 ELSE 4 END"


def loan_stages(balances: DataFrame) -> DataFrame:
    """Stage of arrears of each loan in each past month, by its most overdue row there,
    with the loan's next known month and stage."""
    months = balances.selectExpr(PREV_ID, MONTH, f"{number('SK_DPD')} AS dpd").where(
        f"{MONTH} <= -1 AND dpd IS NOT NULL").groupBy(PREV_ID, MONTH).agg(F.max("dpd").alias("dpd"))
    later = f"OVER (PARTITION BY {PREV_ID} ORDER BY {MONTH})"
    return months.selectExpr(PREV_ID, MONTH, f"{_STAGE} AS stage").selectExpr(
        "*", f"lead({MONTH}) {later} AS next_month", f"lead(stage) {later} AS next_stage")


def expected_stages(stages: DataFrame, months: int = MONTHS) -> DataFrame:
    """Expected number of loans per stage from the latest month on.

    Loans move between stages as often as they did from one month to the next in the past.
    A loan without later months has ended, unless it reaches the latest month.  Gaps
    say nothing, and loans stay in stages that none ever left or kept.
    """
    moves = stages.selectExpr("stage", f"""CASE WHEN next_month = {MONTH} + 1 THEN next_stage
        WHEN next_month IS NULL AND {MONTH} < -1 THEN {ENDED} END AS target""", f"{MONTH} = -1 AS current")
    counts = {(r["stage"], r["target"]): (r["moves"], r["loans"]) for r in moves.groupBy("stage", "target").agg(
        F.count(F.lit(1)).alias("moves"), F.count_if("current").alias("loans")).collect()}
    every = range(ENDED + 1)
    rates = {}
    for a in every:
        left = [counts.get((a, b), (0, 0))[0] for b in every]
        rates[a] = [n / sum(left) for n in left] if sum(left) else [float(a == b) for b in every]
    loans = [float(counts.get((a, None), (0, 0))[1]) for a in every]
    rows = []
    for ahead in range(months + 1):
        rows += [(ahead, stage, loans[stage]) for stage in every]
        loans = [sum(loans[a] * rates[a][b] for a in every) for b in every]
    return stages.sparkSession.createDataFrame(rows, "MONTHS_AHEAD int, STAGE int, EXPECTED_LOANS double")


def forecast_loan_arrears(spark: SparkSession, root: str) -> DataFrame:
    """Expected loans in each stage of arrears over the next twelve months."""
    columns = [PREV_ID, MONTH, "SK_DPD"]
    balances = read_table(spark, root, CARDS).select(*columns).unionByName(
        read_table(spark, root, POS_CASH).select(*columns))
    return expected_stages(loan_stages(balances))


FORECAST_LOAN_ARREARS_SQL = f"""
WITH RECURSIVE months AS (
  SELECT SK_ID_PREV, MONTHS_BALANCE AS month, max({num('SK_DPD')}) AS dpd, {_STAGE} AS stage
  FROM (SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance
        UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance)
  WHERE MONTHS_BALANCE <= -1 AND {num('SK_DPD')} IS NOT NULL GROUP BY ALL),
moves AS (
  SELECT a.stage, b.stage AS target FROM months a JOIN months b
  ON a.SK_ID_PREV = b.SK_ID_PREV AND b.month = a.month + 1
  UNION ALL SELECT arg_max(stage, month), 5 FROM months GROUP BY SK_ID_PREV HAVING max(month) < -1),
stages AS (SELECT CAST(unnest(range(6)) AS INTEGER) AS stage),
rates AS (
  SELECT a.stage, b.stage AS target,
    coalesce((SELECT count(*) FILTER (WHERE m.target = b.stage) / nullif(count(*), 0) FROM moves m
              WHERE m.stage = a.stage), CAST(a.stage = b.stage AS INTEGER)) AS rate
  FROM stages a CROSS JOIN stages b),
forecast AS (
  SELECT 0 AS ahead, s.stage, CAST(count(m.stage) AS DOUBLE) AS loans
  FROM stages s LEFT JOIN months m ON m.stage = s.stage AND m.month = -1 GROUP BY s.stage
  UNION ALL SELECT f.ahead + 1, r.target, sum(f.loans * r.rate)
  FROM forecast f JOIN rates r USING (stage) WHERE f.ahead < 12 GROUP BY f.ahead, r.target)
SELECT ahead AS MONTHS_AHEAD, stage AS STAGE, loans AS EXPECTED_LOANS FROM forecast
"""
