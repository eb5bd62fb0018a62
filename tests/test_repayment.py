"""Repayment reports and the forecast of arrears."""

from __future__ import annotations

import pytest

from dossier.plans import repayment
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_repayment_and_forecast_match_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    assert_frames_match(spark_frame(repayment.repayment_behaviour(spark, root)),
                        duckdb_frame(root, repayment.REPAYMENT_BEHAVIOUR_SQL), ["SK_ID_CURR"])
    assert_frames_match(spark_frame(repayment.forecast_loan_arrears(spark, root)),
                        duckdb_frame(root, repayment.FORECAST_LOAN_ARREARS_SQL), ["MONTHS_AHEAD", "STAGE"])


def test_instalments_paid_in_parts_late_or_not_at_all(spark):
    nan = float("nan")
    rows = [(1, 7, 1.0, -30.0, -32.0, 100.0, 60.0), (1, 7, 1.0, -30.0, -25.0, 100.0, 39.5),  # 5 days late, paid
            (1, 7, 2.0, 0.0, -3.0, 100.0, 500.0),  # early and overpaid
            (1, 7, 3.0, 30.0, None, 100.0, nan),  # never paid
            (2, 8, 1.0, nan, 4.0, None, 10.0), (None, 8, 1.0, 1.0, 4.0, 5.0, 1.0)]
    found = repayment.punctuality(spark.createDataFrame(
        rows, "SK_ID_CURR long, SK_ID_PREV long, NUM_INSTALMENT_NUMBER double, DAYS_INSTALMENT double, "
              "DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 3, 0.5, 2.5, 5.0, pytest.approx(1 / 3)), (2, 1, None, None, None, None)]


def test_forecast_keeps_every_loan(spark):
    rows = [(1, -3, 0.0), (1, -2, 0.0), (1, -1, 5.0), (1, -1, None),  # kept stage 0, then fell behind
            (2, -9, 0.0), (2, -5, 0.0),  # a gap, then ended
            (3, -1, 95.0), (4, 0, 50.0)]  # nothing known of stage 4; no past month
    stages = repayment.loan_stages(spark.createDataFrame(rows, "SK_ID_PREV long, MONTHS_BALANCE int, SK_DPD double"))
    found = {(r[0], r[1]): r[2] for r in repayment.expected_stages(stages, 2).collect()}
    assert len(found) == 18 and found[0, 1] == found[2, 1] == found[2, 4] == 1.0
    assert all(sum(found[m, s] for s in range(6)) == 2.0 for m in range(3))
    began = stages.selectExpr("SK_ID_PREV + 9 AS SK_ID_PREV", "MONTHS_BALANCE", "0D AS SK_DPD").where("MONTHS_BALANCE = -1")
    both = repayment.loan_stages(spark.createDataFrame(rows, "SK_ID_PREV long, MONTHS_BALANCE int, SK_DPD double")
                                 .unionByName(began))
    ahead = {r[1]: r[2] for r in repayment.expected_stages(both, 1).where("MONTHS_AHEAD = 1").collect()}
    assert ahead == {0: pytest.approx(2 / 3), 1: pytest.approx(1 + 2 / 3), 2: 0, 3: 0, 4: 1, 5: pytest.approx(2 / 3)}
