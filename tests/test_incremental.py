"""Merging previous applications that changed, moved or came before."""

from dossier.plans.incremental import build_previous_slice, merge_previous_applications

COLUMNS = "SK_ID_PREV long, SK_ID_CURR long, AMT_CREDIT double"


def totals(merged):
    return {r["SK_ID_CURR"]: (r["PREV_APP_COUNT"], r["TOTAL_PREV_LOAN_AMT"]) for r in merged.collect()}


def test_changed_moved_and_replayed_applications(spark, scratch):
    people = spark.createDataFrame([(i, 10.0, 5.0) for i in (1, 2, 3)],
                                   "SK_ID_CURR long, AMT_CREDIT double, AMT_INCOME_TOTAL double")
    first = spark.createDataFrame([(10, 1, 100.0), (11, 2, 7.0), (12, 3, 5.0)], COLUMNS)
    arrival = spark.createDataFrame([(10, 1, 900.0), (13, 1, 1.0), (11, 3, 7.0), (12, None, 5.0)],
                                    COLUMNS)
    build_previous_slice(spark, people, first, scratch, buckets=4)
    expected = {1: (2, 901.0), 2: (None, None), 3: (1, 7.0)}
    for _ in range(2):
        assert totals(merge_previous_applications(spark, people, arrival, scratch, 4)) == expected


def test_an_applicant_with_most_rows(spark, scratch):
    people = spark.createDataFrame([(1, 10.0, 5.0)],
                                   "SK_ID_CURR long, AMT_CREDIT double, AMT_INCOME_TOTAL double")
    rows = spark.range(5000).selectExpr("id AS SK_ID_PREV", "1L AS SK_ID_CURR", "1D AS AMT_CREDIT")
    build_previous_slice(spark, people, rows.where("SK_ID_PREV < 4000"), scratch, buckets=4)
    merged = merge_previous_applications(spark, people, rows.where("SK_ID_PREV >= 3000"), scratch, 4)
    assert totals(merged) == {1: (5000, 5000.0)}
