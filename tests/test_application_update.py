"""Updates of previous applications equal a full recomputation, and replays change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dossier.plans import application_update as updates
from dossier.plans.credit_schema import PREVIOUS
from dossier.plans.history_features import load_tables
from dossier.sources.tables import read_table
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_updated_features_match_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    got = spark_frame(updates.apply_previous_application_update(spark, root))
    assert_frames_match(got, duckdb_frame(root, updates.APPLY_PREVIOUS_APPLICATION_UPDATE_SQL), ["SK_ID_CURR"])


@pytest.fixture()
def small_store(spark, data_dir, scratch):
    """Applicants 1 to 5 with one invented application each, 10 to 50."""
    root = f"{data_dir}/sf0.001"
    tables = load_tables(spark, root)
    people = read_table(spark, root, "application_train").limit(1).drop("SK_ID_CURR").crossJoin(
        spark.range(1, 6).withColumnRenamed("id", "SK_ID_CURR"))
    like = tables[PREVIOUS].limit(1).drop("SK_ID_CURR", "SK_ID_PREV", "AMT_CREDIT", "CNT_PAYMENT")

    def applications(*rows):
        own = spark.createDataFrame(rows, "SK_ID_PREV long, SK_ID_CURR long, AMT_CREDIT double, CNT_PAYMENT double")
        return own.crossJoin(like).select(*tables[PREVIOUS].columns)

    tables[PREVIOUS] = applications(*[(10 * i, i, 100.0, None) for i in range(1, 6)]).checkpoint()
    updates.store_first_extract(people, tables, f"{scratch}/store")

    def apply(*rows):
        found = updates.apply_update(people, tables, applications(*rows), f"{scratch}/store").collect()
        return {r["SK_ID_CURR"]: (r["PREV_APP_COUNT"], r["TOTAL_PREV_LOAN_AMT"], r["REFRESHED"]) for r in found}

    return apply


def test_changed_new_moved_and_unchanged_applications(spark, small_store, scratch):
    rows = [(10, 1, 900.0, None), (11, 1, 1.0, None),  # changed, and a new one
            (20, 2, 100.0, float("nan")),  # sent again; NaN for null is no change
            (30, 4, 100.0, None), (50, None, 100.0, None)]  # moved to 4, and to nobody
    first = small_store(*rows)
    assert first == {1: (2, 901.0, True), 2: (1, 100.0, False), 3: (None, None, True),
                     4: (2, 200.0, True), 5: (None, None, True)}
    assert small_store(*reversed(rows)) == first
    assert spark.read.parquet(f"{scratch}/store/versions").count() == 2
    later = small_store((30, 3, 100.0, None))
    assert later == {1: (2, 901.0, False), 2: (1, 100.0, False), 3: (1, 100.0, True),
                     4: (1, 100.0, True), 5: (None, None, False)}


def test_a_stop_before_the_record_leaves_the_earlier_version(spark, small_store, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(updates, "_record", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            small_store((10, 1, 5.0, None))
    assert small_store((20, 2, 7.0, None)) == {
        i: (1, 7.0 if i == 2 else 100.0, i == 2) for i in range(1, 6)}
