"""Staging keeps every row exactly once and reports what it changed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dossier.plans import ingest
from dossier.plans.credit_schema import declared_type
from dossier.sources.staging import SchemaMismatch, check_schema
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_load_report_matches_sql(spark, data_dir, scratch, tables):
    root = f"{data_dir}/{tables}"
    got = ingest.ingest_tables(spark, root, scratch)
    assert_frames_match(spark_frame(got), duckdb_frame(root, ingest.INGEST_RAW_TABLES_SQL),
                        ["TABLE_NAME"])


def test_staged_plus_quarantined_is_the_input(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    ingest.ingest_tables(spark, root, scratch)
    ingest.ingest_tables(spark, root, scratch)  # a rerun leaves the same tables
    src = spark.read.parquet(f"{root}/previous_application.parquet")
    staged = spark.read.parquet(f"{scratch}/staged/previous_application")
    held = spark.read.parquet(f"{scratch}/quarantine/previous_application")
    assert staged.count() + held.count() == src.count()
    assert held.where(F.col("SK_ID_CURR").isNotNull() & F.col("SK_ID_PREV").isNotNull()).count() == 0
    assert staged.where(F.col("NAME_GOODS_CATEGORY").isin("", "NA")).count() == 0


def test_schema_check_names_the_column(spark):
    df = spark.createDataFrame([(1, "x")], "SK_ID_CURR long, AMT_CREDIT string")
    with pytest.raises(SchemaMismatch, match="AMT_CREDIT"):
        check_schema(df, "application_train", declared_type)
