"""Data-quality reports match their DuckDB statements."""

from __future__ import annotations

import pytest

from dossier.plans import quality
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame

CASES = [
    ("null_profile_report", "NULL_PROFILE_SQL", ["FEATURE"]),
    ("sparse_source_columns", "SPARSE_COLUMNS_SQL", ["TABLE_NAME", "FEATURE"]),
    ("table_shapes", "TABLE_SHAPES_SQL", ["TABLE_NAME"]),
    ("history_key_validation", "HISTORY_KEY_VALIDATION_SQL", ["TABLE_NAME"]),
    ("invalid_month_rows", "INVALID_MONTH_ROWS_SQL", ["TABLE_NAME"]),
    ("history_coverage", "HISTORY_COVERAGE_SQL", ["TABLE_NAME"]),
    ("sparse_feature_columns", "SPARSE_FEATURE_COLUMNS_SQL", ["FEATURE"]),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, tables, job, sql, key):
    root = f"{data_dir}/{tables}"
    actual = spark_frame(getattr(quality, job)(spark, root))
    expected = duckdb_frame(root, getattr(quality, sql))
    assert_frames_match(actual, expected, key)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_approx_cardinality_close_to_exact(spark, data_dir, tables):
    from dossier.functions import category_value
    from dossier.plans.credit_schema import SOURCE_TABLES
    from dossier.sources.tables import read_table

    root = f"{data_dir}/{tables}"
    got = {(r["TABLE_NAME"], r["FEATURE"]): r["APPROX_DISTINCT"]
           for r in quality.approx_category_cardinality(spark, root).collect()}
    assert got
    for t in SOURCE_TABLES:
        df = read_table(spark, root, t)
        for c in [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]:
            exact = df.select(category_value(c)).distinct().count()
            est = got[(t, c)]
            if exact <= 20:
                assert est == exact, (t, c, est, exact)
            else:
                assert abs(est - exact) <= 0.05 * exact, (t, c, est, exact)
