"""Each history block job matches its DuckDB statement on clean and dirty tables."""

from __future__ import annotations

import pytest

from dossier.plans import blocks
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame

CASES = [
    ("loan_ratios", ["SK_ID_CURR"]),
    ("previous_count_and_total", ["SK_ID_CURR"]),
    ("previous_numeric_means", ["SK_ID_CURR"]),
    ("bureau_numeric_means", ["SK_ID_CURR"]),
    ("instalment_numeric_means", ["SK_ID_CURR"]),
    ("previous_categorical_modes", ["SK_ID_CURR"]),
    ("previous_modes_compat", ["SK_ID_CURR", "FEATURE"]),
    ("card_weighted_means", ["SK_ID_CURR"]),
    ("card_weighted_means_skip_nulls", ["SK_ID_CURR"]),
    ("pos_weighted_means", ["SK_ID_CURR"]),
    ("history_row_counts", ["SK_ID_CURR"]),
    ("previous_credit_slice", ["SK_ID_CURR"]),
    ("latest_card_status", ["SK_ID_CURR"]),
    ("latest_pos_status", ["SK_ID_CURR"]),
    ("latest_bureau_month", ["SK_ID_BUREAU"]),
    ("latest_bureau_status", ["SK_ID_CURR"]),
    ("latest_bureau_status_compat", ["SK_ID_CURR"]),
    ("bureau_features", ["SK_ID_CURR"]),
    ("card_features", ["SK_ID_CURR"]),
    ("pos_features", ["SK_ID_CURR"]),
    ("instalment_features", ["SK_ID_CURR"]),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_block_matches_sql(spark, data_dir, tables, name, key):
    root = f"{data_dir}/{tables}"
    job = getattr(blocks, name)
    sql = getattr(blocks, name.upper() + "_SQL")
    actual = spark_frame(job(spark, root))
    expected = duckdb_frame(root, sql)
    assert_frames_match(actual, expected, key)
