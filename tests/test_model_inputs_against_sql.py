"""Labels, splits, codes, catalog, scaling and baseline metrics match DuckDB."""

from __future__ import annotations

import pytest

from dossier.plans import evaluation, model_inputs
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame

CASES = [
    (model_inputs, "target_table", ["SK_ID_CURR"]),
    (model_inputs, "train_val_test_split", ["SK_ID_CURR"]),
    (model_inputs, "category_codes", ["FEATURE", "VALUE"]),
    (model_inputs, "encoded_applicants", ["SK_ID_CURR", "FEATURE"]),
    (model_inputs, "encode_unseen_applicants", ["SK_ID_CURR", "FEATURE"]),
    (model_inputs, "category_cardinality", ["FEATURE"]),
    (model_inputs, "feature_catalog", ["FEATURE"]),
    (model_inputs, "standard_scaled_applicants", ["SK_ID_CURR", "FEATURE"]),
    (model_inputs, "minmax_scaled_categoricals", ["SK_ID_CURR", "FEATURE"]),
    (model_inputs, "categorical_inputs_compat", ["SK_ID_CURR", "FEATURE"]),
    (model_inputs, "fit_scaler_state", ["FEATURE"]),
    (evaluation, "baseline_binary_metrics", ["SPLIT"]),
    (evaluation, "baseline_roc_auc", ["SPLIT"]),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("module,name,key", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_dir, tables, module, name, key):
    root = f"{data_dir}/{tables}"
    actual = spark_frame(getattr(module, name)(spark, root))
    expected = duckdb_frame(root, getattr(module, name.upper() + "_SQL"))
    assert_frames_match(actual, expected, key)
