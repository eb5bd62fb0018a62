"""Column expressions shared by every operator.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from dossier.functions.missing import (
    MISSING_TOKENS,
    NULL_CATEGORY,
    category_value,
    clean_column,
    clean_number,
    clean_string,
    is_missing,
    numeric_columns,
    string_columns,
)
from dossier.functions.arithmetic import safe_ratio, recency_weight
from dossier.functions.hashing import seeded_bucket, split_name

__all__ = [
    "MISSING_TOKENS",
    "NULL_CATEGORY",
    "category_value",
    "clean_column",
    "clean_number",
    "clean_string",
    "is_missing",
    "numeric_columns",
    "string_columns",
    "safe_ratio",
    "recency_weight",
    "seeded_bucket",
    "split_name",
]
