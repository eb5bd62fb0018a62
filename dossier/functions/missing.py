"""Missing-value rules.

A number is missing when it is null or NaN.  A string is missing when it is
null or one of the missing-value tokens below, which raw credit extracts use
in place of null.  Every other placeholder (``XNA``, ``365243``) is a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strings that stand for a missing value in the raw tables.
MISSING_TOKENS = ("", "NA")

# The category a missing string is encoded as, so that it competes like a value.
NULL_CATEGORY = "NULL"

_FLOATING = (T.DoubleType, T.FloatType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_number(c: str | Column) -> Column:
    """The number, with NaN turned into null."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_string(c: str | Column) -> Column:
    """The string, with the missing-value tokens turned into null."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def category_value(c: str | Column) -> Column:
    """The string as a category: every missing form becomes ``'NULL'``."""
    return F.coalesce(clean_string(c), F.lit(NULL_CATEGORY))


def clean_column(df: DataFrame, name: str) -> Column:
    """Type-aware cleaning of one column of ``df``: NaN and tokens become null."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, _FLOATING):
        return clean_number(name)
    if isinstance(dtype, T.StringType):
        return clean_string(name)
    return F.col(name)


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the cell is missing under the rules of its column type."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, _FLOATING):
        return c.isNull() | F.isnan(c)
    if isinstance(dtype, T.StringType):
        return c.isNull() | c.isin(*MISSING_TOKENS)
    return c.isNull()


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df`` in stored order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, _NUMERIC) and f.name not in skip]


def string_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Names of the string columns of ``df`` in stored order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in skip]
