"""Division that never fails and never yields an infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dossier.functions.missing import clean_number


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator``, null when an operand is missing or the divisor is 0.

    ``try_divide`` keeps the expression legal under ANSI mode, where a plain
    division by zero raises; NaN operands are nulled first so that the result
    is never NaN, and an overflow to infinity is nulled too.
    """
    num = clean_number(_col(numerator).cast("double"))
    den = clean_number(_col(denominator).cast("double"))
    ratio = F.try_divide(num, den)
    return F.when(F.abs(ratio) != F.lit(float("inf")), ratio)


def recency_weight(month: str | Column) -> Column:
    """Weight ``-1 / month`` of a monthly row; null for a null or zero month.

    Months count backwards from the extract (``-1`` is the last full month),
    so the weight is positive and larger for newer rows.
    """
    return F.try_divide(F.lit(-1.0), _col(month).cast("double"))
