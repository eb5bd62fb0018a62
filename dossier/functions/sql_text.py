"""The missing-value rules as Spark SQL text.

Wide aggregations build hundreds of expressions; writing each as one SQL
string and parsing it once (``F.expr``) keeps plan construction to a few
calls per column.  These helpers spell the same rules as ``missing.py``.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A back-quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(col: str) -> str:
    """The column as a double, NaN turned into null."""
    return f"nanvl(CAST({ident(col)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def text(col: str) -> str:
    """The string with the missing-value tokens turned into null."""
    c = ident(col)
    return f"CASE WHEN {c} IN ('', 'NA') THEN NULL ELSE {c} END"


def category(col: str) -> str:
    """The value as a text category, every missing form becoming 'NULL'."""
    c = f"CAST({ident(col)} AS STRING)"
    return f"coalesce(CASE WHEN {c} IN ('', 'NA') THEN NULL ELSE {c} END, 'NULL')"


def recency_weight(month: str) -> str:
    """``-1 / month``, null for a null or zero month."""
    return f"try_divide(-1.0D, CAST({ident(month)} AS DOUBLE))"
