"""Per-key aggregates of one-to-many history tables.

Every aggregate here is decomposable (count, sum, avg, min of a struct, mode
over a bounded category set), so Spark computes it partially before the
shuffle.  A key that owns a large share of the rows therefore never reaches
one task as raw rows: each map task sends one partial row per key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.functions.sql_text import category, ident, number, recency_weight


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- expressions

def row_count(name: str) -> Column:
    """Number of rows in the group, repeated rows included."""
    return F.expr(f"count(1) AS {ident(name)}")


def count_and_sum(value: str, count_name: str, sum_name: str) -> list[Column]:
    """Row count and total of ``value``; missing values are skipped and a group
    holding only missing values totals 0, not null."""
    return [row_count(count_name),
            F.expr(f"coalesce(sum({number(value)}), 0.0D) AS {ident(sum_name)}")]


def numeric_means(columns: Mapping[str, str]) -> list[Column]:
    """Arithmetic mean of each source column (``{output: source}``), null and
    NaN skipped; null when nothing remains."""
    return [F.expr(f"avg({number(src)}) AS {ident(out)}") for out, src in columns.items()]


def categorical_modes(columns: Mapping[str, str]) -> list[Column]:
    """Most frequent value of each string column (``{output: source}``).

    Missing strings compete as the single value ``'NULL'``; ties go to the
    smallest value in code-point order.  ``mode`` keeps one count per distinct
    value and merges map-side partials, so its state is bounded by the
    column's cardinality, not by the group's size.
    """
    return [F.expr(f"mode({category(src)}, true) AS {ident(out)}")
            for out, src in columns.items()]


def recency_weighted_means(time: str, columns: Mapping[str, str],
                           nulls: str = "propagate") -> list[Column]:
    """``sum(w*x) / sum(w)`` per column with ``w = -1 / time``.

    ``nulls='propagate'``: one row with a missing ``x`` or an unusable month
    (null or 0) makes the group's result null.  ``nulls='skip'``: such rows
    drop out of both sums for that column.  A zero weight sum gives null.
    """
    if nulls not in ("propagate", "skip"):
        raise ValueError("nulls must be 'propagate' or 'skip'")
    w = recency_weight(time)
    out = []
    for name, src in columns.items():
        x = number(src)
        usable = f"({x} IS NOT NULL AND {w} IS NOT NULL)"
        if nulls == "propagate":
            value = (f"CASE WHEN count_if(NOT {usable}) = 0 "
                     f"THEN try_divide(sum({x} * {w}), sum({w})) END")
        else:
            value = (f"try_divide(sum(CASE WHEN {usable} THEN {x} * {w} END), "
                     f"sum(CASE WHEN {usable} THEN {w} END))")
        out.append(F.expr(f"{value} AS {ident(name)}"))
    return out


def first_by(order: Sequence[Column], values: Mapping[str, Column],
             where: Column | None = None) -> Column:
    """A struct holding the ``values`` of the row that comes first under
    ``order`` (ascending, lexicographic), ignoring rows where ``where`` is false.

    All values come from the same row.  Build descending keys by negating a
    number, and null-last string keys with ``nulls_last_key``.  The winning
    struct is a plain ``min``, so it aggregates partially like any other.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [v.alias(k) for k, v in values.items()]
    s = F.struct(*fields)
    if where is not None:
        s = F.when(where, s)
    return F.min(s)


def nulls_last_key(c: str | Column) -> list[Column]:
    """Two ascending order keys that sort a string in code-point order with
    nulls after every value."""
    c = _col(c)
    return [c.isNull(), c]


# ------------------------------------------------------------ DataFrame level

def group_by_key(child: DataFrame, key: str, exprs: Iterable[Column]) -> DataFrame:
    """Aggregate ``child`` per non-null ``key``.  Rows with a null key belong
    to no entity and are dropped before grouping."""
    return child.where(F.col(key).isNotNull()).groupBy(key).agg(*exprs)


def key_counts(child: DataFrame, key: str, name: str) -> DataFrame:
    """Row count per non-null key."""
    return group_by_key(child, key, [row_count(name)])
