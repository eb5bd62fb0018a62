"""Latest row per key, and its two-hop variants through a bridge table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.functions import clean_string
from dossier.operators.aggregates import first_by, nulls_last_key


def latest_order(time: str, tiebreak: Sequence[str] = (),
                 string_tiebreak: Sequence[str] = ()) -> list[Column]:
    """Order keys for "newest first": larger ``time`` first, then the smallest
    ``tiebreak`` values, then the smallest stored strings (nulls last)."""
    keys = [-F.col(time)]
    keys += [F.col(c) for c in tiebreak]
    for s in string_tiebreak:
        keys += nulls_last_key(s)
    return keys


def latest_per_key(child: DataFrame, key: str, time: str, columns: Sequence[str],
                   tiebreak: Sequence[str] = (), clean: bool = False) -> DataFrame:
    """One row per non-null key: ``time`` and ``columns`` of its newest row.

    Ties on ``time`` go to the smallest ``tiebreak`` columns, then to the
    smallest stored values of ``columns`` (nulls last).  Rows with a null
    ``time`` are ignored.  A partial ``min`` over a struct, so a key with very
    many rows is reduced map-side before the shuffle.
    """
    order = latest_order(time, tiebreak, columns)
    values = {time: F.col(time)}
    values.update({c: clean_string(c) if clean else F.col(c) for c in columns})
    best = first_by(order, values, where=F.col(time).isNotNull()).alias("_best")
    return (child.where(F.col(key).isNotNull())
            .groupBy(key).agg(best)
            .where(F.col("_best").isNotNull())
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in [time, *columns]]))
