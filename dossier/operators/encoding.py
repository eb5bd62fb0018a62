"""Label encoding and scaling with reusable fitted state.

Fitted state is always a small DataFrame (one row per category value or per
column), so it can be saved as a table, reloaded and applied to new rows
without refitting.  Applying state is a single projection plus, for
categories, one hash join per encoded column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.functions import category_value, clean_number
from dossier.functions.sql_text import ident, number
from dossier.operators.ordering import row_positions

UNSEEN_CODE = -1


def _as_features(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> dict[str, str]:
    if isinstance(columns, Mapping):
        return dict(columns)
    return {c: c for c in columns}


def long_values(df: DataFrame, key: str | Sequence[str] | None,
                columns: Mapping[str, str] | Sequence[str],
                value: str = "VALUE") -> DataFrame:
    """Unpivot string columns into ``(key..., FEATURE, VALUE)`` rows, with every
    missing form replaced by ``'NULL'``.  ``columns`` maps feature name to
    source column (or lists columns named as their features)."""
    feats = _as_features(df, columns)
    keys = [] if key is None else ([key] if isinstance(key, str) else list(key))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("FEATURE"), category_value(F.col(src).cast("string")).alias(value))
        for f, src in feats.items()]))
    return df.select(*keys, pairs.alias("_p")).select(*keys, "_p.FEATURE", f"_p.{value}")


def dense_codes(pairs: DataFrame, group: str, value: str, code: str = "CODE") -> DataFrame:
    """0-based rank of each distinct ``value`` within its ``group``, in binary
    (code-point) order, without gaps.

    Ranks come from ``row_positions`` over the distinct pairs, so no task ever
    holds a whole group, however many values it has.
    """
    distinct = pairs.select(group, value).distinct()
    ranked = row_positions(distinct, [group], [value], "_pos")
    return ranked.select(group, value, F.col("_pos").cast("int").alias(code))


def fit_vocabulary(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Label-encoding vocabulary ``(FEATURE, VALUE, CODE)`` of string columns.

    Null, ``''`` and ``'NA'`` become the value ``'NULL'``; other strings are
    kept exactly.  Codes follow code-point order, from 0 without gaps, the same
    codes as ``StringIndexer(stringOrderType='alphabetAsc')``.  The result is
    checkpointed to the session's checkpoint folder: it is fitted state that
    every encoded column looks up, so it is computed once and its lineage cut.
    """
    return dense_codes(long_values(df, None, columns), "FEATURE", "VALUE").checkpoint(eager=True)


def _sql_string(value: str) -> str:
    """A Spark SQL string literal; every character outside plain ASCII letters,
    digits and spaces is written as a UTF-16 escape, so any value round-trips."""
    out = []
    for ch in value:
        if ch.isascii() and (ch.isalnum() or ch == " "):
            out.append(ch)
        else:
            units = ch.encode("utf-16-be").hex().upper()
            out.extend("\\u" + units[i:i + 4] for i in range(0, len(units), 4))
    return "'" + "".join(out) + "'"


def apply_vocabulary(df: DataFrame, vocabulary: DataFrame,
                     columns: Mapping[str, str] | Sequence[str],
                     unseen: int | None = UNSEEN_CODE) -> DataFrame:
    """Replace each categorical column by its code in ``vocabulary``.

    ``columns`` maps the output column to the vocabulary's FEATURE name (or
    lists columns encoded under their own names).  A value missing from the
    vocabulary gets ``unseen`` (``-1`` by default).

    Each column takes one left join, whatever the size of its vocabulary.
    Spark chooses how to join from the sizes it measures.
    """
    coded, out = {}, df
    for i, (col, feature) in enumerate(_as_features(df, columns).items()):
        own = vocabulary.where(F.col("FEATURE") == feature).select(
            F.col("VALUE").alias(f"_v{i}"), F.col("CODE").alias(f"_c{i}"))
        out = out.join(own, category_value(F.col(col).cast("string")) == F.col(f"_v{i}"), "left")
        code = F.col(f"_c{i}")
        coded[col] = (code if unseen is None else F.coalesce(code, F.lit(unseen))).cast("int").alias(col)
    return out.select(*[coded.get(c, df[c]) for c in df.columns])


def index_categories(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each categorical column by its code, as ``apply_vocabulary`` does, without joins.

    For the inputs of a model, which has weights for every category, so that the
    vocabulary is small enough for each task.  A join per column would copy
    the whole wide row as many times.
    """
    if not columns:
        return df
    labels = {c: [] for c in columns}
    for r in vocabulary.where(F.col("FEATURE").isin(list(columns))).orderBy("FEATURE", "CODE").collect():
        labels[r["FEATURE"]].append(r["VALUE"])
    texts = {f"_text{i}": category_value(F.col(ident(c)).cast("string")) for i, c in enumerate(columns)}
    places = [f"_place{i}" for i in range(len(columns))]
    indexer = StringIndexerModel.from_arrays_of_labels(
        list(labels.values()), inputCols=list(texts), outputCols=places, handleInvalid="keep")
    # The indexer gives unseen values the place after the last label.
    codes = {c: F.when(F.col(p) < len(labels[c]), F.col(p)).otherwise(UNSEEN_CODE).cast("int").alias(c)
             for c, p in zip(columns, places)}
    return indexer.transform(df.withColumns(texts)).select(*[codes.get(c, F.col(ident(c))) for c in df.columns])


# ------------------------------------------------------------------- scaling

def fit_scaling(df: DataFrame, columns: Sequence[str], fill: float | None = 0.0,
                null_ratio: bool = False) -> DataFrame:
    """Statistics ``(FEATURE, MEAN, STD, MIN, MAX)`` of numeric columns.

    With ``fill`` set, null and NaN count as that value (the zero fill that
    precedes scaling); with ``fill=None`` they are skipped.  STD is the
    population deviation.  Values are unpivoted to ``(FEATURE, x)`` and
    grouped by feature: a handful of aggregate functions however many columns,
    and one partial row per feature per task before the shuffle.  With ``null_ratio``
    the share of null and NaN values comes from the same pass, as ``NULL_RATIO``.
    """
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "FEATURE string, MEAN double, STD double, MIN double, MAX double"
                + ", NULL_RATIO double" * null_ratio)
    x = "CAST(x AS DOUBLE)" if fill is None else f"coalesce(x, {float(fill)!r}D)"
    pairs = ", ".join(f"named_struct('f', {_sql_string(c)}, 'x', {number(c)})" for c in columns)
    long = df.selectExpr(f"inline(array({pairs})) AS (f, x)")
    return long.groupBy("f").agg(
        F.expr(f"avg({x})").alias("MEAN"), F.expr(f"stddev_pop({x})").alias("STD"),
        F.expr(f"min({x})").alias("MIN"), F.expr(f"max({x})").alias("MAX"),
        *[F.expr("count_if(x IS NULL) / count(1)").alias("NULL_RATIO")] * null_ratio,
    ).withColumnRenamed("f", "FEATURE")


def _stats_map(stats: DataFrame) -> dict[str, tuple]:
    return {r["FEATURE"]: (r["MEAN"], r["STD"], r["MIN"], r["MAX"]) for r in stats.collect()}


def standard_scale_expr(c: str, mean: float | None, std: float | None,
                        fill: float | None = 0.0) -> Column:
    """``(x - mean) / std`` with the population deviation; 0 for a constant column."""
    x = clean_number(F.col(c).cast("double"))
    if fill is not None:
        x = F.coalesce(x, F.lit(float(fill)))
    if not std or mean is None:
        return F.lit(0.0)
    return (x - F.lit(mean)) / F.lit(std)


def minmax_scale_expr(c: str, lo: float | None, hi: float | None,
                      fill: float | None = 0.0) -> Column:
    """``(x - min) / (max - min)``; 0 for a constant column."""
    x = clean_number(F.col(c).cast("double"))
    if fill is not None:
        x = F.coalesce(x, F.lit(float(fill)))
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (x - F.lit(lo)) / F.lit(hi - lo)


def standard_scale(df: DataFrame, columns: Sequence[str], stats: DataFrame | None = None,
                   fill: float | None = 0.0) -> DataFrame:
    """Z-score ``columns`` in one projection, fitting ``stats`` if not given."""
    stats = fit_scaling(df, columns, fill) if stats is None else stats
    m = _stats_map(stats)
    repl = {c: standard_scale_expr(c, m[c][0], m[c][1], fill) for c in columns}
    return df.withColumns(repl)


def minmax_scale(df: DataFrame, columns: Sequence[str], stats: DataFrame | None = None,
                 fill: float | None = 0.0) -> DataFrame:
    """Rescale ``columns`` to [0, 1] in one projection, fitting ``stats`` if not given."""
    stats = fit_scaling(df, columns, fill) if stats is None else stats
    m = _stats_map(stats)
    repl = {c: minmax_scale_expr(c, m[c][2], m[c][3], fill) for c in columns}
    return df.withColumns(repl)
