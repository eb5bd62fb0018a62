"""Column and key profiles of whole tables, each one aggregation pass.

Profiles produce one small row per column or per table; nothing row-sized
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.functions import category_value, string_columns
from dossier.functions.sql_text import ident
from dossier.operators.encoding import _sql_string


def _missing_sql(df: DataFrame, name: str) -> str:
    """SQL of the missing-value test of one column, by its type."""
    kind = df.schema[name].dataType.typeName()
    c = ident(name)
    if kind in ("double", "float"):
        return f"({c} IS NULL OR isnan({c}))"
    if kind == "string":
        return f"({c} IS NULL OR {c} IN ('', 'NA'))"
    return f"({c} IS NULL)"


def null_profile(df: DataFrame, columns: Sequence[str] | None = None,
                 only_missing: bool = True) -> DataFrame:
    """``(FEATURE, NULL_COUNT, NULL_RATIO)`` per column, in one pass.

    Missing means null or NaN for numbers and null, ``''`` or ``'NA'`` for
    strings.  With ``only_missing`` the columns without a missing cell are left
    out.  The ratio divides by the table's row count.  Each row is unpivoted
    to one missing-flag per column and summed per column, so the aggregate
    stays small however wide the table is.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "FEATURE string, NULL_COUNT bigint, NULL_RATIO double")
    flags = ", ".join(f"named_struct('f', {_sql_string(c)}, 'm', {_missing_sql(df, c)})"
                      for c in cols)
    counted = (df.selectExpr(f"inline(array({flags})) AS (f, m)").groupBy("f")
               .agg(F.sum(F.col("m").cast("long")).alias("NULL_COUNT"),
                    F.count(F.lit(1)).alias("_rows")))
    out = counted.select(F.col("f").alias("FEATURE"), F.col("NULL_COUNT").cast("long"),
                         (F.col("NULL_COUNT") / F.col("_rows")).alias("NULL_RATIO"))
    return out.where(F.col("NULL_COUNT") > 0) if only_missing else out


def sparse_columns(df: DataFrame, threshold: float = 0.8,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Columns whose missing ratio is strictly above ``threshold``; a ratio of
    exactly ``threshold`` is kept."""
    return null_profile(df, columns).where(F.col("NULL_RATIO") > F.lit(threshold))


def drop_sparse_columns(df: DataFrame, threshold: float = 0.8,
                        protect: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """``df`` without its sparse columns, and the names dropped.

    Needs one action (the profile), because the kept schema depends on the
    data; persist ``df`` first when it is expensive.  ``protect`` names columns
    never dropped.
    """
    candidates = [c for c in df.columns if c not in set(protect)]
    dropped = [r["FEATURE"] for r in sparse_columns(df, threshold, candidates).collect()]
    return df.drop(*dropped), dropped


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """``(TABLE_NAME, N_ROWS, N_COLUMNS)`` of one table."""
    return df.agg(F.count(F.lit(1)).alias("N_ROWS")).select(
        F.lit(name).alias("TABLE_NAME"), "N_ROWS", F.lit(len(df.columns)).alias("N_COLUMNS"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row ``(N_ROWS, REPEATED_ROWS)``: rows beyond the first copy of each
    distinct row.  Null equals null and NaN equals NaN.  Copies are counted
    map-side first, so a group of copies never meets in one task as raw rows."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(F.sum("_n").alias("N_ROWS"), F.sum(F.col("_n") - 1).alias("REPEATED_ROWS"))


def orphan_rows(child: DataFrame, key: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """One row ``(ORPHANS,)``: child rows whose non-null ``key`` has no parent.

    The child is first reduced to one count per key, so the anti-join moves
    one row per key, however many rows a hot key owns.
    """
    per_key = (child.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("_n")))
    ids = parents.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return (per_key.join(ids, key, "left_anti")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("ORPHANS")))


def covered_keys(entities: DataFrame, key: str, child: DataFrame) -> DataFrame:
    """One row ``(ENTITIES, COVERED)``: entities, and those with any child row."""
    keys = child.where(F.col(key).isNotNull()).select(key).distinct()
    flagged = entities.select(key).join(keys.withColumn("_hit", F.lit(1)), key, "left")
    return flagged.agg(F.count(F.lit(1)).alias("ENTITIES"),
                       F.count("_hit").alias("COVERED"))


def approx_distinct_categories(df: DataFrame, columns: Sequence[str] | None = None,
                               log_entries: int = 14) -> DataFrame:
    """``(FEATURE, APPROX_DISTINCT)``: distinct categories of each string column,
    every missing form counting as one value.

    One pass keeps a sketch of ``2 ** log_entries`` hashes for each column.  A
    count that fits is exact; a larger one has a standard error below 1 %.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "FEATURE string, APPROX_DISTINCT double")
    sketches = df.agg(*[F.theta_sketch_agg(category_value(c), log_entries).alias(f"_d{i}")
                        for i, c in enumerate(cols)])
    return sketches.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("FEATURE"),
                 F.theta_sketch_estimate(f"_d{i}").cast("double").alias("APPROX_DISTINCT"))
        for i, c in enumerate(cols)])).alias("_r")).select("_r.*")
