"""Stage raw tables: check declared types, normalise missing values,
quarantine rows whose ids are missing, and report what was loaded.

Every output is written with ``overwrite`` to a fixed location, so a rerun
after a stop yields the same staged and quarantine tables with no row twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dossier.functions.sql_text import ident


class SchemaMismatch(ValueError):
    """A table's stored column types differ from the declared ones."""


def check_schema(df: DataFrame, table: str,
                 declared: Callable[[str, str], T.DataType]) -> None:
    """Raise ``SchemaMismatch`` listing every column whose type is not declared."""
    bad = [(f.name, f.dataType.simpleString(), declared(table, f.name).simpleString())
           for f in df.schema.fields if f.dataType != declared(table, f.name)]
    if bad:
        raise SchemaMismatch(f"{table}: " + ", ".join(f"{c} is {got}, declared {want}"
                                                      for c, got, want in bad))


def _cleaned(df: DataFrame) -> list[str]:
    out = []
    for f in df.schema.fields:
        c = ident(f.name)
        kind = f.dataType.typeName()
        if kind in ("double", "float"):
            out.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        elif kind == "string":
            out.append(f"CASE WHEN {c} IN ('', 'NA') THEN NULL ELSE {c} END AS {c}")
        else:
            out.append(c)
    return out


def _cell_count(df: DataFrame, kind: str) -> str:
    """SQL adding up a row's NaN cells (``kind='nan'``) or token cells."""
    terms = []
    for f in df.schema.fields:
        c = ident(f.name)
        t = f.dataType.typeName()
        if kind == "nan" and t in ("double", "float"):
            terms.append(f"CAST(coalesce(isnan({c}), false) AS BIGINT)")
        if kind == "token" and t == "string":
            terms.append(f"CAST(coalesce({c} IN ('', 'NA'), false) AS BIGINT)")
    return " + ".join(terms) if terms else "CAST(0 AS BIGINT)"


def stage_table(df: DataFrame, table: str, ids: Sequence[str], out: str) -> DataFrame:
    """Write the staged and quarantine parts of one table under ``out`` and
    return its one-row load report.

    The report is counted while the staged rows are written.  The quarantine part
    reads only the row groups that have a missing id.
    """
    present = [c for c in ids if c in df.columns]
    held = " OR ".join(f"{ident(c)} IS NULL" for c in present) or "false"
    flagged = df.withColumn("_held", F.expr(held))
    counts = Observation()
    observed = flagged.observe(
        counts, F.count(F.lit(1)).alias("read"), F.count_if(F.col("_held")).alias("held"),
        F.expr(f"coalesce(sum(CASE WHEN NOT _held THEN {_cell_count(df, 'nan')} END), 0)").alias("nan"),
        F.expr(f"coalesce(sum(CASE WHEN NOT _held THEN {_cell_count(df, 'token')} END), 0)")
        .alias("token"))
    observed.where(~F.col("_held")).selectExpr(*_cleaned(df)).write.mode("overwrite").parquet(
        f"{out}/staged/{table}")
    df.where(F.expr(held)).write.mode("overwrite").parquet(f"{out}/quarantine/{table}")
    n = counts.get
    return df.sparkSession.createDataFrame(
        [(table, n["read"], n["read"] - n["held"], n["held"], len(df.columns), n["nan"], n["token"])],
        "TABLE_NAME string, ROWS_READ long, ROWS_STAGED long, ROWS_QUARANTINED long, "
        "N_COLUMNS int, NAN_TO_NULL long, TOKEN_TO_NULL long")
