"""Headed delimited text files: the hand-off format of the training outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.sql_text import ident

# Cells that stand for a missing value in text files, besides empty ones.
MISSING_CELLS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN", "-NaN",
                 "-nan", "NaN", "nan", "<NA>", "N/A", "n/a", "NA", "NULL", "null")


def write_table(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write ``df`` with a header row and no index column, replacing ``path``.

    ``fmt='parquet'`` is the format between jobs; ``'csv'`` the format handed
    to other tools.  The output is a folder of part files written in parallel.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def is_missing(cell: str, tokens: tuple[str, ...] = MISSING_CELLS) -> str:
    """SQL that tells whether the text ``cell`` stands for a missing value."""
    return f"({cell} IS NULL OR {cell} IN ({', '.join(repr(t) for t in tokens)}))"


# The type of a column whose widest cell has this rank.  Without present cells it is 0.
TYPE_OF_RANK = {0: "double", 1: "bigint", 2: "double", 3: "string"}


def cell_rank(cell: str, tokens: tuple[str, ...] = MISSING_CELLS) -> str:
    """SQL of how wide a type the text ``cell`` needs: 0 if missing, then whole number of
    64 bits, decimal number and text.  The maximum over any cells is the rank of all."""
    return (f"CASE WHEN {is_missing(cell, tokens)} THEN 0 "
            rf"WHEN {cell} RLIKE r'^[+-]?[0-9]+\z' AND try_cast({cell} AS BIGINT) IS NOT NULL THEN 1 "
            rf"WHEN {cell} RLIKE r'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z' THEN 2 "
            "ELSE 3 END")


def column_types(cells: DataFrame) -> dict[str, str]:
    """The narrowest of ``bigint``, ``double`` and ``string`` that holds all present cells
    of each column of ``cells``, a table of strings.

    Missing cells have no say, and a column of them alone is ``double``.  Each cell
    has a type of its own and the widest wins, so any number of files, in any order,
    gives the same types in one pass.
    """
    widest = [F.expr(f"max({cell_rank(ident(c))}) AS c{i}") for i, c in enumerate(cells.columns)]
    found = cells.agg(*widest).first() if widest else []
    return {name: TYPE_OF_RANK[rank or 0] for name, rank in zip(cells.columns, found)}


def read_csv_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read headed CSV; with no schema the types are inferred.

    Types come from all cells, as ``column_types`` says, and missing cells become null.
    With a schema, only empty fields do; the cleaning rules of ``dossier.functions``
    take care of the other missing-value tokens.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    cells = reader.csv(path)
    return cells.selectExpr(*[
        f"CAST(CASE WHEN {is_missing(ident(c))} THEN NULL ELSE {ident(c)} END AS {kind}) AS {ident(c)}"
        for c, kind in column_types(cells).items()])
