"""Credit tables that arrive as zip archives of headed CSV files.

Archives are unpacked into records once, which are stored by file name.  Everything
else (column types, staged tables, the report) is a Spark job over these records.
Files of one name are one table, whichever archives they come in and however their
columns are ordered.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.sql_text import ident
from dossier.session import new_run_path
from dossier.sources.tables import read_table
from dossier.sources.text_files import MISSING_CELLS, TYPE_OF_RANK, cell_rank, is_missing

RECORDS = "ARCHIVE_ID long, RECORD long, CELLS array<string>, MEMBER string"
# Cells that are loaded as missing, besides empty ones.
LOADED_AS_MISSING = ("", "NA", "NULL", "null", "NaN", "nan")


def _open(content: bytes | None) -> zipfile.ZipFile | None:
    """The archive, or None if it or a file in it is damaged or encrypted."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return archive if archive.testzip() is None else None
    except (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError):
        return None


def _unpacked(archive_id: int, content: bytes | None) -> Iterator[tuple]:
    archive = _open(content)
    if archive is None:
        yield archive_id, None, None, None
        return
    for name in dict.fromkeys(n for n in archive.namelist() if n.lower().endswith(".csv")):
        with archive.open(name) as file:
            lines = io.TextIOWrapper(file, "utf-8-sig", errors="replace", newline="")
            for number, cells in enumerate(filter(None, csv.reader(lines))):
                yield archive_id, number, cells, name


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    kinds = pa.schema([("ARCHIVE_ID", pa.int64()), ("RECORD", pa.int64()),
                       ("CELLS", pa.list_(pa.string())), ("MEMBER", pa.string())])
    for batch in batches:
        for archive_id, content in zip(batch["ARCHIVE_ID"], batch["CONTENT"]):
            for records in batched(_unpacked(archive_id.as_py(), content.as_py()), 2000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, kind) for v, kind in zip(zip(*records), kinds.types)], schema=kinds)


def store_records(archives: DataFrame, path: str) -> DataFrame:
    """Write and return every CSV record of ``archives`` (``ARCHIVE_ID``, ``CONTENT``).

    ``RECORD`` counts from 0, the header, within one file (``MEMBER``) of an archive.
    Blank lines are no records.  An archive that can't be read completely has a single row
    with a null ``MEMBER``.
    """
    archives.select("ARCHIVE_ID", "CONTENT").mapInArrow(_unpack, RECORDS).write.partitionBy(
        "MEMBER").parquet(path)
    return archives.sparkSession.read.schema(RECORDS).parquet(path)


def table_columns(records: DataFrame, missing: tuple[str, ...] = MISSING_CELLS) -> DataFrame:
    """Type of each column of each table, and how many archives alone would give another.

    Present cells of all archives decide, as in ``column_types``.  ``PLACE`` is the
    column's first place in any header.  Cells beyond a file's header are left out.
    """
    file = ["ARCHIVE_ID", "MEMBER", "PLACE"]
    cells = records.where("RECORD > 0").select(*file[:2], F.posexplode("CELLS").alias("PLACE", "cell"))
    ranks = cells.groupBy(*file).agg(F.expr(f"max({cell_rank('cell', missing)})").alias("rank"))
    names = records.where("RECORD = 0").select(*file[:2], F.posexplode("CELLS").alias("PLACE", "COLUMN_NAME"))
    found = names.join(ranks, file, "left").groupBy("MEMBER", "COLUMN_NAME", "ARCHIVE_ID").agg(
        F.coalesce(F.max("rank"), F.lit(0)).alias("rank"), F.min("PLACE").alias("PLACE"))
    kind = "CASE rank " + " ".join(f"WHEN {r} THEN '{t}'" for r, t in TYPE_OF_RANK.items()) + " END"
    return found.groupBy("MEMBER", "COLUMN_NAME").agg(
        F.max("rank").alias("rank"), F.min("PLACE").alias("PLACE"),
        *[F.count_if(F.col("rank") == r).alias(f"n{r}") for r in (1, 2, 3)]).selectExpr(
        "MEMBER", "COLUMN_NAME", f"{kind} AS COLUMN_TYPE",
        "n1 + n2 + n3 - CASE rank WHEN 1 THEN n1 WHEN 2 THEN n2 WHEN 3 THEN n3 ELSE 0 END AS DIFFERING_ARCHIVES",
        "PLACE")


def write_tables(records: DataFrame, columns: DataFrame, out: str,
                 missing: tuple[str, ...] = MISSING_CELLS) -> dict[str, str]:
    """Write all records of each table with typed ``columns``; return each table's folder.

    Missing cells become null, and other texts stay as they are.  So does a cell of a column
    that its file doesn't have, or that a short record lacks.
    """
    layout: dict[str, list] = {}
    for c in columns.orderBy("MEMBER", "PLACE", "COLUMN_NAME").collect():
        layout.setdefault(c["MEMBER"], []).append((c["COLUMN_NAME"], c["COLUMN_TYPE"]))
    folders = {}
    for member, typed in layout.items():
        own = records.where(F.col("MEMBER") == member)
        places = F.array(*[F.nullif(F.array_position("CELLS", F.lit(name)), F.lit(0)).cast("int")
                           for name, _ in typed])
        headers = own.where("RECORD = 0").select("ARCHIVE_ID", places.alias("places"))
        values = []
        for i, (name, kind) in enumerate(typed):
            cell = f"get(CELLS, places[{i}] - 1)"
            values.append(f"CAST(CASE WHEN {is_missing(cell, missing)} THEN NULL ELSE {cell} END AS {kind}) "
                          f"AS {ident(name)}")
        folders[member] = f"{out}/{quote(member, safe='')}"
        own.where("RECORD > 0").join(headers, "ARCHIVE_ID").selectExpr(*values).write.parquet(folders[member])
    return folders


def infer_raw_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Column types of every delivered table over all deliveries, and where these disagree.
    Each table is also written with its types."""
    out = new_run_path(spark, root, "raw_schemas")
    records = store_records(read_table(spark, root, "raw_archives"), f"{out}/records")
    table_columns(records).write.parquet(f"{out}/columns")
    columns = spark.read.parquet(f"{out}/columns")
    write_tables(records, columns, f"{out}/tables")
    return columns.drop("PLACE")


def read_zipped_csv_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered tables, and report records, columns and missing cells per file.

    The tables are written with typed columns, and the archives that can't be read are
    listed in a table ``unreadable`` beside them.
    """
    out = new_run_path(spark, root, "raw_tables")
    archives = read_table(spark, root, "raw_archives")
    records = store_records(archives, f"{out}/records")
    damaged = records.where("MEMBER IS NULL").select("ARCHIVE_ID")
    archives.select("ARCHIVE_ID", "ARCHIVE_NAME").join(damaged, "ARCHIVE_ID", "left_semi").write.parquet(
        f"{out}/unreadable")
    write_tables(records, table_columns(records, LOADED_AS_MISSING), f"{out}/tables", LOADED_AS_MISSING)
    return records.where("MEMBER IS NOT NULL").groupBy("ARCHIVE_ID", "MEMBER").agg(
        F.count_if(F.col("RECORD") > 0).alias("N_ROWS"),
        F.max(F.when(F.col("RECORD") == 0, F.size("CELLS"))).alias("N_COLUMNS"),
        F.expr(f"sum(CASE WHEN RECORD > 0 THEN size(filter(CELLS, c -> {is_missing('c', LOADED_AS_MISSING)})) "
               "ELSE 0 END)").alias("MISSING_CELLS"))
