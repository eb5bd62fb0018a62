"""Read CSV members of zip archives as DataFrames, inside Spark tasks.

A zip member is not splittable, so the unit of parallelism is one task per
(archive, member) pair.  Each task opens its archive through PyArrow's file
system layer (local, HDFS or object storage), streams the member through
PyArrow's CSV reader in record batches, and yields Arrow batches; no archive
is ever loaded whole into one value.  Convert to Parquet once, then work from
Parquet.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.csv as pacsv
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Fields read as missing, the usual spellings of "no value" in CSV extracts.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan",
               "null"]

ROW_COLUMN = "_row"

_ARROW = {
    "long": pa.int64(), "integer": pa.int32(), "double": pa.float64(), "float": pa.float32(),
    "string": pa.string(), "boolean": pa.bool_(),
}


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    return _ARROW[dtype.typeName()]


def _open(path: str):
    fs, inner = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    return fs.open_input_file(inner)


def csv_header(path: str, member: str) -> list[str]:
    """Column names of one member, read from its first line."""
    with _open(path) as f, zipfile.ZipFile(f) as zf, zf.open(member) as m:
        reader = pacsv.open_csv(m, read_options=pacsv.ReadOptions(block_size=1 << 16))
        return reader.schema.names


def read_zipped_csv(spark: SparkSession, parts: Sequence[tuple[str, str]],
                    schema: T.StructType, batch_rows: int = 1 << 16) -> DataFrame:
    """Rows of the CSV members ``parts`` (``(archive path, member name)``) with
    the declared ``schema``, plus ``_row``, the row's 0-based position within
    its member, which keeps the file order available as a tie-break."""
    names = schema.fieldNames()
    types = {f.name: _arrow_type(f.dataType) for f in schema.fields}
    out_schema = T.StructType(schema.fields + [T.StructField(ROW_COLUMN, T.LongType(), False)])
    arrow_schema = pa.schema([pa.field(n, types[n]) for n in names]
                             + [pa.field(ROW_COLUMN, pa.int64(), False)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, member in zip(batch.column("archive").to_pylist(),
                                       batch.column("member").to_pylist()):
                with _open(archive) as f, zipfile.ZipFile(f) as zf, zf.open(member) as m:
                    reader = pacsv.open_csv(
                        m,
                        read_options=pacsv.ReadOptions(block_size=1 << 22),
                        convert_options=pacsv.ConvertOptions(
                            column_types=types, null_values=NULL_TOKENS,
                            strings_can_be_null=True, include_columns=names))
                    start = 0
                    for rb in reader:
                        n = rb.num_rows
                        cols = [rb.column(rb.schema.get_field_index(c)) for c in names]
                        cols.append(pa.array(range(start, start + n), pa.int64()))
                        start += n
                        yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    tasks = spark.createDataFrame(list(parts), "archive string, member string")
    return tasks.repartition(max(1, len(parts))).mapInArrow(read, out_schema)


def read_table_bundle(spark: SparkSession, folder: str, tables: Sequence[str],
                      schemas: dict[str, T.StructType], bundle: str | None = None
                      ) -> dict[str, DataFrame]:
    """Each table from ``<folder>/<table>.csv.zip`` (member ``<table>.csv``);
    a table whose own archive is missing is read from the ``bundle`` archive
    holding all members instead.  Only a missing file triggers the fallback."""
    out = {}
    for t in tables:
        own = f"{folder.rstrip('/')}/{t}.csv.zip"
        if _exists(own):
            out[t] = read_zipped_csv(spark, [(own, f"{t}.csv")], schemas[t])
        elif bundle is not None:
            out[t] = read_zipped_csv(spark, [(f"{folder.rstrip('/')}/{bundle}", f"{t}.csv")],
                                     schemas[t])
        else:
            raise FileNotFoundError(own)
    return out


def _exists(path: str) -> bool:
    fs, inner = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    return fs.get_file_info(inner).type != pafs.FileType.NotFound


def declared_schema(names: Sequence[str], table: str, declared) -> T.StructType:
    """A schema for the header ``names`` from a ``declared(table, column)`` rule."""
    return T.StructType([T.StructField(n, declared(table, n), True) for n in names])


