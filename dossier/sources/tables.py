"""Parquet tables stored one file (or folder) per table under a root folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Schemas of source tables already read in a session, keyed by (application id,
# path, time of the last change).  Reusing them skips the footer read and inference
# on every job, while files are still listed anew.
_SCHEMAS: dict[tuple[str, str, int], StructType] = {}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _changed(spark: SparkSession, path: str) -> int:
    """When a file or folder was last changed; 0 if there is none."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(place).getModificationTime() if files.exists(place) else 0


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet source table; Catalyst prunes columns and pushes
    filters into the scan."""
    path = table_path(root, name)
    key = (spark.sparkContext.applicationId, path, _changed(spark, path))
    schema = _SCHEMAS.get(key)
    if schema is None:
        df = spark.read.parquet(path)
        _SCHEMAS[key] = df.schema
        return df
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {n: read_table(spark, root, n) for n in names}
