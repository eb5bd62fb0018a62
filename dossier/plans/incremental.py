"""Keep the previous-credit slice current as previous applications arrive.

Loaded previous applications are kept once each, in a history table
partitioned by a hash bucket of the applicant id; that table is also the
record of merged ``SK_ID_PREV``s.  Merging an arrival:

1. replaces the recorded rows whose ``SK_ID_PREV`` arrives again, wherever they
   are, and adds the new ones; an application that moves to another applicant,
   or to none, leaves the first;
2. recomputes the slice rows of exactly the buckets that this touches from the
   history, and overwrites those slice partitions.

Both steps are deterministic functions of the stored rows and the arrival, so
replaying the latest arrival, or rerunning after a stop between the steps,
leaves the same table.  Rows are dealt out by bucket before each write, and a
bucket that is too large for one task is split; choose ``buckets`` so that one
bucket of history is about a gigabyte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions import safe_ratio
from dossier.operators.aggregates import count_and_sum, numeric_means
from dossier.plans.credit_schema import KEY, PREV_ID

BUCKETS = 64
_SLICE_COLUMNS = ["LOAN_INCOME_RATIO", "PREV_APP_COUNT", "TOTAL_PREV_LOAN_AMT", "AMT_CREDIT_PAVG"]


def _bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(F.col(KEY)), F.lit(buckets)).cast("int"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _slice_rows(applicants: DataFrame, history: DataFrame) -> DataFrame:
    agg = history.groupBy(KEY, "bucket").agg(
        *count_and_sum("AMT_CREDIT", "PREV_APP_COUNT", "TOTAL_PREV_LOAN_AMT"),
        *numeric_means({"AMT_CREDIT_PAVG": "AMT_CREDIT"}))
    base = applicants.select(KEY, "bucket",
                             safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("LOAN_INCOME_RATIO"))
    return base.join(agg, [KEY, "bucket"], "left").select(KEY, *_SLICE_COLUMNS, "bucket")


def build_previous_slice(spark: SparkSession, applicants: DataFrame, previous: DataFrame,
                         store: str, buckets: int = BUCKETS) -> DataFrame:
    """Write the history and the slice from a first load, replacing any in ``store``."""
    rows = _bucket(previous.where(F.col(KEY).isNotNull()), buckets).dropDuplicates([PREV_ID])
    rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
        f"{store}/history")
    history = spark.read.parquet(f"{store}/history")
    _slice_rows(_bucket(applicants, buckets), history).hint("rebalance", "bucket").write \
        .mode("overwrite").partitionBy("bucket").parquet(f"{store}/slice")
    return read_slice(spark, store)


def merge_previous_applications(spark: SparkSession, applicants: DataFrame, arrival: DataFrame,
                                store: str, buckets: int = BUCKETS) -> DataFrame:
    """Upsert ``arrival`` into the slice in ``store``; return the merged slice."""
    arrival = arrival.dropDuplicates([PREV_ID])
    rows = _bucket(arrival.where(F.col(KEY).isNotNull()), buckets)
    history = spark.read.parquet(f"{store}/history")
    replaced = history.join(arrival.select(PREV_ID), PREV_ID, "left_semi")
    touched = sorted(r["bucket"] for r in
                     rows.select("bucket").union(replaced.select("bucket")).distinct().collect())
    if not touched:
        return read_slice(spark, store)
    # An empty row keeps a bucket that all applications have left: overwriting
    # partitions replaces only those that get rows.
    kept = spark.createDataFrame([(b,) for b in touched], "bucket int")
    combined = (history.where(F.col("bucket").isin(touched) & F.col(PREV_ID).isNotNull())
                .join(arrival.select(PREV_ID), PREV_ID, "left_anti").select(*history.columns)
                .unionByName(rows.select(*history.columns))
                .unionByName(kept, allowMissingColumns=True))
    # Stage the touched partitions first: a table cannot be read and
    # overwritten by the same job.
    staged = f"{store}/_staged_history"
    combined.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{store}/history")
    history = spark.read.parquet(f"{store}/history").where(F.col("bucket").isin(touched))
    people = _bucket(applicants, buckets).where(F.col("bucket").isin(touched))
    _slice_rows(people, history).hint("rebalance", "bucket").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{store}/slice")
    return read_slice(spark, store)


def read_slice(spark: SparkSession, store: str) -> DataFrame:
    """The current slice: one row per applicant."""
    return spark.read.parquet(f"{store}/slice").select(KEY, *_SLICE_COLUMNS)
