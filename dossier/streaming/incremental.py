"""Keyed incremental aggregation with a replay-safe change log.

A stream of history rows is aggregated per key with mergeable partial state
(sums, counts, a struct minimum), which Structured Streaming keeps in its
state store and combines map-side before the shuffle, so a hot key costs one
partial row per task.  Each micro-batch writes the keys it updated to a
Parquet change log under its batch id; a batch replayed after a failure
overwrites its own folder, so no row is ever counted twice.  The current
table is each key's row from its newest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_source(spark: SparkSession, path: str, schema: StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder, or a glob naming files)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_keyed_aggregation(stream: DataFrame, key: str, aggregates: Sequence[Column],
                          out: str, available_now: bool = True) -> str:
    """Run the aggregation until all available input is processed.

    Progress is committed to ``out/checkpoint``; the change log lives in
    ``out/updates``.  Returns the change-log path.
    """
    updates = f"{out}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    agg = stream.where(F.col(key).isNotNull()).groupBy(key).agg(*aggregates)
    writer = (agg.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{out}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return updates


def current_state(spark: SparkSession, updates: str, key: str, schema: StructType) -> DataFrame:
    """Each key's aggregate row from the newest batch that updated it."""
    log = spark.read.schema(schema.add("batch_id", "long")).parquet(updates)
    cols = [c for c in log.columns if c not in (key, "batch_id")]
    newest = log.groupBy(key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_s"))
    return newest.select(key, "_s.*")
