"""Reproducible splits and shuffled mini-batch assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.functions import seeded_bucket, split_name
from dossier.operators.ordering import row_positions


def assign_split(df: DataFrame, key: str, seed: int = 42, test: int = 20,
                 validation: int = 16) -> DataFrame:
    """Add ``BUCKET`` (seeded md5 bucket of the key, 0-99) and ``SPLIT``.

    Test takes buckets below ``test``, validation the next ``validation``
    buckets, train the rest.  A row's split depends only on its key and the
    seed, so it is the same under any partitioning, ordering or rerun.
    """
    return (df.withColumn("BUCKET", seeded_bucket(key, seed))
            .withColumn("SPLIT", split_name("BUCKET", test, validation)))


def shuffle_batches(df: DataFrame, key: str, epochs: Sequence[int], seed: int = 42,
                    batch_size: int = 250) -> DataFrame:
    """One row per (epoch, row): a shuffled ``POSITION`` and ``BATCH_ID``.

    The order of an epoch sorts rows by ``xxhash64(seed, epoch, key)`` with
    the key as tie-break, so it depends only on seed, epoch and the keys.
    Positions are a permutation of 0 .. n-1 within each epoch, computed by a
    distributed rank; batches are ``POSITION // batch_size``, so all are full
    except a shorter last one.
    """
    epoch = F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("EPOCH")
    rows = df.select(key, epoch)
    rows = rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col("EPOCH"), F.col(key)))
    ranked = row_positions(rows, ["EPOCH"], ["_h", key], "POSITION")
    return ranked.select("EPOCH", key, "POSITION",
                         (F.col("POSITION") / F.lit(batch_size)).cast("long").alias("BATCH_ID"))
