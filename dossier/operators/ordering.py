"""Ranks and running sums within groups, without one task per group.

A window ``partitionBy(group).orderBy(...)`` sends a whole group to one task.
These operators instead range-partition the rows by ``(group, order)`` and
stamp each row with the number of its partition.  The stamped rows are stored
with a reliable checkpoint before anything is derived from them: sampled range
boundaries may differ between two runs of the same plan, so the partition
numbers are only meaningful if both the per-partition totals and the rows they
are added to come from one stored copy.  Range partitions are contiguous in
sort order, so the totals have at most partitions + groups rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _stamped(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    ranged = df.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def running_sums(df: DataFrame, group: Sequence[str], order: Sequence[str],
                 columns: Sequence[str], prefix: str = "BEFORE_") -> DataFrame:
    """For each row, the sums of ``columns`` over the rows of its group that
    come strictly before it under ``order`` (``order`` unique within a group).
    Null is a group of its own, and a null in ``columns`` counts as 0."""
    group, order = list(group), list(order)
    rows = _stamped(df, group, order)
    inside = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy(F.col("_part").alias("_p"), *group)
              .agg(*[F.sum(c).alias(f"_t{i}") for i, c in enumerate(columns)])
              .select("_p", *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                      *[F.coalesce(F.sum(f"_t{i}").over(earlier), F.lit(0)).alias(f"_o{i}")
                        for i in range(len(columns))]))
    local = rows.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_l{i}")
                               for i, c in enumerate(columns)])
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(group):
        same = same & local[g].eqNullSafe(F.col(f"_g{i}"))
    return local.join(totals, same).select(
        *df.columns, *[(F.col(f"_o{i}") + F.col(f"_l{i}")).alias(prefix + c)
                       for i, c in enumerate(columns)])


def row_positions(df: DataFrame, group: Sequence[str], order: Sequence[str],
                  name: str = "POSITION") -> DataFrame:
    """0-based position of each row within its group under ``order``.

    ``order`` must be unique within a group (add the key as a last tie-break),
    so positions are a permutation of 0 .. n-1 independent of partitioning.
    """
    counted = running_sums(df.withColumn("_one", F.lit(1)), group, order, ["_one"], "_before")
    return counted.select(*df.columns, F.col("_before_one").cast("long").alias(name))
