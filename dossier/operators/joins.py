"""Attaching per-key blocks to an entity table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collision_names(existing: Iterable[str], block: Sequence[str], key: str,
                    suffix: str) -> dict[str, str]:
    """Output name of each block column when it is attached next to
    ``existing`` columns: the name itself, or name + suffix on a collision.

    The key is shared and keeps its name.
    """
    taken = set(existing)
    out = {}
    for name in block:
        if name == key:
            continue
        out[name] = name + suffix if name in taken else name
    return out


def attach_features(base: DataFrame, block: DataFrame, key: str,
                    suffix: str = "") -> DataFrame:
    """Many-to-one left join of ``block`` onto ``base`` by ``key``.

    Every ``base`` row is kept once; block columns whose names collide with
    ``base`` columns get ``suffix``.  ``block`` must hold one row per key.
    """
    names = collision_names(base.columns, block.columns, key, suffix)
    renamed = block.withColumnsRenamed({k: v for k, v in names.items() if k != v})
    return base.join(renamed, on=key, how="left")


def attach_labels(features: DataFrame, targets: DataFrame, key: str, label: str,
                  name: str | None = None) -> DataFrame:
    """Reunite feature rows with a label column of a target table by key.

    Rows are matched on ``key``, never by position, so neither table's order
    or partitioning matters; a feature row without a label keeps a null.
    """
    picked = targets.select(key, targets[label].alias(name or label))
    return features.join(picked, key, "left")


def attach_only_label(features: DataFrame, targets: DataFrame, key: str, label: str,
                      name: str | None = None) -> DataFrame:
    """Like ``attach_labels``, but the job fails when a feature row has no label or
    several: a target table that lacks or repeats a key is not the right one.

    Targets are counted per key before the join, so repeated ones never multiply rows.
    """
    name = name or label
    own = targets.groupBy(key).agg(F.count(F.lit(1)).alias("_labels"),
                                   F.max(targets[label]).alias("_label"))
    problem = F.concat(F.lit(f"{key} "), F.coalesce(F.col(key).cast("string"), F.lit("null")),
                       F.lit(" has "), F.coalesce("_labels", F.lit(0)).cast("string"),
                       F.lit(" labels instead of one"))
    only = F.when((F.col("_labels") == 1) & F.col("_label").isNotNull(), F.col("_label")).otherwise(
        F.raise_error(problem))
    return features.join(own, key, "left").select(
        *[features[c] if c != key else F.col(key) for c in features.columns], only.alias(name))
